"""Preparation of text corpora for language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and whatever other columns it has); ``jobs`` applies them to the
``documents`` table of a folder. Nothing else in the library imports this
subpackage.
"""

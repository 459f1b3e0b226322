"""Substring deduplication with prefix-partitioned suffix trees.

The suffixes of a group of candidate passages are split by their first words:
a prefix that too many suffixes share is lengthened, word by word, until each
part fits a set size. Each part is one subtree, held as its suffixes in order
with the length of the prefix that neighbours share. Its internal nodes of at
least ``window`` words are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from patent_lake.llm.repeats import Unit, without_repeats

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
SUBTREE_SUFFIXES = 1 << 14


def by_prefix(words: np.ndarray, suffixes: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """Split the suffixes (start positions) into parts of at most
    ``SUBTREE_SUFFIXES`` that no other part shares a prefix with; a part is
    larger only if its suffixes share all ``window`` words."""
    open_parts = [(suffixes, 0)]
    while open_parts:
        part, depth = open_parts.pop()
        if len(part) <= SUBTREE_SUFFIXES or depth == window:
            yield part
            continue
        part = part[np.argsort(words[part + depth], kind="stable")]
        following = words[part + depth]
        ends = np.flatnonzero(np.append(following[1:] != following[:-1], True)) + 1
        start = 0
        while start < len(part):
            fits = np.searchsorted(ends, start + SUBTREE_SUFFIXES, side="right") - 1
            if fits >= 0 and ends[fits] > start:
                end = ends[fits]
                yield part[start:end]
            else:
                end = ends[fits + 1]
                open_parts.append((part[start:end], depth + 1))
            start = end


def subtree(words: np.ndarray, suffixes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order of their first ``window`` words, and how many of
    these each shares with the one before it."""
    rows = words[suffixes[:, None] + np.arange(window)]
    order = np.argsort(rows.astype(">i4").view(f"S{4 * window}").ravel(), kind="stable")
    rows = rows[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), window)
    return suffixes[order], np.append(0, common)


def smallest_owner(passages: list[list[bytes]], owner: np.ndarray, window: int) -> np.ndarray:
    """For each window of each passage, the least owner of a passage that has
    the same window."""
    number: dict[bytes, int] = {}
    words = np.array([number.setdefault(w, len(number)) for p in passages for w in p], np.int32)
    lengths = np.array([len(p) for p in passages])
    owner = np.repeat(owner, lengths)
    whole = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words)) >= window
    least = np.empty(len(words), np.int64)
    for part in by_prefix(words, np.flatnonzero(whole), window):
        # Suffixes that share all of the window need no tree below it.
        part, common = subtree(words, part, window)
        nodes = np.flatnonzero(common < window)
        least[part] = np.repeat(np.minimum.reduceat(owner[part], nodes), np.diff(np.append(nodes, len(part))))
    return least[whole]


def deduplicated(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Remove from each document every word covered by ``window`` consecutive
    words that also start in a document with a smaller ``doc_id``.

    Returns a row per row of ``docs``: ``doc_id``, ``n_units`` (its words),
    ``spans`` (the removed runs of words) and ``kept`` (the remaining words,
    joined by single spaces, in UTF-8). Only ``doc_id`` and ``text`` are read.
    A NULL text has no words; rows without ``doc_id`` come after all others
    and are never a source; rows that share a ``doc_id`` don't affect each
    other.
    """
    return without_repeats(docs, Unit(True, window, anchor), smallest_owner)

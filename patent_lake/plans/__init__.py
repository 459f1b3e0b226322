"""Whole jobs over a folder of input tables.

Every job here takes ``(spark, tables_dir)``: it reads the landed tables of
that folder, composes operators into one Spark plan and returns the result
DataFrame. Jobs that change stored tables (sync, enrichment, downloads,
warehouse writes) write into the output store of the session (see
``patent_lake.sinks.store``) before returning what they wrote.
"""

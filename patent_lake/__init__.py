"""patent_lake: incremental ingestion and preparation of patent records on Spark.

The library turns raw search-API pages, detail answers and image-download
tasks into document tables, keyed work tables, cursors and warehouse rows.
Every operator is a function from DataFrame to DataFrame built on Spark's
built-in expressions, so Catalyst plans, prunes and distributes the work.

Layout:

* ``functions`` -- column expressions (dates, JSON, search predicates, text).
* ``operators`` -- DataFrame-to-DataFrame building blocks (pages, cursors,
  work rows, details, assets, warehouse changes, reports).
* ``sources`` / ``sinks`` -- reading and writing tables, the paged API,
  JDBC and the task queue.
* ``plans`` -- whole jobs over a folder of input tables, one per job name.
* ``streaming`` -- Structured Streaming versions of the cursor and asset jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

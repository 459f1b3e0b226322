"""Shared reads of landed records for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.functions import json as J
from patent_lake.functions.dates import date_key
from patent_lake.operators import pages as P
from patent_lake.sources.tables import Tables


def used_records(t: Tables, *task_names: str, fields: tuple[str, ...] = ("pid", "pno")) -> DataFrame:
    """JSON-object records of used page copies, of some feeds or of all. Of
    each record, ``fields`` and the feed's cursor fields are kept."""
    pages = t.search_pages
    if task_names:
        pages = pages.filter(F.col("task_name").isin(*task_names))
    pages = P.with_fields(pages, t.sync_task, *fields)
    return P.explode_records(P.used_pages(pages, records=P.slim_records(F.col("fields"))))


def dated_used_records(t: Tables) -> DataFrame:
    """Used records joined to their feed's cursor row, with ``date_key``
    from the feed's cursor field and ``pid`` as text."""
    recs = P.with_cursor_field_date(used_records(t), t.sync_task)
    return recs.withColumn("pid", J.member_text("rec_obj", "pid"))


def page_records(t: Tables, task_names: list[str] | None = None) -> DataFrame:
    """JSON-object records of status-200 search pages, without choosing page
    copies: task_name, source, landed_at, rec_obj (MAP<STRING, VARIANT>)."""
    pages = t.search_pages.filter("http_status = 200")
    if task_names is not None:
        pages = pages.filter(F.col("task_name").isin(task_names))
    return (pages.select("task_name", F.col("fetched_at").alias("landed_at"),
                         F.explode(J.array_at(J.parse("body"), "$.context.records")).alias("rec"))
            .select("task_name", F.lit("search_pages").alias("source"), "landed_at", J.as_object("rec").alias("rec_obj"))
            .filter(F.col("rec_obj").isNotNull()))


def all_landed_records(t: Tables, task_names: list[str] | None = None) -> DataFrame:
    """Every landed record: ``page_records`` and JSON-object documents, with
    the same columns."""
    docs = t.patent_docs
    if task_names is not None:
        docs = docs.filter(F.col("task_name").isin(task_names))
    from_docs = docs.select("task_name", F.lit("patent_docs").alias("source"), "landed_at",
                            J.as_object(J.parse("doc")).alias("rec_obj"))
    return page_records(t, task_names).unionByName(from_docs.filter(F.col("rec_obj").isNotNull()))


def with_task_date(records: DataFrame, task: DataFrame) -> DataFrame:
    """Adds ``date_key`` read from each feed's cursor field (inner join to the cursor table)."""
    return (records.join(task.select("task_name", "inc_col").distinct(), "task_name")
            .withColumn("date_key", date_key(J.member_text("rec_obj", F.col("inc_col")))))


def main_feed_documents(t: Tables, task_name: str = "sync.patent_search") -> DataFrame:
    """Documents of one feed that are JSON objects with text ``pid`` and
    ``pno``: doc_uid, run_id, page, pos, landed_at, pid, pno, doc_obj."""
    docs = t.patent_docs.filter(F.col("task_name") == task_name)
    obj = J.as_object(J.parse("doc"))
    return (docs.select("doc_uid", "run_id", "page", "pos", "landed_at", obj.alias("doc_obj"))
            .filter(F.col("doc_obj").isNotNull())
            .withColumn("pid", J.member_text("doc_obj", "pid"))
            .withColumn("pno", J.member_text("doc_obj", "pno")))

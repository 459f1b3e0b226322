"""Jobs that maintain the detail work table.

Each job that changes the table writes the next snapshot of the store's work
table (seeded from the landed ``sub_task`` on first use).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import FEEDS_BY_NAME, MAIN_FEED, Feed
from patent_lake.functions import json as J
from patent_lake.functions.dates import CURSOR_FORMAT, date_key, stamp
from patent_lake.operators import worktable as WT
from patent_lake.operators.warehouse import update_where, with_audit_columns
from patent_lake.plans.landed import main_feed_documents, page_records
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import Tables

WORK_TABLE = "work_table"
WORK_QUARANTINE = "work_table_rejected"


def run_time() -> _dt.datetime:
    """The time stamped on rows a job writes (UTC, without zone)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def change_work_table(store: Store, landed: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to the current work table and store the result as the
    next one, so what other jobs did to it stays. Returns the change of the
    landed table, which is the same until a second job has run."""
    landed = landed.select(*WT.WORK_COLUMNS)
    store.write_snapshot(change(store.snapshot_or_seed(WORK_TABLE, landed)), WORK_TABLE)
    return change(landed)


def dedupe_work_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the work table to one row per key; a key is done when any copy is."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    rejected = WT.dedupe_work_rows(store.snapshot_or_seed(WORK_TABLE, t.sub_task))[1]
    store.write_runs(rejected.withColumn("run_id", F.lit("dedupe")), WORK_QUARANTINE,
                     {"run_id": "dedupe"})
    return change_work_table(store, t.sub_task, lambda work: WT.dedupe_work_rows(work)[0])


def delete_finished_work_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop work rows whose catalog and legal details are both done."""
    t = Tables(spark, tables_dir)
    return change_work_table(Store.for_session(spark, tables_dir), t.sub_task, WT.delete_finished)


def refresh_work_table(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-31 00:00:00") -> DataFrame:
    """Bring the work table up to date after a sync, as at ``as_of``: pending
    rows for new main-feed patents, and legal details pending again where a
    legal-status record is dated on or after the day of the row's last update.
    A second refresh changes nothing."""
    t = Tables(spark, tables_dir)
    status_feed = FEEDS_BY_NAME["sync.law_status_record_search"]

    def dated(feed: Feed) -> DataFrame:
        day = date_key(J.member_text("rec_obj", feed.cursor_field))
        return (page_records(t, [feed.task_name])
                .select(J.member_text("rec_obj", "pid").alias("pid"), J.member_text("rec_obj", "pno").alias("pno"), day.alias("day"))
                .filter("pid IS NOT NULL AND day IS NOT NULL"))

    newest = dated(status_feed).groupBy("pid").agg(F.max("day").alias("status_day"))
    keys = dated(MAIN_FEED).filter("pno IS NOT NULL").select("pid", "pno").distinct()
    overtaken = (F.col("legal_detail_status") == 1) & (F.col("status_day") >= F.date_format("update_time", CURSOR_FORMAT))

    def refresh(work: DataFrame) -> DataFrame:
        # the condition reads the flag, so it is settled before the flag changes
        rows = work.join(newest, "pid", "left").withColumn("reopened", overtaken)
        reopened = update_where(rows, {"legal_detail_status": F.lit(0), "update_time": stamp(as_of)}, F.col("reopened"))
        new = with_audit_columns(WT.new_work_rows(keys, work), as_of)
        return reopened.select(*WT.WORK_COLUMNS).unionByName(new)

    return change_work_table(Store.for_session(spark, tables_dir), t.sub_task, refresh)


def work_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment backlog: work keys per combination of the two flags."""
    return WT.status_summary(Tables(spark, tables_dir).sub_task)


def document_keys(t: Tables) -> DataFrame:
    """Distinct non-NULL ``(pid, pno)`` of main-feed documents."""
    docs = main_feed_documents(t, MAIN_FEED.task_name)
    return docs.filter("pid IS NOT NULL AND pno IS NOT NULL").select("pid", "pno").distinct()


def derive_work_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending work rows for main-feed document keys the landed work table
    lacks. Those that the current work table lacks are appended to it, with
    the run time."""
    t = Tables(spark, tables_dir)
    keys, now = document_keys(t), run_time()
    change_work_table(Store.for_session(spark, tables_dir), t.sub_task,
                      lambda work: work.unionByName(with_audit_columns(WT.new_work_rows(keys, work), now)))
    return WT.new_work_rows(keys, t.sub_task)


def pending_work_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment backlog by age: per detail endpoint and month in which
    the work key was first created, the keys still pending."""
    rows, _rejected = WT.dedupe_work_rows(Tables(spark, tables_dir).sub_task)
    month = F.date_format("create_time", "yyyy-MM")
    catalog = rows.filter("patent_detail_status = 0").select(F.lit("catalog").alias("endpoint"), month.alias("month"))
    legal = rows.filter("legal_detail_status = 0").select(F.lit("law").alias("endpoint"), month.alias("month"))
    return (catalog.unionByName(legal).groupBy("endpoint", "month")
            .agg(F.count(F.lit(1)).alias("pending_keys")))

"""A feed's next run end to end: fetch, land, sync.

``fetch_and_sync`` builds the feed's first-page request from its stored
cursor, pages through the search API with a transport (HTTP, or the landed
records standing in for it), lands every fetched page in the store's
``search_pages`` table under the run id, and then runs the same sync as for
pages landed earlier. Landing comes first, so every later step reads what
was fetched once; a rerun of the same run id replaces its landed pages and
everything derived from them.

``fetch_and_land_details`` does the same for detail answers of pending keys,
which ``patent_lake.plans.detail_jobs.enrich`` then turns into documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import FEEDS_BY_NAME
from patent_lake.operators import worktable as WT
from patent_lake.plans.cursor_jobs import build_requests, feed_table
from patent_lake.plans.fetch_jobs import detail_requests, fetch_details
from patent_lake.plans.sync import CURSOR_TABLE, SyncResult, sync_feed
from patent_lake.plans.work_jobs import WORK_TABLE
from patent_lake.sinks.store import Store
from patent_lake.sources.search_api import paged_scan

LANDED_PAGES = "landed/search_pages"
# First pages land here before planning, apart from the full run, so the
# full run's write never replaces files it is still reading.
LANDED_FIRST_PAGES = "landed/first_pages"
LANDED_ANSWERS = "landed/detail_responses"
PAGE_COLUMNS = ("page_uid", "run_id", "task_name", "page", "params", "http_status", "fetched_at", "body")


def _uid(*cols) -> F.Column:
    """A 64-bit id from the landing key, stable across reruns of a run."""
    return F.xxhash64(*cols)


def land_pages(store: Store, pages: DataFrame, task_name: str, run_id: str, table: str = LANDED_PAGES) -> DataFrame:
    """Write a feed's fetched pages under ``run_id`` (replacing an earlier attempt
    of the run) and return them as landed rows."""
    rows = (pages.withColumn("run_id", F.lit(run_id))
            .withColumn("page_uid", _uid(F.col("run_id"), F.col("task_name"), F.col("page")))
            .select(*PAGE_COLUMNS))
    run = {"task_name": task_name, "run_id": run_id}
    store.write_runs(rows, table, run)
    return (store.read(table, rows.schema).filter(F.col("run_id") == run_id).filter(F.col("task_name") == task_name)
            .select(*PAGE_COLUMNS))


def fetch_and_sync(spark: SparkSession, store: Store, task_name: str, topic: str, transport, run_id: str,
                   cursor_seed: DataFrame, work_seed: DataFrame | None = None) -> SyncResult:
    """Fetch and sync one feed's next run.

    ``topic`` is the search expression without the cursor clause;
    ``cursor_seed`` and ``work_seed`` stand in for the store's cursor and
    work tables before their first write.
    """
    feed = FEEDS_BY_NAME[task_name]
    cursor = store.snapshot_or_seed(CURSOR_TABLE, cursor_seed)
    topics = spark.createDataFrame([(task_name, topic)], "task_name string, topic string")
    request = (build_requests(cursor.filter(F.col("task_name") == task_name), topics, feed_table(spark))
               .filter(F.col("params")["express"].isNotNull()))

    def land_first(first: DataFrame) -> DataFrame:
        landed = land_pages(store, first.drop("endpoint", "error"), task_name, run_id, LANDED_FIRST_PAGES)
        return landed.withColumn("endpoint", F.lit(feed.path)).withColumn("error", F.lit(None).cast("string"))

    # page 1 lands first and is planned from; the full run re-uses that
    # landed copy instead of fetching page 1 again
    pages = paged_scan(request, transport, land=land_first)
    landed = land_pages(store, pages.drop("endpoint", "error", "page_uid", "run_id"), task_name, run_id)
    work = None
    if feed.creates_work_rows:
        work = store.snapshot_or_seed(WORK_TABLE, (work_seed if work_seed is not None else
                                                   spark.createDataFrame([], ", ".join(
                                                       f"{c} {t}" for c, t in WORK_SCHEMA))))
    return sync_feed(store, landed, cursor, feed, work)


WORK_SCHEMA = (("pid", "string"), ("pno", "string"), ("patent_detail_status", "int"),
               ("legal_detail_status", "int"), ("create_time", "timestamp_ntz"), ("update_time", "timestamp_ntz"))


def fetch_and_land_details(spark: SparkSession, store: Store, work: DataFrame, transport, run_id: str) -> DataFrame:
    """Fetch the catalog and legal answers of every pending key and land
    them as detail answers under ``run_id``; returns the landed answers."""
    answers = fetch_details(detail_requests(work.select(*WT.WORK_COLUMNS)), transport)
    rows = (answers.select(F.col("endpoint_name").alias("endpoint"), "pid", "params", "http_status",
                           "fetched_at", "body")
            .withColumn("run_id", F.lit(run_id))
            .withColumn("resp_uid", _uid(F.col("run_id"), F.col("endpoint"), F.col("pid"))))
    store.write_runs(rows, LANDED_ANSWERS, {"run_id": run_id})
    return (store.read(LANDED_ANSWERS, rows.schema).filter(F.col("run_id") == run_id)
            .select("resp_uid", "endpoint", "pid", "params", "http_status", "fetched_at", "body"))

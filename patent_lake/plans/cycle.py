"""One full cycle of the ingestion service.

For every feed: fetch its next run from its stored cursor, land the pages
and sync them (documents, image tasks, work rows, cursor). Then download the
images of the synced documents through the task topic, with whatever else waits there, fetch and
land the detail answers of every pending work key, turn them into catalog
documents and legal events (marking keys done), and load the newest
main-feed documents into the keyed warehouse table.

Each step reads what the previous one landed in the store, and each write
replaces its own run's output, so a cycle stopped anywhere can be rerun
with the same run id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import FEEDS, FEEDS_BY_NAME, MAIN_FEED, ODS_BUCKETS
from patent_lake.functions import json as J
from patent_lake.operators import assets as A
from patent_lake.plans.detail_jobs import enrich
from patent_lake.plans.feed_runs import WORK_SCHEMA, fetch_and_land_details, fetch_and_sync
from patent_lake.plans.ods_jobs import latest_documents, upsert_warehouse, warehouse
from patent_lake.plans.sync import DOCUMENT_SCHEMA, documents_table
from patent_lake.plans.work_jobs import WORK_TABLE
from patent_lake.sinks.store import Store
from patent_lake.streaming.assets import deliver_messages

IMAGE_TASK_SCHEMA = ", ".join(f"{c} string" for c in ("run_id", *A.TASK_COLUMNS))


@dataclass
class CycleResult:
    documents: dict[str, DataFrame]
    catalog: DataFrame
    legal: DataFrame
    warehouse: DataFrame
    images: DataFrame


def run_cycle(spark: SparkSession, store: Store, search_transport, detail_transport, image_fetcher: A.Fetcher,
              topics: dict[str, str],
              run_id: str, cursor_seed: DataFrame, work_seed: DataFrame | None = None,
              warehouse_seed: DataFrame | None = None, buckets: int = ODS_BUCKETS) -> CycleResult:
    """Run every step of one cycle under ``run_id``; ``topics`` gives each
    feed's search expression (feeds without one are skipped)."""
    documents = {}
    for feed in FEEDS:
        if feed.task_name in topics:
            documents[feed.task_name] = fetch_and_sync(
                spark, store, feed.task_name, topics[feed.task_name], search_transport, run_id,
                cursor_seed, work_seed).documents

    tasks = spark.createDataFrame([], IMAGE_TASK_SCHEMA)
    for name in documents:
        if FEEDS_BY_NAME[name].has_images:
            tasks = tasks.unionByName(store.read(f"image_tasks/{name}", IMAGE_TASK_SCHEMA).filter(F.col("run_id") == run_id))
    # A document that two pages of the run hold needs its image once.
    images = deliver_messages(store, A.task_messages(tasks.distinct(), "run_id"), image_fetcher)

    empty_work = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in WORK_SCHEMA))
    work = store.snapshot_or_seed(WORK_TABLE, work_seed if work_seed is not None else empty_work)
    answers = fetch_and_land_details(spark, store, work, detail_transport, run_id)
    catalog = enrich(store, answers, work, "catalog", run_id)
    legal = enrich(store, answers, store.read_snapshot(WORK_TABLE), "law", run_id)

    main = store.read(documents_table(MAIN_FEED), DOCUMENT_SCHEMA)
    docs = (main.withColumn("doc_uid", F.xxhash64("run_id", "page", "pos"))
            .withColumn("doc_obj", J.as_object(J.parse("doc"))))
    rows, _rejected = latest_documents(docs)
    seed = warehouse_seed if warehouse_seed is not None else warehouse(store)
    return CycleResult(documents, catalog, legal, upsert_warehouse(store, seed, rows, buckets), images)

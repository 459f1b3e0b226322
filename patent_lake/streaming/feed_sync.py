"""Continuous sync: one stream of search pages of all feeds becomes documents,
image tasks and a quarantine.

The API repeats deliveries, some of them much later. The stream's state keeps
one digest per delivery, so a repeat is dropped however late it comes; that
state grows with the pages, not with their size. Each micro-batch replaces its
own partitions, so a restart neither loses nor repeats a page.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import IMAGE_KEY_FIELD, IMAGE_URL_FIELD
from patent_lake.functions import json as J
from patent_lake.operators import assets as A
from patent_lake.operators import pages as P
from patent_lake.plans.asset_jobs import publish
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import stream_table

DOCUMENTS = "stream_documents"
QUARANTINE = "stream_quarantine"
DELIVERY_KEY = ("task_name", "run_id", "page", "http_status", "body_digest")
RESULT_COLUMNS = ("task_name", "run_id", "page", "route", "pos", "pid", "date_key", "image_task")
ROW_SCHEMA = ("task_name string, run_id string, page int, body_digest string, pos int, pid string, image_url string, "
              "date_key string, route string, image_task boolean, doc string, batch_id bigint")


def route_records(pages: DataFrame) -> DataFrame:
    """One row per record of readable pages and one per unreadable page, with
    its ``route``: document, rejected_record or unreadable_page. ``doc`` is the
    whole record, or the body of an unreadable page."""
    whole_page = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("variant").alias("rec")))
    entries = F.when(F.col("usable"), F.transform("records", lambda r, i: F.struct(i.alias("pos"), r.alias("rec"))))
    rows = (P.with_parsed_body(pages)
            .select("task_name", "run_id", "page", "body_digest", "usable", "body",
                    F.explode(F.coalesce(entries, whole_page)).alias("entry"))
            .withColumn("rec_obj", J.as_object("entry.rec")))
    route = (F.when(~F.col("usable"), "unreadable_page").when(F.col("date_key").isNull(), "rejected_record")
             .otherwise("document"))
    return (P.with_feed_date(rows).withColumn("route", route)
            .select("task_name", "run_id", "page", "body_digest", "entry.pos",
                    J.member_text("rec_obj", IMAGE_KEY_FIELD).alias("pid"),
                    J.member_text("rec_obj", IMAGE_URL_FIELD).alias("image_url"), "date_key", "route",
                    F.when(F.col("usable"), (F.col("route") == "document") & ~F.contains("task_name", F.lit("_record_")))
                    .alias("image_task"),
                    F.when(F.col("usable"), F.to_json("entry.rec")).otherwise(F.col("body")).alias("doc")))


def process_pages(store: Store, pages: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of new pages and publish its image tasks."""
    rows = route_records(pages).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist(StorageLevel.MEMORY_AND_DISK)
    kept = F.col("route") == "document"
    store.write_runs(rows.filter(kept), DOCUMENTS, {"batch_id": batch_id})
    store.write_runs(rows.filter(~kept), QUARANTINE, {"batch_id": batch_id})
    tasks = rows.filter("image_task").select(
        "task_name", F.lit(IMAGE_KEY_FIELD).alias("key_field"), F.col("pid").alias("key_value"),
        F.lit(IMAGE_URL_FIELD).alias("image_field_name"), "image_url", "run_id", "page", "pos", "body_digest")
    publish(store, A.task_messages(tasks, "run_id", "page", "pos", "body_digest"))
    rows.unpersist()


def sync_stream(store: Store, pages: DataFrame, available_now: bool = True):
    """Start the sync over a stream of search pages; returns the started query."""
    new = pages.withColumn("body_digest", F.sha2("body", 256)).dropDuplicates(list(DELIVERY_KEY))
    writer = (new.writeStream.foreachBatch(lambda df, batch_id: process_pages(store, df, batch_id))
              .option("checkpointLocation", store.path("checkpoints/feed_sync")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def synced_rows(store: Store) -> DataFrame:
    """Where every record and unreadable page of the stream went so far."""
    return (store.read(DOCUMENTS, ROW_SCHEMA).select(*RESULT_COLUMNS)
            .unionByName(store.read(QUARANTINE, ROW_SCHEMA).select(*RESULT_COLUMNS)))


def stream_feed_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync all feeds from one stream of the landed search pages."""
    store = Store(spark, Store.for_session(spark, tables_dir).path("feed_stream"))
    sync_stream(store, stream_table(spark, tables_dir, "search_pages")).awaitTermination()
    return synced_rows(store)

"""Image jobs: inline downloads of the image-bearing feeds, task messages,
ledger reports, duplicate detection and export.

``image_store`` holds what each image URL returned when it was captured, and
stands in for the remote hosts through ``store_fetcher``; a deployment passes
``http_fetcher`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import IMAGE_FEEDS
from patent_lake.functions import json as J
from patent_lake.operators import assets as A
from patent_lake.sinks.files import relative_name, write_files
from patent_lake.sinks.queue import write_queue
from patent_lake.sinks.store import Store, new_attempt, qualified
from patent_lake.sources.tables import Tables

BLOBS = "image_blobs"
FAILURE_LEDGER = "image_failures"
TASK_TOPIC = "image_task_topic"


def image_documents(t: Tables) -> DataFrame:
    """Documents of the image-bearing feeds that are JSON objects."""
    docs = t.patent_docs.filter(F.col("task_name").isin(list(IMAGE_FEEDS)))
    return (docs.select("doc_uid", "task_name", J.as_object(J.parse("doc")).alias("doc_obj"))
            .filter(F.col("doc_obj").isNotNull()))


def inline_download(store: Store, tasks: DataFrame, fetcher: A.Fetcher, run_id: str) -> DataFrame:
    """Download tasks, store the bytes of successes and log failed or
    invalid tasks; returns the logged rows.

    The outcomes are written once and both outputs are read from that copy,
    so every download finishes (and runs once) before anything is logged.
    """
    outcomes = A.download(tasks, fetcher).withColumn("run_id", F.lit(run_id))
    store.write_runs(outcomes, "image_outcomes", {"run_id": run_id})
    landed = store.read("image_outcomes", outcomes.schema).filter(F.col("run_id") == run_id)
    store.write_runs(A.blob_rows(landed).withColumn("run_id", F.lit(run_id)), BLOBS,
                     {"run_id": run_id})
    failures = A.ledger_rows(landed, failures_only=True)
    store.write_runs(failures, FAILURE_LEDGER, {"run_id": run_id})
    return store.read(FAILURE_LEDGER, failures.schema).filter(F.col("run_id") == run_id).drop("run_id")


def feed_asset_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inline image download of the five image-bearing feeds; failed or
    invalid downloads are returned and logged."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    tasks = A.derive_asset_tasks(image_documents(t)).select("doc_uid", *A.TASK_COLUMNS)
    logged = inline_download(store, tasks, A.store_fetcher(t.image_store), "inline")
    return logged.select("doc_uid", *A.TASK_COLUMNS, "down_status", "error_info")


def publish(store: Store, messages: DataFrame) -> None:
    """Publish ``value`` messages to the store's task topic, which the download
    stream reads (``write_queue`` can target a message broker instead)."""
    write_queue(messages, folder=store.path(TASK_TOPIC))


def publish_asset_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One image task message per document of the image-bearing feeds."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    msgs = A.task_messages(A.derive_asset_tasks(image_documents(t))).select("doc_uid", "value")
    publish(store, msgs)
    return msgs


def asset_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: ledger rows, failures, invalid addresses and distinct failing keys."""
    return A.failure_summary(Tables(spark, tables_dir).asset_ledger)


def retry_messages(ledger: DataFrame) -> DataFrame:
    """One task message per image that only ever failed although its URL is well formed.

    A message carries the failures it answers, so each new failure is queued
    once, whatever was published for the image before."""
    retry = A.retry_candidates(ledger)
    group = ["task_name", "key_value", "image_url"]
    keys = retry.select(*[F.col(c).alias(f"_r_{c}") for c in group], "failures", "last_failed_at")
    ledger = ledger.select("task_name", "key_field", "key_value", "image_field_name", "image_url")
    match = [ledger[c].eqNullSafe(keys[f"_r_{c}"]) for c in group]
    # The least names, not any: a repeated run has to make the same messages.
    tasks = (ledger.join(keys, match).groupBy(*group, "failures", "last_failed_at")
             .agg(F.min(F.struct("key_field", "image_field_name")).alias("names"))
             .select(*group, "names.*", "failures", "last_failed_at"))
    return A.task_messages(tasks, "failures", "last_failed_at")


def retry_failed_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads that only ever failed although their URL is well formed,
    queued again as task messages."""
    ledger = Tables(spark, tables_dir).asset_ledger
    publish(Store.for_session(spark, tables_dir), retry_messages(ledger))
    return A.retry_candidates(ledger)


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical images stored under different URLs."""
    return A.duplicate_contents(Tables(spark, tables_dir).image_store)


def export_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored image written to shared storage as one file, with a
    manifest of path, length and SHA-256 to verify it."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    ok = t.image_store.filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    rows = ok.select("url", "content",
                     F.length("content").cast("bigint").alias("n_bytes"),
                     F.sha2("content", 256).alias("sha256"),
                     relative_name("url").alias("path"))
    # each export writes a folder of its own; earlier exports stay untouched
    folder = qualified(spark, store.path(f"image_files/{new_attempt()}"))
    written = write_files(rows, folder, "path", "content")
    manifest = written.withColumn("run_id", F.lit("export"))
    store.write_runs(manifest, "image_manifest", {"run_id": "export"})
    return (store.read("image_manifest", manifest.schema).filter(F.col("run_id") == "export")
            .select("url", "path", "n_bytes", "sha256"))

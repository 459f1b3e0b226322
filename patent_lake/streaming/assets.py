"""The image download stream: queued image tasks become stored images and
one ledger row per outcome.

Each micro-batch decodes its messages (quarantining those that are not a
JSON object), downloads every distinct valid URL once, lands the outcomes
under the batch id, then writes the blob rows and the ledger rows from that
landed copy. All writes replace the batch's own partition, and the stream
commits a batch only after ``foreachBatch`` returns, so every download has
finished by then and a restart from the checkpoint neither loses nor
repeats outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import IMAGE_FEEDS, IMAGE_KEY_FIELD, IMAGE_URL_FIELD
from patent_lake.functions import json as J
from patent_lake.functions.dates import date_key
from patent_lake.operators import assets as A
from patent_lake.plans.asset_jobs import TASK_TOPIC, publish, retry_messages
from patent_lake.plans.landed import used_records
from patent_lake.sinks.store import Store
from patent_lake.sources.queue import read_queue
from patent_lake.sources.tables import Tables, stream_table

OUTCOMES = "stream_image_outcomes"
LEDGER = "stream_image_ledger"
BLOBS = "stream_image_blobs"
QUARANTINE = "stream_image_quarantine"
LEDGER_COLUMNS = ("msg_offset", *A.TASK_COLUMNS, "down_status", "error_info", "n_bytes", "sha256")

# Where a task's record landed; its message carries these along.
PLACE = ("run_id", "page", "pos")


def process_batch(store: Store, messages: DataFrame, fetcher: A.Fetcher, batch_id: int) -> None:
    """Download one micro-batch of task messages and record its outcomes."""
    tasks, bad = A.decode_messages(messages)
    bid = F.lit(batch_id).cast("bigint")
    store.write_runs(bad.withColumn("batch_id", bid), QUARANTINE, {"batch_id": batch_id})
    outcomes = A.download(tasks, fetcher).withColumn("batch_id", bid)
    store.write_runs(outcomes, OUTCOMES, {"batch_id": batch_id})
    landed = store.read(OUTCOMES, outcomes.schema).filter(F.col("batch_id") == batch_id)
    blobs = A.blob_rows(landed)
    store.write_runs(blobs.withColumn("batch_id", bid), BLOBS, {"batch_id": batch_id})
    ledger = A.ledger_rows(landed, failures_only=False).select(*LEDGER_COLUMNS, "batch_id")
    store.write_runs(ledger, LEDGER, {"batch_id": batch_id})


def run_asset_stream(source: DataFrame, fetcher: A.Fetcher, store: Store, available_now: bool = True):
    """Start the download stream over ``source`` (streaming messages with
    ``msg_offset`` and ``value``); returns the started query."""
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: process_batch(store, df, fetcher, bid))
              .option("checkpointLocation", store.path("checkpoints/asset_stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ledger_schema() -> str:
    return ("msg_offset bigint, task_name string, key_field string, key_value string, "
            "image_field_name string, image_url string, down_status int, error_info string, "
            "n_bytes bigint, sha256 string, batch_id bigint")


def asset_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every queued image task through download; returns the ledger
    (one row per decodable message) over the whole stream."""
    t = Tables(spark, tables_dir)
    # Landed messages aren't on the task topic, so their stream has a store of its own.
    store = Store(spark, Store.for_session(spark, tables_dir).path("landed_image_messages"))
    source = stream_table(spark, tables_dir, "asset_messages")
    query = run_asset_stream(source, A.store_fetcher(t.image_store), store)
    query.awaitTermination()
    return store.read(LEDGER, ledger_schema()).select(*LEDGER_COLUMNS)


def download_queued(store: Store, fetcher: A.Fetcher) -> None:
    """Download every task that waits on the store's topic, whichever job published it."""
    tasks = read_queue(store.spark, "images", folder=store.path(TASK_TOPIC))
    run_asset_stream(tasks, fetcher, store).awaitTermination()


def deliver_messages(store: Store, messages: DataFrame, fetcher: A.Fetcher) -> DataFrame:
    """Publish task messages to the store's topic, download what waits there, and
    return the outcome of each of these messages.

    Calling it again after a stop, with the same store, goes on where it
    stopped: neither tasks nor outcomes are repeated.
    """
    publish(store, messages)
    download_queued(store, fetcher)
    outcomes = store.read(OUTCOMES, f"value string, {ledger_schema()}")
    # Spark takes messages made from long records for far fewer bytes than they are, and would send all of them to every task.
    return outcomes.join(messages.select("value").hint("merge"), "value", "left_semi")


def deliver(store: Store, records: DataFrame, fetcher: A.Fetcher) -> DataFrame:
    """Deliver one image task per record, with ``task_name``, ``run_id``,
    ``page``, ``pos`` and ``rec_obj``, and return the outcome of each."""
    messages = A.task_messages(A.derive_asset_tasks(records, "rec_obj"), *PLACE)
    place = F.from_json("value", "run_id string, page int, pos int")
    return (deliver_messages(store, messages, fetcher).withColumn("place", place)
            .select("task_name", "place.*", "key_value", "image_url", "down_status", "error_info", "n_bytes", "sha256"))


def deliver_synced_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow every image of newly synced patents from its landed page, through
    the task topic, to stored bytes or a logged failure."""
    t = Tables(spark, tables_dir)
    records = used_records(t, *IMAGE_FEEDS, fields=(IMAGE_KEY_FIELD, IMAGE_URL_FIELD, "ad"))
    synced = records.withColumn("pos", F.col("pos").cast("int")).filter(date_key(J.member_text("rec_obj", "ad")).isNotNull())
    return deliver(Store.for_session(spark, tables_dir), synced, A.store_fetcher(t.image_store))


def recover(store: Store, ledger: DataFrame, fetcher: A.Fetcher) -> DataFrame:
    """Download again every image that only ever failed by ``ledger``, through
    the same topic as new images; returns the new outcome of each."""
    return (deliver_messages(store, retry_messages(ledger), fetcher)
            .select("task_name", "key_value", "image_url", "down_status", "error_info", "n_bytes", "sha256"))


def recover_failed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download again every image that only ever failed, to stored bytes or a
    newly logged failure."""
    t = Tables(spark, tables_dir)
    return recover(Store.for_session(spark, tables_dir), t.asset_ledger, A.store_fetcher(t.image_store))

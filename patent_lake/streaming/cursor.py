"""The cursor of every feed, maintained while landed pages arrive as a stream.

Landed pages stream in; every status-200 page whose body is a JSON object
with a records array counts (repeated pages included, since a maximum is not
changed by repeats). A streaming aggregation keeps the greatest date key per
feed in Spark's checkpointed state store, so a restarted query continues
from its checkpoint without recounting or losing pages. Each micro-batch
writes the full per-feed state under its batch id, which makes the write
repeatable when a batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.functions import json as J
from patent_lake.functions.dates import date_key
from patent_lake.operators.cursor import per_cursor_row
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import Tables, stream_table

STATE_TABLE = "stream_cursor_state"


def newest_per_feed(pages: DataFrame, task: DataFrame) -> DataFrame:
    """Streaming or batch: the greatest date key per feed and cursor field over
    the records of usable pages (every copy counts)."""
    body = J.parse("body")
    recs = (pages.filter(F.col("http_status") == 200)
            .select("task_name", F.explode(J.array_at(body, "$.context.records")).alias("rec"))
            .select("task_name", J.as_object("rec").alias("rec_obj"))
            .filter(F.col("rec_obj").isNotNull()))
    dated = (recs.join(task.select("task_name", "inc_col").distinct(), "task_name")
             .select("task_name", "inc_col", date_key(J.member_text("rec_obj", F.col("inc_col"))).alias("date_key")))
    return dated.groupBy("task_name", "inc_col").agg(F.max("date_key").alias("stream_max_dt"))


def run_stream_cursor(spark: SparkSession, source: DataFrame, task: DataFrame, store: Store,
                      available_now: bool = True):
    """Start the cursor stream over ``source`` (a streaming DataFrame of
    landed pages); returns the started query."""
    state = newest_per_feed(source, task)

    def write_state(batch: DataFrame, batch_id: int) -> None:
        store.write_runs(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), STATE_TABLE,
                         {"batch_id": batch_id})

    writer = (state.writeStream.outputMode("complete")
              .foreachBatch(write_state)
              .option("checkpointLocation", store.path("checkpoints/stream_cursor")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_cursors(store: Store, task: DataFrame) -> DataFrame:
    """One row per cursor row: the greatest of the stored cursor and the
    newest date the stream has seen for the feed."""
    schema = "task_name string, inc_col string, stream_max_dt string, batch_id bigint"
    state = store.read(STATE_TABLE, schema)
    newest = state.agg(F.max("batch_id")).first()[0]
    latest = state.filter(F.col("batch_id").eqNullSafe(newest))
    return (per_cursor_row(task, latest.drop("batch_id"))
            .select("task_name", F.greatest("max_dt", "stream_max_dt").alias("max_dt")))


def stream_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor of each feed after streaming every landed page."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    source = stream_table(spark, tables_dir, "search_pages")
    query = run_stream_cursor(spark, source, t.sync_task, store)
    query.awaitTermination()
    return current_cursors(store, t.sync_task)

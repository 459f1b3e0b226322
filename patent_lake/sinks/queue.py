"""Publishing messages to the task queue.

With a broker, ``value`` rows go to a Kafka topic (at least once: a retried
task may publish a message again, which the download stream tolerates since
every message gets its own outcome row). Without one, the queue is a folder of
Parquet files that ``patent_lake.sources.queue.read_queue`` streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.sinks.store import list_files


def write_queue(messages: DataFrame, topic: str | None = None, bootstrap_servers: str | None = None,
                folder: str | None = None, options: dict[str, str] | None = None) -> None:
    """Publish the ``value`` column. A folder has no offsets: a hash of the
    message stands for it, and messages that the folder already holds aren't
    published again, so a publisher that stopped half-way can just start over."""
    if bootstrap_servers:
        writer = (messages.select(F.col("value").cast("string").alias("value"))
                  .write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder for message files")
    rows = messages.select(F.xxhash64("value").alias("msg_offset"), F.current_timestamp().alias("msg_ts"), "value")
    if list_files(messages.sparkSession, folder):
        queued = messages.sparkSession.read.parquet(folder).select("msg_offset")
        rows = rows.join(queued, "msg_offset", "left_anti")
    rows.write.mode("append").parquet(folder)

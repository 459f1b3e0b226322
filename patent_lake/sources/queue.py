"""The image task queue as a stream.

With a broker, messages stream from Kafka (earliest offsets, values as
text); without one, a folder of Parquet message files streams in arrival
order. Both give ``msg_offset, msg_ts, value`` as the download stream expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.sources.tables import FILES_PER_BATCH


def read_queue(spark: SparkSession, topic: str, bootstrap_servers: str | None = None,
               folder: str | None = None, files_per_batch: int = FILES_PER_BATCH, options: dict[str, str] | None = None) -> DataFrame:
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"),
                                    F.col("value").cast("string").alias("value"))
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder of message files")
    return (spark.readStream.schema("msg_offset bigint, msg_ts timestamp, value string")
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))

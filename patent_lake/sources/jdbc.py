"""Reading relational tables in parallel partitions.

Spark's JDBC reader splits a numeric, date or timestamp column into ranges,
one query per partition, so a large work table is read by many executors at
once; filters on the returned DataFrame are pushed into each query's WHERE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patent_lake.operators.worktable import FLAGS


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """A table or ``(SELECT ...) t`` query; partitioned on ``partition_column``
    between the bounds when given (rows outside them land in the end partitions)."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_work_rows(spark: SparkSession, url: str, table: str = "sub_task",
                   properties: dict[str, str] | None = None, partitions: int = 8) -> DataFrame:
    """The detail work table with its pending flags, read in ``partitions``
    parallel queries split on a hash of the key (the table declares no
    numeric key to range over)."""
    flags = ", ".join(FLAGS)
    query = (f"(SELECT pid, pno, {flags}, create_time, update_time, "
             f"MOD(ABS(CAST(CRC32(pid) AS SIGNED)), {partitions}) AS part FROM {table}) work_rows")
    df = read_jdbc(spark, url, query, properties, "part", 0, partitions, partitions)
    return df.drop("part")

"""Reading the landed input tables.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files). Reads are lazy: Catalyst prunes columns and pushes
filters into the scan of whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the ingestion service.
INPUT_TABLES = (
    "sync_task", "search_pages", "patent_docs", "detail_responses", "sub_task",
    "ods_patent", "asset_messages", "image_store", "asset_ledger",
)

# New files that one micro-batch of a stream takes at most, unless told otherwise.
FILES_PER_BATCH = 1000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).search_pages``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One input table as a stream of its files, in arrival order, with at most
    ``files_per_batch`` new files in a micro-batch.

    A table stored as a folder streams its part files; a table stored as a
    single file streams that file from its folder (by name filter).
    """
    schema = read_table(spark, tables_dir, name).schema
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)

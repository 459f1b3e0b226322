"""The output store: documents, ledgers, blobs, work rows and cursors.

Jobs write into one root folder on shared storage:

* **Run-partitioned tables** (documents, quarantine, asset tasks, ledgers,
  blobs, the warehouse) are plain Parquet, partitioned by what a job replaces as
  a whole: a run, a micro-batch, a bucket of keys. Every write says which partitions it
  covers and adds a marked row to each of them, beside its own rows, under a new
  ``_attempt``. Readers keep the latest attempt of each partition. So a repeated
  run replaces its own earlier output, also if it now has no rows, and nothing
  is ever deleted.
* **Snapshot tables** (cursor table, work table) are rewritten as
  a whole: each change writes a new numbered version next to the old one
  and readers take the highest complete version, so a job never overwrites
  a path it is reading and a crash mid-write leaves the last version intact.
  Each table has one writer at a time; a second writer racing for the same
  version number fails instead of overwriting it.

The root comes from the session: ``spark.patent_lake.store`` when set,
otherwise a folder under ``spark.checkpoint.dir`` named with the layout
version. On a local master with
neither set, a fresh scratch folder is made for the session; a cluster
without either is refused, since executors must share the folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_CONF = "spark.patent_lake.store"
# Version of the on-disk layout; a store written in another layout lives in
# another folder and is never mixed in.
STORE_LAYOUT = "layout-6"
_SNAPSHOT_PREFIX = "v="
# Sub-partition of every run-partitioned write, and the column of its marked rows.
ATTEMPT = "_attempt"
MARK = "_mark"


def new_attempt() -> str:
    """A token that sorts after every earlier one: time, then a random tail."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file-system scheme, as Spark's readers report paths."""
    fs, p = _hadoop_fs(spark, path)
    return str(fs.makeQualified(p).toString())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(p) if s.isFile())
    return [n for n in names if not n.startswith(("_", "."))]


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh scratch folder
    only on a local master where none is configured."""
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patent_lake-checkpoints-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = f"{checkpoint_dir(spark).rstrip('/')}/patent_lake_store/{STORE_LAYOUT}"
    spark.conf.set(STORE_CONF, root)
    return root


class Store:
    """Tables of one deployment (or of one input folder, in jobs that read
    the landed tables of a folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, scope: str | None = None) -> Store:
        """The session's store; ``scope`` (e.g. an input folder) gets its own
        sub-folder so stores of different inputs never mix."""
        root = store_root(spark)
        if scope:
            root = f"{root}/{hashlib.sha1(scope.encode()).hexdigest()[:12]}"
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # -- run-partitioned tables ---------------------------------------------

    def write_runs(self, df: DataFrame, name: str, covers: DataFrame | dict) -> None:
        """Replace partitions of ``name`` with the rows of ``df``.

        ``covers`` names these partitions, one as a dict or several as a
        DataFrame; its keys are the partition columns, which ``df`` has as well. A
        partition without rows in ``df`` becomes empty.
        """
        if isinstance(covers, dict):
            covers = self.spark.range(1).select(*(F.lit(v).alias(c) for c, v in covers.items()))
        keys = covers.columns
        marks = covers.select(*(F.col(c).cast(df.schema[c].dataType) for c in keys)).distinct().withColumn(MARK, F.lit(True))
        rows = df.select(*(c for c in df.columns if c not in keys), F.lit(False).alias(MARK), *keys)
        (rows.unionByName(marks, allowMissingColumns=True).withColumn(ATTEMPT, F.lit(new_attempt()))
         .write.mode("append").partitionBy(*keys, ATTEMPT).parquet(self.path(name)))

    def read(self, name: str, schema=None) -> DataFrame:
        """A run-partitioned table, latest attempt of each partition. With
        ``schema`` (partition columns included) a table that was never written
        reads as empty."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(_with_own_columns(schema))
        try:
            raw = reader.parquet(self.path(name))
        except AnalysisException as missing:
            if schema is None or missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        # Spark puts partition columns last.
        keys = raw.columns[raw.columns.index(MARK) + 1:-1]
        latest = raw.filter(MARK).groupBy(*(F.col(k).alias(f"_k_{k}") for k in keys)).agg(F.max(ATTEMPT).alias("_latest"))
        match = [raw[k].eqNullSafe(latest[f"_k_{k}"]) for k in keys]
        # One row per folder, which the session lists anyway. A shuffle would send each partition's rows to one task.
        return (raw.filter(~F.col(MARK)).join(F.broadcast(latest), [*match, raw[ATTEMPT] == latest["_latest"]], "left_semi")
                .drop(MARK, ATTEMPT))

    # -- snapshot tables ----------------------------------------------------

    def _versions(self, name: str) -> list[int]:
        base = self.path(name)
        out = []
        for d in list_dirs(self.spark, base):
            if d.startswith(_SNAPSHOT_PREFIX) and d[len(_SNAPSHOT_PREFIX):].isdigit():
                if path_exists(self.spark, f"{base}/{d}/_SUCCESS"):
                    out.append(int(d[len(_SNAPSHOT_PREFIX):]))
        return sorted(out)

    def latest_version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def write_snapshot(self, df: DataFrame, name: str, buckets: tuple[int, str] | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and return its number.
        Numbers of versions that a stopped job left incomplete aren't reused."""
        taken = [int(d[len(_SNAPSHOT_PREFIX):]) for d in list_dirs(self.spark, self.path(name))
                 if d.startswith(_SNAPSHOT_PREFIX) and d[len(_SNAPSHOT_PREFIX):].isdigit()]
        version = max(taken, default=0) + 1
        target = f"{self.path(name)}/{_SNAPSHOT_PREFIX}{version}"
        writer = df.write.mode("errorifexists")
        if buckets is not None:
            n, col = buckets
            writer = writer.option("path", target).bucketBy(n, col).sortBy(col)
            table = "snapshot_" + hashlib.sha1(target.encode()).hexdigest()[:16]
            writer.format("parquet").saveAsTable(table)
        else:
            writer.parquet(target)
        return version

    def read_snapshot(self, name: str) -> DataFrame | None:
        latest = self.latest_version(name)
        if latest is None:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/{_SNAPSHOT_PREFIX}{latest}")

    def snapshot_or_seed(self, name: str, seed: DataFrame) -> DataFrame:
        """The latest version of ``name``; before the first write, ``seed``
        (typically the landed table the store starts from) stands in for it."""
        current = self.read_snapshot(name)
        return seed if current is None else current


def _with_own_columns(schema):
    if isinstance(schema, str):
        return f"{schema}, {MARK} boolean, {ATTEMPT} string"
    return T.StructType([*schema.fields, T.StructField(MARK, T.BooleanType()), T.StructField(ATTEMPT, T.StringType())])

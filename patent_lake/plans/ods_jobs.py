"""Warehouse load: main-feed documents into the keyed patent table, and the
bulk-load export format.

``load_ods`` collapses documents to the latest version per ``(pid, pno)``,
rejects NULL keys, projects the seventy warehouse columns and upserts them
into the warehouse table. Its rows are dealt to buckets by ``pid``; a load writes only the
buckets in which a row changes. Loading the same documents twice gives the same table.

``export_ods_delimited`` writes the table as text lines: values joined by
U+0001, rows separated by U+0002, NULL written ``\\N``; rows holding a
separator or the literal ``\\N`` cannot round-trip and are quarantined.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import ODS_BUCKETS, ODS_COLUMNS, ODS_COMMENTS, ODS_KEY
from patent_lake.operators import warehouse as W
from patent_lake.plans.landed import main_feed_documents
from patent_lake.sinks.store import Store, new_attempt
from patent_lake.sources.tables import Tables

FIELD_SEP = "\u0001"
ROW_SEP = "\u0002"
NULL_TEXT = "\\N"
ODS_TABLE = "ods_patent"


def delimited_lines(ods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, quarantined)``: lines are ``pid, pno, line``."""
    cols = [F.col(f"`{c}`") for c in ODS_COLUMNS]
    unsafe = F.lit(False)
    for c in cols:
        unsafe = unsafe | F.coalesce(c.contains(FIELD_SEP) | c.contains(ROW_SEP) | (c == NULL_TEXT), F.lit(False))
    line = F.concat_ws(FIELD_SEP, *[F.coalesce(c, F.lit(NULL_TEXT)) for c in cols])
    marked = ods.withColumn("_unsafe", unsafe)
    lines = marked.filter(~F.col("_unsafe")).select("pid", "pno", line.alias("line"))
    quarantined = marked.filter(F.col("_unsafe")).drop("_unsafe")
    return lines, quarantined


def write_load_file(lines: DataFrame, path: str) -> None:
    """Write the lines with U+0002 after each row into a new folder."""
    lines.select("line").write.mode("errorifexists").option("lineSep", ROW_SEP).text(path)


def read_load_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a load file back into the seventy string columns."""
    raw = spark.read.option("lineSep", ROW_SEP).text(path)
    parts = F.split(F.col("value"), FIELD_SEP, -1)
    return raw.select(*[F.when(parts[i] == NULL_TEXT, F.lit(None)).otherwise(parts[i]).alias(c)
                        for i, c in enumerate(ODS_COLUMNS)])


def export_ods_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table in the bulk-load format, written to the store."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    lines, quarantined = delimited_lines(t.ods_patent)
    store.write_runs(quarantined.withColumn("run_id", F.lit("export")), "ods_export_rejected",
                     {"run_id": "export"})
    write_load_file(lines, store.path(f"ods_load_file/{new_attempt()}"))
    return lines


def latest_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: the newest document per key as warehouse rows,
    and documents whose key is incomplete."""
    keyed, rejected = W.reject_null_keys(docs, ODS_KEY)
    latest = W.latest_per_key(keyed, list(ODS_KEY),
                              [F.desc("run_id"), F.desc("page"), F.desc("pos"), F.desc("doc_uid")])
    return W.ods_from_documents(latest), rejected


def warehouse(store: Store) -> DataFrame:
    """The stored warehouse table with its places: ``bucket`` of ``buckets``."""
    return store.read(ODS_TABLE, ", ".join(f"`{c}` string" for c in ODS_COLUMNS) + ", buckets int, bucket int")


def upsert_warehouse(store: Store, seed: DataFrame, rows: DataFrame, buckets: int = ODS_BUCKETS) -> DataFrame:
    """Replace stored rows by those of ``rows`` (one per key) that differ, add new
    keys, and return the table. Keys are dealt to buckets by ``pid``, and only
    buckets with a changed row are written again.

    Before the first load, ``seed`` stands for the table, and ``buckets`` sets how
    many there are from then on.
    """
    stored = warehouse(store)
    known = stored.select("buckets").first()
    buckets = known["buckets"] if known else buckets
    place = {"buckets": F.lit(buckets), "bucket": F.pmod(F.hash("pid"), F.lit(buckets))}
    rows = rows.select(*ODS_COLUMNS).withColumns(place)
    if known:
        # NULL differs from every text that a value can be.
        content = F.xxhash64(*(F.coalesce(F.col(f"`{c}`"), F.lit("\0")) for c in ODS_COLUMNS)).alias("content")
        same = stored.select("bucket", *ODS_KEY, content)
        rows = (rows.withColumn("content", content).join(same, ["bucket", *ODS_KEY, "content"], "left_anti").drop("content")
                .persist(StorageLevel.MEMORY_AND_DISK))
        touched = rows.select("buckets", "bucket").distinct()
        stored = stored.join(touched, ["buckets", "bucket"], "left_semi")
    else:
        touched = store.spark.range(buckets).select(place["buckets"].alias("buckets"), F.col("id").cast("int").alias("bucket"))
        stored = seed.select(*ODS_COLUMNS).withColumns(place)
    store.write_runs(W.upsert(stored, rows, ODS_KEY), ODS_TABLE, touched)
    rows.unpersist()
    return W.with_comments(warehouse(store).select(*ODS_COLUMNS), ODS_COMMENTS)


def load_ods(spark: SparkSession, tables_dir: str, buckets: int = ODS_BUCKETS) -> DataFrame:
    """Upsert the latest main-feed documents into the warehouse table; returns it."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    # documents are parsed once for both outputs; the cache is only a hint:
    # if evicted, the same landed documents are parsed again
    docs = main_feed_documents(t).persist(StorageLevel.MEMORY_AND_DISK)
    rows, rejected = latest_documents(docs)
    store.write_runs(rejected.select("doc_uid", "run_id", "page", "pos", "pid", "pno"), "ods_load_rejected",
                     docs.select("run_id"))
    loaded = upsert_warehouse(store, t.ods_patent.dropDuplicates(list(ODS_KEY)), rows, buckets)
    docs.unpersist()
    return loaded

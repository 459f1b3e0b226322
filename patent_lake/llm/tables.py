"""Reading documents and cutting lineage, shared by the operators here."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.session import ship_package
from patent_lake.sinks.store import checkpoint_dir
from patent_lake.sources.tables import read_table

# Stands for a missing doc_id inside the operators: such rows come after
# every numbered document, and get their NULL back in the result.
NO_ID = 2**63 - 1
PLACES = 1 << 25
# Bits in one of Spark's bitmaps.
MARKS = 1 << 15


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def id_or_last() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")


def id_back() -> Column:
    return F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def text_key() -> Column:
    """Tells rows apart that share a doc_id, or have none."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_key`` of each row, beside the whole row as ``row``,
    where its columns can't clash with others."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), id_or_last(), text_key())


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, whose ``doc_id`` and
    ``text_key`` are in ``chosen``; of repeated rows one."""
    keys = chosen.select(id_or_last(), "text_key")
    return (keyed(docs).join(keys, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"])
            .select("row.*"))


def by_batch(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the session's shared
    checkpoint folder, so a lost executor doesn't cost the steps before."""
    sc = df.sparkSession.sparkContext
    folder = checkpoint_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def place() -> Column:
    """The bit that stands for a ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).alias("place")


def only_marked(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.column("place").to_numpy()
        yield batch.drop_columns(["place"]).filter(pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool)))


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, which has a ``doc_id``, with the ``text`` of each.

    Only texts that may be wanted are shuffled. What tells them takes the same
    memory for any number of rows: a bit for each of ``PLACES`` hashes.
    """
    at = wanted.select(place())
    marks = (at.groupBy(F.floor(F.col("place") / MARKS).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % MARKS).alias("marks")).toArrow())
    bits = np.zeros(PLACES // 8, np.uint8)
    for part, found in zip(marks.column("part").to_pylist(), marks.column("marks").to_pylist()):
        bits[part * MARKS // 8:(part + 1) * MARKS // 8] = np.frombuffer(found, np.uint8)
    near = by_batch(texts.select("doc_id", "text", place()), partial(only_marked, bits=bits), "doc_id long, text string")
    return near.join(wanted, "doc_id")


def group_count(docs: DataFrame, bytes_per_group: int) -> int:
    """How many groups give each about ``bytes_per_group`` of the texts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // bytes_per_group))

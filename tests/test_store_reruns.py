"""The store after runs that are repeated, change their output or stop half-way."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patent_lake.sinks import store as S


@pytest.fixture
def store(spark, tmp_path):
    return S.Store(spark, str(tmp_path))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_an_empty_rerun_replaces_earlier_rows(spark, store):
    df = spark.createDataFrame([(1, "a b/c"), (2, "007"), (3, None)], "x int, run_id string")
    assert rows(store.read("t", df.schema)) == []
    store.write_runs(df, "t", df.select("run_id"))
    assert rows(store.read("t", df.schema).select("x")) == [(1,), (2,), (3,)]
    store.write_runs(df.filter("false"), "t", {"run_id": "a b/c"})
    store.write_runs(df.filter("false"), "t", df.filter("x = 2").select("run_id"))
    assert rows(store.read("t", df.schema).select("x")) == [(3,)]


def test_half_an_attempt_stays_hidden(spark, store):
    df = spark.createDataFrame([(1, "r")], "x int, run_id string")
    store.write_runs(df, "t", df.select("run_id"))
    # Files without the marked row of their partition.
    df.withColumn("x", F.lit(9)).withColumn(S.MARK, F.lit(False)).withColumn(S.ATTEMPT, F.lit(S.new_attempt())).write.mode("append").partitionBy(
        "run_id", S.ATTEMPT).parquet(store.path("t"))
    assert rows(store.read("t").select("x")) == [(1,)]


def test_an_incomplete_version_does_not_block_the_next(spark, store):
    store.write_snapshot(spark.range(1), "s")
    Path(store.path("s"), "v=2").mkdir()
    assert store.write_snapshot(spark.range(3), "s") == 3
    assert store.read_snapshot("s").count() == 3

"""Cursor rows of one feed stand by themselves, and running totals don't depend
on how Spark happens to run the two branches of their plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patent_lake.operators import cursor as C
from patent_lake.operators.prefix import running_before

TASK = "task_name string, max_dt string, inc_col string"


def test_two_cursor_rows_of_a_feed(spark):
    task = spark.createDataFrame([("f", "20200101", "ad"), ("f", "20210101", "pd"), ("g", None, "ad")], TASK)
    records = spark.createDataFrame([("f", "20200101", "ad", "20200601", "P1"), ("f", "20200101", "ad", "20190101", "P2"),
                                     ("f", "20210101", "pd", "20210301", "P1"), ("f", "20210101", "pd", None, "P2")],
                                    f"{TASK}, date_key string, pid string")
    moved = C.advance_cursor(records, task)
    assert sorted(map(tuple, moved.collect()), key=str) == [
        ("f", "20200101", "20200601", 2), ("f", "20210101", "20210301", 1), ("g", None, None, 0)]
    assert sorted(map(tuple, C.count_matches(records, task).collect())) == [("f", 1, 1), ("f", 1, 1), ("g", 0, 0)]
    landed = spark.createDataFrame([("f", dt.datetime(2026, 1, 1))], "task_name string, landed_at timestamp")
    fresh = C.freshness(task, records, landed)
    assert sorted((r.max_dt or "", r.newest_key) for r in fresh.collect()) == [
        ("", None), ("20200101", "20200601"), ("20210101", "20210301")]


def test_applying_cursors_lowers_none(spark):
    t0 = dt.datetime(2025, 1, 1)
    task = spark.createDataFrame([("f", "20200101", "ad", t0), ("f", "20210101", "ad", t0)], f"{TASK}, update_time timestamp_ntz")
    counted = spark.createDataFrame([("f", "20200601")], "task_name string, date_key string")
    stored = C.apply_cursor(task, C.advance_cursor(counted, task), dt.datetime(2026, 1, 1))
    assert sorted(r.max_dt for r in stored.collect()) == ["20200601", "20210101"]


def test_capped_days(spark):
    rows = [("f", "P1", "A", "20200101"), ("f", "P1", "A", "20200101"), ("f", "P2", None, "20200101"), ("f", "P3", "A", "20200102"),
            ("f", None, "A", "20200102"), ("g", "P1", "A", None)]
    records = spark.createDataFrame(rows, "task_name string, pid string, pno string, date_key string")
    assert list(map(tuple, C.cap_risk_days(records, 2).collect())) == [("f", "20200101", 2)]


def test_running_totals_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(400_000).select((F.col("id") % 3).alias("g"), "id", F.lit(1).alias("n"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
        out = running_before(df, ["g"], F.floor(F.col("id") / 10_000), ["id"], "n", "id")
        wrong = (F.col("sum_before") != F.floor(F.col("id") / 3)) | ~F.col("max_before").eqNullSafe(F.when(F.col("id") >= 3, F.col("id") - 3))
        assert out.filter(wrong).isEmpty() and out.filter("more IS NOT NULL").count() == 400_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")

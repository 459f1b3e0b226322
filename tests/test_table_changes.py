"""Table changes on small rows built here: upsert, partial update,
conditional update and delete, audit columns, cursor attach, fan-out."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_lake.operators import cursor as C
from patent_lake.operators import worktable as WT
from patent_lake.sinks.store import Store
from patent_lake.sources.documents import documents_to_rows, warehouse_schema
from patent_lake.streaming.fan_out import start_fan_out

# All rows below are made up for the tests: patent keys, values and times.
ROWS = "pid string, pno string, v string, n int"


def test_mark_done_sets_flag_on_every_copy(spark):
    schema = "pid string, pno string, patent_detail_status int, legal_detail_status int, " \
             "create_time timestamp, update_time timestamp"
    t0 = dt.datetime(2025, 1, 1)
    work = spark.createDataFrame([("P1", "A", 0, 0, t0, t0), ("P1", "B", 0, 1, t0, t0), ("P2", "A", None, 0, t0, t0)],
                                 schema)
    done = spark.createDataFrame([("P1",), ("P1",), ("P7",)], "pid string")
    out = {(r.pid, r.pno): r for r in WT.mark_done(work, done, "patent_detail_status", t0).collect()}
    assert out[("P1", "A")].patent_detail_status == 1 and out[("P1", "B")].patent_detail_status == 1
    assert out[("P1", "B")].legal_detail_status == 1 and out[("P2", "A")].patent_detail_status is None
    assert sorted(r.pid for r in WT.pending_keys(work, "patent_detail_status").collect()) == ["P1", "P2"]


def test_attach_cursor_fails_on_unknown_feed(spark):
    task = spark.createDataFrame([("f", "20200101", "日", "ad")], "task_name string, max_dt string, inc_cn string, inc_col string")
    ok = spark.createDataFrame([("f",)], "task_name string")
    assert C.attach_cursor(ok, task).first().max_dt == "20200101"
    bad = spark.createDataFrame([("g",)], "task_name string")
    with pytest.raises(Exception, match="no cursor row"):
        C.attach_cursor(bad, task).collect()


def test_documents_to_rows_reads_declared_fields(spark):
    docs = spark.createDataFrame([(1, '{"_id":"x1","pid":"P1","pno":"A","extra":1}'), (2, "<html>")],
                                 "doc_uid long, doc string")
    rows = {r.doc_uid: r for r in documents_to_rows(docs, warehouse_schema()).collect()}
    assert rows[1].id == "x1" and rows[1].pid == "P1" and rows[1].tic is None
    assert rows[2].pid is None


def test_fan_out_routes_each_batch_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())])
    # made-up stream rows
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.parquet(f"{root}/in/f1")
    store = Store(spark, f"{root}/store")
    routes = {"evens": lambda d: d.filter(F.col("n") % 2 == 0), "all": lambda d: d}

    def src():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/in")

    start_fan_out(src(), store, "demo", routes).awaitTermination()
    spark.createDataFrame([("c", 4)], schema).write.parquet(f"{root}/in/f2")
    start_fan_out(src(), store, "demo", routes).awaitTermination()
    assert store.read("all").count() == 3
    assert sorted(r.k for r in store.read("evens").collect()) == ["b", "c"]


def test_running_before_matches_python(spark):
    import random

    from patent_lake.operators.prefix import running_before

    rng = random.Random(3)
    # made-up pages of three feeds, one holding most of them
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), i, rng.randint(0, 50), f"2020{rng.randint(1, 12):02d}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, o int, n int, d string")
    got = {r.o: (r.sum_before, r.max_before) for r in running_before(df, ["g"], F.floor(F.col("o") / 90), ["o"], "n", "d").collect()}
    state = {}
    for g, o, n, d in sorted(rows, key=lambda r: (r[0], r[1])):
        s, m = state.get(g, (0, None))
        assert got[o] == (s, m)
        state[g] = (s + n, d if m is None else max(m, d))

"""Schemas derived from documents, and the typed tables they give."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from patent_lake.plans import typed_documents as D
from patent_lake.sinks.store import Store


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def test_types_and_counts_cover_all_values(spark):
    # made-up documents with mixed, missing and nested members
    docs = ['{"_id":"1","a":1,"n":null,"m":true,"l":[{"c":1},{"c":2.5}],"e":[],"o":{}}',
            '{"_id":"2","a":1e2,"m":"x","l":[{"d":"2020/01/01"}],"s":{"t":[[1]]}}', '{"_id":"2","m":{"k":1}}']
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    rows = spark.createDataFrame([("t", d) for d in docs], "task_name string, doc string").repartition(3)
    got = {r.path: (r.type, r.documents) for r in D.store_typed(store, rows).collect()}
    assert got == {
        "_id": ("string", 3), "a": ("double", 2), "n": ("void", 0), "m": ("string", 3), "m.k": ("long", 1),
        "l": ("list", 2), "l[]": ("struct", 2), "l[].c": ("double", 1), "l[].d": ("string", 1), "e": ("list", 1),
        "o": ("struct", 1), "s": ("struct", 1), "s.t": ("list", 1), "s.t[]": ("list", 1), "s.t[][]": ("long", 1)}
    typed = {(r.id, r.m): r for r in store.read_snapshot(D.typed_table("t")).collect()}
    assert set(typed) == {("1", "true"), ("2", "x"), ("2", '{"k":1}')}
    assert typed["2", "x"].s.t == [[1]] and typed["2", "x"].a == 100.0 and typed["1", "true"].s is None


def test_typed_tables_keep_every_value(spark, sf001):
    D.typed_feed_documents(spark, sf001)
    store = Store.for_session(spark, sf001)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    docs = exact.read.parquet(f"{sf001}/patent_docs.parquet").filter("task_name = 'sync.transfer_search'")
    want = sorted(json.dumps(without_nulls(json.loads(r.doc)), sort_keys=True)
                  for r in docs.filter("is_valid_utf8(doc) AND try_parse_json(doc) IS NOT NULL").collect())
    typed = Store(exact, store.root).read_snapshot(D.typed_table("sync.transfer_search")).withColumnRenamed("id", "_id")
    got = sorted(json.dumps(json.loads(r.doc), sort_keys=True) for r in typed.select(F.to_json(F.struct("*")).alias("doc")).collect())
    assert got == want

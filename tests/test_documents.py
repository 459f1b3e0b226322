"""Rows to documents and back."""

from __future__ import annotations

import json
from pyspark.sql import types as T

from patent_lake.functions.json import from_document, to_document


SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("empty", T.StringType()),
    T.StructField("skip", T.StringType()),
    T.StructField("nested", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.LongType()),
                                                         T.StructField("v", T.DoubleType())]))),
    ])),
    T.StructField("tags", T.MapType(T.StringType(), T.LongType())),
])


def test_rows_to_documents_renames_id_and_drops_nulls(spark):
    # a made-up row; "secret" is a placeholder value of an ignored column
    rows = [("K1", None, "", "secret", (7, [(1, 0.5), (2, None)]), {"a": 1})]
    df = spark.createDataFrame(rows, SCHEMA)
    doc = json.loads(df.select(to_document(SCHEMA, frozenset({"skip"}))).first()[0])
    assert doc == {"_id": "K1", "empty": "", "nested": {"_id": 7, "items": [{"_id": 1, "v": 0.5}, {"_id": 2}]},
                   "tags": {"a": 1}}


def test_documents_round_trip(spark):
    rows = [("K1", "n", "", None, (7, [(1, 0.5)]), {"a": 1}), (None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    back = df.select(from_document(to_document(SCHEMA), SCHEMA).alias("r")).select("r.*")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))

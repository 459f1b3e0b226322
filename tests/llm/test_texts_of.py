"""Comparing the whole texts of candidate pairs."""

from __future__ import annotations

import pyarrow as pa

from patent_lake.llm.ngram_join import set_key, shingle_sets, similar
from patent_lake.llm.tables import texts_of


def test_texts_are_found(spark):
    # made-up texts; ids may be negative or repeat
    texts = spark.range(-500, 500).selectExpr("id AS doc_id", "concat('text ', id) AS text").union(
        spark.createDataFrame([(7, "another text")], "doc_id long, text string"))
    wanted = spark.range(-500, 500, 7).selectExpr("id AS doc_id", "id * 2 AS row").union(
        spark.createDataFrame([(7, 0)], "doc_id long, row long"))
    expected = texts.join(wanted, "doc_id").select("doc_id", "text", "row")
    assert sorted(texts_of(texts, wanted).select("doc_id", "text", "row").collect()) == sorted(expected.collect())


def test_candidate_pairs_are_not_sent_to_all_tasks(spark):
    words = ["a b c d e f", "A b c  d e f", "a b c x y z"]
    nodes = [(i, i, set_key(s)) for i, s in enumerate(shingle_sets(pa.array(words), 3))]
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        pairs = similar(spark.createDataFrame([(0, 1), (0, 2)], "a long, b long"),
                        spark.createDataFrame(nodes, "doc_id long, row long, set_key binary"),
                        spark.createDataFrame(list(enumerate(words)), "doc_id long, text string"), 3, 85)
        assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
        assert [tuple(p) for p in pairs.collect()] == [(0, 1)]
    finally:
        spark.conf.set(name, before)

"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from patent_lake.functions import json as J
from patent_lake.functions import search as S
from patent_lake.functions.dates import date_key, previous_day_key
from patent_lake.functions.text import split_trimmed, tokens
from patent_lake.operators import assets as A
from patent_lake.operators.pages import page_count


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_date_key_is_strict(spark):
    values = ["2023/02/03 00:00:00", "2023/02/03 23:59:59", "", None, "2023/2/3 00:00:00",
              "2023/02/30 00:00:00", "2023/02/03 24:00:00", " 2023/02/03 00:00:00", "2023-02-03 00:00:00",
              "2024/02/29 12:00:00"]
    got = [r[0] for r in one_col(spark, values).select(date_key("x")).collect()]
    assert got == ["20230203", "20230203", None, None, None, None, None, None, None, "20240229"]


def test_previous_day_key_crosses_month_and_year(spark):
    df = spark.createDataFrame([("2026-03-01 00:00:01",), ("2027-01-01 23:59:59",)], "s string")
    got = [r[0] for r in df.select(previous_day_key(F.to_timestamp("s"))).collect()]
    assert got == ["20260228", "20261231"]


def test_page_count_caps_and_rounds_up(spark):
    totals = [0, 49, 50, 51, 9999, 10000, 25000]
    df = spark.createDataFrame([(t,) for t in totals], "t bigint")
    got = [r[0] for r in df.select(page_count("t", F.lit(50))).collect()]
    assert got == [0, 1, 1, 2, 200, 200, 200]


def test_count_value_accepts_strings_numbers_and_empty(spark):
    bodies = ['{"total":"42"}', '{"total":42}', '{"total":""}', '{"total":"4x"}', '{"total":4.5}', '{}', "<html>"]
    got = [r[0] for r in one_col(spark, bodies).select(J.count_value(J.parse("x"), "$.total")).collect()]
    assert got == [42, 42, 0, None, None, None, None]


def test_tokens_drop_every_empty_token(spark):
    values = [" a b ", "a　　b\tc", "", None, "one"]
    got = [r[0] for r in one_col(spark, values).select(tokens("x")).collect()]
    assert got == [["a", "b"], ["a", "b", "c"], [], None, ["one"]]


def test_split_trimmed_uses_unicode_space(spark):
    got = one_col(spark, ["　甲公司 ; 乙公司;;  "]).select(split_trimmed("x", ";")).first()[0]
    assert got == ["甲公司", "乙公司"]


def test_topic_predicates(spark):
    # made-up titles, abstracts and classes
    rows = [
        ("uav frame", None, None, None, None, None, None),          # English term, any case
        ("无人机系统", None, None, None, None, None, None),           # Chinese term
        ("无人值守", None, None, "一种飞行器", None, None, None),       # term groups across fields
        (None, None, None, None, None, None, "G06F1/00; b64u10/13"),  # class prefix after trim
        (None, None, None, None, None, None, None),                  # all NULL
        ("无人", None, None, None, None, None, "B64C"),               # only one group
    ]
    df = spark.createDataFrame(rows, "tic string, tie string, tio string, abso string, abse string, absc string, ipc string")
    got = [r[0] for r in df.select(S.DRONE_TOPIC.predicate()).collect()]
    assert got == [True, True, True, True, False, False]
    any_term = [r[0] for r in df.select(S.match_any_term(S.TEXT_FIELDS, S.DRONE_TERMS)).collect()]
    assert any_term == [True, True, False, False, False, False]


def test_url_validation(spark):
    urls = [None, "", "ftp://x", "HTTP://x", " http://x", "httpx://x", "https://x"]
    got = [r[0] for r in one_col(spark, urls).select(A.valid_url("x")).collect()]
    assert got == [False, False, False, False, False, True, True]


def test_set_member_fills_missing_key(spark):
    events = ['{"e":1}', '{"e":2,"pid":null}', '{"e":3,"pid":"P9"}']
    df = one_col(spark, events).withColumn("o", J.as_object(J.parse("x")))
    pid = F.coalesce(J.member_text("o", "pid"), F.lit("P1"))
    got = [r[0] for r in df.select(pid).collect()]
    assert got == ["P1", "P1", "P9"]
    docs = [r[0] for r in df.select(J.set_member("o", "pid", pid)).collect()]
    assert docs == ['{"e":1,"pid":"P1"}', '{"e":2,"pid":"P1"}', '{"e":3,"pid":"P9"}']


def test_long_numbers_keep_their_text(spark):
    df = one_col(spark, ['{"n":12345678901234567890123,"d":0.10000000000000000001}'])
    got = df.select(J.text_at(J.parse("x"), "$.n"), J.text_at(J.parse("x"), "$.d")).first()
    assert tuple(got) == ("12345678901234567890123", "0.10000000000000000001")

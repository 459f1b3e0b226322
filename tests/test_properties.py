"""Column functions against plain-Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from patent_lake.functions.dates import date_key
from patent_lake.functions.text import split_trimmed, tokens

# Unicode white space as Java's \p{IsWhite_Space} defines it.
WHITE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "\u2028\u2029\u202f\u205f\u3000")
ALPHABET = st.sampled_from(list("ab中;/:0129") + list(WHITE) + ["\u200b"])
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def py_date_key(s):
    if s is None or not re.fullmatch(r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y/%m/%d %H:%M:%S").strftime("%Y%m%d")
    except ValueError:
        return None


dates = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, h, mi, s: f"{y:04d}/{m:02d}/{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 60), st.integers(0, 60)),
    st.text(ALPHABET, max_size=20),
)


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=30))
def test_date_key_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(date_key("x")).collect()]
    assert got == [py_date_key(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=30)), min_size=1, max_size=30))
def test_tokens_and_splits_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(tokens("x").alias("t"), split_trimmed("x", ";").alias("s")).collect()
    white = "[" + re.escape(WHITE) + "]+"
    for v, r in zip(values, rows):
        if v is None:
            assert r.t is None and r.s is None
            continue
        assert r.t == [w for w in re.split(white, v) if w]
        assert r.s == [p.strip(WHITE) for p in v.split(";") if p.strip(WHITE)]

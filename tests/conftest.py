"""Shared fixtures: a local Spark session, the test-table folders and a
comparison of Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from patent_lake.session import local_session
from patent_lake.sources.tables import INPUT_TABLES


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="patent_lake-tests-")
    s = local_session(4, 4, extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.patent_lake.store": f"{scratch}/store"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v, is_json: bool):
    if v is None:
        return None
    if is_json:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, False)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, False) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(records: list[dict], columns: list[str], json_cols=()) -> list[tuple]:
    out = [tuple(_norm(r[c], c in json_cols) for c in columns) for r in records]
    return sorted(out, key=lambda t: json.dumps(t, default=str, ensure_ascii=False))


def assert_same(spark_df, expected: list[dict], json_cols=()):
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, json_cols)
    want = rows_of(expected, columns, json_cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"

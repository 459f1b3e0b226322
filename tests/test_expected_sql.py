"""Each job with a fixed answer equals its DuckDB SQL of its expected result, on the
regular tables and on the small tables with nulls, repeats and copies."""

from __future__ import annotations

import pytest

from patent_lake.plans import expected_sql
from patent_lake.plans.catalog import JOBS
from tests.conftest import assert_same, duck

# Output columns holding JSON text, compared as parsed JSON.
JSON_COLUMNS = {"doc", "value"}
NAMES = sorted(n for n in expected_sql.all_sql() if n in JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, sf001, name):
    result = JOBS[name](spark, sf001)
    assert_same(result, duck(sf001, expected_sql.sql_for(name)), JSON_COLUMNS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_odd_rows(spark, odd, name):
    result = JOBS[name](spark, odd)
    assert_same(result, duck(odd, expected_sql.sql_for(name)), JSON_COLUMNS)

"""Every job runs to completion on the small tables full of NULLs,
repeated rows and repeated keys, and returns the same rows when run again."""

from __future__ import annotations

import pytest

from patent_lake.plans.catalog import JOBS

NAMES = sorted(JOBS)
# Each image export writes a folder of its own, so only its paths differ
# between runs.
VARYING = {"export_images": {"path"}}


def rows(df, skip):
    return sorted(str({k: v for k, v in r.asDict().items() if k not in skip}) for r in df.collect())


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_and_repeats(spark, odd, name):
    skip = VARYING.get(name, set())
    first = rows(JOBS[name](spark, odd), skip)
    second = rows(JOBS[name](spark, odd), skip)
    assert first == second

"""Capped sync convergence against a brute-force replay of the runs."""

from __future__ import annotations

import random

import pytest

from patent_lake.plans.fetch_jobs import CursorStuck, converge


def brute_force(records: list[tuple[str, str]], start: str, cap: int):
    """Replay runs over the sorted records themselves."""
    ordered = sorted(records)
    seen: set = set()
    since, out, i = start, [], 0
    while True:
        i += 1
        got = [r for r in ordered if r[0] >= since][:cap]
        if not got:
            out.append((i, since, 0, 0, since))
            return out
        last = got[-1][0]
        if len(got) == cap and last == since:
            raise CursorStuck(since)
        new = [r for r in got if r not in seen]
        out.append((i, since, len(got), len(new), last))
        seen.update(got)
        if not new:
            return out
        since = last


def day_counts(records):
    counts = {}
    for d, _ in records:
        counts[d] = counts.get(d, 0) + 1
    return sorted(counts.items())


@pytest.mark.parametrize("seed", range(40))
def test_matches_brute_force(seed):
    rng = random.Random(seed)
    days = [f"2020{m:02d}{d:02d}" for m in range(1, 4) for d in range(1, 29)]
    records = list({(rng.choice(days), f"P{n}") for n in range(rng.randint(0, 400))})
    cap = rng.choice([5, 17, 50, 1000])
    start = rng.choice(days + ["19900101", "20991231"])
    try:
        want = brute_force(records, start, cap)
    except CursorStuck:
        with pytest.raises(CursorStuck):
            converge(day_counts(records), start, cap)
        return
    assert converge(day_counts(records), start, cap) == want


def test_stuck_cursor_raises():
    with pytest.raises(CursorStuck):
        converge([("20200101", 30)], "20200101", 10)

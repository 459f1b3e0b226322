"""The corpus queries on a folder of tables, against plain Python. The texts, secrets among
them, are made up here."""

from __future__ import annotations

import pytest

from patent_lake.llm import credentials, jobs
from tests.llm import brute_force as plain
from tests.llm.test_corpus_jobs import ACCESS, KEY, frame, made_rows


def rows() -> list[tuple]:
    secrets = [f"{ACCESS} {KEY}", f"token=abcdefgh1 and {'0f' * 16}, password: 'hunter2hunter2'", f"é {ACCESS} {ACCESS}\n{'a1' * 20}",
               f"user=anna token=abcdefgh1 https://host.example {'b' * 31}", "secret=short", f"{'c' * 40} {'c' * 40}"]
    return [*made_rows(), *((100 + i, text) for i, text in enumerate(secrets))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    frame(spark, rows()).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_secrets(spark, tables):
    got = {r.doc_id: tuple(r)[1:5] for r in jobs.find_secrets(spark, tables).collect()}
    want = {}
    for doc, text in rows():
        spans = plain.base_secrets(text)
        written = ",".join(f"{credentials.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        want[doc] = (*(sum(kind == k for _, kind, _ in spans) for k in range(3)), plain.digest(written))
    assert got == want and sum(map(sum, (w[:3] for w in want.values()))) > 8


def test_copies(spark, tables):
    got = {r.doc_id: tuple(r)[1:] for r in jobs.mark_copies(spark, tables).collect()}
    assert got == plain.copies(rows())


def test_near_duplicates(spark, tables):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.link_near_duplicates(spark, tables).collect()}
    assert got == plain.linked(rows(), 4, 85)


@pytest.mark.parametrize("query, window, by_word", [(jobs.remove_repeated_bytes, 50, False), (jobs.remove_repeated_words, 50, True)])
def test_repeats(spark, tables, query, window, by_word):
    got = {r.doc_id: (r[1], r.n_removed, r.kept_sha256) for r in query(spark, tables).collect()}
    assert got == {doc: (n, gone, kept) for doc, n, gone, _, kept in plain.without_repeats(rows(), window, by_word)}


def test_quality_measures(spark, tables):
    for r in jobs.judge_by_rules(spark, tables).collect():
        measures = plain.measures(dict(rows())[r.doc_id])
        assert tuple(r)[1:6] == measures
        assert r.base_failed == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0]) and not (r.base_failed and r.kept)


def test_tokens(spark, tables):
    counts = {r.doc_id: (r.n_tokens, r.n_bytes, r.over_limit) for r in jobs.count_tokens(spark, tables).collect()}
    ids = {r.doc_id: (r.n_tokens, r.decoded_sha256) for r in jobs.encode_and_decode(spark, tables).collect()}
    aligned = {r.doc_id for r in jobs.align_tokens(spark, tables).collect()}
    for doc, text in rows():
        raw = (text or "").encode()
        assert counts[doc] == (ids[doc][0], len(raw), ids[doc][0] > 512) and ids[doc][1] == plain.digest(raw)
    assert aligned == set(counts)

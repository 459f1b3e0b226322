"""The corpus operators against plain Python, on small rows made up here: NULL
and empty texts, ties, repeated rows, a long text, other columns, no rows."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from patent_lake.llm import (byte_bpe, components, credentials, digest_runs, length_buckets, line_crf, line_frequency,
                             ngram_join, suffix_merge, suffix_trees, token_counts)
from tests.llm import brute_force as plain

SCHEMA = "text string, doc_id long, source string, n_chars long, row long, found string, component string, runs int, _doc_id string, _text_key int, boilerplate int"


def made_rows() -> list[tuple]:
    """doc_id and text, invented for these tests."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefg", k=draw.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(draw.choices(vocabulary, k=n))

    base, shared = prose(120), prose(70)
    near = base.split()
    near[60] = "changed"
    return [
        (1, base), (2, base.replace(" ", "\n", 3)), (3, " ".join(near)), (4, base + " more words at the end"),
        (5, f"{prose(30)} {shared} {prose(30)}"), (6, f"{prose(20)} {shared}"), (7, shared + "\n" + prose(60)),
        (8, None), (9, ""), (10, " \t\n "), (11, "one"), (12, "One"), (13, "é ü 　 ñ\x00   x"), (14, "ab " * 400),
        (15, "ab " * 300 + "end"), (16, "a" * 5000), (17, "a" * 200 + "\nb"), (18, prose(5000)), (19, "two words"),
        (20, "line one here\nline one here\nLine One here\n\nlast"), (21, prose(52)), (22, prose(49)),
    ]


def frame(spark, rows):
    return spark.createDataFrame([(t, d, "host", len(t or ""), 7, "x", "y", 1, "z", 2, 3) for d, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, made_rows())


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("operator, window, by_word", [(suffix_merge, 50, False), (suffix_trees, 50, True)])
def test_repeats(spark, operator, window, by_word):
    rows = [*made_rows(), (None, made_rows()[0][1]), (3, made_rows()[4][1]), (1, made_rows()[0][1])]
    got = operator.deduplicated(frame(spark, rows)).collect()
    got = [(r.doc_id, r.n_units, sum(s.end - s.start for s in r.spans), len(r.spans), plain.digest(bytes(r.kept)))
           for r in got]
    assert sorted(got, key=str) == sorted(plain.without_repeats(rows, window, by_word), key=str)


def test_token_counts_fill_and_use_the_cache(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    want = {d: len(model.encode(t or "", add_special_tokens=False).ids) for d, t in made_rows()}
    cache = str(tmp_path / "counts")
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, path, cache).collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in made_rows()})


def test_encoding_equals_the_ranks_and_decodes(spark, docs):
    encode = length_buckets.encoding(vocabulary()).encode_ordinary
    got = byte_bpe.decoded(byte_bpe.encoded(docs, vocabulary()), vocabulary()).collect()
    assert {r.doc_id: (list(r.ids), bytes(r.decoded).decode()) for r in got} == {
        d: (encode(t or ""), t or "") for d, t in made_rows()}


def test_copies(spark):
    rows = [*made_rows(), (40, None), (30, "one  \t"), (31, "one ")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in digest_runs.copies(frame(spark, rows)).collect()}
    assert got == plain.copies(rows)
    repeated = frame(spark, [(1, "x"), (1, "x"), (None, "x"), (None, "y")])
    assert sorted(r.text for r in digest_runs.without_copies(repeated).collect()) == ["x", "y"]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates(docs, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, size, percent).collect()}
    assert got == plain.linked(made_rows(), size, percent)


def test_large_group_of_near_copies(spark):
    draw = random.Random(1)
    base = [str(draw.random()) for _ in range(60)]
    rows = []
    for doc in range(150):
        words = list(base)
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(60)] = str(draw.random())
        rows.append((doc, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame(spark, rows), 4, 85).collect()}
    assert got == plain.linked(rows, 4, 85)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    groups: dict = {}
    for r in components.components(links).collect():
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [2, 41]


def test_quality_measures(docs):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in line_frequency.judged(docs).collect()}
    assert got == {d: plain.measures(t) for d, t in made_rows()}


def test_boilerplate_goes_and_depleted_documents_go(spark):
    draw = random.Random(2)
    rows = [(d, "Share this page now\n" + " ".join(str(draw.random()) for _ in range(60))) for d in range(30)]
    rows.append((99, "share  this page NOW\n" * 20 + "a b c"))
    left = {r.doc_id: r for r in line_frequency.without_boilerplate(frame(spark, rows)).collect()}
    assert set(left) == set(range(30))
    assert all("page" not in r.text and r.n_chars == len(r.text) for r in left.values())


def test_rare_boilerplate_of_a_large_host_goes(spark):
    draw = random.Random(3)
    clean = {d: " ".join(str(draw.random()) for _ in range(60)) for d in range(3000)}
    # A licence in 1 % of the texts, and a line that only 20 texts share.
    licence, shared = "Released under the Example License.\n", "See the next part\n"
    rows = [(d, (licence if d % 100 == 0 else shared if d % 150 == 1 else "") + text) for d, text in clean.items()]
    left = {r.doc_id: r.text for r in line_frequency.without_boilerplate(frame(spark, rows)).collect()}
    assert left == {d: (shared if d % 150 == 1 else "") + text for d, text in clean.items()}


# Invented credentials.
ACCESS, KEY = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"


@pytest.mark.parametrize("text, kinds", [
    (f"{ACCESS} {KEY}", ["access", "key"]), (KEY, []), (f"{ACCESS}{' ' * 400}{KEY}", ["access"]),
    ("username=anna https://host.example/x", []), ("user: anna, PassWord = 'abcdefgh'", ["user", "assign"]),
    (f"é{ACCESS} password=12345678 https://host.example", ["access", "assign", "endpoint"]), (None, []),
    ("token=secret:abcdefghij", []), ("f" * 32, ["hex"]),
])
def test_linked_credentials(spark, text, kinds):
    docs = frame(spark, [(1, text)])
    found = credentials.spans(docs).first().found
    assert [credentials.KINDS[s.kind] for s in found] == kinds
    assert [(s.start, s.kind, s.end) for s in found if s.kind < 3] == plain.base_secrets(text)
    masked = credentials.masked(docs).first().text
    assert masked == text if not kinds else credentials.MASK in masked and ACCESS not in masked


def test_both_parts_of_an_assigned_key_pair_go(spark):
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={KEY}\nREGION=x"
    docs = frame(spark, [(1, text)])
    assert [credentials.KINDS[s.kind] for s in credentials.spans(docs).first().found] == ["access", "key"]
    mask = credentials.MASK
    assert credentials.masked(docs).first().text == f"AWS_ACCESS_KEY_ID={mask}\nAWS_SECRET_ACCESS_KEY={mask}\nREGION=x"


def test_boundaries_pad_least():
    from itertools import combinations

    histogram = {3: 5, 4: 1, 7: 9, 10: 2, 11: 4, 20: 1}
    best = min(sum(n * min(b for b in (*cut, 20) if b >= length) for length, n in histogram.items())
               for cut in combinations([3, 4, 7, 10, 11], 2))
    found = length_buckets.best_boundaries(histogram, 3)
    assert sum(n * min(b for b in found if b >= length) for length, n in histogram.items()) == best


def test_packing_keeps_every_token(docs):
    rows = length_buckets.pack_documents(docs, vocabulary()).collect()
    encode = length_buckets.encoding(vocabulary()).encode_ordinary
    total: dict = {}
    batches: dict = {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        batches.setdefault(r.batch, []).append(r)
        assert len(r.ids) == r.n_tokens <= r.padded_to <= length_buckets.MAX_LENGTH
    assert total == {d: len(encode(t or "")) for d, t in made_rows()}
    assert all(len({r.padded_to for r in b}) == 1 and sum(r.padded_to for r in b) <= length_buckets.BATCH_TOKENS
               for b in batches.values())


def test_training_reads_every_line():
    texts = ["\n".join(f"line {i}" for i in range(150)), "", "one"]
    batch = pa.record_batch({"text": pa.array(texts), "quality": pa.array([1, 0, 0], pa.int32())})
    chains = pa.Table.from_batches(line_crf.training_chains(iter([batch]))).to_pylist()
    every = line_crf.line_features(batch.column("text"))[0].astype("float32")
    assert b"".join(c["chain"] for c in chains if c["quality"]) == every[:150].tobytes()
    assert b"".join(c["chain"] for c in chains if not c["quality"]) == every[150:].tobytes()


def test_quality_on_held_out_documents(spark, sf001):
    from patent_lake.llm import jobs

    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in jobs.score_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50 and sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_no_rows(spark, docs, tmp_path):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (suffix_merge.deduplicated(none), suffix_trees.deduplicated(none), digest_runs.copies(none),
                   ngram_join.near_duplicates(none), line_frequency.judged(none), credentials.spans(none),
                   byte_bpe.encoded(none, vocabulary()), length_buckets.pack_documents(none, vocabulary()),
                   token_counts.with_token_counts(none, path, str(tmp_path / "none")),
                   line_crf.scored(none, line_crf.trained(none, labels))):
        assert result.count() == 0


def test_pipeline(spark, docs):
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        docs = stage(spark, docs, "")
        if number < 4:
            assert docs.columns == before.columns and docs.dtypes == before.dtypes
    packed = sorted(docs.collect(), key=lambda r: (r.doc_id, r.part))
    tokens: dict = {}
    for r in packed:
        assert r.start == len(tokens.setdefault(r.doc_id, []))
        tokens[r.doc_id] += r.ids
    decode = length_buckets.encoding(vocabulary()).decode
    assert {doc: decode(ids) for doc, ids in tokens.items()} == {r.doc_id: r.text for r in before.collect()}
    kept = set(tokens)
    # 2 and 4 copy 1 or almost do; short and repetitive texts fail the rules.
    assert {1, 5, 18, 21} <= kept and not kept & {2, 8, 9, 11, 14, 15, 22}

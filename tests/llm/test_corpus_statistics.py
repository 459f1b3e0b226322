"""Token alignment, whitening and fingerprints against plain Python, on small rows
made up here."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from patent_lake.llm import eigen, fingerprints, token_alignment, whitening
from tests.llm.test_corpus_jobs import frame, made_rows


def tokenizer_files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plainly_aligned(rows: list[tuple]) -> dict:
    """Each text encoded as a whole, and every pair of tokens compared."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level, sentence_pieces = tokenizer_files()
    a_model, b_model = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=sentence_pieces)
    a_model.encode_special_tokens = True
    alphabet, names = token_alignment.byte_level_alphabet(), {i: t for t, i in a_model.get_vocab().items()}

    def spelled(i: int) -> bytes:
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(tokens: list[bytes]) -> list[int]:
        return np.cumsum([len(t) for t in tokens]).tolist()

    found, counts = {}, Counter()
    for doc, text in rows:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes, b_bytes = [bytes(alphabet[c] for c in names[i]) for i in a], [spelled(i) for i in b]
        if not {b"".join(a_bytes), b"".join(b_bytes)} == {f" {text}".encode()}:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        cuts = [0, *sorted(set(a_ends) & set(b_ends))]
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, at) if low < e <= high)
                           for ids, at in ((a, a_ends), (b, b_ends))) for low, high in zip(cuts, cuts[1:])]
        links = [(i, j) for i, e, t in zip(a, a_ends, a_bytes) for j, f, u in zip(b, b_ends, b_bytes)
                 if e - len(t) < f and f - len(u) < e]
        counts.update(links)
        found[doc] = (len(a), len(b), groups, links)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return {doc: (a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                  sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc, (a, b, groups, links) in found.items()}


def test_aligned_tokens(spark):
    rows = [r for r in made_rows() if r[0] not in (16, 18)]
    for text in ("▁x", "𓀀𓀁 漢字字", "a\r\nb();\r x", "\x00a b", "  two  spaces \n\n", "<s> <unk> <|endoftext|> <0x41>",
                 "é b　 c", "🙂🙂 ſt ﬁ", "x" * 300, "ab ab", "ab ab"):
        rows.append((len(rows) + 100, text))
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.with_alignment(frame(spark, rows), *tokenizer_files()).collect()}
    assert got == plainly_aligned(rows)


@pytest.mark.parametrize("dims, n, make", [
    (1, 4, np.copy), (12, 100, np.copy), (12, 5, np.copy), (9, 80, np.round), (12, 60, lambda x: x[[0, 1, 2] * 20]),
    (12, 60, lambda x: x * np.logspace(0, -9, 12)),
])
def test_row_by_row_spectrum(dims, n, make):
    rows = make(np.random.default_rng(dims + n).normal(size=(n, dims)))
    values, vectors = eigen.with_rows(*eigen.nothing(dims), rows)
    assert np.allclose(vectors * values @ vectors.T, rows.T @ rows, rtol=0, atol=1e-12 * values[-1])
    assert np.allclose(vectors.T @ vectors, np.eye(dims), atol=1e-12)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(90, 6)) * [9, 7, 5, 3, 2, 0] * 10).astype(int) + 10**6
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [1, None, 3, 4, 5, 6]), (502, []), (503, [1, 2]), (None, rows[3][1]), (3, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(40)
    got = whitening.whitened(table, 16).toPandas()
    fit = np.unique(vectors, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(got) == 92 * 5 and set(got["n"]) == {len(fit)} and (got["identity_error"] < 1e-9).all()
    for k in range(5):
        mine = got[(got["component"] == k + 1) & got["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        want = (vectors - fit.mean(0)) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(mine["whitened"]), np.abs(want)) and np.allclose(mine["explained"], values[-1 - k] / values.sum())
        exact = [sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(v, fit.sum(0))) for v in vectors]
        assert [int(x) for x in mine["deviation"]] == exact


def test_vectors_that_do_not_vary(spark):
    for rows in ([], [(1, [4, 4])], [(1, [4, 4]), (2, [4, 4])], [(1, None)]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0


def test_fixed_point(spark):
    table = spark.createDataFrame([([0.5, -0.26, float("nan"), float("-inf"), None],)], "v array<float>")
    assert table.select(whitening.fixed_point("v", 4)).first()[0] == [2, -2, None, None, None]


def test_fingerprints_name_what_changed(spark):
    draw = random.Random(8)
    lines = [f"{draw.random()} {draw.random()}" for _ in range(400)]
    pairs = [("\n".join(lines), "\n".join(lines[:7] + ["new"] + lines[8:])), ("\n".join(lines[:200]), "\n".join(lines[200:])),
             ("a b", "a b"), ("a", "b"), (None, ""), (" \n", None), (None, "a"), ("a\na\nb", "b\na")]
    pairs += [(text, made_rows()[0][1]) for _, text in made_rows()]
    table = spark.createDataFrame([(i, a, b, 5) for i, (a, b) in enumerate(pairs)], "n int, text string, other string, other_new int")
    rows = fingerprints.compared(table.repartition(3), ["other"]).collect()
    assert sorted(r.n for r in rows) == list(range(len(pairs)))

    def parts(text):
        import pyarrow as pa

        return set(fingerprints.paragraphs(pa.array([text], pa.string()))[0].view("int64").tolist())

    for r in rows:
        a, b = map(parts, pairs[r.n])
        assert (set(r.other_lost), set(r.other_new)) == (a - b, b - a)
        assert len(r.other_lost) == len(a - b) and len(r.other_new) == len(b - a)
        assert r.other_likeness == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)
        assert (r.fingerprint == r.other_fingerprint) == (a == b)


def test_no_rows(spark):
    none = frame(spark, made_rows()).limit(0)
    assert token_alignment.with_alignment(none, *tokenizer_files()).count() == 0
    assert fingerprints.compared(none.withColumn("other", none["text"]), ["other"]).count() == 0

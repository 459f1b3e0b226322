"""Which tokens of two tokenizers stand for the same text, and how often.

Both tokenizers read the same bytes. Where a token of each ends at one byte, the
text is cut into groups, and tokens whose bytes overlap are linked. Counts of the
linked ids over the whole corpus then tell which token of one vocabulary is
the usual counterpart of one in the other, for instance to carry embeddings over.

The tokenizers report the span of each token in the text. These spans are right
for whole characters only: tokens that hold a part of a character, or
one of its bytes, are placed by the bytes that they decode to.

Texts repeat most of their words, and neither vocabulary has tokens that go on
from one word to the next, so each word of some megabytes of text is aligned once. Documents
travel in packed rows of some megabytes of text with one table of their linked ids,
so the corpus-wide counts are joined to a few tables, not to every document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm import arrays
from patent_lake.llm.pieces import pieces
from patent_lake.llm.tables import by_batch, settled

PACK_BYTES = 8 << 20
WORDS_AT_ONCE = 5000
PACKED = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, word_ends array<int>, words array<int>, link_ends array<int>, links array<int>, "
          "pairs array<long>, times array<long>")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# In a piece of a sentencepiece vocabulary, this stands for a space.
_SPACE = "▁"
_WORD = re.compile(r"[\t-\r ]+\S+")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones of Latin-1 for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Side(NamedTuple):
    """One tokenizer: from a text to the ids and the byte spans of its tokens,
    and the bytes that each id decodes to."""
    encode: Callable[[str], tuple[np.ndarray, np.ndarray, np.ndarray]]
    decoded: list[bytes]
    lengths: np.ndarray

    def tokens(self, text: str, source: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids, and the byte at which each token ends; None if they say something
        else than ``source``."""
        ids, begin, end = self.encode(text)
        if b"".join(map(self.decoded.__getitem__, ids.tolist())) != source:
            return None
        length = self.lengths[ids]
        so_far = np.cumsum(length)
        # Spans are right for whole characters; from there on, decoded bytes count.
        right = np.maximum.accumulate(np.where(end - begin == length, np.arange(len(ids)), -1))
        return ids, so_far + np.where(right < 0, 0, (end - so_far)[right])


def byte_level_side(path: str) -> Side:
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    names = {i: name for name, i in model.get_vocab().items()}
    decoded = [bytes(alphabet.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]

    def encode(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = model.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        if not text.isascii():
            raw = np.frombuffer(text.encode(), np.uint8)
            spans = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))[spans]
        return np.array(found.ids, np.int64), spans[:, 0], spans[:, 1]

    return Side(encode, decoded, np.array([len(d) for d in decoded]))


def sentence_piece_side(path: str) -> tuple[Side, re.Pattern]:
    """The model, and a pattern for texts in which its tokens may go on from one
    word to the next."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    # Pieces of text bring the space that the model would put before a whole text.
    model.normalizer_spec.add_dummy_prefix = False
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    byte = proto.ModelProto.SentencePiece.BYTE
    decoded = [bytes.fromhex(_BYTE_PIECE.fullmatch(p.piece)[1]) if p.type == byte else p.piece.replace(_SPACE, " ").encode()
               for p in model.pieces]
    over = {c for p in model.pieces for c in re.findall(r"(?<=[^\t-\r ▁])[\t-\r ▁]", p.piece)}
    whole = re.compile(f"[{re.escape(''.join(over)).replace(_SPACE, ' ')}]" if over else r"(?!)")

    def encode(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = processor.encode(text, return_type="proto").pieces
        return tuple(np.array([(p.id, p.begin, p.end) for p in found], np.int64).reshape(-1, 3).T)

    return Side(encode, decoded, np.array([len(d) for d in decoded])), whole


@lru_cache(maxsize=1)
def both_sides(byte_level: str, sentence_pieces: str) -> tuple[Side, Side, re.Pattern]:
    return byte_level_side(byte_level), *sentence_piece_side(sentence_pieces)


class Words(NamedTuple):
    """What alignment gives for each of several words: its groups as text (None where a
    tokenizer changes the word), and numbers of tokens of A, of B, and of groups. Then
    all links: their word, and the id of A in the upper half of a number, that of B in the lower."""
    groups: list[str | None]
    numbers: np.ndarray
    link_word: np.ndarray
    link: np.ndarray


def aligned(words: list[str], a: Side, b: Side) -> Words:
    """Align ``words``, which stand in a row and whose ends no token crosses."""
    text = "".join(words)
    source = text.encode()
    found = [side.tokens(text, source) for side in (a, b)]
    if None in found:
        if len(words) > 1:
            return joined([aligned([w], a, b) for w in words])
        return Words([None], np.zeros((1, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    (a_ids, a_ends), (b_ids, b_ends) = found
    word_ends = np.cumsum([len(w) if text.isascii() else len(w.encode()) for w in words])
    cuts = np.intersect1d(a_ends, b_ends)
    cut_word = np.searchsorted(word_ends, cuts)

    # The groups as text: A's ids, then B's, in each; a line for each word.
    groups = np.concatenate([np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)])
    order = np.argsort(groups, kind="stable")
    in_b = order >= len(a_ids)
    names = np.concatenate([a_ids, b_ids])[order].tolist()
    last = np.flatnonzero(np.diff(groups[order], append=len(cuts)))
    marks = np.where(np.append(in_b[1:], False) & ~in_b, "|", ",").astype(object)
    marks[last] = np.where(np.diff(cut_word, append=len(words)) > 0, "\n", ";")
    written = "".join([x for pair in zip(map(str, names), marks.tolist()) for x in pair]).split("\n")[:-1]

    a_starts, b_starts = (np.append(0, ends[:-1]) for ends in (a_ends, b_ends))
    first = np.searchsorted(b_ends, a_starts, side="right")
    times = np.searchsorted(b_starts, a_ends) - first
    each = np.repeat(np.arange(len(a_ids)), times)
    partner = np.arange(len(each)) - np.repeat(np.cumsum(times) - times - first, times)
    of_word = [np.searchsorted(word_ends, ends) for ends in (a_ends, b_ends)]
    numbers = [np.bincount(w, minlength=len(words)) for w in (*of_word, cut_word)]
    return Words(written, np.stack(numbers, axis=1), of_word[0][each], a_ids[each] << 32 | b_ids[partner])


def joined(parts: list[Words]) -> Words:
    before = np.cumsum([0, *(len(p.groups) for p in parts)])
    none = Words([], np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    groups, numbers, link_word, link = zip(none, *parts)
    return Words(list(chain.from_iterable(groups)), np.concatenate(numbers),
                 np.concatenate([none.link_word, *(w + n for w, n in zip(link_word[1:], before))]), np.concatenate(link))


def in_rows(words: list[str]) -> tuple[list[list[str]], np.ndarray]:
    """``words`` in rows of some thousands that read like a text, and the place of each
    in all rows together. What isn't a word after white space gets a row of its own."""
    alone = np.array([not _WORD.fullmatch(w) for w in words], bool)
    order = np.argsort(alone, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    plain = [words[i] for i in order[:len(words) - alone.sum()]]
    rows = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
    return rows + [[words[i]] for i in np.flatnonzero(alone)], place


def one_list(values, kind: pa.DataType) -> pa.Array:
    """A column of one row that holds all ``values``."""
    flat = pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each part of ``values``; parts follow each other and may be empty."""
    return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)


def pack(batches: Iterator[pa.RecordBatch], byte_level: str, sentence_pieces: str) -> Iterator[pa.RecordBatch]:
    """Align the texts of some megabytes, and put them into one row."""
    # The byte-level tokenizer would otherwise start threads of its own in each worker.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    a, b, whole = both_sides(byte_level, sentence_pieces)
    for batch in arrays.in_slices(batches, PACK_BYTES):
        nth: dict[str, int] = {}
        docs = []
        for text in batch.column("text").to_pylist():
            parts = () if not text else [f" {text}"] if whole.search(text) else pieces(f" {text}")
            docs.append([nth.setdefault(p, len(nth)) for p in parts])
        rows, place = in_rows(list(nth))
        found = joined([aligned(row, a, b) for row in rows])
        written = [found.groups[i] for i in place]
        if None in written:
            docs = [[] if any(written[w] is None for w in words) else words for words in docs]
        numbers = found.numbers[place]
        order = np.argsort(word := np.argsort(place)[found.link_word], kind="stable")
        of_word = np.bincount(word, minlength=len(nth))
        pairs, links = np.unique(found.link[order], return_inverse=True)

        words = np.fromiter(chain.from_iterable(docs), np.int32)
        ends = np.cumsum([len(doc) for doc in docs])
        uses = np.bincount(words, minlength=len(nth))
        times = np.bincount(links, np.repeat(uses, of_word), len(pairs)).astype(np.int64)
        digests = [hashlib.sha256(";".join([written[w] for w in doc]).encode()).hexdigest() if doc else "" for doc in docs]
        columns = {"doc_id": batch.column("doc_id")}
        columns |= {c: sums(numbers[words, i], ends) for i, c in enumerate(("n_a", "n_b", "n_groups"))}
        columns |= {"n_links": sums(of_word[words], ends), "groups_sha256": digests, "word_ends": ends, "words": words,
                    "link_ends": np.cumsum(of_word), "links": links, "pairs": pairs, "times": times}
        kinds = {"groups_sha256": pa.string(), **dict.fromkeys(("word_ends", "words", "link_ends", "links"), pa.int32())}
        yield pa.record_batch({c: one_list(v, kinds.get(c, pa.int64())) for c, v in columns.items()})


def unpack(packs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one packed row, with what the counts of their linked ids say."""
    row = {c: packs.column(c).combine_chunks().flatten() for c in packs.column_names if c != "pack"}
    number = {c: v.to_numpy(zero_copy_only=False) for c, v in row.items() if c not in ("doc_id", "groups_sha256")}
    out = {c: row[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    for name in ("best", "total"):
        of_pair = np.zeros(len(row["pairs"]), np.int64)
        of_pair[counts.column("nth").to_numpy()] = counts.column(name).to_numpy()
        of_word = sums(of_pair[number["links"]], number["link_ends"])
        out[{"best": "n_best", "total": "count_sum"}[name]] = sums(of_word[number["words"]], number["word_ends"])
    return pa.table(out | {"groups_sha256": row["groups_sha256"]})


def with_alignment(docs: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """How the tokens of each document in ``docs`` (``doc_id``, ``text``)
    correspond: ``byte_level`` names the file of a byte-level tokenizer (A),
    ``sentence_pieces`` that of a sentencepiece model (B), which the executors can open.

    Returns a row for each row: ``n_a`` and ``n_b`` tokens, ``n_groups`` that start and end
    together, ``n_links`` between tokens that overlap, ``n_best`` of them with an id pair
    that no other link of the B id exceeds in the corpus, ``count_sum`` (the corpus-wide
    counts of all links' pairs) and ``groups_sha256``. NULL and empty texts, and those that a
    tokenizer changes, have no tokens: zeros, and an empty digest.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    packs = settled(by_batch(texts, partial(pack, byte_level=byte_level, sentence_pieces=sentence_pieces), PACKED)
                    .withColumn("pack", F.monotonically_increasing_id()))
    linked = packs.select("pack", F.posexplode(F.arrays_zip("pairs", "times")).alias("nth", "x")).select(
        "pack", "nth", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    counts = settled(linked.groupBy("pair").agg(F.sum("times").alias("total")))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    most = counts.groupBy(b).agg(F.max("total").alias("most"))
    counts = (counts.withColumn("b", b).join(most, "b")
              .select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best")))
    answers = linked.select(F.col("pack").alias("of_pack"), "nth", "pair").join(counts, "pair").drop("pair")
    return packs.drop("times").groupBy("pack").cogroup(answers.groupBy("of_pack")).applyInArrow(unpack, ALIGNED)

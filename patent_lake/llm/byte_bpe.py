"""Byte-level BPE through a sentencepiece model made from the vocabulary.

The model is written, not trained: each byte string of the rank file becomes a
piece with one character for each byte, scored by its negative rank, so that
sentencepiece merges in the order of the ranks. It changes nothing else about
a text. Each match of the split pattern is encoded by itself; decoding maps the
pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patent_lake.llm.pieces import Memory, pieces
from patent_lake.llm.tables import by_batch

# How the texts for these vocabularies are split before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b stands as this character: none of them is white space or is changed by sentencepiece.
_BYTE_CHARS = "".join(chr(0x100 + b) for b in range(256))
_TO_CHARS = dict(enumerate(_BYTE_CHARS))


def read_ranks(vocabulary: str) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank), by rank."""
    with open(vocabulary, "rb") as f:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, f)}
    return [ranks[r] for r in range(len(ranks))]


def model_bytes(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which ids are ranks."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=piece.decode("latin-1").translate(_TO_CHARS), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Memory:
    """From pieces of text to the ids of each, as the bytes of 32-bit numbers."""
    import regex
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(read_ranks(vocabulary)))
    # White space is what Unicode calls so, without the separators U+001C to U+001F.
    pattern = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def encode(texts: list[str]) -> list[bytes]:
        parts = [pattern.findall(t) for t in texts]
        ids = iter(model.encode([p.encode().decode("latin-1").translate(_TO_CHARS) for ps in parts for p in ps],
                                num_threads=1))
        return [array("i", chain.from_iterable(islice(ids, len(ps)))).tobytes() for ps in parts]

    return Memory(encode)


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    known = encoder(vocabulary)
    for batch in batches:
        ids = [b"".join(known(pieces(t.as_py() or ""))) for t in batch.column("text")]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, flat)})


def decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    pieces_of = read_ranks(vocabulary).__getitem__
    for batch in batches:
        decoded = [b"".join(map(pieces_of, ids.values.to_numpy().tolist())) for ids in batch.column("ids")]
        yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "ids")},
                               "decoded": pa.array(decoded, pa.binary())})


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs``; a NULL or empty text has no
    ids. ``vocabulary`` is a rank file that the executors can open."""
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return by_batch(rows, partial(encode_batches, vocabulary=vocabulary), "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to ``doc_id, ids``."""
    return by_batch(tokens.select("doc_id", "ids"), partial(decode_batches, vocabulary=vocabulary),
                    "doc_id long, ids array<int>, decoded binary")

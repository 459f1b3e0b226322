"""Packing of documents into padded batches, with the best length buckets.

Texts are cut into sequences of at most ``max_length`` tokens. The histogram of
their lengths covers the whole corpus, but has at most ``max_length`` + 1 rows,
so the driver can find the bucket boundaries that pad least by dynamic
programming. Each bucket's sequences then fill batches of ``batch_tokens``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm import arrays
from patent_lake.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from patent_lake.llm.tables import by_batch, settled

MAX_LENGTH = 2048
BUCKETS = 8
BATCH_TOKENS = 65_536
DOCUMENTS_AT_ONCE = 1000
SEQUENCES = "doc_id long, part int, start long, n_tokens long, padded_to long, batch string, ids array<int>"


@lru_cache(maxsize=2)
def encoding(vocabulary: str):
    import tiktoken

    ranks = {piece: rank for rank, piece in enumerate(read_ranks(vocabulary))}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """The token ids of each text, as the bytes of small numbers."""
    model = encoding(vocabulary)
    kind = id_type(model.max_token_value)
    for batch in arrays.in_slices(batches):
        ids = [model.encode_to_numpy(t.as_py() or "", disallowed_special=()).astype(kind).tobytes() for t in batch.column("text")]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})


def id_type(greatest: int) -> type:
    return np.uint16 if greatest < 1 << 16 else np.uint32


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets that need the least
    padding in all; the last one is the greatest length."""
    lengths = np.array(sorted(histogram))
    counts = np.cumsum([0, *(histogram[n] for n in lengths)]).astype(float)
    total = len(lengths)
    # best[j]: padded tokens of the j shortest lengths. The real tokens are
    # the same for any choice, so padded tokens may stand for padding.
    best = np.full(total + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, total)):
        cost = best[:-1, None] + (counts[None, 1:] - counts[:-1, None]) * lengths[None, :]
        cost[np.tril_indices(total, -1)] = np.inf
        cuts.append(cost.argmin(axis=0))
        best = np.append(np.inf, cost.min(axis=0))
    end, boundaries = total, []
    for cut in reversed(cuts):
        boundaries.append(int(lengths[end - 1]))
        end = int(cut[end - 1])
    return boundaries[::-1]


def deal(batches: Iterator[pa.RecordBatch], kind: type, boundaries: list[int], max_length: int,
         batch_tokens: int) -> Iterator[pa.RecordBatch]:
    """Cut a partition's documents into sequences and fill batches with those of each bucket."""
    from pyspark import TaskContext

    part_id = TaskContext.get().partitionId()
    room = [max(1, batch_tokens // max(1, high)) for high in boundaries]
    filled = [0] * len(boundaries)
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
            docs = batch.slice(at, DOCUMENTS_AT_ONCE)
            raw, offsets = arrays.flat_bytes(docs.column("ids"))
            ids, lengths = raw.view(kind), np.diff(offsets) // np.dtype(kind).itemsize
            parts = np.maximum(-(-lengths // max_length), 1)
            doc = np.repeat(np.arange(len(docs)), parts)
            part = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            n_tokens = np.minimum(lengths[doc] - part * max_length, max_length)
            bucket = np.searchsorted(boundaries, n_tokens)
            names = np.empty(len(doc), object)
            for b in np.unique(bucket):
                rows = np.flatnonzero(bucket == b)
                number = (filled[b] + np.arange(len(rows))) // room[b]
                names[rows] = [f"{boundaries[b]}-{part_id}-{n}" for n in number]
                filled[b] += len(rows)
            ends = np.append(0, np.cumsum(n_tokens)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": docs.column("doc_id").take(pa.array(doc)), "part": part.astype(np.int32), "start": part * max_length,
                "n_tokens": n_tokens, "padded_to": np.array(boundaries, np.int64)[bucket], "batch": pa.array(names, pa.string()),
                "ids": pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))})


def pack_documents(docs: DataFrame, vocabulary: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """The texts of ``docs`` (``doc_id``, ``text``) as batches of token sequences.

    Returns a row for each sequence: ``doc_id``, ``part`` and ``start`` (its place among the
    document's tokens), ``n_tokens``, ``padded_to`` (its bucket), ``batch`` and ``ids``, the tokens
    themselves without padding. ``vocabulary`` is a byte-level BPE rank file. All sequences of a
    batch have the same bucket, and together at most ``batch_tokens`` tokens with padding, or are
    one. Each partition fills its own batches, and leaves one for each bucket partly filled.

    A NULL text, or one without tokens, is one sequence of length 0. Rows that share a
    ``doc_id``, or have none, are packed each by itself; the result doesn't tell them apart.
    """
    kind = id_type(encoding(vocabulary).max_token_value)
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    tokens = settled(by_batch(rows, partial(encode, vocabulary=vocabulary), "doc_id long, ids binary"))
    length = F.floor(F.octet_length("ids") / np.dtype(kind).itemsize)
    full = tokens.agg(F.sum(F.floor(length / max_length))).first()[0] or 0
    rest = tokens.filter((length % max_length > 0) | (length == 0)).groupBy((length % max_length).alias("n")).count()
    histogram = {r["n"]: r["count"] for r in rest.collect()} | ({max_length: full} if full else {})
    return by_batch(tokens, partial(deal, kind=kind, boundaries=best_boundaries(histogram, buckets) if histogram else [0],
                                    max_length=max_length, batch_tokens=batch_tokens), SEQUENCES)

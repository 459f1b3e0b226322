"""Fingerprints of documents that tell what changed between two versions.

A fingerprint is an invertible Bloom lookup table over the digests of a
text's paragraphs: a few cells, to which each paragraph is added in three places.
Subtracting the fingerprint of another version cancels the paragraphs that both
have. What is left is peeled: a cell with a single paragraph names it, taking it
out of its other cells uncovers more. If too many paragraphs differ for the cells,
both versions are put into twice as many, until all of them come out.

A paragraph is a line. Long lines are cut further, after words that the text
itself chooses, so that an edit changes only the parts around it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from patent_lake.llm import arrays
from patent_lake.llm.tables import by_batch

# Cells of a fingerprint; each paragraph has one in every third of them.
CELLS = 12
PLACES = 3
# Long lines are cut after one in so many words on average.
WORDS_PER_PART = 8
_U = np.uint64
_CHECK = _U(0xD6E8FEB86659FD93)


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct digests of each text's paragraphs, and the text of each, in order."""
    data, offsets = arrays.flat_bytes(texts)
    begin, end, first_word = arrays.words(data, offsets)
    if not len(begin):
        return np.empty(0, _U), np.empty(0, np.int64)
    text = np.searchsorted(first_word, np.arange(len(begin)), side="right") - 1
    line = np.searchsorted(np.flatnonzero(data == 10), begin)
    chosen = arrays.mix(arrays.span_hashes(data, begin, end) ^ _CHECK) % _U(WORDS_PER_PART) == 0
    last = chosen | np.append((text[1:] != text[:-1]) | (line[1:] != line[:-1]), True)
    digests = arrays.span_hashes(data, begin[np.append(True, last[:-1])], end[last])
    text = text[last]
    order = np.lexsort((digests, text))
    digests, text = digests[order], text[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (text[1:] != text[:-1]))
    return digests[new], text[new]


def add(table: np.ndarray, digests: np.ndarray, rows: np.ndarray, times) -> None:
    """Add digests to the cells of their rows in ``table`` (row, cell and three
    fields: number, sum of digests, sum of check values; all modulo 2**64)."""
    width = table.shape[1] // PLACES
    times = np.broadcast_to(times, digests.shape).astype(np.int64).view(_U)
    check = arrays.mix(digests ^ _CHECK)
    for place in range(PLACES):
        cell = place * width + (arrays.mix(digests + _U(place + 1)) % _U(width)).astype(np.int64)
        for field, value in enumerate((times, digests * times, check * times)):
            np.add.at(table[:, :, field], (rows, cell), value)


def filled(digests: np.ndarray, rows: np.ndarray, n_rows: int, cells: int = CELLS) -> np.ndarray:
    table = np.zeros((n_rows, cells, PLACES), _U)
    add(table, digests, rows, 1)
    return table


def peeled(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests, their rows and signs (1: only in the first version, -1: only in
    the second), and which rows came out in full."""
    found = []
    while True:
        number = table[:, :, 0].view(np.int64)
        sign = np.where(np.abs(number) == 1, number, 0)
        digest, check = (table[:, :, field] * sign.view(_U) for field in (1, 2))
        row, cell = np.nonzero((sign != 0) & (check == arrays.mix(digest ^ _CHECK)))
        if not len(row):
            break
        # A digest may be alone in several of its cells.
        each = np.unique(np.stack([row.astype(_U), digest[row, cell], sign[row, cell].view(_U)]), axis=1)
        row, digest, sign = each[0].astype(np.int64), each[1], each[2].view(np.int64)
        add(table, digest, row, -sign)
        found.append((digest, row, sign))
    none = (np.empty(0, _U), np.empty(0, np.int64), np.empty(0, np.int64))
    return *(np.concatenate(x) for x in zip(none, *found)), ~table.any(axis=(1, 2))


def differences(first: tuple, second: tuple, n_rows: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The differing digests of two versions of ``n_rows`` texts, with their rows and signs.
    ``first`` and ``second`` are from ``paragraphs``, ``table`` is the difference of their fingerprints."""
    left, cells, found = np.arange(n_rows), table.shape[1], []
    while True:
        digests, rows, signs, whole = peeled(table)
        came_out = whole[rows]
        found.append((digests[came_out], left[rows[came_out]], signs[came_out]))
        left = left[~whole]
        if not len(left):
            return tuple(np.concatenate(x) for x in zip(*found))
        cells *= 2
        table = np.zeros((len(left), cells, PLACES), _U)
        for (digests, rows), times in ((first, 1), (second, -1)):
            again = np.isin(rows, left)
            add(table, digests[again], np.searchsorted(left, rows[again]), times)


def written(table: np.ndarray) -> list[str]:
    return [base64.b64encode(row.astype("<u8").tobytes()).decode() for row in table]


def per_row(digests: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=n_rows))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(digests[order].view(np.int64)))


def compare(batches: Iterator[pa.RecordBatch], others: Sequence[str], kept: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.in_slices(batches):
        n = len(batch)
        own = paragraphs(batch.column("text"))
        table = filled(*own, n)
        out = {c: batch.column(c) for c in kept} | {"fingerprint": written(table)}
        for other in others:
            theirs = paragraphs(batch.column(other))
            other_table = filled(*theirs, n)
            digests, rows, signs = differences(own, theirs, n, table - other_table)
            total = np.bincount(own[1], minlength=n) + np.bincount(theirs[1], minlength=n)
            out |= {f"{other}_fingerprint": written(other_table),
                    f"{other}_likeness": 1 - np.bincount(rows, minlength=n) / np.maximum(total, 1),
                    f"{other}_lost": per_row(digests[signs > 0], rows[signs > 0], n),
                    f"{other}_new": per_row(digests[signs < 0], rows[signs < 0], n)}
        yield pa.record_batch(out)


def compared(versions: DataFrame, others: Sequence[str]) -> DataFrame:
    """Compare ``text`` with the texts in the columns ``others``, row by row.

    In place of the texts, the result has ``fingerprint`` and for each other text X:
    ``X_fingerprint``, ``X_likeness`` (the share of both versions' paragraphs that the other
    one has as well; 1 if neither has any), ``X_lost`` and ``X_new`` (digests of the
    paragraphs that only ``text`` or only X has). All other columns stay, unless they
    have one of these names. Equal texts have equal fingerprints. Repeated
    paragraphs of a text count once; NULL counts as an empty text.
    """
    new = [T.StructField("fingerprint", T.StringType())]
    for x in others:
        new += [T.StructField(f"{x}_fingerprint", T.StringType()), T.StructField(f"{x}_likeness", T.DoubleType()),
                *(T.StructField(f"{x}_{c}", T.ArrayType(T.LongType())) for c in ("lost", "new"))]
    gone = {"text", *others, *(f.name for f in new)}
    kept = [f for f in versions.schema if f.name not in gone]
    rows = versions.select("text", *others, *(f.name for f in kept))
    return by_batch(rows, partial(compare, others=tuple(others), kept=[f.name for f in kept]), T.StructType(kept + new))

"""Texts of an Arrow batch as flat numpy arrays: bytes, words, rolling hashes
and the anchors that equal passages have in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_STEP = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _STEP + 4096)
_INVERSES = _powers(pow(_BASE, -1, 2**64), _STEP)

def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit number over all of its bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


# An odd number without pattern for each byte value.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | _U(1)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each text (one
    more at the end). NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def in_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones: each has about ``slice_bytes`` of
    ``text`` at most, or one row. Arrays with a number for each byte stay small
    that way, however long the texts of a batch are together."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (a run without ASCII white space,
    within one text), and the offset of each text in words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; starts and ends are both in order."""
    at_start, at_end = np.empty(len(starts), np.uint64), np.empty(len(ends), np.uint64)
    unshift = np.empty(len(starts), np.uint64)
    before, shift = _U(0), 1
    for a in range(0, len(data) + 1, _STEP):
        b = min(a + _STEP, len(data))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * _POWERS[:b - a], out=sums[1:])
        sums = sums * _U(shift) + before
        for bounds, out in ((starts, at_start), (ends, at_end)):
            i, j = np.searchsorted(bounds, (a, a + _STEP))
            out[i:j] = sums[bounds[i:j] - a]
            if bounds is starts:
                unshift[i:j] = _INVERSES[bounds[i:j] - a] * _U(pow(shift, -1, 2**64))
        before, shift = sums[-1], shift * pow(_BASE, _STEP, 2**64) % 2**64
    return mix((at_end - at_start) * unshift + (ends - starts).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:])
        have += step
    return h


def anchor_runs(units: np.ndarray, offsets: np.ndarray, window: int,
                gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each text by their anchor.

    ``units`` has a 64-bit value for each byte or word. A window is ``window``
    units in a row within one text; its anchor is the sub-sequence of
    ``gram`` units with the least hash, so equal windows have equal anchors
    wherever they stand. Returns, for each run of neighbouring windows with
    one anchor: the anchor's hash, first and last window start, and text, in order.
    """
    hashes, firsts, lasts = [], [], []
    n = len(units) - window + 1
    width = window - gram + 1
    for a in range(0, max(n, 0), _STEP):
        b = min(a + _STEP, n)
        part = units[a:b + window - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[:len(part)], out=sums[1:])
        grams = len(part) - gram + 1
        h = mix((sums[gram:] - sums[:-gram]) * _POWERS[::-1][:grams])
        least = _sliding_min((h & ~_U(0x1FFFF)) | np.arange(grams, dtype=np.uint64), width)
        at = (least & _U(0x1FFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        hashes.append(h[at[new]])
        firsts.append(new + a)
        lasts.append(np.append(new[1:], b - a) + a - 1)
    if not hashes:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), none, none, none
    h, first, last = map(np.concatenate, (hashes, firsts, lasts))
    # A run may reach over the end of a text: keep the windows inside one.
    text = np.searchsorted(offsets, first, side="right") - 1
    over = np.searchsorted(offsets, last, side="right") - 1
    if (more := np.flatnonzero(over > text)).size:
        times = over[more] - text[more]
        again = np.repeat(more, times)
        nth = np.arange(len(again)) - np.repeat(np.cumsum(times) - times, times) + 1
        h, first, last = (np.concatenate([x, x[again]]) for x in (h, first, last))
        text = np.concatenate([text, text[again] + nth])
    first = np.maximum(first, offsets[text])
    last = np.minimum(last, offsets[text + 1] - window)
    keep = np.flatnonzero(first <= last)
    keep = keep[np.argsort(first[keep], kind="stable")]
    return h[keep], first[keep], last[keep], text[keep]

"""Substring deduplication by merging Burrows-Wheeler transforms.

Each group of candidate passages is cut into shards, and each shard gets its
own transform. A merge then refines how the shards' suffixes interleave, one
character a round: the suffixes in their present order, dealt out by the
character before them, are in order by one character more. No suffix of
another shard is ever compared. The round in which two neighbours part gives
their common prefix, so what is still together after ``window`` rounds are the
repeated intervals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from patent_lake.llm.repeats import Unit, without_repeats

WINDOW_BYTES = 50
ANCHOR_BYTES = 20
SHARD_BYTES = 1 << 15


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard, and where each of its
    suffixes starts. The shard counts as a ring, and suffixes are told apart
    by their first ``depth`` characters."""
    ring = np.resize(text, len(text) + depth)
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(ring, depth)[:len(text)])
    starts = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    return text[starts - 1], starts


def interleave(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of several shards.

    Returns the suffixes in merged order, numbered through the shards, and the
    length of the prefix that each shares with the one before it (``depth`` if
    at least that long).
    """
    symbols = np.concatenate(transforms)
    # The suffix that starts one character earlier: the shards' own order of
    # suffixes gives its number.
    earlier = np.empty(len(symbols), np.int32)
    base = 0
    for t in transforms:
        earlier[base + np.argsort(t, kind="stable")] = np.arange(base, base + len(t), dtype=np.int32)
        base += len(t)
    merged = np.arange(len(symbols), dtype=np.int32)
    common = np.full(len(symbols), depth, np.int32)
    common[:1] = 0
    parted = common < depth
    for length in range(depth):
        before = symbols[merged]
        order = np.argsort(before, kind="stable")
        block, before = np.cumsum(parted, dtype=np.int32)[order], before[order]
        merged = earlier[merged[order]]
        apart = np.append(True, (block[1:] != block[:-1]) | (before[1:] != before[:-1]))
        common[apart & ~parted] = length
        parted = apart
        if parted.all():
            break
    return merged, common


def smallest_owner(passages: list[bytes], owner: np.ndarray, window: int) -> np.ndarray:
    """For each window of each passage, the least owner of a passage that has
    the same window."""
    # Characters count from 1, and 0 ends each passage.
    lengths = np.array([len(p) + 1 for p in passages])
    text = np.frombuffer(b"\xff".join(passages) + b"\xff", np.uint8) + np.uint8(1)
    shards = shard_texts(text, lengths)
    found = [transform(t, window) for t in shards]
    merged, common = interleave([t for t, _ in found], window)
    base = np.cumsum([0] + [len(t) for t in shards[:-1]])
    at = np.concatenate([s + b for (_, s), b in zip(found, base)])[merged]
    ends = np.repeat(np.cumsum(lengths), lengths)
    whole = ends - np.arange(len(text)) > window
    holder = np.where(whole, np.repeat(owner, lengths), np.iinfo(np.int64).max)[at]
    starts = np.flatnonzero(common < window)
    least = np.empty(len(text), np.int64)
    least[at] = np.repeat(np.minimum.reduceat(holder, starts), np.diff(np.append(starts, len(text))))
    return least[whole]


def shard_texts(text: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Cut between passages into shards of about ``SHARD_BYTES``."""
    ends = np.cumsum(lengths)
    last = np.flatnonzero(np.diff(ends // SHARD_BYTES, append=-1))
    return np.split(text, ends[last][:-1])


def deduplicated(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Remove from each document every byte covered by a string of ``window``
    bytes that also starts in a document with a smaller ``doc_id``.

    Returns a row per row of ``docs``: ``doc_id``, ``n_units`` (its bytes),
    ``spans`` (the removed runs) and ``kept`` (the remaining bytes, which may
    end within a character). Only ``doc_id`` and ``text`` are read. A NULL
    text counts as empty; rows without ``doc_id`` come after all others and
    are never a source; rows that share a ``doc_id`` don't affect each other.
    """
    return without_repeats(docs, Unit(False, window, anchor), smallest_owner)

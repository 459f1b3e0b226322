"""Find and remove passages that an earlier document holds already.

The two substring deduplication operators share these steps; they differ in
how they compare the passages of one group (``Compare``):

1. Windows are grouped by anchor (see ``arrays.anchor_runs``). Anchors seen in
   one document only can't start a repeat, and drop out.
2. The passages around the remaining anchors are dealt to groups by anchor,
   so equal windows meet. Equal passages of one batch are joined beforehand:
   only the copy in the smallest document travels on.
3. In each group, ``Compare`` gives the smallest document of each window.
4. Each document drops what an earlier one covers.

No step holds more than a batch, a group of bounded size or one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm import arrays
from patent_lake.llm.tables import by_batch, group_count, id_back, id_or_last, text_key, text_or_empty

# Text per group: its anchors take about as much memory as this.
GROUP_BYTES = 16 << 20
# Units of distinct passages compared at once.
COMPARED_UNITS = 1 << 17

# (passages, smallest document of each, window) -> smallest document of each
# window, passage after passage.
Compare = Callable[[list, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Unit:
    """What a window counts: bytes, or words."""

    by_word: bool
    window: int
    gram: int

    def runs(self, texts: pa.Array):
        """Anchor runs of the texts, and the byte span of every unit."""
        data, offsets = arrays.flat_bytes(texts)
        if not self.by_word:
            return arrays.anchor_runs(arrays.byte_values(data), offsets, self.window, self.gram), data, offsets, None
        starts, ends, offsets = arrays.words(data, offsets)
        units = arrays.span_hashes(data, starts, ends)
        return arrays.anchor_runs(units, offsets, self.window, self.gram), data, offsets, (starts, ends)


PACKED = "group long, rows binary"


def packed(group: np.ndarray, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row for each group, which holds the group's rows as compressed
    Arrow data: far smaller in a shuffle than a row each."""
    order = np.argsort(group, kind="stable")
    rows, group = pa.record_batch(columns).take(pa.array(order)), group[order]
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    parts = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)]):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows.slice(a, b - a))
        parts.append(out.getvalue().to_pybytes())
    return pa.record_batch({"group": group[cuts], "rows": pa.array(parts, pa.binary())})


def unpacked(group: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(part.as_buffer()).read_all() for part in group.column("rows"))


def deal(key: np.ndarray, holder: np.ndarray, groups: int) -> np.ndarray:
    """A group for each (key, holder) pair of a batch, sorted by key, so that
    keys with several holders can be told from the others.

    Two holders are enough to prove a key to its group. The others of a batch
    go, as already proven, to groups chosen by holder (numbers from ``groups``
    on), so a common key never gathers in one group.
    """
    place = np.arange(len(key))
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(nth < 2, (key % np.uint64(groups)).astype(np.int64), groups + holder % groups)


def short(anchor: np.ndarray) -> np.ndarray:
    """Half of an anchor's hash. Within a group that is enough: a chance match
    only adds a passage to compare."""
    return (anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)


def find_anchors(batches: Iterator[pa.RecordBatch], unit: Unit, groups: int) -> Iterator[pa.RecordBatch]:
    """Distinct (anchor, document) pairs of each batch, dealt to groups."""
    for batch in batches:
        (anchor, _, _, text), *_ = unit.runs(batch.column("text"))
        doc = batch.column("doc_id").to_numpy()[text]
        order = np.lexsort((doc, anchor))
        anchor, doc = anchor[order], doc[order]
        keep = np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))[:len(anchor)]
        anchor, doc = anchor[keep], doc[keep]
        yield packed(deal(anchor, doc, groups), {"anchor": short(anchor), "doc_id": doc})


def repeated_anchors(group: pa.Table, groups: int) -> pa.Table:
    """The (document, anchor) pairs whose anchor has several documents."""
    rows = unpacked(group)
    if group.column("group")[0].as_py() >= groups:
        return rows.select(["doc_id", "anchor"])
    anchor, doc = rows.column("anchor").to_numpy(), rows.column("doc_id").to_numpy()
    order = np.lexsort((doc, anchor))
    anchor, doc = anchor[order], doc[order]
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    ends = np.append(starts[1:], len(anchor))
    keep = np.repeat(doc[starts] != doc[ends - 1], ends - starts)
    return pa.table({"doc_id": doc[keep], "anchor": anchor[keep]})


def cut_passages(batches: Iterator[pa.RecordBatch], unit: Unit, groups: int) -> Iterator[pa.RecordBatch]:
    """The passages around each document's repeated anchors.

    A passage that a text holds several times travels once. One that a smaller
    document of the batch has as well is covered for certain: it travels
    without its text, in a group chosen by document.
    """
    for batch in batches:
        wanted = batch.column("anchors")
        batch = batch.filter(wanted.is_valid())
        if not batch.num_rows:
            continue
        (anchor, first, last, text), data, offsets, spans = unit.runs(batch.column("text"))
        wanted = batch.column("anchors")
        pairs = wanted.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
        row = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        salt = arrays.mix(np.arange(len(wanted), dtype=np.uint64))
        keep = np.isin(short(anchor).astype(np.uint64) ^ salt[text], pairs ^ salt[row])
        anchor, first, last, text = anchor[keep], first[keep], last[keep], text[keep]
        doc, keys = batch.column("doc_id").to_numpy()[text], batch.column("text_key").to_numpy()
        begin, end = (first, last + unit.window) if spans is None else (spans[0][first], spans[1][last + unit.window - 1])
        same = arrays.span_hashes(data, begin, end)
        order = np.lexsort((first, text, doc, same))
        anchor, first, last, text, doc, begin, end, same = (
            x[order] for x in (anchor, first, last, text, doc, begin, end, same))
        start, length = first - offsets[text], last - first + unit.window
        new = np.flatnonzero(np.append(True, same[1:] != same[:-1])[:len(same)])
        known = np.repeat(doc[new], np.diff(np.append(new, len(same)))) < doc
        apart = np.append(True, (same[1:] != same[:-1]) | (text[1:] != text[:-1]))[:len(same)]
        row = np.flatnonzero(apart & ~known)
        places = np.append(0, np.cumsum(~known))[np.append(row, len(known))].astype(np.int32)
        raw = data.tobytes()
        passages = [raw[a:b] for a, b in zip(begin[row].tolist(), end[row].tolist())]
        yield packed((anchor[row] % np.uint64(groups)).astype(np.int64), {
            "anchor": pa.array(short(anchor)[row]), "doc_id": pa.array(doc[row]), "text_key": pa.array(keys[text[row]]),
            "starts": pa.ListArray.from_arrays(places, pa.array(start[~known], pa.int32())),
            "passage": pa.array([b" ".join(p.split()) for p in passages] if unit.by_word else passages, pa.binary())})
        doc, key, start, length = joined(doc[known], keys[text[known]], start[known], length[known])
        yield packed(groups + doc % groups, {"doc_id": doc, "text_key": key, "start": start.astype(np.int32),
                                             "length": length.astype(np.int32)})


def joined(doc: np.ndarray, key: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of each text as few as possible: those that touch become one."""
    order = np.lexsort((start, key, doc))
    doc, key, start, length = (x[order].astype(np.int64) for x in (doc, key, start, length))
    text = np.cumsum((np.diff(doc, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0)) << 32
    reach = np.maximum.accumulate(text + start + length)
    new = np.flatnonzero(np.append(True, (text + start)[1:] > reach[:-1])[:len(doc)])
    last = np.append(new[1:], len(doc))[:len(new)] - 1
    return doc[new], key[new], start[new], (reach[last] - text[new] - start[new])


def covered_spans(group: pa.Table, unit: Unit, groups: int, compare: Compare) -> pa.Table:
    """The spans of each passage that a smaller document covers."""
    proven = group.column("group")[0].as_py() >= groups
    group = unpacked(group)
    if proven:
        return group
    group = group.sort_by("anchor")
    anchor, doc, key = (group.column(c).to_numpy() for c in ("anchor", "doc_id", "text_key"))
    starts = group.column("starts").combine_chunks()
    times = starts.value_lengths().to_numpy()
    starts, from_start = starts.flatten().to_numpy(), np.cumsum(times) - times
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(p, len(number)) for p in group.column("passage").to_pylist()])
    passages = [p.split() if unit.by_word else p for p in number]
    owner = np.full(len(passages), np.iinfo(np.int64).max)
    np.minimum.at(owner, which, doc)
    anchor_of = np.empty(len(passages), np.int64)
    anchor_of[which] = anchor
    windows = np.array([len(p) for p in passages]) - unit.window + 1
    # Equal windows have one anchor: a passage alone with its anchor has no
    # window in common with others, and parts can end where an anchor does.
    least = np.repeat(owner, windows)
    first_window = np.cumsum(windows) - windows
    bounds = np.flatnonzero(np.append(True, anchor_of[1:] != anchor_of[:-1]))
    part: list[int] = []
    size = 0
    for a, b in zip(bounds.tolist(), [*bounds[1:].tolist(), len(passages)]):
        if b - a > 1:
            part.extend(range(a, b))
            size += sum(map(len, passages[a:b]))
        if part and (size >= COMPARED_UNITS or b == len(passages)):
            count = windows[part]
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            least[np.repeat(first_window[part], count) + inner] = compare([passages[i] for i in part], owner[part], unit.window)
            part, size = [], 0
    # Windows of every occurrence, and the runs of those that are covered.
    count = windows[which]
    shift = np.repeat(np.cumsum(count) - count, count)
    offset = np.arange(len(shift)) - shift
    row = np.repeat(np.arange(len(which)), count)
    covered = least[first_window[which[row]] + offset] < doc[row]
    row, offset = row[covered], offset[covered]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1))
    size = np.diff(np.append(new, len(row)))
    row, offset, size = row[new], offset[new], size + unit.window - 1
    # Each run stands at every place of its passage.
    again = np.repeat(np.arange(len(row)), times[row])
    nth = np.arange(len(again)) - np.repeat(np.cumsum(times[row]) - times[row], times[row])
    place = starts[from_start[row[again]] + nth] + offset[again]
    doc, key, start, length = joined(doc[row[again]], key[row[again]], place, size[again])
    return pa.table({"doc_id": doc, "text_key": key, "start": start.astype(np.int32), "length": length.astype(np.int32)})


def merged(spans: list[dict] | None, text_key: int) -> list[dict]:
    """The spans of one text as disjoint runs, in order."""
    runs: list[dict] = []
    for a, b in sorted((s["start"], s["start"] + s["length"]) for s in spans or () if s["text_key"] == text_key):
        if runs and a <= runs[-1]["end"]:
            runs[-1]["end"] = max(b, runs[-1]["end"])
        else:
            runs.append({"start": a, "end": b})
    return runs


def drop_spans(batches: Iterator[pa.RecordBatch], by_word: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, removed, kept = [], [], []
        for text, spans, key in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column("spans").to_pylist(), batch.column("text_key").to_pylist()):
            units = text.split() if by_word else text
            runs = merged(spans, key)
            bounds = [0, *(x for run in runs for x in (run["start"], run["end"])), len(units)]
            parts = [units[a:b] for a, b in zip(bounds[::2], bounds[1::2])]
            size.append(len(units))
            removed.append(runs)
            kept.append(b" ".join(w for p in parts for w in p) if by_word else b"".join(parts))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_units": pa.array(size, pa.int64()),
            "spans": pa.array(removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
            "kept": pa.array(kept, pa.binary())})


def without_repeats(docs: DataFrame, unit: Unit, compare: Compare) -> DataFrame:
    """``doc_id, n_units, spans, kept`` of every row of ``docs``, without the
    units that documents with a smaller ``doc_id`` cover."""
    texts = docs.select(id_or_last(), text_or_empty(), text_key())
    groups = group_count(texts, GROUP_BYTES)
    pairs = (by_batch(texts, partial(find_anchors, unit=unit, groups=groups),
                      PACKED)
             .groupBy("group")
             .applyInArrow(lambda group: repeated_anchors(group, groups), "doc_id long, anchor int"))
    wanted = pairs.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    # Both joins deal the texts out by doc_id alone, so Spark shuffles them once.
    spans = (texts.join(wanted, "doc_id", "left")
             .mapInArrow(partial(cut_passages, unit=unit, groups=groups), PACKED)
             .groupBy("group")
             .applyInArrow(lambda group: covered_spans(group, unit, groups, compare),
                           "doc_id long, text_key long, start int, length int"))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "start", "length")).alias("spans"))
    return (texts.join(spans, "doc_id", "left")
            .mapInArrow(partial(drop_spans, by_word=unit.by_word),
                        "doc_id long, n_units long, spans array<struct<start int, end int>>, kept binary")
            .withColumn("doc_id", id_back()))

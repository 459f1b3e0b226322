"""Near duplicates: a similarity join over word shingles.

Two documents link if their shingle sets have a Jaccard similarity of at least
``percent`` per cent. With all shingles in one global order, rare ones first,
similar sets share at least ``k`` shingles among the first
``n - ceil(n * percent / 100) + k`` of each, for any ``k``. Documents whose
first shingles are common would meet many candidates, so their prefix is
longer and asks for more matches.

Large groups of near copies never pair up in full. Each shingle's most central
document (the one with the fewest rare shingles before it) is compared with the
others first; after that, only documents of different components are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patent_lake.llm import arrays
from patent_lake.llm.components import components
from patent_lake.llm.line_frequency import lower
from patent_lake.llm.repeats import GROUP_BYTES, PACKED, deal, packed, unpacked
from patent_lake.llm.tables import (NO_ID, by_batch, group_count, id_back, id_or_last, keep_rows, settled, text_key,
                                     text_or_empty, texts_of)

# The order of shingles comes from counts in this many cells (4 bytes each on the driver and
# in each Python worker), whatever the number of shingles. With few cells, shingles of
# near copies hide among unique ones, and every two of the copies become candidates.
SKETCH_BITS = 22
BLOCK_BITS = 16
MOST_MATCHES = 3
PARITY_BITS = 256
# Candidates that a document may expect for each further match it asks for.
CANDIDATES = 100


def shingles_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, the shingle that starts at each (over the ends of
    texts as well), and the offset of each text; all as 64-bit hashes."""
    data, offsets = arrays.flat_bytes(texts)
    begin, end, offsets = arrays.words(data, offsets)
    words = arrays.span_hashes(lower(data), begin, end)
    hashes = words[size - 1:]
    for k in range(size - 2, -1, -1):
        hashes = words[k:k + len(hashes)] + arrays.mix(hashes)
    return words, arrays.mix(hashes), offsets


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, in order. A text with fewer than
    ``size`` words has all of them as one shingle."""
    words, hashes, offsets = shingles_of(texts, size)
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        if b - a >= size:
            one = np.sort(hashes[a:b - size + 1])
            yield one[np.append(True, one[1:] != one[:-1])]
        else:
            whole = np.full(int(b > a), b - a, np.uint64)
            for k in range(a, b):
                whole = arrays.mix(whole + words[k])
            yield whole


def cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def count_cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each cell, in compressed blocks of cells."""
    cells = np.zeros(1 << SKETCH_BITS, np.uint32)
    for batch in arrays.in_slices(batches):
        np.add.at(cells, cell(shingles_of(batch.column("text"), size)[1]), np.uint32(1))
    blocks = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in cells.reshape(-1, 1 << BLOCK_BITS)]
    yield pa.record_batch({"block": pa.array(range(len(blocks)), pa.int32()), "counts": pa.array(blocks, pa.binary())})


def block_counts(counts: pa.Scalar) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts.as_buffer(), 4 << BLOCK_BITS, "zstd"), np.uint32)


def add_blocks(key: tuple, parts: pa.Table) -> pa.Table:
    """The counts of one block of cells over all partitions. They stop short of overflowing."""
    total = np.zeros(1 << BLOCK_BITS, np.uint64)
    for part in parts.column("counts"):
        total += block_counts(part)
    total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table({"block": [key[0]], "counts": pa.array([pa.compress(total.tobytes(), "zstd", asbytes=True)], pa.binary())},
                    schema=parts.schema)


def prefix_length(n, percent: int):
    """Shingles of a set of ``n`` of which a similar set has one at least."""
    return n - (n * percent + 99) // 100 + 1


def prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in arrays.in_slices(batches):
        sizes, keys, firsts, parities = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), size):
            n = len(shingles)
            # Shingles are in order already, and stay so within a count.
            rank = np.argsort(cells[cell(shingles)], kind="stable")
            sizes.append(n)
            keys.append(set_key(shingles))
            parities.append(parity(shingles))
            firsts.append(shingles[rank[:prefix_length(n, percent) + MOST_MATCHES - 1]] if n else shingles)
        ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
            "parity": pa.array(parities, pa.list_(pa.int64())),
            "prefix": pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*firsts, np.empty(0, np.uint64)]).view(np.int64)))})


def deal_shingles(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, dealt to groups by shingle."""
    for batch in batches:
        prefix = batch.column("prefix")
        times = prefix.value_lengths().to_numpy(zero_copy_only=False)
        which = np.repeat(np.arange(len(times)), times)
        at = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        shingle = prefix.flatten().to_numpy(zero_copy_only=False)
        row, n = (batch.column(c).to_numpy()[which] for c in ("row", "n"))
        order = np.argsort(shingle, kind="stable")
        shingle, row, n, at = shingle[order], row[order], n[order], at[order]
        yield packed(deal(shingle.view(np.uint64), row, groups),
                     {"shingle": shingle, "row": row, "n": n.astype(np.int32), "at": at.astype(np.int32)})


def shared_shingles(group: pa.Table, groups: int) -> pa.Table:
    """The rows whose shingle several sets have."""
    rows = unpacked(group)
    if group.column("group")[0].as_py() >= groups:
        return rows
    _, which, count = np.unique(rows.column("shingle").to_numpy(), return_inverse=True, return_counts=True)
    return rows.filter(pa.array(count[which] > 1))


def set_key(shingles: np.ndarray) -> bytes:
    """The same for equal sets only."""
    return np.array([len(shingles), shingles.sum(), arrays.mix(shingles).sum()], np.uint64).tobytes()


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set falls into each of ``PARITY_BITS`` classes, as 64-bit
    numbers. Each class that differs between two sets takes a shingle that only one of them has."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The whole sets of the rows whose text has the set that they ask for."""
    for batch in arrays.in_slices(batches):
        found = [(row, s) for row, key, s in zip(batch.column("row").to_pylist(), batch.column("set_key").to_pylist(),
                                                 shingle_sets(batch.column("text"), size)) if set_key(s) == key]
        ends = np.cumsum([0, *(len(s) for _, s in found)]).astype(np.int32)
        flat = np.concatenate([*(s for _, s in found), np.empty(0, np.uint64)]).view(np.int64)
        yield pa.record_batch({"row": pa.array([row for row, _ in found], pa.int64()),
                               "shingles": pa.ListArray.from_arrays(ends, pa.array(flat))})


def similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose whole sets are similar enough."""
    pairs = settled(pairs)
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    wanted = settled(nodes.join(rows, "row").select("doc_id", "row", "set_key"))
    sets = settled(texts_of(texts, wanted).select("row", "set_key", "text")
                   .mapInArrow(partial(full_sets, size=size), "row long, shingles array<long>"))
    left, right = (sets.select(F.col("row").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (left.join(pairs, "a").join(right, "b")
            .filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def may_match(percent: int, matches: Column) -> Column:
    """Whether a shared shingle at places ``at`` and ``at_b`` of sets of ``n``
    and ``n_b`` can be one of the first ``matches`` that similar sets share."""
    common = F.ceil((F.col("n") + F.col("n_b")) * percent / (100 + percent)) - matches + 1
    return ((100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
            & (F.col("n") - F.col("at") >= common) & (F.col("n_b") - F.col("at_b") >= common))


def may_be_similar(percent: int) -> Column:
    """Whether two sets can be similar by their sizes and parities."""
    differing = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_BITS // 64))
    total = F.col("n") + F.col("n_b")
    return differing <= total - 2 * F.ceil(total * percent / (100 + percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to), ``stays``
    (true for the first row of a component) and ``text_key``.

    Words are lower-cased (A to Z) and end at ASCII white space. Texts without
    words, NULL ones among them, link with nothing. Rows without ``doc_id``
    come last and give NULL where no other row is in their component.
    """
    texts = docs.select(id_or_last(), text_or_empty(), text_key())
    counted = (by_batch(texts, partial(count_cells, size=size), "block int, counts binary")
               .groupBy("block").applyInArrow(add_blocks, "block int, counts binary").toArrow())
    cells = np.zeros(1 << SKETCH_BITS, np.uint32)
    for block, counts in zip(counted.column("block").to_pylist(), counted.column("counts")):
        cells[block << BLOCK_BITS:(block + 1) << BLOCK_BITS] = block_counts(counts)
    rows = settled(texts.mapInArrow(partial(prefixes, size=size, percent=percent, cells=cells),
                                    "doc_id long, text_key long, n long, set_key binary, parity array<long>, prefix array<long>")
                   .withColumn("row", F.monotonically_increasing_id()))

    # Equal sets are one node: their first row.
    first = F.min(F.struct("doc_id", "row", "n", "prefix", "parity")).alias("first")
    nodes = settled(rows.filter("n > 0").groupBy("set_key").agg(first).select("set_key", "first.*"))
    groups = group_count(texts, GROUP_BYTES)
    shared = settled(nodes.mapInArrow(partial(deal_shingles, groups=groups), PACKED)
                     .groupBy("group").applyInArrow(lambda group: shared_shingles(group, groups),
                                                    "shingle long, row long, n int, at int"))
    nodes = nodes.drop("prefix", "n")
    shared = settled(shared.join(shared.groupBy("shingle").agg(F.count("*").alias("sets")), "shingle"))
    expected = F.sum(F.when(F.col("at") < prefix_length_column(percent), F.col("sets")).otherwise(0))
    matches = F.least(1 + F.floor(expected / CANDIDATES), F.lit(MOST_MATCHES), F.ceil(F.first("n") * percent / 100))
    asked = shared.groupBy("row").agg(matches.cast("int").alias("matches"))
    centre = shared.groupBy("shingle").agg(F.min(F.struct("at", "row", "n")).alias("c"))
    centre = centre.select("shingle", F.col("c.at").alias("at_b"), F.col("c.row").alias("b"), F.col("c.n").alias("n_b"))
    spokes = (shared.join(centre, "shingle").filter(F.col("row") != F.col("b"))
              .filter(may_match(percent, F.lit(MOST_MATCHES))).select(F.col("row").alias("a"), "b").distinct())
    links = settled(similar(spokes, nodes, texts, size, percent))
    part = components(links)

    # Pairs of different components: one of the two isn't in the centre's.
    asked = asked.join(nodes.select("row", "parity"), "row")
    placed = (shared.join(asked, "row").join(part, F.col("row") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "row")).drop("node"))
    placed = settled(placed)
    main = placed.join(centre.select("shingle", F.col("b").alias("row")), ["shingle", "row"])
    main = main.select("shingle", F.col("component").alias("main"))
    others = placed.join(main, "shingle").filter("component != main")
    second = others.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("row", "n", "at", "matches", "component", "parity")))
    need = F.greatest("matches", "matches_b")
    near = [F.col("at") < prefix_length_column(percent) + need - 1,
            F.col("at_b") < prefix_length_column(percent, "n_b") + need - 1]
    pairs = (placed.join(second, "shingle").filter(F.col("component") != F.col("component_b"))
             .filter(may_match(percent, need) & near[0] & near[1] & may_be_similar(percent))
             .select(F.least("row", "row_b").alias("a"), F.greatest("row", "row_b").alias("b"), "shingle", need.alias("need"))
             .distinct().groupBy("a", "b").agg(F.count("*").alias("found"), F.first("need").alias("need"))
             .filter("found >= need").select("a", "b"))
    # The new links join whole components.
    more = similar(pairs, nodes, texts, size, percent)
    of = {c: placed.select(F.col("row").alias(c), F.col("component").alias(f"of_{c}")).distinct() for c in "ab"}
    more = components(more.join(of["a"], "a").join(of["b"], "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    more = more.select(F.col("node").alias("component"), F.col("component").alias("whole"))

    named = (nodes.join(part, F.col("row") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "row")).join(more, "component", "left")
             .select("set_key", F.struct("doc_id", "row").alias("first"), F.coalesce("whole", "component").alias("component")))
    first = named.groupBy("component").agg(F.min("first").alias("of_all"))
    named = named.join(first, "component").select("set_key", "of_all")
    of_all = F.when(F.col("n") == 0, F.struct("doc_id", "row")).otherwise(F.col("of_all"))
    return (rows.join(named, "set_key", "left").withColumn("of_all", of_all)
            .select(id_back(), F.col("n").alias("n_shingles"),
                    F.when(F.col("of_all.doc_id") != NO_ID, F.col("of_all.doc_id")).alias("component_id"),
                    (F.col("row") == F.col("of_all.row")).alias("stays"), "text_key"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that come first in their component, with all columns."""
    return keep_rows(docs, near_duplicates(docs, size, percent).filter("stays"))


def prefix_length_column(percent: int, n: str = "n") -> Column:
    return F.col(n) - F.ceil(F.col(n) * percent / 100) + 1

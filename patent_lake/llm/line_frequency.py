"""Quality rules for texts, and lines that too many documents of a host share.

Each text is measured once, into counts and a hash for each of its lines. A
line counts once for each different text of a host, so copies of one text
don't make its lines frequent. Lines above the limit are boilerplate: they go,
and documents of which too little is left go as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm import arrays
from patent_lake.llm.tables import by_batch, id_or_last, keyed, settled, text_key

MIN_WORDS = 50
# Share of words in repeated three-word windows, in per cent.
MAX_REPEATED = 50
# A line is boilerplate in more than this many texts of a host. The number doesn't
# rise with the host: a licence can stand in one of a hundred texts of any host.
LINE_TEXTS = 20
# A document stays if boilerplate leaves it this share of its words.
MIN_LEFT = 0.5

MEASURES = ("doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, lines array<struct<hash long, n_words int>>")


def lines_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each line (split at newlines), and its text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    # A text that follows a final newline starts where the last line of the text before ends.
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    return starts, ends, text


def normal_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each run of words (numbers from ``first`` up to ``last``)."""
    place = np.arange(len(words)) - np.repeat(first, last - first)
    sums = np.append(np.uint64(0), np.cumsum(arrays.mix(words + arrays.mix(place.astype(np.uint64)))))
    return arrays.mix(sums[last] - sums[first])


def lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def repeated(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which values occur more than once in their group."""
    _, which, count = np.unique(arrays.mix(values) ^ arrays.mix(group.astype(np.uint64)),
                                return_inverse=True, return_counts=True)
    return count[which] > 1


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.in_slices(batches):
        data, offsets = arrays.flat_bytes(batch.column("text"))
        n = len(batch)
        begin, end, word_offsets = arrays.words(data, offsets)
        words = arrays.span_hashes(data, begin, end)
        word_text = np.repeat(np.arange(n), np.diff(word_offsets))

        def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(flags))
            return sums[at[1:]] - sums[at[:-1]]

        # Three-word windows that stand in a text twice or more.
        triples = np.flatnonzero(word_text[2:] == word_text[:-2]) if len(words) > 2 else np.empty(0, np.int64)
        hashes = words[triples] + arrays.mix(words[triples + 1] + arrays.mix(words[triples + 2]))
        again = triples[repeated(hashes, word_text[triples])]
        in_repeat = np.zeros(len(words), bool)
        for k in range(3):
            in_repeat[again + k] = True

        starts, ends, line_text = lines_of(data, offsets)
        first, last = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
        filled = last > first
        starts, ends, line_text, first, last = (x[filled] for x in (starts, ends, line_text, first, last))
        raw = arrays.mix(arrays.span_hashes(data, starts, ends)) ^ arrays.mix(line_text.astype(np.uint64))
        _, earliest = np.unique(raw, return_index=True)
        later = np.ones(len(raw), bool)
        later[earliest] = False
        line_offsets = np.searchsorted(line_text, np.arange(n + 1))
        folded = arrays.span_hashes(lower(data), begin, end)
        lines = pa.StructArray.from_arrays(
            [pa.array(normal_hashes(folded, first, last).view(np.int64)), pa.array((last - first).astype(np.int32))],
            ["hash", "n_words"])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "host": batch.column("host"),
            "text_key": batch.column("text_key"),
            "n_words": np.diff(word_offsets),
            "word_chars": per_text(~arrays.is_space(data) & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": per_text(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), offsets),
            "n_dup_lines": per_text(later, line_offsets), "n_repeat_words": per_text(in_repeat, word_offsets),
            "lines": pa.ListArray.from_arrays(line_offsets.astype(np.int32), lines)})


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures of every row of ``docs``, ``base_failed``, ``kept``, and
    ``boilerplate`` (the hashes of its lines above the limit, or NULL).

    ``host`` names the column of the site that a document comes from; rows
    without one are a host of their own. A NULL text has no words or lines.
    The rows needn't have different ids. ``row`` tells them apart.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key(), F.col(host).cast("string").alias("host"))
    measured = settled(by_batch(rows, measure, MEASURES).withColumn("host", F.coalesce("host", F.lit("")))
                       .withColumn("row", F.monotonically_increasing_id()))
    texts = measured.select("host", "text_key", F.array_distinct("lines.hash").alias("hashes"))
    frequent = (texts.groupBy("host", "text_key").agg(F.first("hashes").alias("hashes"))
                .select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash").count()
                .filter(F.col("count") > LINE_TEXTS).select("host", "hash"))
    found = (measured.select("row", "host", F.inline("lines").alias("hash", "line_words"))
             .join(frequent, ["host", "hash"])
             .groupBy("row").agg(F.sum("line_words").alias("gone"), F.collect_set("hash").alias("boilerplate")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    return (measured.drop("lines").join(found, "row", "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= MIN_LEFT * F.col("n_words"))))


def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the lines whose hash is in the last column."""
    for batch in arrays.in_slices(batches):
        data, offsets = arrays.flat_bytes(batch.column("text"))
        starts, ends, text = lines_of(data, offsets)
        begin, end, _ = arrays.words(data, offsets)
        first, last = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
        filled = np.flatnonzero(last > first)
        hashes = np.zeros(len(starts), np.int64)
        hashes[filled] = normal_hashes(arrays.span_hashes(lower(data), begin, end), first[filled], last[filled]).view(np.int64)
        line_offsets = np.searchsorted(text, np.arange(len(batch) + 1))
        texts = batch.column("text").to_pylist()
        for i, gone in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            if gone:
                a, b = line_offsets[i], line_offsets[i + 1]
                drop = np.isin(hashes[a:b], gone) & (last > first)[a:b]
                texts[i] = "\n".join(x for x, d in zip(texts[i].split("\n"), drop) if not d)
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns([batch.schema.names[-1]])


def without_boilerplate(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with all of their columns, and without
    the lines that are above the limit. ``n_chars``, where there is one,
    follows the new text."""
    passed = (judged(docs, host).filter("kept").groupBy(id_or_last(), "text_key", "host")
              .agg(F.first("boilerplate").alias("boilerplate")))
    rows = keyed(docs).withColumn("host", F.coalesce(F.col(f"row.`{host}`").cast("string"), F.lit("")))
    # The lines to drop come last, under a name that no other column has.
    last = max(docs.columns, key=len) + "_boilerplate"
    found = rows.join(passed, ["doc_id", "text_key", "host"]).select("row.*", F.col("boilerplate").alias(last))
    left = found.mapInArrow(drop_lines, docs.schema)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left

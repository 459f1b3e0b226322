"""Exact deduplication by merging sorted runs of digests.

Each input partition makes one run: its digests in order, with the smallest
document of each. Slots (as many as there are runs) then exchange runs in
rounds. In a round, each slot merges runs of ``FAN`` slots and takes over one
digit of its number from the digest, so after the last round a digest's slot
depends on the digest alone. A digest that a third of all documents share
arrives as at most ``FAN`` rows a slot, whatever the round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm.tables import NO_ID, id_back, id_or_last, keep_rows, settled, text_key, text_or_empty

FAN = 8
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def merge_runs(runs: DataFrame, slots: int) -> DataFrame:
    """One row for each ``digest``: ``first`` (the smallest) and ``group_size``.

    ``runs`` has ``digest``, ``check`` and ``first``. The check is compared as
    well, so texts that had one digest by chance would stay apart.
    """
    runs = runs.select("digest", "check", "first", F.lit(1).cast("long").alias("group_size"),
                       F.spark_partition_id().cast("long").alias("slot"))
    step = 1
    while True:
        digit = F.pmod(F.floor(F.abs(F.col("check") % 2**40) / step), F.lit(FAN))
        old = F.floor(F.col("slot") / step) % FAN
        runs = (runs.withColumn("slot", (F.col("slot") + (digit - old) * step).cast("long"))
                .groupBy("slot", "digest", "check")
                .agg(F.min("first").alias("first"), F.sum("group_size").alias("group_size")))
        step *= FAN
        if step >= slots:
            return runs.drop("slot")


def copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that
    stays for it), ``group_size``, ``kept``, and ``digest``, the SHA-256 of the
    text with each run of ASCII white space as one space.

    NULL text counts as empty. Of equal texts the smallest ``doc_id`` stays; a
    row without ``doc_id`` comes last, and of repeated rows one stays.
    """
    text = F.regexp_replace(text_or_empty(), WHITE_SPACE, " ")
    digests = docs.select(id_or_last(), text_key(), text.alias("text")).select(
        "doc_id", "text_key", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("check"))
    digests = settled(digests.withColumn("row", F.monotonically_increasing_id()))
    digests = digests.withColumn("first", F.struct("doc_id", "row"))
    groups = merge_runs(digests, digests.rdd.getNumPartitions())
    joined = digests.drop("first").join(groups, ["digest", "check"])
    return joined.select(id_back(), F.when(F.col("first.doc_id") != NO_ID, F.col("first.doc_id")).alias("keep_id"),
                         "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest", "text_key")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all of their columns."""
    return keep_rows(docs, copies(docs).filter("kept"))

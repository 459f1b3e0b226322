"""The corpus operators applied to the ``documents`` table of a folder.

Each function takes ``(spark, tables_dir)``, reads every row and whole text,
and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.llm import (byte_bpe, credentials, digest_runs, length_buckets, line_crf, line_frequency, ngram_join,
                             suffix_merge, suffix_trees, token_alignment, token_counts)
from patent_lake.llm.tables import documents
from patent_lake.sinks.store import checkpoint_dir
from patent_lake.sources.tables import read_table

TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every byte covered by 50 bytes that
    also start in an earlier document is gone."""
    left = suffix_merge.deduplicated(documents(spark, tables_dir))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"),
                       (F.col("n_units") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every word covered by 50 words that
    also start in an earlier document is gone."""
    left = suffix_trees.deduplicated(documents(spark, tables_dir))
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", F.col("n_units").alias("n_words"), removed.cast("long").alias("n_removed"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, counted through a cache that this run starts."""
    cache = f"{checkpoint_dir(spark).rstrip('/')}/token-counts/{uuid.uuid4().hex}"
    counts = token_counts.with_token_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality. A third of the ids is held
    out: their labels are never learned from."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = line_crf.trained(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return (line_crf.scored(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def pack_into_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as padded batches: one row per sequence."""
    return length_buckets.pack_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the bytes these decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.decoded(byte_bpe.encoded(documents(spark, tables_dir), vocabulary), vocabulary)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts of the certain kinds, and all spans."""
    found = credentials.spans(documents(spark, tables_dir))
    counts = [F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long").alias(f"n_{name}")
              for i, (name, *_) in enumerate(credentials.BASE)]
    return found.select("doc_id", *counts,
                        F.sha2(credentials.written("found", len(credentials.BASE)), 256).alias("base_sha256"),
                        credentials.written("found", len(credentials.KINDS)).alias("spans"))


def mark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each, among those equal but for white space."""
    copies = digest_runs.copies(documents(spark, tables_dir))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups that documents form by sharing 85 % of their four-word shingles."""
    groups = ngram_join.near_duplicates(documents(spark, tables_dir), size=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def judge_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of each document, and whether it stays."""
    return line_frequency.judged(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def align_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    return token_alignment.with_alignment(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"),
                                          tokenizer_file("piece_bpe_32k.model"))

"""From raw documents to padded training batches.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. ``run`` writes each stage's rows as Parquet to the session's
shared checkpoint folder and reads them back, so a lost executor never costs
more than the stage it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from patent_lake.llm import credentials, digest_runs, length_buckets, line_frequency, ngram_join
from patent_lake.llm.jobs import tokenizer_file
from patent_lake.llm.tables import documents
from patent_lake.sinks.store import checkpoint_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules, without their boilerplate lines."""
    return line_frequency.without_boilerplate(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first of each set of equal texts."""
    return digest_runs.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group that shares most of its shingles."""
    return ngram_join.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced."""
    return credentials.masked(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token sequences of all documents, and the batch of each."""
    return length_buckets.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the rows of the last one."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    rows = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, rows, tables_dir).write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}")
    return rows

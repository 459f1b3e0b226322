"""Token counts, kept in a cache by content and tokenizer.

The cache is a Parquet folder of ``content`` (SHA-256 of the text),
``tokenizer`` (SHA-256 of its file) and ``n_tokens``. Counting joins the
texts' digests to it, encodes one text of each digest that it lacks, and
appends their counts. Another version of a tokenizer file is another
tokenizer, so no count is ever out of date.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm.pieces import Memory, pieces
from patent_lake.llm.tables import by_batch, id_back, id_or_last, text_or_empty
from patent_lake.sinks.store import path_exists


@lru_cache(maxsize=4)
def counter(tokenizer: str) -> Callable[[str], int]:
    """Counts one text's tokens, by a ``.json`` file of the tokenizers library
    or a ``.model`` file of sentencepiece, without begin or end tokens."""
    if tokenizer.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer)
        return lambda text: len(model.encode(text))

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer.from_file(tokenizer)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    split = model.pre_tokenizer
    if model.normalizer or not isinstance(split, pre_tokenizers.ByteLevel) or split.add_prefix_space:
        return lambda text: encode([text])[0]
    special = [t.content for t in model.get_added_tokens_decoder().values()]
    known = Memory(encode)
    return lambda text: encode([text])[0] if any(s in text for s in special) else sum(known(pieces(text)))


def count_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    count = counter(tokenizer)
    for batch in batches:
        counts = pa.array([count(t.as_py()) for t in batch.column("text")], pa.int64())
        yield pa.record_batch({"content": batch.column("content"), "n_tokens": counts})


def with_token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    ``tokenizer`` is a file that driver and executors can open, ``cache`` a
    shared folder, which may not exist yet. A NULL text counts as empty, with
    no tokens. Equal texts are encoded once; two jobs that add the same text
    at the same time do no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        version = sha256(f.read()).hexdigest()
    texts = docs.select(id_or_last(), text_or_empty()).withColumn("content", F.unhex(F.sha2("text", 256)))
    digests = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))

    def cached() -> DataFrame:
        rows = spark.read.schema("tokenizer string, content binary, n_tokens long").parquet(cache)
        return rows.filter(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    missing = digests.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    if path_exists(spark, cache):
        missing = missing.join(cached(), "content", "left_anti")
    new = by_batch(texts.join(missing, ["doc_id", "content"]).select("content", "text"),
                   partial(count_batches, tokenizer=tokenizer), "content binary, n_tokens long")
    new.withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache)
    return digests.join(cached(), "content", "left").select(id_back(), "n_bytes", "n_tokens")

"""Image tasks: derive them from documents, validate addresses, download,
and record one outcome per task.

A task is ``(task_name, key_field, key_value, image_field_name, image_url)``.
An address is valid when it is non-NULL and starts with lower-case ``http``
(no trimming). Invalid tasks fail with the error ``INVALID_IMAGE_URL``
without a download.

Downloads go through a *fetcher*: a function from a DataFrame of distinct
URLs to ``(url, http_status, content, error)``. Each distinct URL is fetched
once however many tasks share it, and outcomes are joined back to tasks.
``store_fetcher`` answers from a table of captured responses;
``patent_lake.sources.http.http_fetcher`` downloads on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patent_lake.feeds import IMAGE_KEY_FIELD, IMAGE_URL_FIELD, INVALID_IMAGE_URL
from patent_lake.functions import json as J

TASK_COLUMNS = ("task_name", "key_field", "key_value", "image_field_name", "image_url")
Fetcher = Callable[[DataFrame], DataFrame]


def valid_url(url: str | Column = "image_url") -> Column:
    c = F.col(url) if isinstance(url, str) else url
    return F.coalesce(c.startswith("http"), F.lit(False))


def derive_asset_tasks(docs: DataFrame, obj_col: str = "doc_obj",
                       key_field: str = IMAGE_KEY_FIELD, url_field: str = IMAGE_URL_FIELD) -> DataFrame:
    """One task per document, even when the image field is missing: the key
    field names ``pid`` and carries its value."""
    return docs.withColumns({
        "key_field": F.lit(key_field),
        "key_value": J.member_text(obj_col, key_field),
        "image_field_name": F.lit(url_field),
        "image_url": J.member_text(obj_col, url_field),
    })


def store_fetcher(image_store: DataFrame) -> Fetcher:
    """Fetch by looking URLs up in a table of captured responses
    ``(url, http_status, content)``; URLs absent from it are unreachable."""
    answers = image_store.select(F.col("url").alias("_url"), F.col("http_status").alias("_status"),
                                 F.col("content").alias("_content"))

    def fetch(urls: DataFrame) -> DataFrame:
        j = urls.join(answers, urls["url"] == answers["_url"], "left")
        ok = (F.col("_status") == 200) & F.col("_content").isNotNull()
        error = (F.when(ok, F.lit(None).cast("string"))
                 .when(F.col("_url").isNull(), F.lit("unreachable: no answer from host"))
                 .when(F.col("_status") == 200, F.lit("empty body"))
                 .otherwise(F.concat(F.lit("HTTP "), F.col("_status").cast("string"))))
        return j.select("url", F.col("_status").alias("http_status"),
                        F.when(ok, F.col("_content")).alias("content"), error.alias("error"))

    return fetch


def download(tasks: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Adds the outcome of every task: ``down_status`` (1 stored, 0 failed),
    ``error_info``, ``content`` (bytes of successes), ``n_bytes``, ``sha256``.

    Distinct valid URLs are fetched once; their outcomes join back to the
    tasks on the URL. A URL shared by a large share of the tasks makes a
    skewed join key, which adaptive execution splits.
    """
    urls = tasks.filter(valid_url("image_url")).select(F.col("image_url").alias("url")).distinct()
    fetched = fetcher(urls).select(
        F.col("url").alias("_f_url"),
        F.col("content").alias("content"),
        F.col("error").alias("_f_error"))
    j = tasks.join(fetched, tasks["image_url"] == fetched["_f_url"], "left")
    valid = valid_url("image_url")
    ok = valid & F.col("content").isNotNull()
    error = (F.when(~valid, F.lit(INVALID_IMAGE_URL))
             .when(ok, F.lit(None).cast("string"))
             .otherwise(F.coalesce(F.col("_f_error"), F.lit("download failed"))))
    return (j.withColumn("down_status", F.when(ok, 1).otherwise(0).cast("int"))
            .withColumn("error_info", error)
            .withColumn("content", F.when(ok, F.col("content")))
            .withColumn("n_bytes", F.length("content").cast("bigint"))
            .withColumn("sha256", F.sha2("content", 256))
            .drop("_f_url", "_f_error"))


def ledger_rows(outcomes: DataFrame, failures_only: bool) -> DataFrame:
    """Ledger rows without bytes: every outcome, or only failed and invalid ones."""
    rows = outcomes.drop("content")
    return rows.filter(F.col("down_status") == 0) if failures_only else rows


def blob_rows(outcomes: DataFrame) -> DataFrame:
    """Task fields and bytes of each success, for the blob table."""
    return outcomes.filter(F.col("down_status") == 1).select(
        *TASK_COLUMNS, F.col("content").alias("image_bytes"), "n_bytes", "sha256")


def failure_summary(ledger: DataFrame) -> DataFrame:
    """Per feed: ledger rows, failures, invalid addresses and distinct failing keys."""
    failed = F.col("down_status") == 0
    return ledger.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.count(F.when(F.col("error_info") == INVALID_IMAGE_URL, 1)).alias("invalid_urls"),
        F.count_distinct(F.when(failed, F.col("key_value"))).alias("failed_keys"))


def retry_candidates(ledger: DataFrame) -> DataFrame:
    """Tasks with a valid address that only ever failed: failures counted
    with repeats, and the time of the last one."""
    g = (ledger.filter(valid_url("image_url"))
         .groupBy("task_name", "key_value", "image_url")
         .agg(F.count(F.when(F.col("down_status") == 0, 1)).alias("failures"),
              F.count(F.when(F.col("down_status") == 1, 1)).alias("_ok"),
              F.max(F.when(F.col("down_status") == 0, F.col("update_time"))).alias("last_failed_at")))
    return g.filter("failures > 0 AND _ok = 0").drop("_ok")


def duplicate_contents(images: DataFrame) -> DataFrame:
    """Byte-identical contents held by two or more URLs. Contents are grouped
    by their SHA-256, so only the digest, not the bytes, is shuffled."""
    ok = images.filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    digests = ok.select("url", F.sha2("content", 256).alias("sha256"),
                        F.length("content").cast("bigint").alias("n_bytes"))
    return (digests.groupBy("sha256")
            .agg(F.max("n_bytes").alias("n_bytes"), F.count_distinct("url").alias("urls"),
                 F.min("url").alias("first_url"))
            .filter("urls >= 2"))


def task_messages(tasks: DataFrame, *extra: str) -> DataFrame:
    """Tasks as queue messages: JSON with taskName, keyField, keyValue,
    imageFieldName and imageUrl (NULL values written as JSON null), and the
    columns in ``extra`` under their own names."""
    return tasks.withColumn("value", F.to_json(F.struct(
        F.col("task_name").alias("taskName"), F.col("key_field").alias("keyField"),
        F.col("key_value").alias("keyValue"), F.col("image_field_name").alias("imageFieldName"),
        F.col("image_url").alias("imageUrl"), *extra), {"ignoreNullFields": "false"}))


def decode_messages(messages: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Queue messages to tasks. Returns ``(tasks, quarantined)``: messages
    that are not a JSON object are quarantined."""
    v = J.parse(value_col)
    obj = J.as_object(v)
    parsed = messages.withColumn("_obj", obj)
    good = parsed.filter(F.col("_obj").isNotNull()).select(
        *[c for c in messages.columns],
        J.member_text("_obj", "taskName").alias("task_name"),
        J.member_text("_obj", "keyField").alias("key_field"),
        J.member_text("_obj", "keyValue").alias("key_value"),
        J.member_text("_obj", "imageFieldName").alias("image_field_name"),
        J.member_text("_obj", "imageUrl").alias("image_url"))
    bad = parsed.filter(F.col("_obj").isNull()).drop("_obj").withColumn("reason", F.lit("not a JSON object"))
    return good, bad

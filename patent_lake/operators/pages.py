"""Landed search pages: choosing usable copies, unnesting records, planning pages.

A landed page row is ``(page_uid, run_id, task_name, page, params,
http_status, fetched_at, body)``. Gateway errors are retried, so one
``(run_id, page)`` can have several copies. A copy is *usable* when its status
is 200 and its body is a JSON object with an array at ``context.records``;
the latest usable copy (by ``fetched_at``, then ``page_uid``) is *used*. A
``(run_id, page)`` with no usable copy is *unreadable*.

Bodies are parsed once into VARIANT. Choosing the used copy is a
``row_number`` over ``(run_id, page)``: each group holds only the retries of
one page, so no group can grow with the data, and Spark applies the
``row_number() == 1`` limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_lake.feeds import FEEDS, MAIN_FEED, RUN_CAP_RECORDS
from patent_lake.functions import json as J
from patent_lake.functions.dates import date_key

# A run is identified by its feed and run id: different feeds may reuse a
# run id, and their pages must never compete as copies of one page.
RUN_KEY = ("task_name", "run_id")
PAGE_KEY = (*RUN_KEY, "page")


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Adds ``body_v`` (VARIANT or NULL), ``records`` (the ``context.records``
    array or NULL) and ``usable``. A records array can only be reached
    through a JSON object, so ``usable`` needs no separate object check."""
    body = J.parse("body")
    return (pages
            .withColumn("body_v", body)
            .withColumn("records", J.array_at("body_v", "$.context.records"))
            .withColumn("usable", F.coalesce((F.col("http_status") == 200) & F.col("records").isNotNull(),
                                             F.lit(False))))


def latest_copy(df: DataFrame, key: tuple[str, ...] | list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def with_fields(pages: DataFrame, task: DataFrame, *names: str) -> DataFrame:
    """Adds ``fields``: ``names`` and the cursor fields of the page's feed, the
    only members of its records that cursor jobs read."""
    per_feed = task.groupBy("task_name").agg(F.collect_set("inc_col").alias("_cursor_fields"))
    cursor_fields = F.coalesce("_cursor_fields", F.array().cast("array<string>"))
    return (pages.join(per_feed, "task_name", "left")
            .withColumn("fields", F.concat(F.array(*map(F.lit, names)), cursor_fields)).drop("_cursor_fields"))


def slim_records(fields: Column) -> Column:
    """``records`` with only the members named in ``fields``: an array of
    objects, NULL for elements that aren't one. Carried through a shuffle in
    place of whole records."""
    return F.transform("records", lambda r: F.map_filter(J.as_object(r), lambda k, _v: F.array_contains(fields, k)))


def used_pages(pages: DataFrame, **carry: Column) -> DataFrame:
    """The used copy of every readable ``(task_name, run_id, page)``: its key,
    ``page_uid``, ``fetched_at`` and the columns in ``carry``, which may read
    ``body_v`` and ``records``. Nothing else of a body is shuffled.

    Each body is parsed once, in a projection below the window: usability
    ranks first in the window order and is filtered after it, so Catalyst
    cannot push the parse into a filter and repeat it.
    """
    slim = with_parsed_body(pages).select(*PAGE_KEY, "page_uid", "fetched_at", "usable",
                                          *(c.alias(name) for name, c in carry.items()))
    latest = latest_copy(slim, PAGE_KEY, [F.desc("usable"), F.desc("fetched_at"), F.desc("page_uid")])
    return latest.filter("usable").drop("usable")


def chosen_copies(pages: DataFrame, **carry: Column) -> DataFrame:
    """One row per landed ``(task_name, run_id, page)``: its used copy when
    one is usable (``usable`` true), else its latest copy (``usable`` false),
    with the columns in ``carry`` as in ``used_pages``. Bodies are parsed once
    and pages are co-located by run, so later per-run windows and aggregates
    need no further shuffle."""
    parsed = (with_parsed_body(pages)
              .select(*PAGE_KEY, "page_uid", "fetched_at", "usable", *(c.alias(name) for name, c in carry.items()))
              .repartition(*RUN_KEY))
    by_copy = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("usable"), F.desc("fetched_at"), F.desc("page_uid"))
    return parsed.withColumn("_rn", F.row_number().over(by_copy)).filter("_rn = 1").drop("_rn")


def used_pages_before_gap(pages: DataFrame, **carry: Column) -> DataFrame:
    """Used page copies that come before their run's first unreadable page, with
    the columns in ``carry`` as in ``used_pages``.

    One pass: each body is parsed once, pages are co-located by run (a run
    holds at most its capped number of pages and their retries), and two
    windows over that one partitioning pick each page's used copy and carry
    "an unreadable page so far" along the run in page order.
    """
    along_run = Window.partitionBy(*RUN_KEY).orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    chosen = chosen_copies(pages, **carry)
    return (chosen.withColumn("_gap", F.max(~F.col("usable")).over(along_run))
            .filter(~F.col("_gap")).drop("_gap", "usable"))


def explode_records(used: DataFrame) -> DataFrame:
    """One row per JSON-object element of ``records`` in used pages, which are
    whole (VARIANT) or slim (see ``slim_records``).

    Output: task_name, run_id, page, page_uid, fetched_at, pos (0-based),
    rec_obj (MAP<STRING, VARIANT>) and, of whole records, rec (VARIANT).
    """
    exploded = used.select(
        "task_name", "run_id", "page", "page_uid", "fetched_at",
        F.posexplode("records").alias("pos", "rec"))
    if isinstance(exploded.schema["rec"].dataType, T.MapType):
        exploded = exploded.withColumnRenamed("rec", "rec_obj")
    else:
        exploded = exploded.withColumn("rec_obj", J.as_object("rec"))
    return exploded.filter(F.col("rec_obj").isNotNull())


def with_cursor_field_date(records: DataFrame, task: DataFrame) -> DataFrame:
    """Joins each record to its feed's cursor row (inner: feeds absent from the
    cursor table give no rows; identical copies of a cursor row count once) and adds ``max_dt``, ``inc_col`` and
    ``date_key`` read from the feed's cursor field."""
    t = task.select("task_name", "max_dt", "inc_col").distinct()
    return (records.join(t, "task_name")
            .withColumn("date_key", date_key(J.member_text("rec_obj", F.col("inc_col")))))


def with_field_date(records: DataFrame, field: str) -> DataFrame:
    """Adds ``date_key`` from a fixed record field."""
    return records.withColumn("date_key", date_key(J.member_text("rec_obj", field)))


def with_feed_date(records: DataFrame) -> DataFrame:
    """Adds ``date_key`` from the cursor field of each record's feed; feeds that
    aren't defined are read like the main one."""
    fields = F.create_map(*(F.lit(v) for f in FEEDS for v in (f.task_name, f.cursor_field)))
    field = F.coalesce(F.try_element_at(fields, F.col("task_name")), F.lit(MAIN_FEED.cursor_field))
    return records.withColumn("date_key", date_key(J.member_text("rec_obj", field)))


def first_page_totals(pages: DataFrame) -> DataFrame:
    """Per run, from its latest status-200 JSON-object copy of page 1:
    ``task_name, run_id, total, page_row`` (NULL when unreadable)."""
    first = (with_parsed_body(pages.filter("page = 1 AND http_status = 200"))
             .filter(J.is_object("body_v")))
    latest = latest_copy(first, RUN_KEY, [F.desc("fetched_at"), F.desc("page_uid")])
    return latest.select("task_name", "run_id",
                         J.count_value("body_v", "$.total").alias("total"),
                         J.count_value("body_v", "$.page_row").alias("page_row"))


def page_count(total, page_row, cap: int = RUN_CAP_RECORDS):
    """Pages to fetch: ``ceil(min(total, cap) / page_row)``."""
    capped = F.least(F.col(total) if isinstance(total, str) else total, F.lit(cap))
    pr = F.col(page_row) if isinstance(page_row, str) else page_row
    return F.ceil(capped / pr).cast("int")


def plan_pages(pages: DataFrame, cap: int = RUN_CAP_RECORDS) -> tuple[DataFrame, DataFrame]:
    """Pages each run must fetch, from the total on its first page.

    Returns ``(plan, errors)``: ``plan`` has one row per ``(task_name, run_id,
    page)`` for pages 1..n; ``errors`` lists runs whose page 1 is missing or
    lacks a readable total or positive page size.
    """
    runs = pages.select(*RUN_KEY).distinct()
    totals = first_page_totals(pages)
    ok = totals.filter("total IS NOT NULL AND page_row IS NOT NULL AND page_row > 0")
    planned = ok.withColumn("n", page_count("total", "page_row", cap)).filter("n > 0")
    plan = planned.select("task_name", "run_id",
                          F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page"))
    errors = (runs.join(ok.select(*RUN_KEY), list(RUN_KEY), "left_anti")
              .withColumn("reason", F.lit("no readable total on page 1")))
    return plan, errors

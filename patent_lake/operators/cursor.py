"""Date cursors: filtering by them, advancing them and auditing them.

A feed's cursor ``max_dt`` is a ``yyyyMMdd`` text; the next run asks the API
for records dated on or after it (inclusive, so a half-fetched day is
finished next time). Cursor keys compare as text, which is date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patent_lake.functions.dates import cursor_to_date, stamp
from patent_lake.operators.prefix import running_before

# What tells the cursor rows of one feed apart.
CURSOR_KEY = ("task_name", "max_dt", "inc_col")


def attach_cursor(df: DataFrame, task: DataFrame, require: bool = True) -> DataFrame:
    """Adds each row's feed cursor (``max_dt``, ``inc_cn``, ``inc_col``) by
    ``task_name``. With ``require``, a row whose feed has no cursor row fails
    the job instead of passing with a NULL cursor."""
    t = task.select("task_name", "max_dt", "inc_cn", "inc_col", F.lit(True).alias("_has_cursor")).distinct()
    out = df.join(t, "task_name", "left")
    if require:
        # a filter, unlike a dropped column, cannot be pruned away
        out = out.filter(F.coalesce(F.col("_has_cursor"), F.raise_error(
            F.concat(F.lit("no cursor row for feed "), F.coalesce(F.col("task_name"), F.lit("NULL"))))
            .cast("boolean")))
    return out.drop("_has_cursor")


def per_cursor_row(task: DataFrame, totals: DataFrame) -> DataFrame:
    """Each row of the cursor table with the totals of its own records, NULL if
    it has none. ``totals`` has one row per value of those of ``CURSOR_KEY``
    that it holds: a feed can have several cursor rows, which may differ in
    their cursor or field."""
    keys = [c for c in CURSOR_KEY if c in totals.columns]
    renamed = totals.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return task.join(renamed, same, "left").drop(*(f"_of_{k}" for k in keys))


def since_cursor(records: DataFrame, date_col: str = "date_key", cursor_col: str = "max_dt") -> DataFrame:
    """Records dated on or after the cursor; NULL dates or cursors never pass."""
    return records.filter(F.col(date_col) >= F.col(cursor_col))


def advance_cursor(counted: DataFrame, task: DataFrame) -> DataFrame:
    """Next cursor per cursor row: the greatest of the stored cursor and the
    dates of the counted records. A feed with no dated records keeps its
    cursor, and the cursor never falls.

    ``counted`` holds ``date_key`` and the columns of ``CURSOR_KEY``, or
    ``task_name`` alone if its dates count for every cursor row of the feed.
    Output: task_name, old_max_dt, new_max_dt, counted. The maximum aggregates
    partially on every partition before the shuffle, so a feed holding most
    records is no hot spot.
    """
    agg = (counted.filter(F.col("date_key").isNotNull())
           .groupBy(*(c for c in CURSOR_KEY if c in counted.columns))
           .agg(F.max("date_key").alias("_newest"), F.count(F.lit(1)).alias("counted")))
    return (per_cursor_row(task, agg)
            .select("task_name", F.col("max_dt").alias("old_max_dt"),
                    F.greatest("max_dt", "_newest").alias("new_max_dt"),
                    F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted")))


def apply_cursor(task: DataFrame, advanced: DataFrame, as_of) -> DataFrame:
    """The cursor table with advanced cursors stored; ``update_time`` moves
    only on rows whose cursor changed. Each row takes what its own cursor
    advanced to, so none falls."""
    new = (advanced.groupBy("task_name", F.col("old_max_dt").alias("max_dt"))
           .agg(F.max("new_max_dt").alias("new_max_dt")))
    changed = F.coalesce(F.col("new_max_dt") != F.col("max_dt"),
                         F.col("new_max_dt").isNotNull() & F.col("max_dt").isNull())
    return (per_cursor_row(task, new)
            .withColumn("update_time", F.when(changed, stamp(as_of)).otherwise(F.col("update_time")))
            .withColumn("max_dt", F.coalesce("new_max_dt", "max_dt"))
            .drop("new_max_dt")
            .select(*task.columns))


def cursor_history(records: DataFrame) -> DataFrame:
    """Per feed, each record that raised the running maximum date in arrival
    order (page ``fetched_at``, ``page_uid``, then ``pos``); the first always
    counts. Output: task_name, seq (1-based place among dated records), max_dt.

    A whole feed is never sorted in one task. Records of one page are
    contiguous in arrival order, so the work splits in two: inside each page
    (at most a page of rows) the place and the earlier in-page maximum; across
    pages a running count and maximum over one summary row per page, computed
    as a distributed prefix scan (``running_before``).
    """
    dated = records.filter(F.col("date_key").isNotNull()).select(
        "task_name", "page_uid", "fetched_at", "pos", "date_key")
    in_page = Window.partitionBy("page_uid").orderBy("pos")
    before_in_page = in_page.rowsBetween(Window.unboundedPreceding, -1)
    whole_page = Window.partitionBy("page_uid")
    # one pass over the records: both the page summaries and the rows come
    # from this windowed frame, so its exchange is shared, not recomputed
    rows = (dated
            .withColumn("idx", F.row_number().over(in_page))
            .withColumn("prior_in_page", F.max("date_key").over(before_in_page))
            .withColumn("n", F.count(F.lit(1)).over(whole_page))
            .withColumn("page_max", F.max("date_key").over(whole_page)))
    per_page = rows.filter("idx = 1").select("task_name", "page_uid", "fetched_at", "n", "page_max")
    hour = F.date_trunc("hour", "fetched_at")
    pages = (running_before(per_page, ["task_name"], hour, ["fetched_at", "page_uid"], "n", "page_max")
             .select("page_uid", F.col("sum_before").alias("offset"), F.col("max_before").alias("prior_pages")))
    out = rows.join(pages, "page_uid")
    prior = F.greatest("prior_pages", "prior_in_page")
    return (out.filter(prior.isNull() | (F.col("date_key") > prior))
            .select("task_name", (F.col("offset") + F.col("idx")).cast("bigint").alias("seq"),
                    F.col("date_key").alias("max_dt")))


def count_matches(records: DataFrame, task: DataFrame) -> DataFrame:
    """Per cursor row, landed records on or after the cursor, as the search
    total would count them (repeats counted), and their distinct pids."""
    agg = (since_cursor(records).groupBy(*CURSOR_KEY)
           .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("pid").alias("distinct_pids")))
    return (per_cursor_row(task, agg)
            .select("task_name",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("distinct_pids", F.lit(0)).cast("bigint").alias("distinct_pids")))


def freshness(task: DataFrame, dated: DataFrame, landings: DataFrame) -> DataFrame:
    """Per cursor row: stored cursor, newest landed date key, days between
    them, and the latest landing time.

    ``dated`` holds ``task_name, inc_col, date_key``; ``landings`` holds
    ``task_name, landed_at``.
    """
    newest = dated.groupBy("task_name", "inc_col").agg(F.max("date_key").alias("newest_key"))
    last = landings.groupBy("task_name").agg(F.max("landed_at").alias("last_landed_at"))
    return (per_cursor_row(per_cursor_row(task, newest), last)
            .select("task_name", "max_dt", "newest_key",
                    F.datediff(cursor_to_date("newest_key"), cursor_to_date("max_dt")).alias("lag_days"),
                    "last_landed_at"))


def cap_risk_days(records: DataFrame, cap: int) -> DataFrame:
    """Days on which a feed holds at least ``cap`` distinct records: a capped
    run starting there returns only that day and cannot move its cursor.

    ``records`` holds ``task_name, pid, pno, date_key``. Distinct keys are
    counted with a two-level aggregation, so a crowded day is spread over
    its keys before the final count.
    """
    keyed = records.filter(F.col("pid").isNotNull() & F.col("date_key").isNotNull())
    return (keyed.groupBy("task_name", "date_key")
            .agg(F.count_distinct(F.struct("pid", "pno")).alias("records"))
            .filter(F.col("records") >= cap))

"""Jobs on landed search pages and the cursor table.

They answer the questions an operator of the incremental sync asks: which
landed records fall on or after each feed's cursor, what the next cursor is,
how the cursor rose, whether runs landed every page, and which records a date
cursor misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import FEEDS, MAIN_FEED, PAGE_ROW, RUN_CAP_RECORDS
from patent_lake.functions import json as J
from patent_lake.functions.dates import cursor_to_date, previous_day_key
from patent_lake.operators import cursor as C
from patent_lake.operators import pages as P
from patent_lake.operators.ordering import ranked_slice
from patent_lake.operators.prefix import running_before
from patent_lake.plans.landed import all_landed_records, dated_used_records, used_records, with_task_date
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import Tables


def records_since_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed search records dated on or after their feed's stored cursor."""
    recs = dated_used_records(Tables(spark, tables_dir))
    return (C.since_cursor(recs)
            .select("task_name", "run_id", "page", "pos", "pid", "date_key"))


def advance_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's next cursor from records landed before any unreadable page."""
    t = Tables(spark, tables_dir)
    pages = P.with_fields(t.search_pages, t.sync_task)
    used = P.used_pages_before_gap(pages, records=P.slim_records(F.col("fields")))
    recs = P.with_cursor_field_date(P.explode_records(used), t.sync_task)
    return C.advance_cursor(recs.select(*C.CURSOR_KEY, "date_key"), t.sync_task)


def cursor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, each landed record that raised the running maximum date."""
    recs = dated_used_records(Tables(spark, tables_dir))
    return C.cursor_history(recs)


def count_feed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, landed records matching its cursor condition, as the search total would."""
    t = Tables(spark, tables_dir)
    return C.count_matches(dated_used_records(t), t.sync_task)


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, how far the stored cursor lags the newest landed record."""
    t = Tables(spark, tables_dir)
    dated = with_task_date(all_landed_records(t), t.sync_task).select("task_name", "inc_col", "date_key")
    landings = (t.search_pages.select("task_name", F.col("fetched_at").alias("landed_at"))
                .unionByName(t.patent_docs.select("task_name", "landed_at")))
    return C.freshness(t.sync_task, dated, landings)


def asked_since(pages: DataFrame) -> DataFrame:
    """The date that each run's search expressions ask from; runs without one are left out."""
    since = F.substring(F.substring_index(F.col("params")["express"], ">=", -1), 1, 8)
    return (pages.select(*P.RUN_KEY, since.alias("since")).filter(F.col("since").rlike("^[0-9]{8}$"))
            .groupBy(*P.RUN_KEY).agg(F.max("since").alias("since")))


def missed_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records dated before the cursor of the run that fetched them."""
    t = Tables(spark, tables_dir)
    return (dated_used_records(t).join(asked_since(t.search_pages), list(P.RUN_KEY))
            .filter(F.col("date_key") < F.col("since"))
            .select("task_name", "run_id", "page", "pos", "pid", "date_key", "since"))


def cap_risk_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which one feed holds more records than one capped run returns."""
    t = Tables(spark, tables_dir)
    recs = (with_task_date(all_landed_records(t), t.sync_task)
            .select("task_name", "date_key",
                    J.member_text("rec_obj", "pid").alias("pid"),
                    J.member_text("rec_obj", "pno").alias("pno")))
    return C.cap_risk_days(recs, RUN_CAP_RECORDS)


def page_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed run: missing pages and records lost between total and pages."""
    pages = Tables(spark, tables_dir).search_pages
    chosen = P.chosen_copies(pages, total=J.count_value("body_v", "$.total"), records=F.size("records"))
    runs = chosen.select(*P.RUN_KEY).distinct()
    used = chosen.filter("usable").drop("usable")
    capped = F.least("total", F.lit(RUN_CAP_RECORDS))
    first = (used.filter("page = 1")
             .select(*P.RUN_KEY, "total")
             .withColumn("expected_pages", F.ceil(capped / F.lit(PAGE_ROW)).cast("int")))
    in_range = F.col("page").between(F.lit(1), F.col("expected_pages"))
    per_run = (used.select(*P.RUN_KEY, "page", "records").join(first, list(P.RUN_KEY), "left")
               .groupBy(*P.RUN_KEY)
               .agg(F.count_distinct("page").alias("used_pages"),
                    F.sum("records").alias("records"),
                    F.count_distinct(F.when(in_range, F.col("page"))).alias("in_range")))
    out = (runs.join(first, list(P.RUN_KEY), "left").join(per_run, list(P.RUN_KEY), "left")
           .withColumn("used_pages", F.coalesce("used_pages", F.lit(0)).cast("int"))
           .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
           .withColumn("missing_pages",
                       (F.col("expected_pages") - F.coalesce("in_range", F.lit(0))).cast("int")))
    return out.select("run_id", "task_name", "total", "expected_pages", "used_pages", "missing_pages",
                      "records",
                      F.when(F.col("total").isNotNull(),
                             (F.col("missing_pages") == 0) & (F.col("records") == capped)).alias("complete"))


def plan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each landed run must fetch, from the total on its first page.
    Runs without a readable total are written to the store as errors."""
    plan, errors = P.plan_pages(Tables(spark, tables_dir).search_pages)
    Store.for_session(spark, tables_dir).write_runs(errors.withColumn("batch_id", F.lit("plan")),
                                                    "plan_errors", {"batch_id": "plan"})
    return plan


def plan_page_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose first page gives no readable total: they cannot be planned."""
    _plan, errors = P.plan_pages(Tables(spark, tables_dir).search_pages)
    return errors


def _main_feed_order(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    recs = used_records(Tables(spark, tables_dir), MAIN_FEED.task_name, fields=("pid", "pno", MAIN_FEED.cursor_field))
    recs = (P.with_field_date(recs, MAIN_FEED.cursor_field)
            .filter(F.col("date_key").isNotNull())
            .select(J.member_text("rec_obj", "pid").alias("pid"),
                    J.member_text("rec_obj", "pno").alias("pno"),
                    "date_key", "run_id", "page", "pos"))
    order = [F.col(c).asc_nulls_first() for c in ("date_key", "pid", "pno", "run_id", "page", "pos")]
    return recs, order


def oldest_first_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The oldest main-feed records by application date, at most one capped run."""
    recs, order = _main_feed_order(spark, tables_dir)
    return ranked_slice(recs, order, 0, RUN_CAP_RECORDS).select(
        "rank", "pid", "pno", "date_key", "run_id", "page", "pos")


def page_slice(spark: SparkSession, tables_dir: str, page_no: int = 3, page_row: int = PAGE_ROW) -> DataFrame:
    """One page of main-feed records in the API's ascending date order."""
    recs, order = _main_feed_order(spark, tables_dir)
    return ranked_slice(recs, order, (page_no - 1) * page_row, page_row).select(
        "rank", "pid", "pno", "date_key", "run_id", "page", "pos")


def previous_day_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed run, the day before it started, for day-granular reruns."""
    pages = Tables(spark, tables_dir).search_pages
    return (pages.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
            .select("run_id", "started_at", previous_day_key("started_at").alias("prev_day_key")))


def feed_table(spark: SparkSession) -> DataFrame:
    """The feed definitions as a small table (one row per feed)."""
    return spark.createDataFrame(
        [(f.task_name, f.path, f.exact_search) for f in FEEDS],
        "task_name string, endpoint string, exact_search boolean")


def build_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-page request of each feed's next run, from its stored cursor."""
    t = Tables(spark, tables_dir)
    sep = " AND ("
    express = F.col("params")["express"]
    topic = F.expr(f"left(params['express'], length(params['express']) - "
                   f"length(substring_index(params['express'], '{sep}', -1)) - {len(sep)})")
    topics = (t.search_pages.filter(express.contains(sep))
              .groupBy("task_name").agg(F.max(topic).alias("topic")))
    return build_requests(t.sync_task, topics, feed_table(spark))


def build_requests(task: DataFrame, topics: DataFrame, feeds: DataFrame) -> DataFrame:
    """Search request per cursor row: the topic with the inclusive cursor
    clause, first page, page size and ascending sort on the cursor field.
    Credentials are added by the transport, never stored here."""
    express = F.concat(F.col("topic"), F.lit(" AND ("), F.col("inc_cn"), F.lit(">="), F.col("max_dt"), F.lit(")"))
    params = F.map_filter(
        F.create_map(
            F.lit("express"), express,
            F.lit("page"), F.lit("1"),
            F.lit("page_row"), F.lit(str(PAGE_ROW)),
            F.lit("sort_column"), F.concat(F.lit("+"), F.upper("inc_col")),
            F.lit("exactSearch"), F.when(F.coalesce("exact_search", F.lit(False)), F.lit("1"))),
        lambda k, v: (k != "exactSearch") | v.isNotNull())
    return (task.join(topics, "task_name", "left")
            .join(F.broadcast(feeds), "task_name", "left")
            .select("task_name", "endpoint", params.alias("params")))


def sync_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed run of each feed: pages landed, used and unreadable,
    records kept and rejected for want of a readable cursor date, the
    run's cursor and the newest kept date. An operator's view of what each
    sync run actually brought in."""
    t = Tables(spark, tables_dir)
    pages = t.search_pages
    chosen = P.chosen_copies(P.with_fields(pages, t.sync_task), records=P.slim_records(F.col("fields")))
    page_counts = (chosen.groupBy(*P.RUN_KEY)
                   .agg(F.count(F.lit(1)).alias("pages_landed"),
                        F.count(F.when(F.col("usable"), 1)).alias("pages_used"),
                        F.count(F.when(~F.col("usable"), 1)).alias("pages_unreadable")))
    used = chosen.filter("usable").drop("usable")
    recs = P.with_cursor_field_date(P.explode_records(used), t.sync_task)
    rec_counts = (recs.groupBy(*P.RUN_KEY)
                  .agg(F.count(F.when(F.col("date_key").isNotNull(), 1)).alias("records_kept"),
                       F.count(F.when(F.col("date_key").isNull(), 1)).alias("records_rejected"),
                       F.max("date_key").alias("newest_key")))
    out = (page_counts.join(rec_counts, list(P.RUN_KEY), "left").join(asked_since(pages), list(P.RUN_KEY), "left"))
    return out.select("task_name", "run_id", "since",
                      F.col("pages_landed").cast("bigint"), F.col("pages_used").cast("bigint"),
                      F.col("pages_unreadable").cast("bigint"),
                      F.coalesce("records_kept", F.lit(0)).cast("bigint").alias("records_kept"),
                      F.coalesce("records_rejected", F.lit(0)).cast("bigint").alias("records_rejected"),
                      "newest_key")


def run_cursor_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the date it asked from beside the cursor in force when it began,
    the greatest date landed before. Days between them were never asked for.

    Runs and landings are joined as of their times by one running maximum."""
    t = Tables(spark, tables_dir)
    runs = t.search_pages.groupBy(*P.RUN_KEY).agg(F.min("fetched_at").alias("at"))
    landings = (P.with_feed_date(all_landed_records(t)).groupBy("task_name", F.col("landed_at").alias("at"))
                .agg(F.max("date_key").alias("date_key")))
    # A run comes before what landed at the same time.
    events = (runs.withColumn("landing", F.lit(0))
              .unionByName(landings.withColumn("landing", F.lit(1)), allowMissingColumns=True).withColumn("n", F.lit(0)))
    in_force = (running_before(events, ["task_name"], F.date_trunc("hour", "at"), ["at", "landing", "run_id"], "n", "date_key")
                .filter("landing = 0").withColumnRenamed("max_before", "cursor_in_force"))
    skipped = F.date_diff(cursor_to_date("since"), cursor_to_date("cursor_in_force"))
    return (in_force.join(asked_since(t.search_pages), list(P.RUN_KEY), "left")
            .select("task_name", "run_id", F.col("at").alias("started_at"), "since", "cursor_in_force",
                    skipped.alias("skipped_days")))

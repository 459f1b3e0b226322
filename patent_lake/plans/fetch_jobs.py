"""Fetch jobs: the paged feed scan, detail fetches for pending keys, and the
convergence of capped sync runs.

Without network access to the remote API, the jobs answer requests from
the landed tables (``TableSearchIndex``, ``TableDetailAnswers``); with it,
pass an ``HttpTransport`` to the same functions.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.feeds import DETAIL_ENDPOINTS, MAIN_FEED, RUN_CAP_RECORDS
from patent_lake.functions import json as J
from patent_lake.functions.dates import date_key
from patent_lake.operators import pages as P
from patent_lake.operators import worktable as WT
from patent_lake.plans.cursor_jobs import build_search_requests
from patent_lake.plans.landed import all_landed_records, with_task_date
from patent_lake.sinks.store import Store
from patent_lake.sources.search_api import TableDetailAnswers, TableSearchIndex, paged_scan
from patent_lake.sources.tables import Tables

SCANNED_PAGES = "scanned_pages"
DETAIL_FETCHES = "detail_fetches"


def landed_index(t: Tables) -> DataFrame:
    """Every landed record once per ``(task_name, pid, pno)`` with a readable
    date on its feed's cursor field: the newest-dated copy."""
    recs = (with_task_date(all_landed_records(t), t.sync_task)
            .filter(F.col("date_key").isNotNull())
            .select("task_name", "date_key",
                    J.member_text("rec_obj", "pid").alias("pid"),
                    J.member_text("rec_obj", "pno").alias("pno"),
                    F.to_json("rec_obj").alias("doc")))
    best = (recs.groupBy("task_name", "pid", "pno")
            .agg(F.max_by(F.struct("date_key", "doc"), F.struct("date_key", "doc")).alias("b")))
    return best.select("task_name", "b.date_key", "pid", "pno", "b.doc")


def paged_api_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page every feed's search results from its stored cursor: one row per
    fetched page with the request, page number and raw body, landed in the
    store. Answers come from the landed records standing in for the API."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    requests = build_search_requests(spark, tables_dir).filter(F.col("params")["express"].isNotNull())
    index = landed_index(t).withColumn("run_id", F.lit("index"))
    store.write_runs(index, "search_index", {"run_id": "index"})
    transport = TableSearchIndex(store.read("search_index", index.schema).drop("run_id"))

    def land_first(df: DataFrame) -> DataFrame:
        rows = df.withColumn("run_id", F.lit("first"))
        store.write_runs(rows, "scanned_first_pages", {"run_id": "first"})
        return store.read("scanned_first_pages", rows.schema).filter(F.col("run_id") == "first").drop("run_id")

    pages = paged_scan(requests, transport, land=land_first)
    out = pages.select("task_name", "endpoint", "page", "params", "http_status", "body", "error")
    rows = out.withColumn("run_id", F.lit("scan"))
    store.write_runs(rows, SCANNED_PAGES, {"run_id": "scan"})
    return store.read(SCANNED_PAGES, rows.schema).filter(F.col("run_id") == "scan").drop("run_id")


def detail_requests(work: DataFrame) -> DataFrame:
    """One request per pending pid and endpoint: catalog requests carry
    ``lang=cn``, legal requests only the pid."""
    catalog = WT.pending_keys(work, "patent_detail_status").select(
        F.lit("catalog").alias("endpoint_name"), "pid",
        F.create_map(F.lit("pid"), F.col("pid"), F.lit("lang"), F.lit("cn")).alias("params"))
    legal = WT.pending_keys(work, "legal_detail_status").select(
        F.lit("law").alias("endpoint_name"), "pid", F.create_map(F.lit("pid"), F.col("pid")).alias("params"))
    return catalog.unionByName(legal)


def fetch_details(requests: DataFrame, transport) -> DataFrame:
    """Answers for detail requests, keeping the request beside the body or error."""
    reqs = requests.withColumn("endpoint", F.col("endpoint_name"))
    return transport.answer(reqs.withColumn("task_name", F.col("endpoint_name")))


def fetch_details_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the catalog or legal answer of every pending work key; answers
    come from the captured answers standing in for the endpoints."""
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    answers = fetch_details(detail_requests(t.sub_task), TableDetailAnswers(t.detail_responses))
    out = answers.select(F.col("endpoint_name").alias("endpoint"),
                         F.element_at(F.create_map(*[x for k, v in DETAIL_ENDPOINTS.items()
                                                     for x in (F.lit(k), F.lit(v))]),
                                      F.col("endpoint_name")).alias("path"),
                         "pid", "params", "http_status", "body", "error")
    rows = out.withColumn("run_id", F.lit("fetch"))
    store.write_runs(rows, DETAIL_FETCHES, {"run_id": "fetch"})
    return store.read(DETAIL_FETCHES, rows.schema).filter(F.col("run_id") == "fetch").drop("run_id")


def main_feed_index(t: Tables) -> DataFrame:
    """Main-feed records standing in for the search API: one per distinct
    ``(pid, pno)`` with a readable application date, at its newest date."""
    pages = t.search_pages.filter(F.col("task_name") == MAIN_FEED.task_name)
    usable = P.with_parsed_body(pages).filter("usable")
    from_pages = usable.select(F.explode("records").alias("rec")).select(J.as_object("rec").alias("o"))
    from_docs = (t.patent_docs.filter(F.col("task_name") == MAIN_FEED.task_name)
                 .select(J.as_object(J.parse("doc")).alias("o")))
    recs = (from_pages.unionByName(from_docs).filter(F.col("o").isNotNull())
            .select(J.member_text("o", "pid").alias("pid"), J.member_text("o", "pno").alias("pno"),
                    date_key(J.member_text("o", "ad")).alias("date_key"))
            .filter(F.col("date_key").isNotNull()))
    return recs.groupBy("pid", "pno").agg(F.max("date_key").alias("date_key"))


class CursorStuck(RuntimeError):
    """A capped run returned only records of its own cursor day: the cursor cannot move."""


def converge(day_counts: list[tuple[str, int]], start: str, cap: int = RUN_CAP_RECORDS) -> list[tuple]:
    """Replay capped runs over per-day record counts (ascending days).

    Records sort by (date, pid, pno), so a run from cursor ``s`` returns the
    records at places ``first(s) .. first(s) + cap - 1``, and the union of
    earlier runs is always a prefix of that order. Each run therefore needs
    only the count of records per day, never the records themselves.
    Returns ``(iteration, since, fetched, new_keys, next_cursor)`` rows.
    """
    days = [d for d, _ in day_counts]
    starts = [0]
    for _, n in day_counts:
        starts.append(starts[-1] + n)
    total = starts[-1]
    rows, seen_end, since, i = [], 0, start, 0
    while True:
        i += 1
        k = bisect.bisect_left(days, since)
        first = starts[k]
        fetched = max(0, min(cap, total - first))
        if fetched == 0:
            rows.append((i, since, 0, 0, since))
            return rows
        last = first + fetched
        last_day = days[bisect.bisect_right(starts, last - 1) - 1]
        if fetched == cap and last_day == since:
            raise CursorStuck(f"run {i} from {since} returned {cap} records all dated {since}")
        new = max(0, last - max(seen_end, first))
        rows.append((i, since, fetched, new, last_day))
        if new == 0:
            return rows
        seen_end = max(seen_end, last)
        since = last_day


def converge_capped_sync(spark: SparkSession, tables_dir: str, cap: int = RUN_CAP_RECORDS) -> DataFrame:
    """Repeat capped main-feed runs from the stored cursor until it stops moving."""
    t = Tables(spark, tables_dir)
    stored = (t.sync_task.filter(F.col("task_name") == MAIN_FEED.task_name)
              .agg(F.max("max_dt")).first()[0])
    index = main_feed_index(t)
    per_day = (index.filter(F.col("date_key") >= F.lit(stored)) if stored else index) \
        .groupBy("date_key").agg(F.count(F.lit(1)).alias("n")).orderBy("date_key")
    # One row per calendar day: bounded by the date range, not the data size.
    counts = [(r["date_key"], r["n"]) for r in per_day.collect()]
    rows = converge(counts, stored or "00000000", cap)
    return spark.createDataFrame(
        rows, "iteration int, since string, fetched bigint, new_keys bigint, next_cursor string")

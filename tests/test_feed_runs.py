"""A feed's next run end to end: fetch through a transport, land, sync."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from patent_lake.plans.feed_runs import fetch_and_land_details, fetch_and_sync
from patent_lake.plans.sync import CURSOR_TABLE
from patent_lake.sinks.store import Store
from patent_lake.sources.search_api import HttpTransport, TableDetailAnswers, TableSearchIndex

T0 = dt.datetime(2026, 1, 1)
TASK = "task_name string, max_dt string, inc_cn string, inc_col string, create_time timestamp_ntz, update_time timestamp_ntz"


def cursor_table(spark, max_dt):
    return spark.createDataFrame([("sync.transfer_search", max_dt, "申请日", "ad", T0, T0)], TASK)


def test_two_runs_through_the_stand_in_api(spark):
    # made-up transfer records: 7 days, 3 records on the last day
    recs = [("sync.transfer_search", f"2025010{d}", f"P{i}", "CN", json.dumps(
        {"pid": f"P{i}", "pno": "CN", "ad": f"2025/01/0{d} 00:00:00", "IMGO": "http://h/x.gif"}))
        for i, d in enumerate([1, 2, 3, 4, 5, 6, 7, 7, 7])]
    index = spark.createDataFrame(recs, "task_name string, date_key string, pid string, pno string, doc string")
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    first = fetch_and_sync(spark, store, "sync.transfer_search", "topic", TableSearchIndex(index), "r1",
                           cursor_table(spark, "20250103"))
    assert sorted(r.pid for r in first.documents.collect()) == ["P2", "P3", "P4", "P5", "P6", "P7", "P8"]
    assert store.read_snapshot(CURSOR_TABLE).first().max_dt == "20250107"
    second = fetch_and_sync(spark, store, "sync.transfer_search", "topic", TableSearchIndex(index), "r2",
                            cursor_table(spark, "20250103"))
    # the inclusive cursor fetches the boundary day again, in its own run
    run2 = second.documents.filter(F.col("run_id") == "r2")
    assert sorted(r.pid for r in run2.collect()) == ["P6", "P7", "P8"]
    assert store.read("image_tasks/sync.transfer_search").count() == 10


def test_run_over_http_replay_files(spark):
    root = Path(tempfile.mkdtemp(prefix="run-"))
    # made-up captured answers, one file per page
    recs = [{"pid": f"P{i}", "pno": "CN", "ad": f"2025/02/{10 + i} 00:00:00"} for i in range(5)]
    for page, chunk in enumerate([recs[:2], recs[2:4], recs[4:]], start=1):
        body = {"total": 5, "page_row": "2", "context": {"records": chunk}}
        (root / f"sync.transfer_search-{page}.json").write_text(json.dumps(body))
    (root / "sync.transfer_search-2.json").write_text("<html>maintenance</html>")
    transport = HttpTransport("", url_template=f"file://{root}/{{task}}-{{page}}.json")
    store = Store(spark, str(root / "store"))
    result = fetch_and_sync(spark, store, "sync.transfer_search", "topic", transport, "r1",
                            cursor_table(spark, "20250101"))
    # the answer's page size plans three pages; page 2 is unreadable, so its
    # records are missing, page 3's are kept, and the cursor stops at page 1
    assert sorted(r.pid for r in result.documents.collect()) == ["P0", "P1", "P4"]
    assert store.read_snapshot(CURSOR_TABLE).first().max_dt == "20250211"
    assert [(r.page, r.reason) for r in result.quarantine.collect()] == [(2, "unreadable_body")]
    landed = store.read("landed/search_pages")
    assert sorted(r.page for r in landed.collect()) == [1, 2, 3]


def test_detail_answers_land_for_pending_keys(spark, sf001):
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    work = spark.read.parquet(f"{sf001}/sub_task.parquet")
    answers = spark.read.parquet(f"{sf001}/detail_responses.parquet")
    landed = fetch_and_land_details(spark, store, work, TableDetailAnswers(answers), "d1")
    pending = work.filter("coalesce(patent_detail_status, 0) = 0").select("pid").distinct().count()
    assert landed.filter("endpoint = 'catalog'").count() == pending
    assert landed.select("resp_uid").distinct().count() == landed.count()

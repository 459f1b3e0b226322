"""Edge rules on small made-up inputs: page quarantine, legal answer
shapes, failed detail fetches and NULL warehouse keys."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from patent_lake.feeds import FEEDS_BY_NAME
from patent_lake.plans import sync
from patent_lake.plans.ods_jobs import latest_documents
from patent_lake.plans.work_jobs import WORK_TABLE
from patent_lake.sinks.store import Store

T0 = dt.datetime(2026, 9, 1)
PAGES = ("page_uid bigint, run_id string, task_name string, page int, params map<string,string>, "
         "http_status int, fetched_at timestamp_ntz, body string")
TASK = "task_name string, max_dt string, inc_cn string, inc_col string, create_time timestamp_ntz, " \
       "update_time timestamp_ntz"
WORK = "pid string, pno string, patent_detail_status int, legal_detail_status int, " \
       "create_time timestamp_ntz, update_time timestamp_ntz"
ANSWERS = "resp_uid bigint, endpoint string, pid string, params map<string,string>, http_status int, " \
          "fetched_at timestamp_ntz, body string"


def page(uid, run, n, status, body, t=T0):
    return (uid, run, "sync.patent_search", n, {"page": str(n)}, status, t, body)


def test_bad_records_and_unreadable_pages_are_quarantined(spark):
    # made-up landed pages: page 1 mixes good, bad-date and non-object
    # records; page 2 is a maintenance page; page 3 is good
    p1 = json.dumps({"total": "5", "context": {"records": [
        {"pid": "P1", "pno": "A", "ad": "2025/03/01 00:00:00"},
        {"pid": "P2", "pno": "A", "ad": "2025/02/30 00:00:00"},
        7,
        {"pid": "P3", "pno": None, "ad": "2025/03/02 00:00:00"}]}})
    p3 = json.dumps({"total": "5", "context": {"records": [{"pid": "P4", "pno": "A", "ad": "2025/04/01 00:00:00"}]}})
    pages = spark.createDataFrame([page(1, "r", 1, 200, p1), page(2, "r", 2, 200, "<html>busy</html>"),
                                   page(3, "r", 2, 502, None, T0 + dt.timedelta(seconds=5)),
                                   page(4, "r", 3, 200, p3)], PAGES)
    task = spark.createDataFrame([("sync.patent_search", "20250101", "申请日", "ad", T0, T0)], TASK)
    work = spark.createDataFrame([], WORK)
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    result = sync.sync_feed(store, pages, task, FEEDS_BY_NAME["sync.patent_search"], work)
    docs = {(r.page, r.pos): r for r in result.documents.collect()}
    assert sorted(docs) == [(1, 0), (1, 3), (3, 0)]
    assert docs[(1, 3)].pno is None
    reasons = sorted((r.page, r.pos, r.reason) for r in result.quarantine.collect())
    assert reasons == [(1, 1, "no readable ad date"), (2, None, "http_status")]
    assert result.cursor.first().max_dt == "20250302"
    # one work row per new non-NULL key
    assert sorted((r.pid, r.pno) for r in store.read_snapshot(WORK_TABLE).collect()) == [("P1", "A"), ("P4", "A")]


def test_the_newest_usable_copy_of_a_page_is_used(spark):
    def body(*pids):
        return json.dumps({"context": {"records": [{"pid": p, "pno": None, "ad": "2025/03/01 00:00:00"} for p in pids]}})

    # made-up landed pages: page 1 came four times, the last time broken; page 2 twice at one time; page 3 without
    # records; page 4 without an id
    later = [T0 + dt.timedelta(seconds=s) for s in range(4)]
    pages = spark.createDataFrame([page(1, "r", 1, 200, body("old"), later[0]), page(2, "r", 1, 200, body("older"), later[1]),
                                   page(3, "r", 1, 200, body("new", None), later[2]), page(4, "r", 1, 200, "{", later[3]),
                                   page(5, "r", 2, 200, body("low id")), page(6, "r", 2, 200, body("high id")),
                                   page(7, "r", 3, 200, body()), page(None, "r", 4, 200, body("no id"))], PAGES)
    task = spark.createDataFrame([("sync.law_status_search", "20250101", "申请日", "ad", T0, T0)], TASK)
    feed = FEEDS_BY_NAME["sync.law_status_search"]
    result = sync.sync_feed(Store(spark, tempfile.mkdtemp(prefix="run-")), pages.withColumn("task_name", F.lit(feed.task_name)), task, feed)
    assert sorted((r.page, r.pos, r.pid) for r in result.documents.collect()) == [
        (1, 0, "new"), (1, 1, None), (2, 0, "high id"), (4, 0, "no id")]
    assert result.quarantine.isEmpty()


def test_image_tasks_of_odd_documents(spark):
    # made-up records: without image, with numbers and lists as values, without a readable date; and a run without a name
    records = [{"pid": "P1", "IMGO": "http://x/1.gif"}, {"pid": "P1", "IMGO": "http://x/1.gif"}, {"pid": None, "IMGO": ""},
               {"IMGO": None}, {"pid": 1.50, "IMGO": ["b", {"z": 1, "a": 1e30}]}]
    body = json.dumps({"context": {"records": [{**r, "ad": "2025/03/01 00:00:00"} for r in records] + [{"pid": "P9", "ad": ""}]}})
    pages = spark.createDataFrame([page(1, "r", 1, 200, body), page(2, "", 1, 200, body)], PAGES)
    task = spark.createDataFrame([("sync.law_status_search", "20250101", "申请日", "ad", T0, T0)], TASK)
    feed = FEEDS_BY_NAME["sync.law_status_search"]
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    sync.sync_feed(store, pages.withColumn("task_name", F.lit(feed.task_name)), task, feed)
    tasks = store.read(f"image_tasks/{feed.task_name}").collect()
    assert {(t.run_id, t.task_name, t.key_field, t.image_field_name) for t in tasks} == {("r", feed.task_name, "pid", "IMGO")}
    assert sorted((str(t.key_value), str(t.image_url)) for t in tasks) == [
        ("1.5", '["b",{"a":1.0E30,"z":1}]'), ("None", ""), ("None", "None"), ("P1", "http://x/1.gif"), ("P1", "http://x/1.gif")]


def test_null_keys_never_reach_the_warehouse(spark):
    docs = spark.createDataFrame(
        [(1, "r1", 1, 0, '{"pid":"P1","pno":"A","tic":"old"}'), (2, "r2", 1, 0, '{"pid":"P1","pno":"A","tic":"new"}'),
         (3, "r2", 1, 1, '{"pid":"P1","pno":"B"}'), (4, "r2", 1, 2, '{"pid":"P2","pno":null}')],
        "doc_uid bigint, run_id string, page int, pos int, doc string")
    from patent_lake.functions import json as J

    docs = (docs.withColumn("doc_obj", J.as_object(J.parse("doc")))
            .withColumn("pid", J.member_text("doc_obj", "pid")).withColumn("pno", J.member_text("doc_obj", "pno")))
    rows, rejected = latest_documents(docs)
    got = sorted((r.pid, r.pno, r.tic) for r in rows.collect())
    assert got == [("P1", "A", "new"), ("P1", "B", None)]
    assert [r.doc_uid for r in rejected.collect()] == [4]
    assert rows.filter(F.col("pid").isNull() | F.col("pno").isNull()).count() == 0

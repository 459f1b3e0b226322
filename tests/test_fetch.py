"""HTTP fetching on the executors (against local files) and the paged scan."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from patent_lake.feeds import RUN_CAP_RECORDS
from patent_lake.sources.http import http_fetcher, http_get
from patent_lake.sources.search_api import TableSearchIndex, paged_scan


def test_http_get_returns_rows_for_failures(spark):
    root = Path(tempfile.mkdtemp(prefix="run-"))
    (root / "a.bin").write_bytes(b"\x00\x01abc")
    urls = [(f"file://{root}/a.bin",), (f"file://{root}/missing.bin",), (None,)]
    df = spark.createDataFrame(urls, "url string").withColumn("params", F.create_map().cast("map<string,string>"))
    got = {r["url"]: r for r in http_get(df, retries=0).collect()}
    assert bytes(got[f"file://{root}/a.bin"]["body"]) == b"\x00\x01abc"
    assert got[f"file://{root}/missing.bin"]["body"] is None and got[f"file://{root}/missing.bin"]["error"]
    assert got[None]["error"] == "no URL"


def test_http_fetcher_shape(spark):
    root = Path(tempfile.mkdtemp(prefix="run-"))
    (root / "img.gif").write_bytes(b"GIF89a")
    urls = spark.createDataFrame([(f"file://{root}/img.gif",), (f"file://{root}/nope.gif",)], "url string")
    got = {r["url"]: r for r in http_fetcher(concurrency=2)(urls).collect()}
    assert bytes(got[f"file://{root}/img.gif"]["content"]) == b"GIF89a"
    assert got[f"file://{root}/img.gif"]["error"] is None
    assert got[f"file://{root}/nope.gif"]["content"] is None and got[f"file://{root}/nope.gif"]["error"]


def test_paged_scan_returns_every_record_once(spark):
    # made-up search index: 7 records of one feed, 3 of them before the cursor
    recs = [("f", f"2020010{d}", f"P{i}", "CN", f'{{"pid":"P{i}"}}') for i, d in enumerate([1, 2, 3, 3, 4, 5, 6])]
    index = spark.createDataFrame(recs, "task_name string, date_key string, pid string, pno string, doc string")
    req = spark.createDataFrame(
        [("f", "/x", {"express": "topic AND (d>=20200103)", "page": "1", "page_row": "2"})],
        "task_name string, endpoint string, params map<string,string>")
    pages = paged_scan(req, TableSearchIndex(index)).collect()
    assert sorted(p["page"] for p in pages) == [1, 2, 3]
    import json
    got = [r["pid"] for p in sorted(pages, key=lambda p: p["page"]) for r in json.loads(p["body"])["context"]["records"]]
    assert got == ["P2", "P3", "P4", "P5", "P6"]
    assert all(json.loads(p["body"])["total"] == 5 for p in pages)


def test_paged_scan_respects_cap(spark):
    recs = [("f", "20200101", f"P{i:03d}", "CN", f'{{"pid":"P{i:03d}"}}') for i in range(30)]
    index = spark.createDataFrame(recs, "task_name string, date_key string, pid string, pno string, doc string")
    req = spark.createDataFrame([("f", "/x", {"express": "t AND (d>=20200101)", "page": "1", "page_row": "4"})],
                                "task_name string, endpoint string, params map<string,string>")
    pages = paged_scan(req, TableSearchIndex(index, cap=10), cap=10).collect()
    assert sorted(p["page"] for p in pages) == [1, 2, 3]
    assert RUN_CAP_RECORDS == 10_000


def test_search_source_plans_from_total_and_reads_every_page(spark):
    import json

    from patent_lake.sources.search_source import register

    root = Path(tempfile.mkdtemp(prefix="run-"))
    # made-up captured answers, one file per page: 7 records at 3 per page
    recs = [{"pid": f"P{i}", "ad": "2025/01/0%d 00:00:00" % (i + 1)} for i in range(7)]
    for page in range(1, 4):
        body = {"total": "7", "page_row": "3", "context": {"records": recs[(page - 1) * 3: page * 3]}}
        (root / f"page-{page}.json").write_text(json.dumps(body))
    register(spark)
    df = (spark.read.format("patent_search")
          .option("feed", "sync.patent_search").option("express", "topic").option("since", "20250101")
          .option("cursor_label", "申请日").option("page_row", "3").option("pages_per_partition", "2")
          .option("url_template", f"file://{root}/page-{{page}}.json").load())
    rows = sorted(df.collect(), key=lambda r: r.page)
    assert [r.page for r in rows] == [1, 2, 3] and all(r.http_status == 200 for r in rows)
    assert rows[0].params["express"] == "topic AND (申请日>=20250101)" and rows[0].params["exactSearch"] == "1"
    got = [x["pid"] for r in rows for x in json.loads(r.body)["context"]["records"]]
    assert got == [f"P{i}" for i in range(7)]
    assert df.rdd.getNumPartitions() == 2

"""Streams restarted from their checkpoint neither lose nor repeat work."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from patent_lake.functions import json as J
from patent_lake.sinks.store import Store
from patent_lake.streaming import assets as S
from patent_lake.streaming import cursor as C
from patent_lake.streaming import feed_sync
from patent_lake.operators.assets import store_fetcher

MESSAGES = "msg_offset bigint, msg_ts timestamp, value string"
T0 = dt.datetime(2026, 9, 1)


def write_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_asset_stream_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    queue = f"{root}/queue"
    # made-up image tasks and captured image answers
    images = spark.createDataFrame(
        [("http://h/a.gif", 200, b"AAAA"), ("http://h/b.gif", 404, None)],
        "url string, http_status int, content binary")
    first = [(0, T0, '{"taskName":"t","keyField":"pid","keyValue":"P1","imageFieldName":"IMGO","imageUrl":"http://h/a.gif"}'),
             (1, T0, '{"taskName":"t","keyField":"pid","keyValue":"P2","imageFieldName":"IMGO","imageUrl":"ftp://x"}'),
             (2, T0, '{"taskName":"t","keyField":"pid"')]
    second = [(3, T0, '{"taskName":"t","keyField":"pid","keyValue":"P3","imageFieldName":"IMGO","imageUrl":"http://h/b.gif"}'),
              (4, T0, '{"taskName":"t","keyField":"pid","keyValue":"P1","imageFieldName":"IMGO","imageUrl":"http://h/a.gif"}')]
    store = Store(spark, f"{root}/store")
    write_file(spark, first, MESSAGES, queue, "f1")

    def src():
        return spark.readStream.schema(MESSAGES).option("recursiveFileLookup", "true").parquet(queue)

    S.run_asset_stream(src(), store_fetcher(images), store).awaitTermination()
    write_file(spark, second, MESSAGES, queue, "f2")
    S.run_asset_stream(src(), store_fetcher(images), store).awaitTermination()
    S.run_asset_stream(src(), store_fetcher(images), store).awaitTermination()
    ledger = store.read(S.LEDGER, S.ledger_schema())
    got = {r["msg_offset"]: (r["down_status"], r["error_info"]) for r in ledger.collect()}
    assert ledger.count() == 4
    assert got[0] == (1, None) and got[4] == (1, None)
    assert got[1] == (0, "非法的图片地址")
    assert got[3][0] == 0 and got[3][1]
    blobs = store.read(S.BLOBS)
    assert blobs.count() == 2 and blobs.filter(F.length("image_bytes") != 4).count() == 0
    assert store.read(S.QUARANTINE).count() == 1


def test_cursor_stream_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    pages = f"{root}/pages"
    schema = "task_name string, http_status int, body string"
    task = spark.createDataFrame([("f", "20200101", "ad"), ("g", None, "ad")], "task_name string, max_dt string, inc_col string")

    def body(*dates):
        recs = ",".join('{"ad":"%s"}' % d for d in dates)
        return '{"total":1,"context":{"records":[%s]}}' % recs

    store = Store(spark, f"{root}/store")

    def src():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(pages)

    write_file(spark, [("f", 200, body("2021/05/01 00:00:00")), ("f", 502, body("2030/01/01 00:00:00"))],
               schema, pages, "p1")
    C.run_stream_cursor(spark, src(), task, store).awaitTermination()
    write_file(spark, [("f", 200, body("2020/12/31 00:00:00", "2021/02/30 00:00:00")),
                       ("g", 200, body("2019/01/01 00:00:00"))], schema, pages, "p2")
    C.run_stream_cursor(spark, src(), task, store).awaitTermination()
    got = {r["task_name"]: r["max_dt"] for r in C.current_cursors(store, task).collect()}
    assert got == {"f": "20210501", "g": "20190101"}


def test_images_go_from_page_to_stored_bytes_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # made-up synced records and captured image answers
    images = spark.createDataFrame([("http://h/a.gif", 200, b"AAAA")], "url string, http_status int, content binary")
    rows = [("t", "r1", 1, 0, '{"pid":"P1","IMGO":"http://h/a.gif"}'), ("t", "r1", 1, 1, '{"pid":"P1","IMGO":"http://h/a.gif"}'),
            ("t", "r1", 2, 0, '{"pid":"P2"}'), ("t", "r2", 1, 0, '{"pid":"P3","IMGO":"http://h/gone.gif"}')]
    records = (spark.createDataFrame(rows, "task_name string, run_id string, page int, pos int, rec string")
               .withColumn("rec_obj", J.as_object(J.parse("rec"))).drop("rec"))
    store = Store(spark, f"{root}/store")
    S.deliver(store, records.filter("run_id = 'r1'"), store_fetcher(images))
    for _ in range(2):
        got = sorted((r.run_id, r.page, r.pos, r.key_value, r.down_status, r.n_bytes)
                     for r in S.deliver(store, records, store_fetcher(images)).collect())
        assert got == [("r1", 1, 0, "P1", 1, 4), ("r1", 1, 1, "P1", 1, 4), ("r1", 2, 0, "P2", 0, None), ("r2", 1, 0, "P3", 0, None)]
    assert store.read(S.BLOBS).count() == 2 and store.read(S.LEDGER).count() == 4


def test_every_synced_image_has_one_outcome(spark, odd):
    out = S.deliver_synced_images(spark, odd)
    assert out.count() == out.select("task_name", "run_id", "page", "pos").distinct().count() > 0
    assert out.filter("down_status = 1 AND sha256 IS NULL OR down_status = 0 AND error_info IS NULL").isEmpty()


def test_only_images_that_failed_again_are_recovered_twice(spark):
    # made-up ledger rows and captured image answers
    images = spark.createDataFrame([("http://h/a.gif", 200, b"AAAA")], "url string, http_status int, content binary")
    schema = ("task_name string, key_field string, key_value string, image_field_name string, image_url string, "
              "down_status int, error_info string, update_time timestamp_ntz")
    at = [dt.datetime(2024, 1, day) for day in (1, 2)]
    ledger = spark.createDataFrame([("t", "pid", key, "IMGO", url, status, None, at[0]) for key, url, status in [
        ("P1", "http://h/a.gif", 0), ("P1", "http://h/a.gif", 0), (None, "http://h/gone.gif", 0), ("P3", "ftp://h/a.gif", 0),
        ("P4", "http://h/b.gif", 0), ("P4", "http://h/b.gif", 1)]], schema)
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    first = S.recover(store, ledger, store_fetcher(images))
    assert sorted((str(r.key_value), r.down_status, r.n_bytes) for r in first.collect()) == [("None", 0, None), ("P1", 1, 4)]
    logged = store.read(S.LEDGER).withColumn("update_time", F.lit(at[1]).cast("timestamp_ntz")).select(*ledger.columns)
    again = S.recover(store, ledger.unionByName(logged), store_fetcher(images)).collect()
    assert [(r.key_value, r.down_status) for r in again] == [(None, 0)]
    assert store.read(S.LEDGER).count() == 3


def test_a_late_repeat_of_a_page_is_dropped(spark):
    root = tempfile.mkdtemp(prefix="run-")
    pages = f"{root}/pages"
    schema = "task_name string, run_id string, page int, http_status int, body string"
    # made-up search pages
    body = '{"context":{"records":[{"pid":"P1","IMGO":"http://h/a.gif","ad":"2021/05/01 00:00:00"},7]}}'
    page, broken = ("sync.patent_search", "r1", 1, 200, body), ("sync.patent_search", "r1", 2, 502, None)
    store = Store(spark, f"{root}/store")
    for i, rows in enumerate([[page, broken], [page, broken, page]]):
        write_file(spark, rows, schema, pages, f"p{i}")
        source = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(pages)
        feed_sync.sync_stream(store, source).awaitTermination()
        got = sorted((r.page, r.route, r.pos, r.image_task) for r in feed_sync.synced_rows(store).collect())
        assert got == [(1, "document", 0, True), (1, "rejected_record", 1, False), (2, "unreadable_page", None, None)]
        assert spark.read.parquet(store.path(S.TASK_TOPIC)).count() == 1

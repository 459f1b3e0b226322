"""The feed sync: repeatable writes, cursor rules and recovery after a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from patent_lake.feeds import FEEDS_BY_NAME
from patent_lake.operators import worktable as WT
from patent_lake.plans import sync
from patent_lake.plans.work_jobs import WORK_TABLE
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import Tables


class StopBeforeCursor(Store):
    """A store that fails once when the cursor table is written, as a job
    stopped between the document write and the cursor write would."""

    failed = False

    def write_snapshot(self, df, name, buckets=None):
        if name == sync.CURSOR_TABLE and not StopBeforeCursor.failed:
            StopBeforeCursor.failed = True
            raise RuntimeError("stopped")
        return super().write_snapshot(df, name, buckets)


def run(store: Store, t: Tables, feed_name: str):
    feed = FEEDS_BY_NAME[feed_name]
    cursor = store.snapshot_or_seed(sync.CURSOR_TABLE, t.sync_task)
    work = store.snapshot_or_seed(WORK_TABLE, t.sub_task.select(*WT.WORK_COLUMNS))
    return sync.sync_feed(store, t.search_pages, cursor, feed, work)


def rows(df, *drop):
    return sorted(map(str, df.drop(*drop).collect()))


@pytest.fixture()
def fresh_store(spark):
    return lambda cls=Store: cls(spark, tempfile.mkdtemp(prefix="run-"))


def test_rerun_after_stop_equals_clean_run(spark, odd, fresh_store):
    t = Tables(spark, odd)
    clean = fresh_store()
    clean_result = run(clean, t, "sync.patent_search")

    stopped = fresh_store(StopBeforeCursor)
    with pytest.raises(RuntimeError):
        run(stopped, t, "sync.patent_search")
    # no cursor was stored, so the rerun starts from the landed cursor table
    assert stopped.read_snapshot(sync.CURSOR_TABLE) is None
    again = run(Store(spark, stopped.root), t, "sync.patent_search")

    assert rows(again.documents) == rows(clean_result.documents)
    assert rows(again.cursor, "update_time") == rows(clean_result.cursor, "update_time")
    assert rows(Store(spark, stopped.root).read_snapshot(WORK_TABLE), "create_time", "update_time") == \
        rows(clean.read_snapshot(WORK_TABLE), "create_time", "update_time")


def test_second_run_changes_nothing(spark, odd, fresh_store):
    t = Tables(spark, odd)
    store = fresh_store()
    first = run(store, t, "sync.patent_search")
    docs1, cursor1 = rows(first.documents), rows(first.cursor, "update_time")
    work1 = store.read_snapshot(WORK_TABLE).count()
    second = run(store, t, "sync.patent_search")
    assert rows(second.documents) == docs1
    assert rows(second.cursor, "update_time") == cursor1
    assert store.read_snapshot(WORK_TABLE).count() == work1


def test_cursor_never_falls_and_quarantine_has_reasons(spark, sf001, fresh_store):
    t = Tables(spark, sf001)
    store = fresh_store()
    for name in FEEDS_BY_NAME:
        result = run(store, t, name)
    old = {r["task_name"]: r["max_dt"] for r in t.sync_task.collect()}
    new = {r["task_name"]: r["max_dt"] for r in result.cursor.collect()}
    assert all(new[k] >= v for k, v in old.items() if v is not None)
    q = result.quarantine
    assert q.filter(F.col("reason").isNull()).count() == 0


def test_every_document_gets_one_image_task(spark, sf001, fresh_store):
    t = Tables(spark, sf001)
    store = fresh_store()
    result = run(store, t, "sync.transfer_search")
    tasks = store.read("image_tasks/sync.transfer_search")
    assert tasks.count() == result.documents.count()
    assert tasks.filter(F.col("key_field") != "pid").count() == 0
    assert tasks.filter(F.col("image_field_name") != "IMGO").count() == 0


def test_work_rows_added_once_per_new_key(spark, sf001, fresh_store):
    t = Tables(spark, sf001)
    store = fresh_store()
    result = run(store, t, "sync.patent_search")
    work = store.read_snapshot(WORK_TABLE)
    keys = result.documents.filter("pid IS NOT NULL AND pno IS NOT NULL").select("pid", "pno").distinct()
    missing = keys.join(work, ["pid", "pno"], "left_anti").count()
    assert missing == 0
    added = work.count() - t.sub_task.count()
    expected = keys.join(t.sub_task.filter("pno IS NOT NULL"), ["pid", "pno"], "left_anti").count()
    assert added == expected

"""A whole cycle against the landed tables standing in for the remote API."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from patent_lake.operators.assets import store_fetcher
from patent_lake.plans.cycle import run_cycle
from patent_lake.plans.fetch_jobs import landed_index
from patent_lake.feeds import FEEDS_BY_NAME
from patent_lake.plans.sync import CURSOR_TABLE, documents_table
from patent_lake.plans.work_jobs import WORK_TABLE
from patent_lake.sinks.store import Store
from patent_lake.sources.search_api import TableDetailAnswers, TableSearchIndex
from patent_lake.sources.tables import Tables


def test_cycle_runs_every_step_and_reruns_cleanly(spark, sf001):
    t = Tables(spark, sf001)
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    search = TableSearchIndex(landed_index(t).persist())
    details = TableDetailAnswers(t.detail_responses)
    topics = {name: "topic" for name in ("sync.patent_search", "sync.transfer_search", "sync.pledge_record_search")}
    first = run_cycle(spark, store, search, details, store_fetcher(t.image_store), topics, "c1", t.sync_task, t.sub_task, t.ods_patent)
    docs1 = {k: sorted(map(str, v.collect())) for k, v in first.documents.items()}
    assert sum(len(v) for v in docs1.values()) > 0
    cursor1 = sorted((r.task_name, r.max_dt) for r in store.read_snapshot(CURSOR_TABLE).collect())
    old = {r.task_name: r.max_dt for r in t.sync_task.collect()}
    assert all(new >= old[k] for k, new in cursor1 if old.get(k))
    work = store.read_snapshot(WORK_TABLE)
    done = set(r.pid for r in first.catalog.select("pid").collect())
    assert work.filter(F.col("pid").isin(list(done)) & (F.col("patent_detail_status") != 1)).count() == 0
    assert first.warehouse.groupBy("pid", "pno").count().filter("count > 1").count() == 0

    # every image of the synced documents has its outcome
    wanted = {(n, r.pid) for n, d in first.documents.items() if "_record_" not in n for r in d.select("pid").collect()}
    assert {(r.task_name, r.key_value) for r in first.images.collect()} == wanted

    # the next cycle asks from the advanced cursors, inclusive
    after = dict(cursor1)
    again = run_cycle(spark, store, search, details, store_fetcher(t.image_store), topics, "c2", t.sync_task, t.sub_task, t.ods_patent)
    for name, docs in again.documents.items():
        run2 = docs.filter(F.col("run_id") == "c2")
        assert run2.filter(F.col("date_key") < after[name]).count() == 0
        stored = store.read(documents_table(FEEDS_BY_NAME[name]))
        assert stored.filter(F.col("run_id") == "c1").count() == len(docs1[name])

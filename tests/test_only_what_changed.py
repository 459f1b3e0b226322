"""Syncs and warehouse loads touch only what changed since the last one."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from patent_lake.feeds import ODS_COLUMNS
from patent_lake.plans import ods_jobs, sync
from patent_lake.sinks.store import Store


def data_files(store: Store, table: str) -> set[str]:
    root = Path(store.path(table))
    return {str(p.relative_to(root)) for p in root.rglob("*.parquet")}


def test_a_second_sync_writes_only_the_new_run(spark, odd, tmp_path):
    for name in ("sync_task", "sub_task"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    pages = spark.read.parquet(f"{odd}/search_pages.parquet").filter("task_name = 'sync.transfer_search'")
    *earlier, last = sorted(r.run_id for r in pages.select("run_id").distinct().collect())
    landing = f"{tmp_path}/search_pages.parquet"
    pages.filter(F.col("run_id") != last).write.parquet(landing)
    sync.sync_transfers(spark, str(tmp_path))
    store = Store.for_session(spark, str(tmp_path))
    table = sync.documents_table(sync.FEEDS_BY_NAME["sync.transfer_search"])
    first = data_files(store, table)
    assert {f.split("/")[0] for f in first} == {f"run_id={r}" for r in earlier}

    sync.sync_transfers(spark, str(tmp_path))
    assert data_files(store, table) == first

    pages.filter(F.col("run_id") == last).write.mode("append").parquet(landing)
    documents = sync.sync_transfers(spark, str(tmp_path))
    assert {f.split("/")[0] for f in data_files(store, table) - first} == {f"run_id={last}"}
    whole = sync.sync_feed(Store(spark, str(tmp_path / "whole")), pages, spark.read.parquet(f"{odd}/sync_task.parquet"),
                           sync.FEEDS_BY_NAME["sync.transfer_search"])
    assert sorted(map(str, documents.collect())) == sorted(map(str, whole.documents.collect()))


def test_a_load_writes_only_touched_buckets(spark, odd, tmp_path):
    store = Store(spark, str(tmp_path))
    seed = spark.read.parquet(f"{odd}/ods_patent.parquet").dropDuplicates(["pid", "pno"]).select(*ODS_COLUMNS)
    ods_jobs.upsert_warehouse(store, seed, seed.limit(0), buckets=16)
    first = data_files(store, ods_jobs.ODS_TABLE)
    assert len({f.split("/")[1] for f in first}) == 16

    some = seed.orderBy("pid").limit(3)
    changed = some.withColumn("lssc", F.lit("made up for this test"))
    # Rows as they are stored don't count as changes, and the number of buckets stays.
    loaded = ods_jobs.upsert_warehouse(store, seed, changed.union(seed.join(changed, ["pid", "pno"], "left_anti").limit(50)
                                                                  .select(*ODS_COLUMNS)), buckets=5)
    touched = {f"bucket={r[0]}" for r in changed.select(F.pmod(F.hash("pid"), F.lit(16))).collect()}
    assert {f.split("/")[1] for f in data_files(store, ods_jobs.ODS_TABLE) - first} == touched
    want = seed.join(changed, ["pid", "pno"], "left_anti").select(*ODS_COLUMNS).union(changed)
    assert sorted(map(str, loaded.collect())) == sorted(map(str, want.collect()))

"""Failed downloads are queued again after each new failure, and only once."""

from __future__ import annotations

import datetime as dt
import json

from patent_lake.operators import assets as A
from patent_lake.plans import asset_jobs
from patent_lake.sinks.store import Store

LEDGER = ("task_name string, key_field string, key_value string, image_field_name string, image_url string, "
          "down_status int, error_info string, create_time timestamp_ntz, update_time timestamp_ntz")


def test_each_new_failure_is_queued_once(spark, tmp_path):
    # a made-up image task and its failures
    task = ("t", "pid", "P1", "IMGO", "http://h/a.gif")
    store = Store.for_session(spark, str(tmp_path))

    def fail(day: int) -> None:
        at = dt.datetime(2026, 9, day)
        (spark.createDataFrame([(*task, 0, "HTTP 503", at, at)], LEDGER)
         .write.mode("append").parquet(str(tmp_path / "asset_ledger.parquet")))

    def queued() -> list[str]:
        return [r.value for r in spark.read.parquet(store.path(asset_jobs.TASK_TOPIC)).collect()]

    asset_jobs.publish(store, A.task_messages(spark.createDataFrame([task], list(A.TASK_COLUMNS))).select("value"))
    assert len(queued()) == 1
    for failures in (1, 2):
        fail(failures)
        for _ in range(2):
            assert asset_jobs.retry_failed_assets(spark, str(tmp_path)).count() == 1
            assert len(queued()) == 1 + failures
    assert {json.loads(v)["imageUrl"] for v in queued()} == {"http://h/a.gif"}
    messages = spark.read.parquet(store.path(asset_jobs.TASK_TOPIC))
    tasks, bad = A.decode_messages(messages)
    assert bad.count() == 0 and tasks.select(*A.TASK_COLUMNS).distinct().collect() == [task]

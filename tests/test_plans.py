"""Plan shape: no Python evaluation outside fetching and export, no cross
products, and filters pushed into the scans."""

from __future__ import annotations

import re

import pytest

from patent_lake.feeds import FEEDS_BY_NAME, MAIN_FEED
from patent_lake.plans.catalog import JOBS

# Jobs that run Python on the executors by design (file export) or that
# write as a side effect before returning.
PYTHON_JOBS = {"export_images"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filter_reaches_the_scan(spark, sf001):
    from patent_lake.plans.landed import used_records
    from patent_lake.sources.tables import Tables

    plan = plan_text(used_records(Tables(spark, sf001), "sync.patent_search"))
    assert "PushedFilters: [IsNotNull(task_name), EqualTo(task_name,sync.patent_search)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(JOBS["work_status_summary"](spark, sf001))
    assert "ReadSchema: struct<pid:string,pno:string,patent_detail_status:int,legal_detail_status:int>" in plan


def test_latest_copy_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_text(JOBS["records_since_cursor"](spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture
def no_small_tables(spark):
    """Spark broadcasts nothing by its own estimate, as if every table were large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_rows_of_one_run_do_not_meet_in_one_task(spark, tmp_path, no_small_tables):
    from patent_lake.sinks.store import Store

    store = Store(spark, str(tmp_path))
    store.write_runs(spark.range(100).selectExpr("id", "'r' AS run_id"), "rows", {"run_id": "r"})
    rows = store.read("rows")
    assert "SortMergeJoin" not in plan_text(rows)
    assert rows.count() == 100


@pytest.mark.parametrize("name", ["deliver_synced_images", "feed_asset_download"])
def test_stored_images_of_one_run_do_not_meet_in_one_task(spark, sf001, name, no_small_tables):
    assert not re.search(r"SortMergeJoin \[[^\]]*_attempt#", plan_text(JOBS[name](spark, sf001)))


@pytest.mark.parametrize("name", ["deliver_synced_images", "recover_failed_images"])
def test_task_messages_are_not_broadcast(spark, sf001, name):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1g")  # as if Spark took every table for a small one
    try:
        plan = plan_text(JOBS[name](spark, sf001))
    finally:
        spark.conf.set(setting, before)
    assert re.search(r"SortMergeJoin \[value#\d+\], \[value#\d+\], LeftSemi", plan)


def test_search_ranks_keys_without_moving_documents_by_feed(spark, no_small_tables):
    from patent_lake.sources.search_api import TableSearchIndex

    # made-up records, more on one day than a run may return
    recs = spark.range(300).selectExpr("'f' AS task_name", "IF(id < 200, '20200102', '20200103') AS date_key",
                                       "format_string('P%03d', id) AS pid", "IF(id % 2 = 0, 'CN', NULL) AS pno", "concat('\"', id, '\"') AS doc")
    request = spark.createDataFrame([("f", "/x", {"express": "t AND (d>=20200101)", "page": "2", "page_row": "5"})],
                                    "task_name string, endpoint string, params map<string,string>")
    answer = TableSearchIndex(recs, cap=10).answer(request)
    assert not re.search(r"SortMergeJoin \[task_name#\d+\]", plan_text(answer))
    assert answer.first()["body"] == '{"total":300,"page_row":"5","context":{"records":["5","6","7","8","9"]}}'


def test_synced_documents_of_one_run_do_not_meet_in_one_task(spark, sf001, no_small_tables):
    assert "SortMergeJoin" not in plan_text(JOBS["sync_patents"](spark, sf001))


def plans_of_sync(spark, tables_dir, root, feed) -> dict[str, str]:
    """The plan of each run-partitioned table that a sync of the feed writes."""
    from patent_lake.plans import sync
    from patent_lake.sinks.store import Store
    from patent_lake.sources.tables import Tables

    plans = {}

    class KeepsPlans(Store):
        def write_runs(self, df, name, covers):
            plans[name] = plan_text(df)
            super().write_runs(df, name, covers)

    t = Tables(spark, tables_dir)
    sync.sync_feed(KeepsPlans(spark, str(root)), t.search_pages, t.sync_task, feed, t.sub_task)
    return plans


@pytest.mark.parametrize("feed", [MAIN_FEED, FEEDS_BY_NAME["sync.law_status_record_search"]], ids=lambda f: f.task_name)
def test_pages_are_not_shuffled_to_drop_replaced_copies(spark, sf001, tmp_path, feed):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2k")  # less than the pages, more than the ids of a few copies
    try:
        documents = plans_of_sync(spark, sf001, tmp_path, feed)[f"documents/{feed.task_name}"]
    finally:
        spark.conf.set(setting, before)
    assert "LeftAnti, BuildRight" in documents
    assert not re.search(r"SortMergeJoin \[page_uid#", documents)


def test_image_tasks_do_not_parse_documents_again(spark, sf001, tmp_path):
    feed = FEEDS_BY_NAME["sync.law_status_search"]
    tasks = plans_of_sync(spark, sf001, tmp_path, feed)[f"image_tasks/{feed.task_name}"]
    assert "parseJson(body#" in tasks
    assert "parseJson(doc#" not in tasks

"""Incremental sync of the nine search feeds.

One function serves every feed (``patent_lake.feeds.FEEDS``): from the
landed pages of a feed's runs it

1. chooses the used copy of every page and unnests its records,
2. rejects records without a readable date on the feed's cursor field and
   quarantines them, with unreadable pages, under a reason,
3. appends the kept records as documents, partitioned by run, so a rerun
   replaces its own output,
4. for image-bearing feeds, emits one image task per document (key field
   ``pid``, image field ``IMGO``, even when the image is missing),
5. for the main feed, adds a pending work row per new ``(pid, pno)``,
6. and last, stores the next cursor: the greatest of the old cursor and the
   kept dates from pages before each run's first unreadable page.

Writing the cursor last means a stop anywhere leaves it unchanged, and the
rerun supersedes the same runs: it equals one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patent_lake.functions.dates import stamp

from patent_lake.feeds import FEEDS_BY_NAME, Feed
from patent_lake.functions import json as J
from patent_lake.operators import assets as A
from patent_lake.operators import cursor as C
from patent_lake.operators import pages as P
from patent_lake.operators import worktable as WT
from patent_lake.plans.work_jobs import WORK_TABLE, run_time
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import Tables

DOCUMENT_COLUMNS = ("run_id", "page", "pos", "pid", "pno", "date_key", "doc")
DOCUMENT_SCHEMA = "run_id string, page int, pos int, pid string, pno string, date_key string, doc string"
CURSOR_TABLE = "cursor_table"


def documents_table(feed: Feed) -> str:
    return f"documents/{feed.task_name}"


def quarantine_table(feed: Feed) -> str:
    return f"quarantine/{feed.task_name}"


def synced_table(feed: Feed) -> str:
    return f"synced_runs/{feed.task_name}"


@dataclass
class SyncResult:
    documents: DataFrame
    quarantine: DataFrame
    cursor: DataFrame


def parse_feed_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """The feed's landed pages, each body parsed once: page key, page_uid,
    fetched_at, usable, records and, for unusable copies, a reason."""
    feed_pages = pages.filter(F.col("task_name") == feed.task_name)
    parsed = P.with_parsed_body(feed_pages)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(~J.is_object("body_v"), F.lit("unreadable_body"))
              .when(F.col("records").isNull(), F.lit("no_records")))
    return parsed.select(*P.PAGE_KEY, "page_uid", "fetched_at", "usable", "records", reason.alias("reason"))


def older_copies(parsed: DataFrame) -> DataFrame:
    """The ``page_uid`` of usable copies of parsed pages that a newer usable copy replaces."""
    newest_first = Window.partitionBy(*P.PAGE_KEY).orderBy(F.desc("fetched_at"), F.desc("page_uid"))
    return (parsed.filter("usable").select(*P.PAGE_KEY, "fetched_at", "page_uid")
            .withColumn("_rn", F.row_number().over(newest_first)).filter("_rn > 1").select("page_uid"))


def unnest_feed(parsed: DataFrame, older: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Records of the used copies of parsed pages (all usable ones but ``older``), as
    document rows (run_id, page, pos, pid, pno, date_key, doc) with their image task if
    the feed has images, and the unreadable pages (task_name, run_id, page, reason)."""
    used = parsed.filter("usable").join(older, "page_uid", "left_anti")
    recs = P.with_field_date(P.explode_records(used), feed.cursor_field)
    if feed.has_images:
        recs = A.derive_asset_tasks(recs, "rec_obj")
    docs = recs.select(
        "run_id", "page", F.col("pos").cast("int").alias("pos"),
        J.member_text("rec_obj", "pid").alias("pid"),
        J.member_text("rec_obj", "pno").alias("pno"),
        "date_key", F.to_json("rec").alias("doc"), *(A.TASK_COLUMNS if feed.has_images else ()))
    unreadable = (parsed.groupBy(*P.PAGE_KEY)
                  .agg(F.max("usable").alias("readable"),
                       F.max_by("reason", F.struct("fetched_at", "page_uid")).alias("reason"))
                  .filter(~F.col("readable")).drop("readable"))
    return docs, unreadable


def sync_feed(store: Store, pages: DataFrame, cursor_table: DataFrame, feed: Feed,
              work: DataFrame | None = None) -> SyncResult:
    """Run the sync of one feed over its landed pages (see the module doc).

    The parsed pages and unnested records are kept in executor storage for
    the few writes of one run; it is only a cache: if evicted, the same
    landed pages are parsed again with the same result.
    """
    parsed = parse_feed_pages(pages, feed).persist(StorageLevel.MEMORY_AND_DISK)
    # Few pages land twice. Once these ids are counted, Spark knows their size and can send
    # them to the pages; by its estimate it would shuffle all pages with their records.
    older = older_copies(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    older.count()
    records, unreadable = unnest_feed(parsed, older, feed)
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    dated = records.filter(F.col("date_key").isNotNull())
    kept = dated.select(*DOCUMENT_COLUMNS)
    rejected = (records.filter(F.col("date_key").isNull())
                .withColumn("reason", F.lit(f"no readable {feed.cursor_field} date")))
    # One row per run, sent to all tasks: a shuffle would put all documents of a run into one.
    runs = F.broadcast(parsed.select("run_id").distinct())
    store.write_runs(kept, documents_table(feed), runs)
    quarantine = (rejected.select("run_id", "page", "pos", "reason", "doc")
                  .unionByName(unreadable.select("run_id", "page", F.lit(None).cast("int").alias("pos"),
                                                 "reason", F.lit(None).cast("string").alias("doc"))))
    store.write_runs(quarantine, quarantine_table(feed), runs)

    docs = store.read(documents_table(feed), kept.schema).join(runs, "run_id", "left_semi")

    if feed.has_images:
        # Documents of a run without a name can't be read back, so they get no tasks.
        tasks = dated.filter("run_id <> ''").select("run_id", *A.TASK_COLUMNS)
        store.write_runs(tasks, f"image_tasks/{feed.task_name}", runs)

    if feed.creates_work_rows and work is not None:
        keys = docs.filter("pid IS NOT NULL AND pno IS NOT NULL").select("pid", "pno")
        now = run_time()
        new = (WT.new_work_rows(keys, work)
               .withColumn("create_time", stamp(now))
               .withColumn("update_time", stamp(now)))
        store.write_snapshot(work.select(*WT.WORK_COLUMNS).unionByName(new), WORK_TABLE)

    first_bad = unreadable.groupBy(*P.RUN_KEY).agg(F.min("page").alias("first_bad_page"))
    counted = (docs.select(F.lit(feed.task_name).alias("task_name"), "run_id", "page", "date_key")
               .join(F.broadcast(first_bad), list(P.RUN_KEY), "left")
               .filter(F.col("first_bad_page").isNull() | (F.col("page") < F.col("first_bad_page"))))
    feed_cursor = cursor_table.filter(F.col("task_name") == feed.task_name)
    advanced = C.advance_cursor(counted, feed_cursor)
    new_cursor = C.apply_cursor(cursor_table, advanced, run_time())
    store.write_snapshot(new_cursor, CURSOR_TABLE)
    records.unpersist()
    older.unpersist()
    parsed.unpersist()
    return SyncResult(docs.select(*DOCUMENT_COLUMNS), store.read(quarantine_table(feed), quarantine.schema),
                      store.read_snapshot(CURSOR_TABLE))


def landed_runs(pages: DataFrame) -> DataFrame:
    """The runs of landed pages, with what tells whether their files changed:
    the newest file's time and the number of pages. Reads no bodies."""
    return pages.groupBy("run_id").agg(F.max("_metadata.file_modification_time").cast("string").alias("changed_at"),
                                       F.count("*").alias("pages"))


def sync_job(spark: SparkSession, tables_dir: str, task_name: str) -> DataFrame:
    """Sync one feed from the landed tables of ``tables_dir`` into the
    session's store; returns the documents of the feed's landed runs.

    Only runs that are new, or whose files changed since they were synced, are read
    and written. They count as synced once everything else is stored.
    """
    t = Tables(spark, tables_dir)
    store = Store.for_session(spark, tables_dir)
    feed = FEEDS_BY_NAME[task_name]
    pages = t.search_pages.filter(F.col("task_name") == task_name)
    runs = landed_runs(pages).persist(StorageLevel.MEMORY_AND_DISK)
    synced = store.read(synced_table(feed), runs.schema)
    changed = runs.join(synced, runs.columns, "left_anti")
    if not changed.isEmpty():
        cursor_table = store.snapshot_or_seed(CURSOR_TABLE, t.sync_task)
        work = store.snapshot_or_seed(WORK_TABLE, t.sub_task.select(*WT.WORK_COLUMNS)) \
            if feed.creates_work_rows else None
        sync_feed(store, pages.join(F.broadcast(changed), "run_id", "left_semi"), cursor_table, feed, work)
        store.write_runs(changed, synced_table(feed), changed.select("run_id"))
    documents = store.read(documents_table(feed), DOCUMENT_SCHEMA).join(F.broadcast(runs), "run_id", "left_semi")
    return documents.select(*DOCUMENT_COLUMNS)


def sync_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main patent search feed, by application date: documents, work rows, image tasks."""
    return sync_job(spark, tables_dir, "sync.patent_search")


def sync_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer search feed, by application date: documents and image tasks."""
    return sync_job(spark, tables_dir, "sync.transfer_search")


def sync_transfer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer records, by legal announcement date: documents."""
    return sync_job(spark, tables_dir, "sync.transfer_record_search")


def sync_pledges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledge search feed, by application date: documents and image tasks."""
    return sync_job(spark, tables_dir, "sync.pledge_search")


def sync_pledge_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledge records, by effective date: documents."""
    return sync_job(spark, tables_dir, "sync.pledge_record_search")


def sync_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence search feed, by application date: documents and image tasks."""
    return sync_job(spark, tables_dir, "sync.permit_search")


def sync_licence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence records, by contract filing date: documents."""
    return sync_job(spark, tables_dir, "sync.permit_record_search")


def sync_legal_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal-status search feed, by application date: documents and image tasks."""
    return sync_job(spark, tables_dir, "sync.law_status_search")


def sync_legal_status_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal-status records, by legal announcement date: documents."""
    return sync_job(spark, tables_dir, "sync.law_status_record_search")

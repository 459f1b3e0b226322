"""The work table of detail enrichment: one row per main-feed patent key
``(pid, pno)`` with two independent flags, ``patent_detail_status`` (catalog)
and ``legal_detail_status`` (legal events); 0 is pending, 1 is done.

The stored table declares no key, so a key can appear more than once; these
operators collapse, derive, select and mark rows as whole-table DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.functions.dates import stamp

FLAGS = ("patent_detail_status", "legal_detail_status")
WORK_KEY = ("pid", "pno")
WORK_COLUMNS = ("pid", "pno", *FLAGS, "create_time", "update_time")


def dedupe_work_rows(work: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per ``(pid, pno)``: a flag is 1 if any copy has it at 1 (NULL
    counts as 0), ``create_time`` the earliest and ``update_time`` the latest.

    Returns ``(rows, rejected)``; rows with a NULL key are rejected. The
    aggregation combines on each partition first, so a key repeated many
    times costs one row per partition in the shuffle.
    """
    ok = F.col("pid").isNotNull() & F.col("pno").isNotNull()
    rows = (work.filter(ok).groupBy(*WORK_KEY)
            .agg(*[F.max(F.coalesce(F.col(f), F.lit(0))).cast("int").alias(f) for f in FLAGS],
                 F.min("create_time").alias("create_time"),
                 F.max("update_time").alias("update_time")))
    return rows, work.filter(~ok)


def delete_finished(work: DataFrame) -> DataFrame:
    """Work rows whose details are not both done; a NULL flag keeps the row."""
    done = (F.col("patent_detail_status") == 1) & (F.col("legal_detail_status") == 1)
    return work.filter(~F.coalesce(done, F.lit(False)))


def status_summary(work: DataFrame) -> DataFrame:
    """Keys per combination of flags, after collapsing repeated keys."""
    rows, _ = dedupe_work_rows(work)
    return rows.groupBy(*FLAGS).agg(F.count(F.lit(1)).alias("keys"))


def new_work_rows(keys: DataFrame, work: DataFrame) -> DataFrame:
    """Pending rows for document keys the work table lacks. ``keys`` holds
    non-NULL ``pid, pno``; a stored row with NULL ``pno`` matches nothing."""
    known = work.select(*WORK_KEY).filter(F.col("pno").isNotNull())
    return (keys.select(*WORK_KEY).distinct()
            .join(known, list(WORK_KEY), "left_anti")
            .select(*WORK_KEY, *[F.lit(0).alias(f) for f in FLAGS]))


def pending_keys(work: DataFrame, flag: str) -> DataFrame:
    """Distinct pids with some row pending (0 or NULL) on ``flag``."""
    return (work.filter(F.coalesce(F.col(flag), F.lit(0)) == 0)
            .select("pid").filter(F.col("pid").isNotNull()).distinct())


def mark_done(work: DataFrame, done_pids: DataFrame, flag: str, as_of) -> DataFrame:
    """Set ``flag`` to 1 on every row whose pid is in ``done_pids``; other rows
    and columns stay as they are. ``update_time`` moves on changed rows."""
    done = done_pids.select(F.col("pid").alias("_done_pid")).distinct()
    hit = F.col("_done_pid").isNotNull()
    changed = hit & ~F.coalesce(F.col(flag) == 1, F.lit(False))
    return (work.join(done, work["pid"] == done["_done_pid"], "left")
            .withColumn("update_time", F.when(changed, stamp(as_of)).otherwise(F.col("update_time")))
            .withColumn(flag, F.when(hit, F.lit(1)).otherwise(F.col(flag)).cast("int"))
            .select(*work.columns))

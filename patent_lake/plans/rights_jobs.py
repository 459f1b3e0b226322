"""Reports on who holds a patent and what happened to its rights, from all
landed transfer, pledge, licence and legal-status records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_lake.functions import json as J
from patent_lake.functions.dates import date_key
from patent_lake.operators.prefix import running_before
from patent_lake.plans.landed import all_landed_records
from patent_lake.sources.tables import Tables

# Feed, kind of event, and the record fields of its date, its parties and what it is about.
EVENTS = (
    ("sync.transfer_record_search", "transfer", "ilsad", "trfo", "trfe", "trtype"),
    ("sync.pledge_record_search", "pledge", "ppedd", "pldo", "plde", "pcn"),
    ("sync.permit_record_search", "licence", "crdd", "lcso", "lcse", "cno"),
    ("sync.law_status_record_search", "legal_status", "ilsad", None, None, "ilst"),
)
EVENT_COLUMNS = ("pid", "date_key", "kind", "from_party", "to_party", "detail")


def rights_events(t: Tables) -> DataFrame:
    """Every landed rights record: ``pid``, ``date`` as written, ``date_key``
    (NULL if the date isn't real), ``kind``, ``from_party``, ``to_party`` and
    ``detail``; repeated records stay repeated."""
    def by_feed(values: list[Column]) -> Column:
        rows = zip(EVENTS, values)
        return reduce(lambda rest, r: F.when(F.col("task_name") == r[0][0], r[1]).otherwise(rest), rows, F.lit(None))

    def field(place: int) -> Column:
        return by_feed([J.member_text("rec_obj", e[place]) if e[place] else F.lit(None).cast("string") for e in EVENTS])

    return (all_landed_records(t, [e[0] for e in EVENTS])
            .select(J.member_text("rec_obj", "pid").alias("pid"), field(2).alias("date"),
                    by_feed([F.lit(e[1]) for e in EVENTS]).alias("kind"),
                    field(3).alias("from_party"), field(4).alias("to_party"), field(5).alias("detail"))
            .filter("pid IS NOT NULL").withColumn("date_key", date_key("date")))


def rights_event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dated timeline per patent: its distinct events, numbered by date and
    then by their other columns. Events are numbered within months, so no
    patent's whole history is ordered in one task."""
    events = (rights_events(Tables(spark, tables_dir)).filter("date_key IS NOT NULL")
              .select(*EVENT_COLUMNS).distinct().withColumn("n", F.lit(1)))
    month = F.substring("date_key", 1, 6)
    return (running_before(events, ["pid"], month, EVENT_COLUMNS[1:], "n", "date_key")
            .select("pid", (F.col("sum_before") + 1).cast("int").alias("seq"), *EVENT_COLUMNS[1:]))


def patent_ownership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse patent: who holds it after its latest transfer (its
    applicant if it has none) and since when, whether the stored holder is
    another, and how many pledges and licences it has."""
    t = Tables(spark, tables_dir)
    latest = F.max(F.when((F.col("kind") == "transfer") & F.col("to_party").isNotNull() & F.col("date_key").isNotNull(),
                          F.struct("date", "to_party", "date_key")))
    rights = (rights_events(t).filter("kind != 'legal_status'").groupBy("pid")
              .agg(latest.alias("latest"),
                   F.count_distinct(F.when(F.col("kind") == "pledge", F.col("detail"))).alias("pledges"),
                   F.count_distinct(F.when(F.col("kind") == "licence", F.col("detail"))).alias("licences")))
    holder = F.when(F.col("latest").isNotNull(), F.col("latest.to_party")).otherwise(F.col("apo"))
    return (t.ods_patent.select("pid", "pno", "apo", "aspo").join(rights, "pid", "left")
            .select("pid", "pno", holder.alias("holder"), F.col("latest.date_key").alias("held_since"),
                    (~F.col("aspo").eqNullSafe(holder)).alias("holder_stale"),
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pledges", "licences"))))

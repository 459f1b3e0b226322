"""Warehouse load, bulk-load export, image export and the applicant estimate."""

from __future__ import annotations

import hashlib
import tempfile

from patent_lake.feeds import ODS_COLUMNS
from patent_lake.plans import asset_jobs, ods_jobs
from patent_lake.plans.landed import main_feed_documents
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import Tables


def test_load_file_round_trip(spark, odd):
    ods = spark.read.parquet(f"{odd}/ods_patent.parquet").select(*ODS_COLUMNS)
    lines, quarantined = ods_jobs.delimited_lines(ods)
    path = tempfile.mkdtemp(prefix="run-") + "/load"
    ods_jobs.write_load_file(lines, path)
    back = ods_jobs.read_load_file(spark, path)
    kept = ods.subtract(quarantined.select(*ODS_COLUMNS))
    assert sorted(map(str, back.collect())) == sorted(map(str, ods.join(
        quarantined.select("pid", "pno").distinct(), ["pid", "pno"], "left_anti").select(*ODS_COLUMNS).collect()))
    assert kept.count() == back.count()


def test_unsafe_values_are_quarantined(spark):
    cols = ", ".join(f"`{c}` string" for c in ODS_COLUMNS)
    # made-up warehouse rows, some holding separators
    base = {c: "x" for c in ODS_COLUMNS}
    rows = [dict(base, pid="A"), dict(base, pid="B", tic="a\u0001b"), dict(base, pid="C", tie="\\N"),
            dict(base, pid="D", abso=None, pno="")]
    df = spark.createDataFrame([tuple(r[c] for c in ODS_COLUMNS) for r in rows], cols)
    lines, quarantined = ods_jobs.delimited_lines(df)
    assert sorted(r.pid for r in lines.collect()) == ["A", "D"]
    assert sorted(r.pid for r in quarantined.collect()) == ["B", "C"]
    d = lines.filter("pid = 'D'").first().line.split("\u0001")
    assert d[ODS_COLUMNS.index("abso")] == "\\N" and d[1] == ""


def test_load_ods_is_idempotent_and_current(spark, odd):
    first = ods_jobs.load_ods(spark, odd)
    snap1 = sorted(map(str, first.collect()))
    second = ods_jobs.load_ods(spark, odd)
    assert sorted(map(str, second.collect())) == snap1
    assert first.groupBy("pid", "pno").count().filter("count > 1").count() == 0
    # every loaded key holds the values of its latest document
    docs, _rejected = ods_jobs.latest_documents(main_feed_documents(Tables(spark, odd)))
    stale = docs.select(*ODS_COLUMNS).subtract(second.select(*ODS_COLUMNS))
    assert stale.count() == 0


def test_export_images_reads_back(spark, sf001):
    manifest = asset_jobs.export_images(spark, sf001)
    files = spark.read.format("binaryFile").load(
        Store.for_session(spark, sf001).path("image_files") + "/*/*/*.bin")
    by_path = {r["path"]: bytes(r["content"]) for r in files.select("path", "content").collect()}
    rows = manifest.collect()
    assert rows and len({r["path"] for r in rows}) == len(rows)
    for r in rows:
        data = by_path[r["path"]]
        assert len(data) == r["n_bytes"] and hashlib.sha256(data).hexdigest() == r["sha256"]


def test_loaded_warehouse_keeps_column_comments(spark, sf001):
    from patent_lake.feeds import ODS_COMMENTS

    table = ods_jobs.load_ods(spark, sf001)
    comments = {f.name: f.metadata.get("comment") for f in table.schema.fields}
    assert comments == ODS_COMMENTS

"""The paged search API and the detail endpoints, as Spark reads.

A *transport* answers a DataFrame of requests ``(task_name, endpoint,
params)`` with ``(http_status, body, error)`` per request:

* ``HttpTransport`` calls the remote API from the executors (see
  ``patent_lake.sources.http``), adding credentials there.
* ``TableSearchIndex`` answers search requests from a table of records, as
  the remote search does: records of the feed dated on or after the
  request's cursor, sorted by (date, pid, pno), sliced into pages, with the
  full match count as ``total``.
* ``TableDetailAnswers`` answers detail requests from captured answers.

``paged_scan`` is the feed read: ask for page 1, plan pages 2..n from its
``total`` (capped per run), ask for those, and return one row per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patent_lake.feeds import PAGE_ROW, RUN_CAP_RECORDS
from patent_lake.functions import json as J
from patent_lake.operators.pages import page_count
from patent_lake.sources.http import http_get

class HttpTransport:
    """Requests sent to ``base_url + endpoint`` from the executors."""

    def __init__(self, base_url: str, credentials: dict | None = None, concurrency: int = 1,
                 partitions: int | None = None, url_template: str | None = None):
        self.base_url = base_url.rstrip("/")
        self.credentials = dict(credentials or {})
        self.concurrency = concurrency
        self.partitions = partitions
        self.url_template = url_template

    def _url(self):
        if self.url_template is None:
            return F.concat(F.lit(self.base_url), F.col("endpoint"))
        # captured answers stored one file per feed and page
        parts = self.url_template.replace("{page}", "\u0000page\u0000").replace("{task}", "\u0000task\u0000")
        cols = []
        for i, piece in enumerate(parts.split("\u0000")):
            if i % 2 == 0:
                cols.append(F.lit(piece))
            else:
                cols.append(F.col("params")["page"] if piece == "page" else F.col("task_name"))
        return F.concat(*cols)

    def answer(self, requests: DataFrame) -> DataFrame:
        reqs = requests.withColumn("url", self._url())
        if self.partitions:
            reqs = reqs.repartition(self.partitions)
        got = http_get(reqs, "url", "params", extra_params=self.credentials, concurrency=self.concurrency)
        return got.drop("url").withColumn("body", F.col("body").cast("string"))


def request_since(params: str = "params"):
    """The cursor of a search request: the 8 digits after the last '>=' of its expression."""
    tail = F.substring_index(F.col(params)["express"], ">=", -1)
    return F.when(F.substring(tail, 1, 8).rlike("^[0-9]{8}$"), F.substring(tail, 1, 8))


class TableSearchIndex:
    """Search answers computed from a table of records
    ``(task_name, date_key, pid, pno, doc)``, one row per record key.

    Only the first ``cap`` records of a feed can be asked for by a capped
    run, so ranking keeps at most that many rows per feed. It moves the keys
    alone, and of no days past the ``cap``-th record; documents are looked up
    for the ranked keys. Totals are sums of the counts per day.
    """

    def __init__(self, records: DataFrame, cap: int = RUN_CAP_RECORDS):
        self.records = records
        self.cap = cap

    def answer(self, requests: DataFrame) -> DataFrame:
        reqs = requests.withColumns({
            "_since": request_since(),
            "_page": F.col("params")["page"].try_cast("int"),
            "_row": F.col("params")["page_row"].try_cast("int"),
        })
        # A few scans, days and ranked keys per feed are sent to all tasks: by feed, most records would meet in one.
        scans = reqs.select("task_name", "_since").distinct()
        matching = (self.records.join(F.broadcast(scans), "task_name")
                    .filter(F.col("date_key") >= F.col("_since")))
        days = matching.groupBy("task_name", "_since", "date_key").agg(F.count(F.lit(1)).alias("_n"))
        totals = days.groupBy("task_name", "_since").agg(F.sum("_n").alias("_total"))
        scan = Window.partitionBy("task_name", "_since")
        earlier = F.sum("_n").over(scan.orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1))
        first_days = (days.withColumn("_earlier", F.coalesce(earlier, F.lit(0))).filter(F.col("_earlier") < self.cap)
                      .select("task_name", "_since", "date_key"))
        keys = (matching.select("task_name", "_since", "date_key", "pid", "pno")
                .join(F.broadcast(first_days), ["task_name", "_since", "date_key"])
                .withColumn("_rank", F.row_number().over(scan.orderBy("date_key", "pid", "pno")))
                .filter(F.col("_rank") <= self.cap)
                .select("_since", "_rank", *(F.col(c).alias(f"_k_{c}") for c in ("task_name", "pid", "pno"))))
        same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in ("task_name", "pid", "pno")]
        ranked = self.records.join(F.broadcast(keys), same).select("task_name", "_since", "_rank", "doc")
        pages = (reqs.select("task_name", "_since", "_page", "_row").distinct()
                 .join(ranked, ["task_name", "_since"])
                 .filter(F.ceil(F.col("_rank") / F.col("_row")) == F.col("_page"))
                 .groupBy("task_name", "_since", "_page", "_row")
                 .agg(F.sort_array(F.collect_list(F.struct("_rank", "doc"))).alias("_recs")))
        j = (reqs.join(totals, ["task_name", "_since"], "left")
             .join(pages, ["task_name", "_since", "_page", "_row"], "left"))
        records = F.array_join(F.transform(F.coalesce("_recs", F.array()), lambda r: r["doc"]), ",")
        body = F.concat(F.lit('{"total":'), F.coalesce(F.col("_total"), F.lit(0)).cast("string"),
                        F.lit(',"page_row":"'), F.col("_row").cast("string"),
                        F.lit('","context":{"records":['), records, F.lit("]}}"))
        ok = F.col("_since").isNotNull() & (F.col("_page") >= 1) & (F.col("_row") >= 1)
        return (j.withColumn("http_status", F.when(ok, 200).otherwise(400).cast("int"))
                .withColumn("body", F.when(ok, body))
                .withColumn("error", F.when(~ok, F.lit("bad request")))
                .withColumn("fetched_at", F.localtimestamp())
                .drop("_since", "_page", "_row", "_total", "_recs"))


class TableDetailAnswers:
    """Detail answers looked up in captured answers ``(endpoint, pid,
    http_status, fetched_at, resp_uid, body)``: the latest per key.
    Keys without a captured answer get an error row."""

    def __init__(self, answers: DataFrame):
        w = Window.partitionBy("endpoint", "pid").orderBy(F.desc("fetched_at"), F.desc("resp_uid"))
        self.latest = (answers.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
                       .select(F.col("endpoint").alias("_endpoint"), F.col("pid").alias("_pid"),
                               F.col("http_status").alias("_status"), F.col("body").alias("_body")))

    def answer(self, requests: DataFrame) -> DataFrame:
        j = requests.join(self.latest, (requests["endpoint"] == self.latest["_endpoint"])
                          & (requests["params"]["pid"] == self.latest["_pid"]), "left")
        return (j.withColumn("http_status", F.col("_status"))
                .withColumn("body", F.col("_body"))
                .withColumn("fetched_at", F.localtimestamp())
                .withColumn("error", F.when(F.col("_pid").isNull(), F.lit("no answer"))
                            .when(~F.col("_status").between(200, 299),
                                  F.concat(F.lit("HTTP "), F.col("_status").cast("string"))))
                .drop("_endpoint", "_pid", "_status", "_body"))


def with_page(params: str, page) -> F.Column:
    """Request parameters with ``page`` replaced."""
    p = F.col(params)
    return F.map_concat(F.map_filter(p, lambda k, _v: k != "page"),
                        F.create_map(F.lit("page"), page.cast("string")))


def paged_scan(first_requests: DataFrame, transport, land=None, cap: int = RUN_CAP_RECORDS) -> DataFrame:
    """One row per fetched page: request columns, ``page``, ``http_status``,
    ``body`` and ``error``.

    ``first_requests`` hold page-1 requests ``(task_name, endpoint, params)``.
    ``land`` (a function from DataFrame to DataFrame) stores page 1 before
    planning, so the plan never fetches page 1 twice.
    """
    first = transport.answer(first_requests.withColumn("params", with_page("params", F.lit(1))))
    first = first.withColumn("page", F.lit(1))
    if land is not None:
        first = land(first)
    v = J.parse("body")
    totals = (first.filter(F.col("http_status") == 200)
              .select("task_name", "endpoint", "params",
                      J.count_value(v, "$.total").alias("_total"),
                      F.coalesce(J.count_value(v, "$.page_row"), F.lit(PAGE_ROW)).alias("_row"))
              .filter("_total IS NOT NULL AND _row > 0")
              .withColumn("_n", page_count("_total", "_row", cap))
              .filter("_n >= 2"))
    rest = (totals.select("task_name", "endpoint", "params",
                          F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("page"))
            .withColumn("params", with_page("params", F.col("page"))))
    more = transport.answer(rest.drop("page")).withColumn(
        "page", F.col("params")["page"].cast("int"))
    return first.unionByName(more, allowMissingColumns=True)

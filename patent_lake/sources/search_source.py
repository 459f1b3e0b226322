"""The remote search API as a Spark data source.

    register(spark)
    pages = (spark.read.format("patent_search")
             .option("base_url", "https://api.example.org")
             .option("feed", "sync.patent_search")
             .option("express", topic)
             .option("since", "20250101")
             .load())

Planning asks for page 1 once, on the driver, to learn the total; the
number of pages is ``ceil(min(total, cap) / page_row)``. Each input partition
then fetches a range of pages on an executor, so pages are fetched in
parallel, one client per partition. Rows are ``(task_name, page, params,
http_status, body, error)``; a failed page is a row with its error, never a
failed job. Credentials come from the ``credentials`` option (JSON) and are
added to requests, never to the rows.

The cursor and paging are options, not pushed filters, so a reused
DataFrame never changes meaning with the filters of a later query.

``url_template`` (with ``{page}``) replaces ``base_url`` plus query
parameters, for captured answers stored one file per page.
"""

from __future__ import annotations

import json
import math

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from patent_lake.feeds import FEEDS_BY_NAME, PAGE_ROW, RUN_CAP_RECORDS
from patent_lake.session import ship_package
from patent_lake.sources.http import _get


SCHEMA = "task_name string, page int, params map<string,string>, http_status int, body string, error string"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


def _fetch(url: str, params: dict, credentials: dict, timeout: float) -> tuple:
    status, body, error = _get(url, params, credentials, {}, timeout, 2, None)
    return status, (body.decode("utf-8", "replace") if body is not None else None), error


class SearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.feed = FEEDS_BY_NAME[options["feed"]]
        self.base_url = options.get("base_url", "").rstrip("/")
        self.url_template = options.get("url_template")
        self.page_row = int(options.get("page_row", PAGE_ROW))
        self.cap = int(options.get("cap", RUN_CAP_RECORDS))
        self.pages_per_partition = int(options.get("pages_per_partition", 10))
        self.timeout = float(options.get("timeout", 30))
        self.credentials = json.loads(options.get("credentials", "{}"))
        self.cursor_label = options.get("cursor_label", "")
        express = options["express"]
        since = options.get("since")
        if since:
            express = f"{express} AND ({self.cursor_label}>={since})"
        self.base_params = {"express": express, "page_row": str(self.page_row),
                            "sort_column": "+" + self.feed.cursor_field.upper()}
        if self.feed.exact_search:
            self.base_params["exactSearch"] = "1"

    def _url(self, page: int) -> str:
        if self.url_template:
            return self.url_template.replace("{page}", str(page))
        return self.base_url + self.feed.path

    def _row(self, page: int):
        params = {**self.base_params, "page": str(page)}
        status, body, error = _fetch(self._url(page), params, self.credentials, self.timeout)
        return (self.feed.task_name, page, params, status, body, error)

    def partitions(self):
        status, body, _error = _fetch(self._url(1), {**self.base_params, "page": "1"}, self.credentials,
                                      self.timeout)
        if status != 200 or not body:
            raise RuntimeError(f"page 1 of {self.feed.task_name} gives no total to plan pages from: status {status}")
        try:
            raw = json.loads(body).get("total")
            total = 0 if raw == "" else int(raw)
        except (ValueError, TypeError, AttributeError):
            raise RuntimeError(f"page 1 of {self.feed.task_name} gives no readable total to plan pages from") from None
        n = max(1, math.ceil(min(total, self.cap) / self.page_row))
        step = self.pages_per_partition
        return [PageRange(p, min(p + step - 1, n)) for p in range(1, n + 1, step)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            yield self._row(page)


class PatentSearchSource(DataSource):
    """``format("patent_search")``: one row per fetched page of one feed."""

    @classmethod
    def name(cls) -> str:
        return "patent_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SearchReader(dict(self.options))


def register(spark) -> None:
    """Register ``format("patent_search")`` with the session, shipping this
    package to the executors that will read it."""
    ship_package(spark)
    spark.dataSource.register(PatentSearchSource)

"""HTTP GET on the executors, one pooled client per partition.

A DataFrame of requests (``url`` plus a ``params`` map) is fetched with
``mapInArrow``: each partition runs a small thread pool, so the number of
requests in flight is ``partitions x concurrency``; repartition the requests
to choose it. Every request yields a row: ``http_status`` and the body as
bytes, or an ``error`` text (timeouts, refused connections, oversized
bodies); a failure never fails the job. Credentials are passed to the
fetch function and added to the request there, so they never land in a
table.

Fetching is a side effect: callers land the result (write it) before using
it twice, so a retried or re-evaluated plan does not fetch again.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_lake.session import ship_package


RESPONSE_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
]


def _fetched(url, params, extra, headers, timeout, retries, max_bytes):
    import datetime as dt

    if url is None:
        return None, None, "no URL", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    status, body, error = _get(url, params, extra, headers, timeout, retries, max_bytes)
    return status, body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _get(url: str, params: dict | None, extra: dict, headers: dict, timeout: float,
         retries: int, max_bytes: int) -> tuple[int | None, bytes | None, str | None]:
    import time
    import urllib.error
    import urllib.parse
    import urllib.request

    query = {**(params or {}), **extra}
    full = url
    if query:
        full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(query)
    if url.startswith("file:"):
        full = url  # local replay files take no query string
    last_error = None
    for attempt in range(retries + 1):
        try:
            req = urllib.request.Request(full, headers=headers)
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                data = resp.read(None if max_bytes is None else max_bytes + 1)
                if max_bytes is not None and len(data) > max_bytes:
                    return getattr(resp, "status", 200), None, f"body larger than {max_bytes} bytes"
                return getattr(resp, "status", 200) or 200, data, None
        except urllib.error.HTTPError as e:
            if e.code < 500 and e.code != 429:
                return e.code, e.read(max_bytes) or None, f"HTTP {e.code}"
            last_error = (e.code, f"HTTP {e.code}")
        except Exception as e:  # network errors become rows, not job failures
            last_error = (None, f"{type(e).__name__}: {e}")
        time.sleep(min(2 ** attempt, 10) * 0.1)
    return last_error[0], None, last_error[1]


def http_get(requests: DataFrame, url_col: str = "url", params_col: str | None = "params",
             extra_params: dict | None = None, headers: dict | None = None, concurrency: int = 8,
             timeout: float = 30.0, retries: int = 2, max_bytes: int | None = None,
             rows_per_batch: int = 64) -> DataFrame:
    """Fetch every request row; adds ``http_status``, ``body`` (bytes),
    ``error`` and ``fetched_at`` (UTC, without zone).

    Answers go back to Spark in slices of ``rows_per_batch`` requests, so an
    output batch holds that many bodies however large the input batch is.
    Bodies have no size limit unless ``max_bytes`` sets one; a larger body is
    then an error row.
    """
    ship_package(requests.sparkSession)
    out_schema = T.StructType(requests.schema.fields + RESPONSE_FIELDS)
    extra = dict(extra_params or {})
    hdrs = dict(headers or {})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for whole in batches:
                for start in range(0, whole.num_rows, rows_per_batch):
                    batch = whole.slice(start, rows_per_batch)
                    urls = batch.column(url_col).to_pylist()
                    params = batch.column(params_col).to_pylist() if params_col else [None] * len(urls)
                    params = [dict(p) if p is not None else None for p in params]
                    results = list(pool.map(
                        lambda up: _fetched(up[0], up[1], extra, hdrs, timeout, retries, max_bytes),
                        zip(urls, params)))
                    cols = [batch.column(i) for i in range(batch.num_columns)]
                    cols.append(pa.array([r[0] for r in results], pa.int32()))
                    cols.append(pa.array([r[1] for r in results], pa.binary()))
                    cols.append(pa.array([r[2] for r in results], pa.string()))
                    cols.append(pa.array([r[3] for r in results], pa.timestamp("us")))
                    names = batch.schema.names + [f.name for f in RESPONSE_FIELDS]
                    yield pa.RecordBatch.from_arrays(cols, names=names)
        # the pool's context exit waits for every download of the partition

    return requests.mapInArrow(fetch, out_schema)


def http_fetcher(concurrency: int = 10, timeout: float = 30.0, partitions: int | None = None):
    """An image fetcher (see ``patent_lake.operators.assets``) that downloads
    each distinct URL on the executors."""

    def fetch(urls: DataFrame) -> DataFrame:
        reqs = urls.repartition(partitions) if partitions else urls
        got = http_get(reqs, "url", None, concurrency=concurrency, timeout=timeout)
        ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
        return got.select("url", "http_status", F.when(ok, F.col("body")).alias("content"),
                          F.when(ok, F.lit(None).cast("string"))
                          .otherwise(F.coalesce("error", F.lit("download failed"))).alias("error"))

    return fetch

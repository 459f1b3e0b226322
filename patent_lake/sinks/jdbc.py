"""Appending rows to relational tables in batches.

Spark's JDBC writer inserts each partition in batches of ``batch_size``
rows inside one transaction per partition where the database allows it.
A failed task is retried by Spark; ``retries`` more whole attempts are made
here when the job itself fails (an append retried after a partial commit can
repeat rows, so ledgers that must be exact are written to the store first
and appended from there).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from patent_lake.operators.assets import TASK_COLUMNS


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, partitions: int | None = None, retries: int = 2) -> None:
    out = df.repartition(partitions) if partitions else df
    for attempt in range(retries + 1):
        try:
            writer = (out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
                      .option("batchsize", str(batch_size)).option("isolationLevel", "READ_COMMITTED"))
            for k, v in (properties or {}).items():
                writer = writer.option(k, v)
            writer.save()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(2 ** attempt)


def append_ledger(ledger: DataFrame, url: str, table: str = "image_await_task",
                  properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append download outcome rows (task fields, ``down_status``,
    ``error_info``) to the relational asset ledger."""
    cols = [*TASK_COLUMNS, "down_status", "error_info"]
    extra = [c for c in ("create_time", "update_time") if c in ledger.columns]
    append_jdbc(ledger.select(*cols, *extra), url, table, properties, batch_size)

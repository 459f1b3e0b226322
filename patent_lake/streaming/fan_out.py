"""One stream into several sinks, once per micro-batch.

``fan_out`` runs inside ``foreachBatch``: it lands the batch once under its
batch id, then feeds every route from that landed copy, each route writing
its own table partition for the batch. Replaying a batch after a restart
writes a newer attempt of the same partitions, which readers take, so every
route sees each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.sinks.store import Store

Route = Callable[[DataFrame], DataFrame]


def fan_out(store: Store, batch: DataFrame, batch_id: int, landing: str, routes: dict[str, Route]) -> None:
    bid = F.lit(batch_id).cast("bigint")
    landed_rows = batch.withColumn("batch_id", bid)
    store.write_runs(landed_rows, landing, {"batch_id": batch_id})
    landed = store.read(landing, landed_rows.schema).filter(F.col("batch_id") == batch_id).drop("batch_id")
    for table, route in routes.items():
        store.write_runs(route(landed).withColumn("batch_id", bid), table, {"batch_id": batch_id})


def start_fan_out(source: DataFrame, store: Store, name: str, routes: dict[str, Route],
                  available_now: bool = True):
    """Start a stream that fans ``source`` out to ``routes``; returns the query."""
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: fan_out(store, df, bid, f"{name}_landing", routes))
              .option("checkpointLocation", store.path(f"checkpoints/{name}")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

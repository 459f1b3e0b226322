"""Running totals along an order, without ordering any group in one task.

A window over a whole group would sort it in a single task. Here a column of
the rows themselves, such as the hour or month of a time, cuts each group into
slices. Each slice computes its own running values, and one summary row per
(group, slice) carries the totals of earlier slices to the next ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_before(df: DataFrame, group: Sequence[str], slice_by: Column, order: Sequence[str],
                   sum_col: str, max_col: str) -> DataFrame:
    """Adds ``sum_before`` (sum of ``sum_col`` over earlier rows of the group,
    0 for the first) and ``max_before`` (maximum of ``max_col`` over earlier
    rows, NULL for the first).

    ``order`` must be unique within a group, and ``slice_by`` must be non-NULL
    and never fall along it. A slice is ordered in one task."""
    keyed = df.withColumn("_slice", slice_by)
    local = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = (keyed.withColumn("_sum_local", F.coalesce(F.sum(sum_col).over(local), F.lit(0)))
                  .withColumn("_max_local", F.max(max_col).over(local)))
    per_slice = (keyed.groupBy(*group, "_slice")
                 .agg(F.sum(sum_col).alias("_slice_sum"), F.max(max_col).alias("_slice_max")))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_slice
               .withColumn("_sum_earlier", F.coalesce(F.sum("_slice_sum").over(earlier), F.lit(0)))
               .withColumn("_max_earlier", F.max("_slice_max").over(earlier))
               .select(*group, "_slice", "_sum_earlier", "_max_earlier"))
    out = with_local.join(offsets, [*group, "_slice"])
    return (out.withColumn("sum_before", F.col("_sum_earlier") + F.col("_sum_local"))
            .withColumn("max_before", F.greatest("_max_earlier", "_max_local"))
            .drop("_slice", "_sum_local", "_max_local", "_sum_earlier", "_max_earlier"))

"""Sorted slices: the oldest-first capped read and page slices of the search API."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_slice(df: DataFrame, order: list, offset: int, n: int) -> DataFrame:
    """Rows at 1-based places ``offset + 1 .. offset + n`` of ``order``, with
    ``rank``. Spark takes the top ``offset + n`` rows per partition before
    merging, so only that many rows ever meet in one task."""
    top = df.orderBy(*order).limit(offset + n)
    w = Window.orderBy(*order)
    return (top.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") > offset))


def oldest_first(df: DataFrame, date_col: str, key: list[str], cap: int) -> DataFrame:
    """At most ``cap`` rows, oldest first, ties broken by ``key``."""
    order = [F.col(date_col).asc_nulls_first()] + [F.col(k).asc_nulls_first() for k in key]
    return ranked_slice(df, order, 0, cap)


def page_slice(df: DataFrame, order: list, page: int, page_row: int) -> DataFrame:
    """The 1-based ``page`` of ``page_row`` rows in ``order``; past the end is empty."""
    return ranked_slice(df, order, (page - 1) * page_row, page_row)

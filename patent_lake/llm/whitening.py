"""Whitening of embeddings by an incremental eigendecomposition.

Whitened vectors have no correlation and equal spread, so that distances
between them aren't ruled by the few directions all embeddings have in common.

Each partition keeps the eigenvalues and eigenvectors of the vectors that it has
seen, centred on the mean of all, and adds every further vector as a rank-one
update. The partitions' spectra are merged in the same way, a scaled
eigenvector at a time, a few spectra in each task. What comes out is refined
by a last pass over all vectors (Rayleigh-Ritz), which removes the rounding errors
of the many updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patent_lake.llm import eigen
from patent_lake.llm.tables import by_batch, settled

# Spectra that one task merges.
MERGED_AT_ONCE = 16
ROWS_AT_ONCE = 10_000
SPECTRUM = "part long, eigenvalues array<double>, eigenvectors array<double>"
WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def fixed_point(vector: str, scale: int) -> Column:
    """The entries of ``vector`` in steps of ``1 / scale``, rounded down to whole
    numbers; NULL for entries that aren't finite."""
    def whole(entry: Column) -> Column:
        x = entry.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x * scale))

    return F.transform(vector, whole)


def centred(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with ``n * vector - sums`` for each of their rows, all whole numbers."""
    for batch in batches:
        for a in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(a, ROWS_AT_ONCE)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, len(sums)) * n - sums


def decompose(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The spectrum of a partition's vectors."""
    from pyspark import TaskContext

    spectrum = eigen.nothing(len(sums))
    for _, rows in centred(batches, n, sums):
        spectrum = eigen.with_rows(*spectrum, rows / n)
    yield spectrum_row(TaskContext.get().partitionId(), *spectrum)


def spectrum_row(part: int, values: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": [part], "eigenvalues": pa.array([values]), "eigenvectors": pa.array([vectors.ravel()])})


def merge(key: tuple, spectra: pa.Table) -> pa.Table:
    """One spectrum for all that are in a group."""
    merged = None
    for values, vectors in zip(spectra.column("eigenvalues"), spectra.column("eigenvectors")):
        values = values.values.to_numpy()
        vectors = vectors.values.to_numpy().reshape(len(values), -1)
        rows = (vectors * np.sqrt(np.maximum(values, 0))).T
        merged = (values, vectors) if merged is None else eigen.with_rows(*merged, rows)
    return pa.Table.from_batches([spectrum_row(key[0].as_py(), *merged)])


def products(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, onto: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of products between the dimensions of the vectors projected on ``onto``."""
    total = np.zeros((onto.shape[1],) * 2)
    for _, rows in centred(batches, n, sums):
        projected = rows / n @ onto
        total += projected.T @ projected
    yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})


def project(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, onto: np.ndarray, explained: np.ndarray,
            identity_error: float) -> Iterator[pa.RecordBatch]:
    """A row for each vector and component."""
    k = len(explained)
    for batch, rows in centred(batches, n, sums):
        m = len(batch)
        # Exact squares of large numbers, from their upper and lower halves.
        upper, lower = rows >> 20, rows & ((1 << 20) - 1)
        halves = ((a * b).sum(1).tolist() for a, b in ((upper, upper), (upper, lower), (lower, lower)))
        deviation = pa.array([Decimal((a << 40) + (b << 21) + c) for a, b, c in zip(*halves)], pa.decimal128(38, 0))
        each = pa.array(np.repeat(np.arange(m), k))
        yield pa.record_batch({
            "vec_id": batch.column("vec_id").take(each), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), m),
            "n": np.full(m * k, n), "deviation": deviation.take(each), "whitened": (rows / n @ onto).ravel(),
            "explained": np.tile(explained, m), "identity_error": np.full(m * k, identity_error)})


def covariance(fit: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The covariance of all vectors once they are projected on ``onto``."""
    parts = by_batch(fit, partial(products, n=n, sums=sums, onto=onto), "place long, total double")
    total = parts.groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
    return total.column("total").to_numpy().reshape((onto.shape[1],) * 2) / n


def whitened(rows: DataFrame, components: int = 16) -> DataFrame:
    """``rows`` (``vec_id``, ``vector``: an array of whole numbers, see
    ``fixed_point``) projected on their principal components, each scaled to a
    variance of 1: a row for each vector and component, ``component`` counting from 1.

    What is learned comes from each distinct vector once: ``n`` of them.
    ``deviation`` is the squared distance of ``n`` times the vector from the sum of all, an
    exact number. ``explained`` is the component's share of the whole
    variance, and ``identity_error`` the largest entry by which the covariance of
    the whitened vectors differs from the identity.

    Vectors that are NULL, empty or hold a NULL are dropped. So are those whose length
    isn't the commonest one (the longest of equally common ones). There are
    fewer components where the vectors vary in fewer directions, and no rows
    where they don't vary at all.
    """
    spark = rows.sparkSession
    rows = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
            .filter((F.size("vector") > 0) & ~F.exists("vector", F.isnull)))
    fit = settled(rows.select("vector").distinct())
    lengths = fit.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    dims, n = lengths
    rows, fit = (x.filter(F.size("vector") == dims) for x in (rows, fit))
    sums = fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).toArrow().sort_by("pos")
    sums = sums.column("sum").to_numpy()

    spectra = settled(by_batch(fit, partial(decompose, n=n, sums=sums), SPECTRUM))
    left = fit.rdd.getNumPartitions()
    while left > 1:
        spectra = (spectra.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE)).groupBy("part")
                   .applyInArrow(merge, SPECTRUM))
        left = -(-left // MERGED_AT_ONCE)
    basis = np.array(spectra.first()["eigenvectors"]).reshape(dims, dims)

    within = covariance(fit, n, sums, basis)
    values, turn = np.linalg.eigh((within + within.T) / 2)
    values, basis = values[::-1], (basis @ turn)[:, ::-1]
    k = min(components, int((values > values[0] * dims * np.finfo(float).eps).sum()) if values[0] > 0 else 0)
    if k == 0:
        return spark.createDataFrame([], WHITENED)
    onto = basis[:, :k] / np.sqrt(values[:k])
    identity_error = float(np.abs(covariance(fit, n, sums, onto) - np.eye(k)).max())
    return by_batch(rows, partial(project, n=n, sums=sums, onto=onto, explained=values[:k] / values.sum(),
                                  identity_error=identity_error), WHITENED)

"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own looks, those of the lines next to
it, and the labels next to it. Training lines have the label of their document.
A document's score is the mean probability of its lines being good, weighted by
their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.llm import arrays
from patent_lake.llm.line_frequency import lines_of, repeated
from patent_lake.llm.tables import by_batch

# Training reads all lines of at most this many labelled documents, as chains of up to so many lines.
TRAINING_DOCUMENTS = 4000
CHAIN_LINES = 64
STEPS = 300


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    # How much each feature speaks for a good line.
    weights: np.ndarray
    bias: float
    # links[i, j]: how well label j follows label i (0 bad, 1 good).
    links: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with a word (its own, and those of the line before
    and after), the line's bytes, and the offset of each text in lines."""
    data, offsets = arrays.flat_bytes(texts)
    starts, ends, text = lines_of(data, offsets)
    begin, end, _ = arrays.words(data, offsets)
    first, last = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    filled = last > first
    starts, ends, text, first, last = (x[filled] for x in (starts, ends, text, first, last))
    length, words = ends - starts, last - first

    def share(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags, dtype=np.int64))
        return (sums[b] - sums[a]) / np.maximum(b - a, 1)

    line = np.repeat(np.arange(len(starts)), words)
    twice = repeated(arrays.span_hashes(data, begin, end), line)
    own = np.stack([
        np.log1p(length), np.log1p(words), length / words,
        share((data >= 65) & (data <= 90), starts, ends), share((data >= 48) & (data <= 57), starts, ends),
        share((data >= 33) & (data <= 47) | (data >= 58) & (data <= 64) | (data >= 91) & (data <= 96)
              | (data >= 123) & (data <= 126), starts, ends),
        share(np.isin(data, np.frombuffer(b".,", np.uint8)), starts, ends), share(data >= 128, starts, ends),
        share(twice, first, last), share(end - begin == 1, first, last),
        repeated(arrays.span_hashes(data, starts, ends), text).astype(float),
    ], axis=1)
    line_offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    inner = line_offsets[(line_offsets > 0) & (line_offsets < len(own))]
    before[inner], after[inner - 1] = 0, 0
    return np.hstack([own, before, after]), length, line_offsets


def forward_backward(good: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of chains of equal length. ``good`` (chains, lines) is how much
    each line speaks for good; gives the probability of good for each line, and
    the expected number of each pair of neighbouring labels."""
    n, size = good.shape
    emit = np.exp(np.stack([-good, good], axis=2) / 2 - np.abs(good)[:, :, None] / 2)
    step = np.exp(links - links.max())
    forward, backward = np.empty((n, size, 2)), np.ones((n, size, 2))
    forward[:, 0] = emit[:, 0]
    for t in range(size):
        if t:
            forward[:, t] = forward[:, t - 1] @ step * emit[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(size - 2, -1, -1):
        backward[:, t] = (backward[:, t + 1] * emit[:, t + 1]) @ step.T
        backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(size - 1):
        p = forward[:, t, :, None] * step * (emit[:, t + 1] * backward[:, t + 1])[:, None, :]
        pairs += (p / p.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return both[:, :, 1], pairs


def fit(chains: list[np.ndarray], labels: list[int]) -> Model:
    """Maximise the likelihood of the labels by gradient steps (Adam). The
    gradient is weighted so that both labels count the same."""
    every = np.concatenate(chains)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    by_size: dict[int, list[int]] = {}
    for i, chain in enumerate(chains):
        by_size.setdefault(len(chain), []).append(i)
    groups = [(np.stack([(chains[i] - mean) / scale for i in rows]), np.array([labels[i] for i in rows], float))
              for rows in by_size.values()]
    features = len(mean)
    theta = np.zeros(features + 1 + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, STEPS + 1):
        slope = -1e-3 * len(every) * theta
        slope[features] = 0
        for x, label in groups:
            links = theta[features + 1:].reshape(2, 2)
            good, pairs = forward_backward(x @ theta[:features] + theta[features], links)
            miss = label[:, None] - good
            slope[:features] += np.einsum("ij,ijk->k", miss, x)
            slope[features] += miss.sum()
            seen = np.diag([(1 - label).sum(), label.sum()]) * (x.shape[1] - 1)
            slope[features + 1:] += (seen - pairs).ravel()
        slope /= len(every)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.05 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    return Model(mean, scale, theta[:features], theta[features], theta[features + 1:].reshape(2, 2))


def score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in arrays.in_slices(batches):
        features, length, offsets = line_features(batch.column("text"))
        good = ((features - model.mean) / model.scale) @ model.weights + model.bias
        sizes = np.diff(offsets)
        # A text without lines has nothing good in it.
        scores = np.zeros(len(batch))
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            lines = offsets[rows][:, None] + np.arange(size)
            marginal, _ = forward_backward(good[lines], model.links)
            scores[rows] = (marginal * length[lines]).sum(axis=1) / length[lines].sum(axis=1)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores})


def training_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.in_slices(batches):
        features, _, offsets = line_features(batch.column("text"))
        cuts = [(row, a, min(b, a + CHAIN_LINES)) for row, (start, b) in enumerate(zip(offsets, offsets[1:]))
                for a in range(start, b, CHAIN_LINES)]
        chains = [features[a:b].astype(np.float32).tobytes() for _, a, b in cuts]
        quality = batch.column("quality").take(pa.array([row for row, *_ in cuts], pa.int64()))
        yield pa.record_batch({"quality": quality, "chain": pa.array(chains, pa.binary())})


def trained(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``TRAINING_DOCUMENTS`` of the labelled documents, chosen
    by a hash of their ids, half of them of each label where there are enough.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; NULLs don't count.
    """
    labels = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = None
    for quality in (0, 1):
        some = labels.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS // 2)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
    sample = by_batch(rows, training_chains, "quality int, chain binary").toArrow()
    width = line_features(pa.array(["a"]))[0].shape[1]
    chains, marks = [], []
    for quality, chain in zip(sample.column("quality").to_pylist(), sample.column("chain").to_pylist()):
        chains.append(np.frombuffer(chain, np.float32).reshape(-1, width).astype(float))
        marks.append(quality)
    if not chains:
        return Model(np.zeros(width), np.ones(width), np.zeros(width), 0.0, np.zeros((2, 2)))
    return fit(chains, marks)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``, from 0 (bad) to 1 (good).
    A text without words, NULL or not, scores 0.5."""
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return by_batch(rows, partial(score_batches, model=model), "doc_id long, score double")

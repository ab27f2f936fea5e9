"""Linear text classifiers over hashed n-grams, fitted on a bounded sample and scored in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LOWER, Spans, map_texts, mix, owners, slices, windows, word_spans

_U = np.uint64
BITS = 18
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class NGrams:
    """Which n-grams of a text are its features: `chars` bytes long, or `words` words long. Each counts once."""

    chars: tuple[int, ...] = ()
    words: tuple[int, ...] = ()
    fold_case: bool = False

    def __call__(self, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of all texts end to end, and the texts' offsets among them."""
        body = LOWER[body] if self.fold_case else body
        keys = [np.zeros(0, np.uint64)]

        def add(items: np.ndarray, edges: np.ndarray, n: int) -> None:
            at, hashes = windows(items, edges, n)
            text = owners(edges).astype(np.uint64)[at]
            keys.append(text << _U(BITS) | mix(hashes + _U(n)) >> _U(64 - BITS))

        for n in self.chars:
            add(_BYTE_HASHES[body], offsets, n)
        if self.words:
            starts, ends, firsts = word_spans(body, offsets)
            words = Spans(body).hash(starts, ends)
            for n in self.words:
                add(words, firsts, n)
        key = np.sort(np.concatenate(keys))
        key = key[np.diff(key, prepend=_U(1 << 63)) != 0]
        edges = np.searchsorted(key, np.arange(len(offsets), dtype=np.uint64) << _U(BITS))
        return (key & _U((1 << BITS) - 1)).astype(np.int32), edges


def _per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


@dataclass(frozen=True)
class Classifier:
    """Scores texts from 0 to 1: the calibrated chance of label 1."""

    features: NGrams
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS, np.float32))
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, items: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return _per_text(self.weights[items], edges) / np.sqrt(np.maximum(np.diff(edges), 1))

    def __call__(self, body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _chance(self.slope * self.raw(*self.features(body, offsets)) + self.offset)


def _log_count_ratios(items: np.ndarray, edges: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Naive Bayes: how much likelier each feature is in a text of label 1, as a logarithm."""
    of_one = np.repeat(labels, np.diff(edges))
    ones = np.bincount(items, of_one, 1 << BITS) + 1
    zeros = np.bincount(items, 1 - of_one, 1 << BITS) + 1
    return np.log(ones / (labels.sum() + 1)) - np.log(zeros / ((1 - labels).sum() + 1))


def _regress(items: np.ndarray, edges: np.ndarray, labels: np.ndarray, scale: np.ndarray, steps: int) -> np.ndarray:
    """Logistic regression by Adam; returns the weights of the unscaled features."""
    lengths = np.diff(edges)
    values = (scale[items] / np.repeat(np.sqrt(np.maximum(lengths, 1)), lengths)).astype(np.float32)
    weights, mean, spread, bias = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0
    for step in range(1, steps + 1):
        error = (_chance(_per_text(values * weights[items], edges) + bias) - labels) / len(labels)
        slope = np.bincount(items, np.repeat(error, lengths) * values, 1 << BITS) + 1e-3 / len(labels) * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope * slope
        weights -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        bias -= error.sum()
    return (weights * scale).astype(np.float32)


def _calibrate(raw: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Platt's slope and offset, with each label weighted to its share among all labelled rows."""
    ones = labels.sum()
    zeros = len(labels) - ones
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weight = np.where(labels == 1, share / max(ones, 1), (1 - share) / max(zeros, 1))
    middle, unit = raw.mean(), raw.std() or 1.0
    design = np.stack([(raw - middle) / unit, np.ones(len(raw))])
    found = np.zeros(2)
    for _ in range(50):
        chance = _chance(found @ design)
        slope = design @ (weight * (chance - target)) + 1e-6 * found
        curve = (design * (weight * chance * (1 - chance))) @ design.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found -= step / max(1.0, np.abs(step).max())
    return found[0] / unit, found[1] - found[0] * middle / unit


def fit(docs: DataFrame, labels: DataFrame, features: NGrams, scale_by_ratio: bool = False,
        rows_per_label: int = 1500, steps: int = 60) -> Classifier:
    """Fit a classifier on labelled texts: docs (doc_id, text) and labels (doc_id, label 0 or 1).

    Up to `rows_per_label` rows of each label are used, chosen by a hash of the id, so reruns agree and
    the driver holds a bounded sample of feature numbers, never texts. A fifth of them is kept out of the
    regression and calibrates it. scale_by_ratio scales features by naive Bayes log-count ratios.
    Null labels, ids and texts are ignored. Unless both labels have ten rows, nothing can be learnt:
    every text then scores the share of label 1, or 0.5 without labels.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).where("doc_id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if min(counts.get(0, 0), counts.get(1, 0)) < 10:
        return Classifier(features, offset=float(np.log(share / (1 - share))))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.where("label = 0").orderBy(*order).limit(rows_per_label).union(
        labels.where("label = 1").orderBy(*order).limit(rows_per_label))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body, offsets in slices(batches):
            items, edges = features(body, offsets)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.ListArray.from_arrays(edges.astype(np.int32), items)],
                ["doc_id", "label", "items"])

    sample = (docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "label", "text"))
    rows = map_texts(sample, extract, "doc_id long, label int, items array<int>").toArrow().combine_chunks().sort_by("doc_id")
    lists = rows["items"].combine_chunks()
    items, edges = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    truth = rows["label"].to_numpy().astype(float)
    apart = mix(rows["doc_id"].to_numpy().view(np.uint64)) % _U(5) == 0

    def part(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.diff(edges)
        return items[np.repeat(mask, lengths)], np.concatenate([[0], np.cumsum(lengths[mask])]), truth[mask]

    learnt = part(~apart)
    scale = _log_count_ratios(*learnt) if scale_by_ratio else np.ones(1 << BITS)
    found = Classifier(features, _regress(*learnt, scale, steps))
    kept_out = part(apart) if len(set(truth[apart])) == 2 else learnt
    slope, offset = _calibrate(found.raw(*kept_out[:2]), kept_out[2], share)
    return Classifier(features, found.weights, float(slope), float(offset))

"""Quality rules: fixed limits on repetition and length, and a calibrated classifier against a fixed threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .classifier import Classifier, NGrams, fit
from .text import IS_SPACE, Spans, map_texts, mix, owners, slices, windows, word_spans

FEATURES = NGrams(chars=(3,), words=(1, 2))
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CHANCE = 0.5
REPEAT_WINDOW = 5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen_again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal earlier one, and which have any equal one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order], shared[order] = same[:-1], same[:-1] | same[1:]
    return later, shared


def measures(body: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of every text: words, their code points, symbols, repeated lines and words in repeated windows."""
    inside = ~IS_SPACE[body]
    starts, ends, firsts = word_spans(body, offsets, inside)
    spans = Spans(body)

    at, keys = windows(spans.hash(starts, ends), firsts, REPEAT_WINDOW)
    _, shared = _seen_again(mix(keys + owners(firsts).astype(np.uint64)[at]))
    cover = np.zeros(len(starts) + REPEAT_WINDOW + 1, np.int32)
    np.add.at(cover, at[shared], 1)
    np.add.at(cover, at[shared] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[:len(starts)] > 0

    breaks = np.flatnonzero(body == ord("\n"))
    lines = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    stops = np.concatenate([lines[1:], [len(body)]])
    stops = stops - ((stops > lines) & (np.concatenate([body, [0]])[stops - 1] == ord("\n")))
    worded = np.searchsorted(starts, lines) < np.searchsorted(starts, stops)
    lines, stops = lines[worded], stops[worded]
    text = np.searchsorted(offsets, lines, "right") - 1
    later, _ = _seen_again(mix(spans.hash(lines, stops) + text.astype(np.uint64)))

    return {"n_words": np.diff(firsts), "word_chars": _totals(inside & (body & 0xC0 != 0x80), offsets),
            "n_symbols": _totals(_IS_SYMBOL[body], offsets),
            "n_dup_lines": np.bincount(text[later], minlength=len(offsets) - 1),
            "n_repeat_words": _totals(repeated, firsts)}


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on docs (doc_id, text) and labels (doc_id, quality); see `classifier.fit` for the sample and odd rows."""
    return fit(docs, labels.select("doc_id", F.col("quality").alias("label")), FEATURES)


def _judge(body: np.ndarray, offsets: np.ndarray, model: Classifier) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """The measures, which texts fail the base rules, the model's scores, and which texts are kept."""
    found = measures(body, offsets)
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    chance = model(body, offsets)
    return found, failed, chance, ~failed & (chance >= MIN_CHANCE)


def judge(docs: DataFrame, model: Classifier) -> DataFrame:
    """The measures, the score and the verdict of every row of docs (doc_id, text), over whole texts.

    A text fails the base rules when it has under ten words, or when over 20 per cent of its words lie in
    five-word windows that occur twice or more in it; null, empty and blank texts have no words and fail.
    The others are kept when the model's chance of good quality is at least a half. Other columns are
    ignored; repeated rows stay repeated.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body, offsets in slices(batches):
            found, failed, chance, kept = _judge(body, offsets, model)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in counts), pa.array(failed), pa.array(kept),
                 pa.array(chance)], ["doc_id", *counts, "base_failed", "kept", "quality"])

    kinds = ", ".join(f"{c} long" for c in counts)
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run,
                     f"doc_id long, {kinds}, base_failed boolean, kept boolean, quality double")


def drop_low_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of docs that `judge` keeps, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body, offsets in slices(batches):
            yield part.filter(pa.array(_judge(body, offsets, model)[-1]))

    return map_texts(docs, run, docs.schema)

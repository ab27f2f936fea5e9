"""Whole texts as flat byte arrays: the helpers that Arrow-batch functions share.

A slice of documents is one byte array plus offsets, so that numpy works on many texts at
once. Slices are bounded in bytes; only a single longer text makes a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BROADCAST_IDS = 1_000_000

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def map_texts(docs: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """mapInArrow with batches bounded in bytes, since texts differ widely in length. The session keeps the bound."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.mapInArrow(function, schema)


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint rows, and free the disk that the shuffles before took, which Spark else holds for an unknown time."""
    conf, key = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.set(key, before)


def only_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Docs without those that wanted (doc_id) lacks, or all if its ids are too many to broadcast.

    wanted is counted first, so it should be stored, or quickly made from what is.
    """
    if wanted.count() <= BROADCAST_IDS:
        docs = docs.join(F.broadcast(wanted.select("doc_id")), "doc_id", "left_semi")
    return docs


def join_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join docs to wanted by doc_id. While its ids are few enough to broadcast, texts of others are not shuffled."""
    return only_texts(docs, wanted).join(wanted, "doc_id")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple]:
    """(rows, bytes, offsets) for runs of rows whose texts hold at most `limit` bytes, or one row. Null is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at), body[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Spans:
    """64-bit hashes of any byte spans of one array, from one pass of prefix sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, body: np.ndarray):
        n = len(body)
        if len(Spans._powers) <= n:
            size = 1 << int(n + 1).bit_length()
            for name, factor in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(Spans, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[body] * Spans._powers[:n], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * Spans._inverses[starts] + (ends - starts).astype(np.uint64))


def word_spans(body: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple:
    """Starts and ends of all words, and for each text the number of words before it.

    inside: which bytes belong to words; by default all but ASCII white space.
    """
    inside = ~IS_SPACE[body] if inside is None else inside
    edge = np.zeros(len(body) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(body), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(body), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For every item, the text it belongs to, from the texts' offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where `width` items of one text begin, and the hash of each such run of items."""
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = hashes[:len(hashes) - width + 1].copy()
    for i in range(1, width):
        key = key * _U(_BASE) + hashes[i:len(hashes) - width + 1 + i]
    last = np.repeat(offsets[1:], np.diff(offsets))[:len(key)]
    at = np.flatnonzero(np.arange(len(key)) + width <= last)
    return at, mix(key[at])

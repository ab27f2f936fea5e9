"""Exact de-duplication of texts with a cuckoo-filter index of live digests.

Digests are spread over Spark partitions, and each partition keeps one index: a cuckoo filter
of 16-bit marks, with the full digests stored in the same slots. A mark that matches is only a
hint; the stored digest decides. A document that supersedes a live one deletes the older entry
and inserts its own.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LOWER, map_texts

_FOLD_CASE = LOWER.tobytes()


class CuckooIndex:
    """Digests that can be found, inserted and deleted, each with a value.

    Every digest has two possible buckets of four slots. When both are full, entries move to
    their other bucket; when that does not end, the table doubles and is refilled from the
    stored digests. Digests need at least 8 well-mixed bytes.
    """

    SLOTS = 4
    MOVES = 200

    def __init__(self, buckets: int = 256):
        self.mask = (1 << max(1, (buckets - 1).bit_length())) - 1
        self.marks = array("H", bytes(2 * self.SLOTS * (self.mask + 1)))
        self.stored: list[tuple[bytes, object] | None] = [None] * len(self.marks)
        self.live = 0

    def __len__(self) -> int:
        return self.live

    def _place(self, digest: bytes) -> tuple[int, int]:
        number = int.from_bytes(digest[:8], "little")
        return (number >> 16) & self.mask, number & 0xFFFF or 1

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int:
        """The slot that holds the digest, or -1."""
        bucket, mark = self._place(digest)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if self.marks[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> object | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.stored[slot][1]

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.marks[slot], self.stored[slot] = 0, None
        self.live -= 1
        return True

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that is not live."""
        self.live += 1
        entry = (digest, value)
        bucket, mark = self._place(digest)
        for turn in range(self.MOVES):
            for b in (bucket, self._other(bucket, mark)):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.stored[slot] = mark, entry
                        return
            bucket = self._other(bucket, mark)
            slot = bucket * self.SLOTS + (turn + mark) % self.SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.stored[slot], entry = entry, self.stored[slot]
        self._grow(entry)

    def _grow(self, left_over: tuple[bytes, object]) -> None:
        entries = [*self.items(), left_over]
        self.__init__(2 * (self.mask + 1))
        for digest, value in entries:
            self.insert(digest, value)

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self.stored if entry)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
        found = [sha256(t.as_py().translate(_FOLD_CASE)).digest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])


def _newest(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _merge(index: CuckooIndex, digest: bytes, doc_id: int | None, copies: int) -> None:
    live = index.find(digest)
    if live is not None:
        index.delete(digest)
        doc_id, copies = _newest(live[0], doc_id), live[1] + copies
    index.insert(digest, (doc_id, copies))


def _groups(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    entries = list(index.items())
    for at in range(0, len(entries), 10_000):
        part = entries[at:at + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in part], pa.binary()), pa.array([v[0] for _, v in part], pa.int64()),
             pa.array([v[1] for _, v in part], pa.int64())], ["digest", "keep_id", "group_size"])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within one batch become one row, so that a text with very many copies burdens no partition."""
    for batch in batches:
        index = CuckooIndex(batch.num_rows)
        for digest, doc_id in zip(batch.column("digest").to_pylist(), batch.column("doc_id").to_pylist(), strict=True):
            _merge(index, digest, doc_id, 1)
        yield from _groups(index)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("digest", "keep_id", "group_size")), strict=True):
            _merge(index, *row)
    yield from _groups(index)


def exact_groups(docs: DataFrame, digests_per_partition: int = 250_000) -> DataFrame:
    """For every row of docs (doc_id, text): which row stays of those with its text.

    Texts are equal when they are identical after lower-casing A-Z; a null text equals an empty
    one. The row with the largest doc_id stays; null ids never win over others, and rows that
    repeat the winning id all stay. Other columns are ignored, and no rows give no rows.

    Returns doc_id, digest (SHA-256 of the folded text), keep_id, group_size and kept.
    """
    digest_type = "doc_id long, digest binary"
    digests = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _digests, digest_type).checkpoint()
    session = docs.sparkSession
    partitions = max(int(session.conf.get("spark.sql.shuffle.partitions")), digests.count() // digests_per_partition)
    group_type = "digest binary, keep_id long, group_size long"
    copied = (digests.mapInArrow(_combine, group_type).repartition(partitions, "digest")
              .mapInArrow(_index, group_type).where("group_size > 1"))
    return (digests.join(copied, "digest", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "digest", "keep_id", "group_size", "kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs that `exact_groups` keeps, with all their columns."""
    dropped = exact_groups(docs).where("not kept").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_dropped_id"]), "left_anti")

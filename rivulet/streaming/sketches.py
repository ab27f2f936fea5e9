"""Summaries of a stream that stay small however many pages or bytes it brings.

``heavy_hitters`` keeps at most ``k`` page counters (a Misra-Gries summary).
Each micro-batch is counted exactly per page, added to the stored counters,
and cut back to ``k`` by subtracting the (k+1)-th largest count, so every
estimate is below the true count by at most N / (k + 1) for N messages.

``bloom_dedupe`` drops redelivered messages with Bloom filters whose set bits
are stored as a table.  A message is taken for a redelivery when all of its
bits are set in one filter: a redelivery always is, a new message rarely.  A
larger filter is begun when the last is full, so the error rate holds for
streams of any length.  A filter consists of blocks, and all bits of a message
lie in one, so only ids meet the bits, and payloads stay where they are.

A retried batch changes neither summary a second time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import parsing, sinks
from rivulet.streaming.jobs import _start, batch_name, without_redeliveries

COUNTERS = 2000
SHARE = 0.01
BLOCK_BITS = 1 << 15


def heavy_hitters(messages: DataFrame, folder: str, checkpoint: str, k: int = COUNTERS,
                  trigger: dict | None = None) -> StreamingQuery:
    """Maintain ``<folder>/counters``: url, count and the name of the last batch counted.

    The row whose url is null counts all valid messages. One replacement publishes the counters, their total
    and the batch together, so a batch is counted wholly or not at all.
    """
    spark = messages.sparkSession
    counters = sinks.ParquetTable(spark, f"{folder}/counters")

    def write(batch: DataFrame, batch_id: int) -> None:
        once = batch_name(batch, batch_id)
        valid = parsing.with_verdict(batch).where(F.col("reason").isNull())
        merged = valid.rollup("url").agg(F.count(F.lit(1)).alias("count"))
        if counters.exists():
            stored = counters.read()
            if not stored.where(F.col("batch") == once).isEmpty():
                return sinks.read_through(batch)
            merged = merged.unionByName(stored.drop("batch")).groupBy("url").agg(F.sum("count").alias("count"))
        merged = merged.persist()
        try:
            pages = F.col("url").isNotNull()
            top = merged.where(pages).orderBy(F.desc("count")).limit(k + 1).agg(
                F.count(F.lit(1)).alias("n"), F.min("count").alias("cut")).first()
            cut = F.when(pages, top["cut"] if top["n"] > k else 0).otherwise(0)
            counters.replace(merged.select("url", (F.col("count") - cut).alias("count"), F.lit(once).alias("batch"))
                                   .where(~pages | (F.col("count") > 0)))
        finally:
            merged.unpersist()

    return _start(without_redeliveries(messages).writeStream.foreachBatch(write), checkpoint, trigger)


def read_heavy_hitters(spark: SparkSession, folder: str, share: float = SHARE, k: int = COUNTERS) -> DataFrame:
    """Urls whose estimated count reaches ``share`` of all messages, less the summary's error bound."""
    counters = sinks.ParquetTable(spark, f"{folder}/counters").read()
    total = counters.where("url is null").agg(F.sum("count")).first()[0] or 0
    return (counters.where(F.col("url").isNotNull() & (F.col("count") >= (share - 1.0 / (k + 1)) * total))
            .select("url", F.col("count").cast("bigint").alias("est_messages")))


def bloom_shape(capacity: int, fpp: float) -> tuple[int, int]:
    """Bits ``m`` and hash count ``h`` of a Bloom filter for ``capacity`` items at rate ``fpp``."""
    m = int(math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2)))
    h = max(1, int(round(m / capacity * math.log(2))))
    return m, h


def block_bits(ids: np.ndarray, hashes: int) -> np.ndarray:
    """A row of ``hashes`` bit numbers in a block for each id."""
    found = []
    for i in range(-(-hashes // 4)):  # 15 bits each, four from one 64-bit hash
        x = ids.astype(np.uint64) + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
        found += [(x >> np.uint64(15 * k)) % np.uint64(BLOCK_BITS) for k in range(4)]
    return np.stack(found[:hashes], axis=1).astype(np.uint16)


def bloom_dedupe(messages: DataFrame, folder: str, checkpoint: str, capacity: int,
                 fpp: float = 1e-4, trigger: dict | None = None) -> StreamingQuery:
    """Write each message's earliest delivery once to ``<folder>/messages``.

    capacity: messages that the first filter holds. Filter i holds 2^i times as many at 2^-(i+1) of the error
    rate, so all filters together stay below ``fpp``.

    A batch's bits are stored with its name before its rows. A retried batch ignores its own bits, and so finds
    the same new messages again.
    """
    spark = messages.sparkSession
    bits = sinks.ParquetTable(spark, f"{folder}/bits")
    out = sinks.ParquetTable(spark, f"{folder}/messages")

    def shape(layer: int) -> tuple[int, int]:
        return bloom_shape(capacity << layer, fpp / 2 ** (layer + 1))

    def in_blocks(ids: DataFrame, layer: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(layer), "msg_id"), F.lit(math.ceil(shape(layer)[0] / BLOCK_BITS)))
        return ids.select(F.lit(layer).alias("layer"), block.alias("block"), "msg_id")

    def seen_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for layer, ids, stored in zip(*(batch.column(c) for c in ("layer", "ids", "bits")), strict=True):
                is_set = np.zeros(BLOCK_BITS, bool)
                is_set[np.frombuffer(b"".join(stored.as_py()), np.uint16)] = True
                ids = ids.values.to_numpy()
                found.append(ids[is_set[block_bits(ids, shape(layer.as_py())[1])].all(axis=1)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["msg_id"])

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("layer"), batch.column("ids"), strict=True)
            made = [np.unique(block_bits(ids.values.to_numpy(), shape(layer.as_py())[1])).tobytes() for layer, ids in rows]
            yield pa.RecordBatch.from_arrays([batch.column("layer"), batch.column("block"), pa.array(made, pa.binary())], ["layer", "block", "bits"])

    def write(batch: DataFrame, batch_id: int) -> None:
        once = batch_name(batch, batch_id)
        if out.holds(once):
            return
        first = F.min_by(F.struct("publish_time", "value"), "received_at").alias("_m")
        fresh = batch.groupBy("msg_id").agg(first).select("msg_id", "_m.publish_time", "_m.value")
        ids = batch.select("msg_id").distinct()
        if bits.exists():
            earlier = bits.read().where(F.col("batch") != once)
            last = earlier.agg(F.max("layer")).first()[0]
            wanted = reduce(DataFrame.union, [in_blocks(ids, i) for i in range(0 if last is None else last + 1)], in_blocks(ids.limit(0), 0))
            both = wanted.withColumn("bits", F.lit(None).cast("binary")).unionByName(earlier.drop("batch"), allowMissingColumns=True)
            both = both.groupBy("layer", "block").agg(F.collect_list("msg_id").alias("ids"), F.collect_list("bits").alias("bits"))
            seen = both.where("size(ids) > 0 and size(bits) > 0").mapInArrow(seen_ids, "msg_id bigint").distinct().checkpoint()
            fresh, ids = (x.join(seen, "msg_id", "left_anti") for x in (fresh, ids))
        total = ids.count() + (out.read().count() if out.exists() else 0)
        layer = max(0, math.ceil(math.log2(max(total, 1) / capacity)))
        blocks = in_blocks(ids.where("msg_id is not null"), layer).groupBy("layer", "block").agg(F.collect_list("msg_id").alias("ids"))
        bits.append(blocks.mapInArrow(set_bits, "layer int, block bigint, bits binary").withColumn("batch", F.lit(once)), once)
        out.append(fresh, once)

    return _start(messages.writeStream.foreachBatch(write), checkpoint, trigger)

"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring has fixed cells. Every shard owns several of them, and a document belongs to the next owned
cell clockwise from its own. No shard takes more than its share of rows: what overflows a full shard
goes on clockwise to the next that has room, so few rows move when shards are added.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> dict[int, int]:
    """Which cells are owned, and by which shard. A cell that two shards claim belongs to the smaller number."""
    owned: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            cell = int.from_bytes(blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % CELLS
            owned.setdefault(cell, shard)
        if shard not in owned.values():
            owned[next(c for c in range(CELLS) if c not in owned)] = shard
    return owned


def place(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of rows (cell, first, end, shard, slot of the first) for the rows counted in each cell.

    Shards get equal counts; when those do not divide, the first shards get one row more.
    """
    share, over = divmod(sum(counts.values()), shards)
    room = [share + (s < over) for s in range(shards)]
    used = [0] * shards
    owned = sorted(ring(shards).items())
    runs = []
    for cell in sorted(counts):
        at = next((i for i, (c, _) in enumerate(owned) if c >= cell), 0)
        first = 0
        while first < counts[cell]:
            shard = owned[at % len(owned)][1]
            if n := min(room[shard] - used[shard], counts[cell] - first):
                runs.append((cell, first, first + n, shard, used[shard]))
                used[shard] += n
                first += n
            at += 1
    return runs


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row of docs (doc_id, text) into one of `shards` shards, with row counts at most one apart.

    A row's cell comes from its doc_id and text, and its place within the cell from their order; rows equal in
    both are interchangeable. size is the text's UTF-8 bytes plus one, and text_crc32 its checksum; a null text
    counts as empty. Other columns are ignored, and no rows give no rows. Only the count of each of the ring's
    fixed cells reaches the driver.

    Returns doc_id, size, text_crc32, shard and slot (from 0, without gaps in each shard).
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)).cast("int")).checkpoint()
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    runs = docs.sparkSession.createDataFrame(place(counts, shards), "cell int, first long, end long, shard int, slot long")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("rank", rank).join(F.broadcast(runs), "cell").where("rank >= first and rank < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))

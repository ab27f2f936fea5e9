"""Groups of linked items: union-find inside tasks, then star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_TASK = 250_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a task's links; every item is then linked to the smallest of its tree."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    items = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array([root(x) for x in items], pa.int64())], ["a", "b"])


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each item to the smallest among them and the item itself.

    larger_only: link only neighbours above the item; otherwise, only those below take part.
    """
    ends = links.select("a", "b")
    if larger_only:
        ends = ends.union(links.select("b", "a"))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    near = ends.join(least, "a").where("b > a" if larger_only else "b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (near if larger_only else near.union(least.select("a", "m"))).where("a != b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(item, group) for every item of links (a, b), where group is the smallest item that it reaches.

    Tasks take about LINKS_PER_TASK links each. If one task holds them all, its trees are the groups; else links are
    contracted between tasks, stored between rounds, and rounds end when nothing changes. Self-links and repeated
    links are harmless, but items without a link to another item are not returned. Links are read twice, so store them.
    """
    ordered = lambda x: x.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    tasks = max(1, ceil(links.count() / LINKS_PER_TASK))
    links = ordered(links.where("a != b")).coalesce(tasks).mapInArrow(_forest, "a long, b long").checkpoint()
    before, now = None, state(links) if tasks > 1 else None
    while now != before:
        links = ordered(_star(ordered(_star(links, True)), False)).distinct().checkpoint()
        before, now = now, state(links)
    return links.select(F.col("a").alias("item"), F.col("b").alias("group")).union(links.select("b", "b").distinct())

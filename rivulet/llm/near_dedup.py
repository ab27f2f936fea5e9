"""Near-duplicate documents: SuperMinHash signatures, banding, verification, union-find groups.

SuperMinHash gives each shingle a random order of the signature's places. Its hash at a place is
the place's rank in that order plus a random fraction, so one shingle's hashes differ in rank and
signatures vary less than independent ones. Ranks are handed out in rising order; once every place
of a text holds a lower one, the rest cannot matter and the text is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import linked_groups
from .text import LOWER, Spans, join_texts, only_texts, map_texts, mix, owners, slices, windows, word_spans

BANDS, ROWS = 24, 5
HUBS = 1, 4, 256, 4096
PARITY_WORDS = 16

_U = np.uint64
_FRACTION_BITS = _U(40)


def shingle_sets(body: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct `width`-word shingles; of a shorter text, one for all its words."""
    body = LOWER[body]
    starts, ends, firsts = word_spans(body, offsets)
    words = Spans(body).hash(starts, ends)
    at, hashes = windows(words, firsts, width)
    cuts = np.searchsorted(at, firsts)
    sets = []
    for i, n in enumerate(np.diff(firsts)):
        if n >= width or not n:
            sets.append(np.unique(hashes[cuts[i]:cuts[i + 1]]))
        else:
            sets.append(windows(words[firsts[i]:firsts[i + 1]], np.array([0, n]), int(n))[1] + _U(n))
    return sets


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """The SuperMinHash signature of every set, one row each; an empty set's row holds only the largest value."""
    best = np.full(len(sets) * places, np.iinfo(np.uint64).max, np.uint64)
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = owners(np.cumsum([0, *map(len, sets)]))
    order = np.tile(np.arange(places, dtype=np.uint8), (len(items), 1))
    for rank in range(places):
        row = np.arange(len(items))
        draw = mix(items + _U((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        swap = rank + ((draw >> _FRACTION_BITS) % _U(places - rank)).astype(np.int64)
        place = order[row, swap]
        order[row, swap] = order[:, rank]
        value = (_U(rank) << _FRACTION_BITS) | (draw & ((_U(1) << _FRACTION_BITS) - _U(1)))
        np.minimum.at(best, owner * places + place, value)
        open_texts = best.reshape(-1, places).max(axis=1) >= _U(rank + 1) << _FRACTION_BITS
        still = open_texts[owner]
        if not still.any():
            break
        if not still.all():
            items, owner, order = items[still], owner[still], order[still]
    return best.reshape(-1, places)


def _sign(width: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body, offsets in slices(batches):
            sets = shingle_sets(body, offsets, width)
            marks = signatures(sets, bands * rows).reshape(len(sets), bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands)).copy()
            for i in range(rows):
                keys = mix(keys * _U(0x9E3779B97F4A7C15) + marks[:, :, i])
            totals = [np.array([mix(s + _U(salt)).sum(dtype=np.uint64) for s in sets], np.uint64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(t.view(np.int64)) for t in totals),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1).view(np.int64))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sign


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, one bit for each of 1,024 cells: whether it holds an odd number of the set's items.

    Items that two sets share cancel out, so the bits in which they differ are at most as many as the items only one has.
    """
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    cell = mix(items + _U(3)) % _U(64 * PARITY_WORDS)
    bits = np.zeros((len(sets), PARITY_WORDS), np.uint64)
    np.bitwise_xor.at(bits, (owners(np.cumsum([0, *map(len, sets)])), (cell >> _U(6)).astype(np.int64)), _U(1) << (cell & _U(63)))
    return bits


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body, offsets in slices(batches):
            found = shingle_sets(body, offsets, width)
            flat = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            bits = [pa.array(np.ascontiguousarray(word).view(np.int64)) for word in parities(found).T]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), flat),
                 pa.StructArray.from_arrays(bits, [f"p{i}" for i in range(PARITY_WORDS)])],
                ["doc_id", "shingles", "parity"])
    return sets


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), which are stored, whose full shingle sets overlap in at least `percent` of their union."""
    sets = only_texts(sets.select("doc_id", "shingles"), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(both * 100 >= (F.size("a_set") + F.size("b_set") - both) * percent).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group the rows of docs (doc_id, text) that are linked by near-equal word shingles.

    Two documents are linked when their sets of `width`-word shingles (A-Z lower-cased, words split
    at ASCII white space) share at least `percent` of the union; a shorter text is one shingle. Groups
    are everything that links reach. Null, empty and blank texts have no shingles and no links. Rows
    with a null doc_id are left out; other columns are ignored. Repeated rows stay repeated.

    Documents with equal sets are one class and are compared once. Signatures are cut into bands, and
    documents with an equal band meet in a bucket. In every round some hubs of each bucket (one at first, then
    more) are compared with its members that are not yet in their group, then leave it; rounds end when each
    bucket lies in one group. So a large group costs a multiple of its size, and no bucket is cut short.
    Pairs whose sizes rule out a link are not compared, nor, from the second round on, those whose parity bits
    differ in more places than linked sets can. That spares the many edited copies of one text, which meet in every
    band but differ too much from each other. A linked pair shares no band with a chance of 1 in 13,000 at exactly 80
    per cent, far less above.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept.
    """
    signed = map_texts(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), _sign(width, bands, rows),
                       "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    members = (signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
               .dropDuplicates(["doc_id"]).select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = members.join(shared, "bucket").checkpoint()

    candidates = members.select("doc_id").distinct().checkpoint()
    sets = map_texts(join_texts(docs.select(F.col("doc_id").cast("long"), "text"), candidates), _sets(width),
                     f"doc_id long, shingles array<long>, parity struct<{', '.join(f'p{i}: long' for i in range(PARITY_WORDS))}>").dropDuplicates(["doc_id"]).checkpoint()

    possible = f"100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)"
    differing = " + ".join(f"bit_count(parity.p{i} ^ hub.parity.p{i})" for i in range(PARITY_WORDS))
    members = members.withColumn("label", F.col("doc_id"))
    groups = docs.sparkSession.createDataFrame([], "item long, group long")
    for number in count():
        divided = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        members = members.join(divided.select("bucket"), "bucket").checkpoint()
        if members.isEmpty():
            break
        if number == 1:
            members = members.join(sets.select("doc_id", "parity"), "doc_id").checkpoint()
            possible += f" and {100 + percent} * ({differing}) <= {100 - percent} * (n + hub.n)"
        part = F.pmod(F.xxhash64("doc_id"), F.lit(HUBS[min(number, len(HUBS) - 1)])).alias("part")
        hubs = members.groupBy("bucket", part).agg(F.min(F.struct("doc_id", *(c for c in members.columns if c not in ("doc_id", "bucket")))).alias("hub")).select("bucket", "hub")
        pairs = (members.join(hubs, "bucket").where(f"label != hub.label and {possible}")
                 .select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b")).distinct().checkpoint())
        links = _verified(pairs, sets, percent).checkpoint()
        members = members.join(hubs.select("bucket", "hub.doc_id"), ["bucket", "doc_id"], "left_anti")
        if not links.isEmpty():
            groups = linked_groups(links.union(groups)).checkpoint()
            members = (members.drop("label").join(groups.toDF("doc_id", "label"), "doc_id", "left")
                       .withColumn("label", F.coalesce("label", "doc_id")))

    grouped = signed.drop("bands").join(classes, same_set, "left").join(groups.withColumnRenamed("item", "class_id"), "class_id", "left")
    group = F.coalesce("group", "class_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", group.alias("component_id"), (F.col("doc_id") == group).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates (five words, 80 per cent), with all its columns."""
    dropped = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")

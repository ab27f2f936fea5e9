"""Repeated byte strings across documents, found with suffix arrays.

Each 50-byte window is known by the least hash among its shorter substrings, so equal windows are known alike.
Windows in a row that are known alike form a stretch. Stretches that documents share as a whole are settled by
their hash. Where stretches differ but are known alike, their suffixes are sorted in tasks, and suffixes that
agree in their first 50 bytes stand side by side. A phrase that very many texts share makes too many such
stretches for one task; their windows are compared by hash instead, spread over all tasks.

There is a stretch for about 14 bytes of text. They travel as arrays, many to a row, and only once; from then on
places in the texts stand for them. A place is the text's checksum and the byte where a run of windows begins, so
that texts with one doc_id are told apart.

Sorting is deep-shallow: by eight bytes at a time for all suffixes at once up to a shallow depth, and by a blind
trie where suffixes that agree so far branch further on.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .recompression import in_two_documents, stretches
from .text import Spans, join_texts, map_texts, owners, slices, store

WINDOW = 50
GRAM = 24
SHALLOW = 40
SORT_TOGETHER = 1 << 17
CROWD = 1 << 14  # stretches of at most 99 bytes that one task sorts
BUCKETS = 1 << 10

FOUND = "doc_id long, place long, windows int"
COPIED, OPEN, CROWDED = range(3)
IN_CROWD = -1


def window_grams(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window in one text: where it starts, its hash and the least hash of its GRAM-byte substrings."""
    last = np.repeat(offsets[1:], np.diff(offsets))
    place = np.arange(len(body))
    at = place[place + WINDOW <= last]
    if not len(at):
        return at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    spans = Spans(body)
    starts = place[:len(body) - GRAM + 1]
    least, reach, count = spans.hash(starts, starts + GRAM), 1, WINDOW - GRAM + 1
    while reach < count:  # least over `reach` substrings in a row
        step = min(reach, count - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    return at, spans.hash(at, at + WINDOW), least[at]


class BlindTrie:
    """Orders strings of one length that share a long prefix, looking only at bytes where they branch."""

    def __init__(self, first: bytes, number: int):
        self.root = [len(first), first, [number]]  # depth, a string below, and numbers or branches by byte

    def add(self, string: bytes, number: int) -> None:
        node = self.root
        while node[0] < len(string):
            node = node[2].get(string[node[0]]) or next(iter(node[2].values()))
        other = node[1]
        if string == other:
            node[2].append(number)
            return
        common = next(i for i, (a, b) in enumerate(zip(string, other, strict=True)) if a != b)
        node = self.root
        while node[0] < common:
            node = node[2][string[node[0]]]
        leaf = [len(string), string, [number]]
        if node[0] == common:
            node[2][string[common]] = leaf
        else:
            node[:] = [common, string, {string[common]: leaf, other[common]: list(node)}]

    def groups(self) -> Iterator[list[int]]:
        """Numbers of equal strings, in the strings' order."""
        open_nodes = [self.root]
        while open_nodes:
            depth, string, below = open_nodes.pop()
            if depth == len(string):
                yield below
            else:
                open_nodes += [below[b] for b in sorted(below, reverse=True)]


def sort_suffixes(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at the places `at`, sorted by their first WINDOW bytes, and where each one's group of equals begins."""
    eight = np.zeros(max(0, len(body) - 7), np.uint64)  # the next eight bytes from every place, as a number
    for i in range(8):
        eight = eight << np.uint64(8) | body[i:i + len(eight)]
    order, group = np.arange(len(at)), np.zeros(len(at), int)

    def agree(slots: np.ndarray, depth: int) -> np.ndarray:
        """Whether each slot has its left neighbour's group and next eight bytes."""
        keys = eight[at[order[slots]] + depth]
        return np.append(False, (group[slots[1:]] == group[slots[:-1]]) & (keys[1:] == keys[:-1]))[:len(slots)]

    for depth in range(0, SHALLOW, 8):
        slots = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
        order[slots] = order[slots][np.lexsort((eight[at[order[slots]] + depth], group[slots]))]
        group[slots] = np.maximum.accumulate(np.where(agree(slots, depth), 0, slots))

    slots = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
    branches = ~(agree(slots, SHALLOW) & agree(slots, WINDOW - 8)) & (group[slots] != slots)
    for first in np.unique(group[slots[branches]]):
        end = np.searchsorted(group, first, "right")
        strings = [(body[at[i]:at[i] + WINDOW].tobytes(), int(i)) for i in order[first:end]]
        trie = BlindTrie(*strings[0])
        for string, number in strings[1:]:
            trie.add(string, number)
        for equal in trie.groups():
            order[first:first + len(equal)], group[first:first + len(equal)] = equal, first
            first += len(equal)
    return order, group


def equal_suffixes(body: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of suffixes at the places `at` that are equal in their first WINDOW bytes, in order."""
    order, group = sort_suffixes(body, at)
    yield from np.split(order, np.unique(group)[1:])


def _row(*values) -> pa.RecordBatch:
    """One row of a number and arrays."""
    number, *arrays = values
    names = ["number", "doc_ids", "places", "windows", "symbols", "contents"]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *lists], names[:len(values)])


def _runs(ids: np.ndarray, places: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of windows that follow one another."""
    firsts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + windows[:-1]))[:len(ids)])
    return ids[firsts], places[firsts], np.add.reduceat(windows, firsts, dtype=np.int32) if len(firsts) else windows


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches, in rows by the symbol that they are known by.

    Those that a smaller doc_id of the same batch has too are settled already. They come in a row without symbols.
    """
    for batch in batches:
        found = []
        for part, body, offsets in slices([batch]):
            at, hashes, known_by = window_grams(body, offsets)
            begins, content = stretches(at, hashes, known_by, WINDOW)
            firsts = np.flatnonzero(begins)
            text = owners(offsets)[at[firsts]]
            sums = np.array([crc32(body[a:b]) >> 1 for a, b in zip(offsets, offsets[1:], strict=False)], np.int64)
            found.append((part.column("doc_id").to_numpy()[text], (sums << 32)[text] + at[firsts] - offsets[text],
                          np.diff(np.append(firsts, len(at))).astype(np.int32), known_by[firsts], content[firsts]))
        if not found:
            continue
        ids, places, windows, known_by, content = map(np.concatenate, zip(*found, strict=True))
        copied = ids > _least(ids, content)
        none = np.zeros(0, np.int64)
        if copied.any():
            yield _row(int(places[0] % BUCKETS), *_runs(ids[copied], places[copied], windows[copied]), none.astype(np.int32), none)
        bucket = (known_by % np.uint64(BUCKETS)).astype(np.int16)
        order = np.argsort(bucket, kind="stable")
        order = order[~copied[order]]
        symbols = (known_by // np.uint64(BUCKETS)).astype(np.uint32).view(np.int32)
        cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
        for number in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[number]:cuts[number + 1]]
            yield _row(int(number), ids[own], places[own], windows[own], symbols[own], content[own].view(np.int64))


def _least(ids: np.ndarray, key: np.ndarray) -> np.ndarray:
    """For each item, the least id among those with its key."""
    order = np.argsort(key, kind="stable")
    firsts = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]])[:len(key)])
    least = np.empty_like(ids)
    if len(ids):
        least[order] = np.repeat(np.minimum.reduceat(ids[order], firsts), np.diff(np.append(firsts, len(ids))))
    return least


def _settle_bucket(number: int, rows: list[list[np.ndarray]], crowd: int) -> Iterator[pa.RecordBatch]:
    ids, places, windows, symbols, content = map(np.concatenate, zip(*rows, strict=True))
    copied = ids > _least(ids, content)
    yield _row(COPIED, ids[copied], places[copied], windows[copied], np.zeros(0, np.int64))
    # Only the first document of each distinct stretch looks closer, and only where another one's has the same symbol.
    ids, places, windows, symbols, content = (x[~copied] for x in (ids, places, windows, symbols, content))
    several = _least(ids, symbols) < -_least(-ids, symbols)
    names, symbol = np.unique(symbols, return_inverse=True)
    _, distinct = np.unique(content, return_index=True)
    crowded = np.bincount(symbol[distinct], minlength=len(names))[symbol] > crowd
    for kind, own in ((OPEN, several & ~crowded), (CROWDED, several & crowded)):
        yield _row(kind, ids[own], places[own], windows[own], symbols[own].view(np.uint32).astype(np.int64) * BUCKETS + number)


def _settle(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Stretches that a smaller doc_id has as a whole (COPIED), and those to compare with others of their symbol.

    Rows come by number. Where more than `crowd` distinct stretches have one symbol, they are CROWDED and not OPEN.
    """
    number, rows = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            own, *arrays = (c[i] for c in batch.columns)
            arrays = [a.values.to_numpy(zero_copy_only=False) for a in arrays]
            if not len(arrays[3]):
                yield _row(COPIED, *arrays[:3], np.zeros(0, np.int64))
                continue
            if own.as_py() != number and rows:
                yield from _settle_bucket(number, rows, crowd)
                rows = []
            number = own.as_py()
            rows.append(arrays)
    if rows:
        yield from _settle_bucket(number, rows, crowd)


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each stretch to compare."""
    for part, body, offsets in slices(batches):
        columns = [[], [], [], []]
        for i, wanted in enumerate(part.column("wanted")):
            text = body[offsets[i]:offsets[i + 1]].tobytes()
            places, windows, symbols = (wanted.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            own = places >> 32 == crc32(text) >> 1
            starts = places[own] & 0xFFFFFFFF
            columns[0] += [part.column("doc_id")[i].as_py()] * len(starts)
            columns[1].append(places[own])
            columns[2].append(symbols[own])
            columns[3] += [text[a:b] for a, b in zip(starts.tolist(), (starts + windows[own] + WINDOW - 1).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(np.concatenate(columns[1])), pa.array(np.concatenate(columns[2])),
                                          pa.array(columns[3], pa.binary())], ["doc_id", "place", "symbol", "region"])


def _windows(rows: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The regions end to end, where in them each window starts, and its doc_id and place."""
    sizes = np.array([len(r[2]) for r in rows])
    counts = sizes - WINDOW + 1
    firsts, offsets = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    inside = np.arange(counts.sum()) - np.repeat(firsts, counts)
    body = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
    return body, np.repeat(offsets, counts) + inside, np.repeat([r[0] for r in rows], counts), np.repeat([r[1] for r in rows], counts) + inside


def _crowded_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows, as hashes, of crowded stretches."""
    for batch in batches:
        if batch.num_rows:
            body, at, ids, places = _windows(list(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "place", "region")), strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places), pa.array(Spans(body).hash(at, at + WINDOW).view(np.int64))],
                                             ["doc_id", "place", "window"])


def _sorted_repeats(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    body, at, ids, places = _windows(rows)
    order, group = sort_suffixes(body, at)
    found = np.sort(order[ids[order] > _least(ids[order], group)])
    return pa.RecordBatch.from_arrays([*map(pa.array, _runs(ids[found], places[found], np.ones(len(found), np.int32)))], ["doc_id", "place", "windows"])


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that a smaller doc_id has too. Rows come by symbol; several symbols are sorted together."""
    rows, size, last = [], 0, None
    for batch in batches:
        for symbol, *row in zip(*(batch.column(c).to_pylist() for c in ("symbol", "doc_id", "place", "region")), strict=True):
            if size > SORT_TOGETHER and symbol != last:
                yield _sorted_repeats(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
            last = symbol
    if rows:
        yield _sorted_repeats(rows)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the bytes of their repeated windows."""
    for part, body, offsets in slices(batches):
        counts, spans, kept, digests = [], [], [], []
        for i, repeated in enumerate(part.column("repeated")):
            text = body[offsets[i]:offsets[i + 1]]
            places, windows = (repeated.values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
            own = places >> 32 == crc32(text) >> 1
            starts, n = places[own] & 0xFFFFFFFF, len(text)
            removed = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + windows[own] + WINDOW - 1, minlength=n + 1))[:n] > 0
            left = text[~removed].tobytes()
            counts.append(int(removed.sum()))
            spans.append(int((removed & ~np.append(False, removed[:-1])[:n]).sum()))
            kept.append(left if counts[-1] else None)
            digests.append(sha256(left).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(counts, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary()), pa.array(digests)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove from every row of docs (doc_id, text) the bytes of 50-byte strings that start in a smaller doc_id too.

    Texts are compared as UTF-8, so what is left need not be whole characters. Strings are judged on the input, not
    on what is left, and never cross documents. Null, empty and short texts keep all bytes. Rows with a null doc_id
    are left out, rows that repeat an id count as one document and are judged alike; other columns are ignored.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_bytes (null where nothing is removed)
    and kept_sha256.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    crowd = CROWD
    arrays = "number int, doc_ids array<long>, places array<long>, windows array<int>, symbols array<{}>"
    read = map_texts(texts, _read, arrays.format("int") + ", contents array<long>").repartition("number").sortWithinPartitions("number")
    settled = store(map_texts(read, lambda batches: _settle(batches, crowd), arrays.format("long")))
    items = lambda *names: F.explode(F.arrays_zip(*names)).alias("x")

    to_compare = settled.where(F.col("number") != COPIED).select("number", items("doc_ids", "places", "windows", "symbols"))
    symbol = F.when(F.col("number") == OPEN, F.col("x.symbols")).otherwise(IN_CROWD)
    to_compare = to_compare.groupBy(F.col("x.doc_ids").alias("doc_id")).agg(F.collect_list(F.struct("x.places", "x.windows", symbol.alias("symbol"))).alias("wanted"))
    regions = store(map_texts(join_texts(texts, store(to_compare)), _regions, "doc_id long, place long, symbol long, region binary"))
    ordered = regions.where(F.col("symbol") != IN_CROWD).repartition("symbol").sortWithinPartitions("symbol")
    in_crowds = map_texts(regions.where(F.col("symbol") == IN_CROWD), _crowded_windows, "doc_id long, place long, window long")
    in_crowds = in_crowds.join(in_two_documents(in_crowds, "window"), "window").where("doc_id > first_id")

    copied = settled.where(F.col("number") == COPIED).select(items("doc_ids", "places", "windows")).select("x.*")
    repeated = copied.union(map_texts(ordered, _sort, FOUND)).union(in_crowds.select("doc_id", "place", F.lit(1)))
    repeated = store(repeated.toDF("doc_id", "place", "windows").groupBy("doc_id").agg(F.collect_list(F.struct("place", "windows")).alias("repeated")))
    changed = map_texts(join_texts(texts, repeated), _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary, kept_sha256 string")
    text, none = F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.lit(0).cast("long")
    unchanged = texts.select("doc_id", F.octet_length(text).cast("long"), none, none, F.lit(None).cast("binary"), F.sha2(text, 256))
    return changed.union(unchanged.join(repeated.select("doc_id"), "doc_id", "left_anti"))

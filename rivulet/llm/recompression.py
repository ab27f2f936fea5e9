"""Repeated passages across documents, found by recompression of their words.

Rounds of recompression replace runs of one symbol, then pairs of neighbours, by new symbols. A new name is
a hash of what it stands for, so all tasks give equal content equal names. Which neighbours pair up depends on
their own names alone, so inside equal passages the same symbols arise, wherever the passages stand.

Each symbol carries its context: the words that decided that it exists. If its context lies in a window of
words, every document with that window has the symbol there too. Each window is known by the least such
symbol, and a window without one by its own hash. So two equal windows always meet, and only windows whose
symbol two documents share need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import Spans, join_texts, map_texts, mix, owners, slices, windows, word_spans

WINDOW = 50
ROUNDS = 8
LONGEST = 8

_U = np.uint64
_FAR = 1 << 40
_NONE = _U((1 << 64) - 1)


class Symbols:
    """Symbols of several texts end to end: names, the words they stand for and the words they depend on."""

    def __init__(self, names: np.ndarray, offsets: np.ndarray):
        self.name, self.text = names, owners(offsets)
        self.start = np.arange(len(names))
        self.end = self.start + 1
        self.low, self.high = self.start.copy(), self.end.copy()

    def _merge(self, firsts: np.ndarray, names: np.ndarray) -> None:
        """Keep one symbol for each run that begins at `firsts`."""
        for field, join in (("start", np.minimum), ("low", np.minimum), ("end", np.maximum), ("high", np.maximum)):
            setattr(self, field, join.reduceat(getattr(self, field), firsts) if len(firsts) else getattr(self, field))
        self.name, self.text = names, self.text[firsts]

    def _beside(self) -> np.ndarray:
        """Whether each symbol has the same text's next symbol to its right."""
        return np.append(self.text[1:] == self.text[:-1], False)[:len(self.text)]

    def _depend(self, on_right: np.ndarray, on_left: np.ndarray, beside: np.ndarray) -> None:
        """Widen contexts by the neighbours that mattered. A missing neighbour counts as beyond any window."""
        low, high = self.low.copy(), self.high.copy()
        after_one = np.append(False, beside[:-1])[:len(beside)]
        for who, exists, step in ((on_right, beside, 1), (on_left, after_one, -1)):
            at = np.flatnonzero(who & exists)
            low[at], high[at] = np.minimum(low[at], self.low[at + step]), np.maximum(high[at], self.high[at + step])
            edge = np.flatnonzero(who & ~exists)
            if step > 0:
                high[edge] = _FAR
            else:
                low[edge] = -_FAR
        self.low, self.high = low, high

    def name_runs(self) -> None:
        """Replace each run of equal symbols by one, named after the symbol and the run's length."""
        beside = self._beside()
        everyone = np.ones(len(self.name), bool)
        self._depend(everyone, everyone, beside)
        equal = beside & np.append(self.name[1:] == self.name[:-1], False)[:len(beside)]
        firsts = np.flatnonzero(~np.append(False, equal[:-1])[:len(equal)])
        length = np.diff(np.append(firsts, len(equal))).astype(np.uint64)
        self._merge(firsts, np.where(length > 1, mix(self.name[firsts] + length), self.name[firsts]))

    def name_pairs(self, number: int, longest: int) -> None:
        """Names fall into left and right halves, anew in every round; each left one joins a right one after it."""
        beside = self._beside()
        short = self.end - self.start < longest
        is_left = mix(self.name + _U(number)) >> _U(63) == 0
        left, right = short & is_left, short & ~is_left
        self._depend(left, right, beside)
        pair = left & beside & np.append(right[1:], False)[:len(right)]
        firsts = np.flatnonzero(~np.append(False, pair[:-1])[:len(pair)])
        following = self.name[np.minimum(firsts + 1, len(pair) - 1)] if len(pair) else self.name
        self._merge(firsts, np.where(pair[firsts], mix(self.name[firsts] * _U(0x9E3779B97F4A7C15) + following), self.name[firsts]))


def window_symbols(words: np.ndarray, offsets: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of `width` words in one text: where it starts, its hash and the symbol that it is known by."""
    at, hashes = windows(words, offsets, width)
    symbols = Symbols(words, offsets)
    symbols.name_runs()
    for number in range(1, ROUNDS + 1):
        symbols.name_pairs(number, LONGEST)
    inside = (symbols.low >= 0) & (symbols.high - symbols.low <= width)
    first, last, name = symbols.high[inside] - width, symbols.low[inside], symbols.name[inside]
    first = np.maximum(first, offsets[symbols.text[inside]])

    # The least name over all windows from first to last: each range is two of a power of two's length.
    power = np.frexp(last - first + 1)[1] - 1
    levels = [np.full(len(words), _NONE) for _ in range(width.bit_length())]
    for k, level in enumerate(levels):
        own = power == k
        np.minimum.at(level, first[own], name[own])
        np.minimum.at(level, last[own] - (1 << k) + 1, name[own])
    for k in range(len(levels) - 1, 0, -1):
        half, upper, lower = 1 << (k - 1), levels[k], levels[k - 1]
        np.minimum(lower, upper, out=lower)
        np.minimum(lower[half:], upper[:len(upper) - half], out=lower[half:])
    known_by = levels[0][at]
    return at, hashes, np.where(known_by == _NONE, hashes, known_by)


def stretches(at: np.ndarray, hashes: np.ndarray, known_by: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Which windows begin a stretch, and for every window the hash of its stretch.

    A stretch is up to `width` windows in a row that are known by one symbol. Its first and last window and
    its length settle all its words.
    """
    goes_on = np.append(False, (at[1:] == at[:-1] + 1) & (known_by[1:] == known_by[:-1]))[:len(at)]
    place = np.arange(len(at))
    run = np.maximum.accumulate(np.where(goes_on, 0, place))
    begins = (place - run) % width == 0
    firsts = np.flatnonzero(begins)
    length = np.diff(np.append(firsts, len(at)))
    content = mix(hashes[firsts] * _U(0x9E3779B97F4A7C15) + mix(hashes[firsts + length - 1] + length.astype(np.uint64)) + known_by[firsts])
    return begins, np.repeat(content, length)


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate([*parts, np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), flat.view(np.int64))


def among(values: np.ndarray, wanted: pa.Scalar) -> np.ndarray:
    return np.isin(values, np.array(wanted.as_py() or [], np.int64).view(np.uint64))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words, digest, and its stretches with the symbols that they are known by."""
    for part, body, offsets in slices(batches):
        starts, ends, firsts = word_spans(body, offsets)
        at, hashes, known_by = window_symbols(Spans(body).hash(starts, ends), firsts)
        begins, content = stretches(at, hashes, known_by)
        cuts = np.searchsorted(at[begins], firsts)[1:-1]
        digests = [sha256(b" ".join(body[a:b].tobytes().split())).hexdigest() for a, b in zip(offsets, offsets[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(firsts), pa.int64()), pa.array(digests),
             lists(np.split(known_by[begins], cuts)), lists(np.split(content[begins], cuts))],
            ["doc_id", "n_words", "digest", "symbols", "stretches"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows, as hashes, of the text's open stretches."""
    for part, body, offsets in slices(batches):
        starts, ends, firsts = word_spans(body, offsets)
        at, hashes, known_by = window_symbols(Spans(body).hash(starts, ends), firsts)
        _, content = stretches(at, hashes, known_by)
        cuts = np.searchsorted(at, firsts)
        found = [np.unique(hashes[a:b][among(content[a:b], wanted)])
                 for a, b, wanted in zip(cuts, cuts[1:], part.column("open"), strict=False)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists(found)], ["doc_id", "windows"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words of their repeated windows."""
    for part, body, offsets in slices(batches):
        starts, ends, firsts = word_spans(body, offsets)
        at, hashes, known_by = window_symbols(Spans(body).hash(starts, ends), firsts)
        _, content = stretches(at, hashes, known_by)
        cuts = np.searchsorted(at, firsts)
        texts, counts = [], []
        for i, (copied, repeated) in enumerate(zip(part.column("copied"), part.column("repeated"), strict=True)):
            n = firsts[i + 1] - firsts[i]
            own = slice(cuts[i], cuts[i + 1])
            hit = at[own][among(content[own], copied) | among(hashes[own], repeated)] - firsts[i]
            cover = np.bincount(hit, minlength=n + 1) - np.bincount(hit + WINDOW, minlength=n + 1)[:n + 1]
            removed = np.cumsum(cover)[:n] > 0
            words = body[offsets[i]:offsets[i + 1]].tobytes().split()
            texts.append(b" ".join(w for w, gone in zip(words, removed, strict=True) if not gone).decode())
            counts.append(int(removed.sum()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_removed", "kept_text"])


def in_two_documents(rows: DataFrame, key: str, id: str = "doc_id") -> DataFrame:
    """Keys of rows for which there are two ids, with the smallest of these."""
    return (rows.groupBy(key).agg(F.min(id).alias("first_id"), F.max(id).alias("last_id"))
            .where("first_id < last_id").select(key, "first_id"))


def settle(read: DataFrame, crowd: int | None = None) -> tuple[DataFrame, DataFrame]:
    """For each document, the stretches that an earlier one has as a whole (copied), and those still to compare (open).

    A stretch that is known by a shared symbol needs no closer look where an earlier document has the same one.
    Only the first document of each distinct stretch compares windows, and only with others of that symbol.
    Where more than `crowd` distinct stretches have one symbol, they are listed as crowded and not as open.
    """
    found = read.select("doc_id", F.explode(F.arrays_zip("symbols", "stretches")).alias("x")).select("doc_id", "x.*")
    found = found.toDF("doc_id", "symbol", "stretch")
    shared = found.join(in_two_documents(found.select("doc_id", "symbol"), "symbol").select("symbol"), "symbol").checkpoint()
    copied = (shared.join(in_two_documents(shared, "stretch"), "stretch").where("doc_id > first_id")
              .groupBy("doc_id").agg(F.collect_set("stretch").alias("copied")))
    distinct = shared.groupBy("symbol", "stretch").agg(F.min("doc_id").alias("doc_id"))
    if crowd is None:
        to_compare = distinct.join(in_two_documents(distinct, "symbol").select("symbol"), "symbol")
        return copied, to_compare.groupBy("doc_id").agg(F.collect_set("stretch").alias("open")).checkpoint()
    symbols = (distinct.groupBy("symbol").agg((F.count("*") > crowd).alias("many"), (F.min("doc_id") < F.max("doc_id")).alias("two"))
               .where("two").drop("two"))
    to_compare = distinct.join(symbols, "symbol").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("many"), F.col("stretch"))).alias("open"),
        F.collect_set(F.when(F.col("many"), F.col("stretch"))).alias("crowded"))
    return copied, to_compare.checkpoint()


def _repeats(read: DataFrame, texts: DataFrame) -> DataFrame:
    """For each document, its copied stretches and its other repeated windows."""
    copied, to_compare = settle(read)
    windows = map_texts(join_texts(texts, to_compare), _compare, "doc_id long, windows array<long>").checkpoint()
    windows = windows.select("doc_id", F.explode("windows").alias("window"))
    repeated = (windows.join(in_two_documents(windows, "window"), "window").where("doc_id > first_id")
                .groupBy("doc_id").agg(F.collect_set("window").alias("repeated")))
    return copied.join(repeated, "doc_id", "full").checkpoint()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every row of docs (doc_id, text) the passages that a document with a smaller doc_id has too.

    A word goes when it lies in a window of 50 consecutive words that also starts in such a document. Words are
    split at ASCII white space and compared unchanged; windows are judged on the input, not on what is left. Null,
    empty and short texts keep all words. Rows with a null doc_id are left out, rows that repeat an id count as one document
    and are judged alike; other columns are ignored.

    Returns doc_id, n_words, n_removed, kept_text (null where nothing is removed) and kept_sha256
    (of the kept words, joined by single spaces).
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    read = map_texts(texts, _read, "doc_id long, n_words long, digest string, symbols array<long>, stretches array<long>").checkpoint()
    changed = map_texts(join_texts(texts, _repeats(read, texts)), _remove, "doc_id long, n_removed long, kept_text string")
    return (read.drop("symbols", "stretches").join(changed.dropDuplicates(["doc_id"]), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "kept_text",
                    F.coalesce(F.sha2("kept_text", 256), "digest").alias("kept_sha256")))

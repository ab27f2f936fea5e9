"""Spelling variants: words one edit apart, found by composing finite-state machines.

The minimised acceptor of a group of words is composed with a transducer that makes exactly one edit, and
with the same acceptor again. What the composition accepts are the pairs of words one edit apart.

Two words that are one edit apart share their first half or their last half. So words are dealt out by each
half, forwards and backwards: all words with one beginning lead to one state of the whole vocabulary's
acceptor, and the composition that starts there is enumerated by itself. Spark spreads these starting
states over its tasks; none holds more than the words of one beginning.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_texts, slices

LETTERS = "A-Za-zÀ-ÿ"
COUNTED_AT_ONCE = 200_000
PAIRS_AT_ONCE = 50_000
_FOLD_CASE = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Acceptor:
    """The smallest deterministic automaton that accepts exactly the given words, which must be sorted and distinct.

    arcs[state] maps the next character to the next state, and final holds the states in which words end.
    """

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        known: dict[tuple, int] = {}
        path: list[tuple[list, list]] = [([], [])]  # open states along the last word: arcs so far, and whether it ends here
        last = ""

        def close(length: int) -> int:
            """Give the open states beyond a length their numbers; states from which the same follows share one."""
            state = -1
            while len(path) > length:
                arcs, ends = path.pop()
                key = (*arcs, bool(ends))
                if (state := known.get(key, -1)) < 0:
                    state = known[key] = len(self.arcs)
                    self.arcs.append(dict(arcs))
                    if ends:
                        self.final.add(state)
                if path:
                    path[-1][0].append((last[len(path) - 1], state))
            return state

        for word in words:
            kept = len(commonprefix((last, word)))
            close(kept + 1)
            path.extend(([], []) for _ in range(len(word) - kept))
            path[-1][1].append(True)
            last = word
        self.start = close(0)


class OneEdit:
    """The composition of an acceptor, a transducer that makes exactly one edit, and the acceptor again.

    Before the edit both acceptors are in the same state; after it, in a pair of states that go on together.
    """

    def __init__(self, words: Acceptor):
        self.words = words
        self._together: dict[tuple[int, int], list[str]] = {}
        self._edits: dict[int, list[tuple[str, str]]] = {}

    def together(self, a: int, b: int) -> list[str]:
        """The endings accepted from both states."""
        if (found := self._together.get((a, b))) is None:
            found = self._together[a, b] = []
            arcs, final, ways = self.words.arcs, self.words.final, [(a, b, "")]
            while ways:
                a, b, text = ways.pop()
                if a in final and b in final:
                    found.append(text)
                onward = arcs[b]
                ways.extend((state, onward[c], text + c) for c, state in arcs[a].items() if c in onward)
        return found

    def edits(self, state: int) -> list[tuple[str, str]]:
        """The pairs of endings accepted from one state that differ by an edit of their first character.

        Of the places where inserting a character gives the same word, only the last counts.
        """
        if (found := self._edits.get(state)) is None:
            arcs = list(self.words.arcs[state].items())
            found = [(c + rest, d + rest) for i, (c, a) in enumerate(arcs) for d, b in arcs[:i] for rest in self.together(a, b)]
            found += [(rest, d + rest) for d, b in arcs for rest in self.together(state, b) if not rest.startswith(d)]
            self._edits[state] = found
        return found

    def pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of words one edit apart, once."""
        ways = [(self.words.start, "")]
        while ways:
            state, text = ways.pop()
            for a, b in self.edits(state):
                yield text + a, text + b
            ways.extend((onward, text + c) for c, onward in self.words.arcs[state].items())


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """word and n: how often each run of at least `shortest` letters (A-Z lower-cased) occurs in docs (doc_id, text).

    Null and empty texts have no words. Counts are added up in each task before they are shuffled.
    """
    find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def take() -> pa.RecordBatch:
            words = pa.array([w.translate(_FOLD_CASE) for w in found], pa.string())
            counts = pa.array(found.values(), pa.int64())
            found.clear()
            return pa.RecordBatch.from_arrays([words, counts], ["word", "n"])

        for part, _, _ in slices(batches):
            for text in part.column("text").to_pylist():
                found.update(find(text or ""))
            if len(found) > COUNTED_AT_ONCE:
                yield take()
        yield take()

    return map_texts(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of rows of words (word, n; distinct words) that are exactly one edit apart: a, a_n, b, b_n, each pair once."""
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found: list[tuple] = []

        def take() -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [()] * 4
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2, strict=True)],
                                               ["a", "a_n", "b", "b_n"])
            found.clear()
            return batch

        for (backwards, length, _), group in groupby(rows, lambda row: (row[0], row[1], row[2][:row[1] // 2])):
            counts = {spelled: n for _, _, spelled, n in group}
            if len(counts) == 1:
                continue
            half = length // 2
            for a, b in OneEdit(Acceptor(s[half:] for s in counts)).pairs():
                if min(len(a), len(b)) + half > length:
                    continue  # the group of the next length has this pair
                head = next(iter(counts))[:half]
                a, b = head + a, head + b
                pair = (a[::-1], counts[a], b[::-1], counts[b]) if backwards else (a, counts[a], b, counts[b])
                if not backwards or pair[0][:half] != pair[2][:half]:
                    found.append(pair)
                if len(found) >= PAIRS_AT_ONCE:
                    yield take()
        yield take()

    length = F.length("word")
    ways = [F.struct(F.lit(backwards).alias("backwards"), (length - longer).alias("length"), spelled.alias("spelled"))
            for backwards, spelled in ((False, F.col("word")), (True, F.reverse("word"))) for longer in (0, 1)]
    dealt = words.select(F.explode(F.array(*ways)).alias("way"), "n").select("way.*", "n").where("length > 0")
    return (dealt.repartition("backwards", "length", F.expr("left(spelled, cast(length / 2 as int))"))
            .sortWithinPartitions("backwards", "length", "spelled").mapInArrow(compose, "a string, a_n long, b string, b_n long"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where following forms (word, form) from each word ends. Every round doubles the steps taken."""
    ends = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ends.where("moved").isEmpty():
            return ends.drop("moved")
        ends = ends.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of docs (text) that are spelled almost alike around their commonest form.

    Words are runs of at least `shortest` letters (A-Z lower-cased) that occur at least `fewest` times in all texts.
    Two words are near if one inserted, deleted or replaced character turns one into the other. A word's form is
    its near word of largest count (of equal counts, the smallest by code points), if it is at least `ratio` times
    as frequent. Null and empty texts have no words, repeated rows count again, and other columns are ignored. No words
    give no rows. A task holds the words that share half their letters and length, not the vocabulary.

    Returns word, form and root (the last form reached; the word itself if it has none), n, n_near and form_n.
    """
    words = count_words(docs, shortest).where(F.col("n") >= fewest).checkpoint()
    sides = near_words(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word")).alias("near")))).alias("side"))
    best = sides.groupBy("side.word").agg(F.count("*").alias("n_near"), F.min("side.near").alias("near"))
    common = -F.col("near.n") >= ratio * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("near.n")).alias("form_n")).checkpoint()
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

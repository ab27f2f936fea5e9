"""Repair of damaged conversations by the cheapest edits that restore their structure.

A sound conversation may open with the system, and then user and assistant take turns, the assistant last.
Conversations are spread over tasks, sorted by turn, and read as a stream. A search over four states (nothing
yet, or who spoke last) goes on from one Arrow batch to the next and keeps only each state's cheapest edits so
far. How they came about is kept in four bytes a row. These and the rows of a very long conversation go
to a temporary file until its end is reached, so memory does not grow with it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import map_texts

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
HELD_BYTES = 4 << 20
ROWS_AT_ONCE = 1 << 14
OUT_BYTES = 4 << 20

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_SPEAKS_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_MISSING_AT_END = (0, 2, 1, 0)
_NEVER = 1 << 60
_START = ((0, _NEVER, _NEVER, _NEVER), (0, 0, 0, 0))


def _kept(state: int, initial: str) -> int | None:
    """The state after a row whose role has this initial, or None if the role may not speak now."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    return _SPEAKS_NEXT[state] if initial == "  ua"[_SPEAKS_NEXT[state]] else None


@lru_cache(maxsize=1 << 16)
def _advance(costs: tuple, order: tuple, initial: str, fault: str | None) -> tuple[tuple, int, bytes]:
    """One row of the search: new costs and order of the states, what all costs have in common, and the ways back.

    A row is reached by up to two insertions and one edit of its own. order ranks the edits that lead to each state
    by their letters, which decides between equal costs. No sequence of edits is the beginning of another one, as all
    end with the edit of the same row, so ranks are enough. Costs are relative, so few different steps exist.
    """
    best: dict[int, tuple] = {}
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for before in range(4):
        state = before
        for inserted in range(3):
            ways = [(DELETE, state, 0)]
            if fault not in (BLANK, DUPLICATE):
                ways += [(KEEP, _kept(state, initial), extra), (REROLE, _SPEAKS_NEXT[state], extra)]
            for edit, after, more in ways:
                if after is not None and costs[before] < _NEVER:
                    way = (costs[before] + inserted * COSTS[INSERT] + COSTS[edit] + more, order[before], INSERT * inserted + edit, before)
                    best[after] = min(best.get(after, way), way)
            state = _SPEAKS_NEXT[state]
    common = min(way[0] for way in best.values())
    ranked = sorted(best, key=lambda state: best[state][1:3])
    new_costs = tuple(best[s][0] - common if s in best else _NEVER for s in range(4))
    back = bytes(best[s][3] | (len(best[s][2]) - 1) << 2 | "DKR".index(best[s][2][-1]) << 4 if s in best else 0 for s in range(4))
    return (new_costs, tuple(ranked.index(s) if s in best else 0 for s in range(4))), common, back


class _Conversation:
    """The search over one conversation, row by row, and then the edited rows."""

    def __init__(self, key: int | None):
        self.key, self.rows = key, 0
        self.state = _START
        self.stored, self.back = SpooledTemporaryFile(HELD_BYTES), SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.state, _, back = _advance(*self.state, role[:1], fault)
        self.back.write(back)
        pickle.dump((turn, role, text, fault), self.stored)
        self.rows += 1

    def _trace(self) -> int:
        """Follow the ways back from the cheapest end. Each row's choice overwrites its ways; returns the last state."""
        costs, order = self.state
        end = min((s for s in range(4) if costs[s] < _NEVER), key=lambda s: (costs[s] + _MISSING_AT_END[s] * COSTS[INSERT], order[s]))
        state = end
        for first in reversed(range(0, self.rows, ROWS_AT_ONCE)):
            self.back.seek(4 * first)
            ways = bytearray(self.back.read(4 * ROWS_AT_ONCE))
            for at in reversed(range(0, len(ways), 4)):
                ways[at] = choice = ways[at + state]
                state = choice & 3
            self.back.seek(4 * first)
            self.back.write(ways)
        return end

    def edited(self) -> Iterator[tuple]:
        """Rows as `repair_log` returns them."""
        end = self._trace()
        self.back.seek(0)
        self.stored.seek(0)

        def insertions(state: int, count: int) -> Iterator[tuple]:
            for _ in range(count):
                state = _SPEAKS_NEXT[state]
                yield self.key, None, None, None, INSERT, COSTS[INSERT], _NAMES[state], ""

        for _ in range(self.rows):
            choice = self.back.read(4)[0]
            state, inserted, edit = choice & 3, choice >> 2 & 3, "DKR"[choice >> 4]
            yield from insertions(state, inserted)
            for _ in range(inserted):
                state = _SPEAKS_NEXT[state]
            turn, role, text, fault = pickle.load(self.stored)
            cost = COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            yield self.key, turn, role, fault, edit, cost, _NAMES[_SPEAKS_NEXT[state]] if edit == REROLE else role, text
        yield from insertions(end, _MISSING_AT_END[end])
        self.back.close()
        self.stored.close()


LOG_SCHEMA = "conv_id long, turn long, was string, fault string, edit string, cost long, role string, text string"
_LOG_TYPES = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("was", pa.string()), ("fault", pa.string()),
                        ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    size = 0

    def take() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * len(_LOG_TYPES)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _LOG_TYPES, strict=True)], schema=_LOG_TYPES)

    def rows() -> Iterator[tuple]:
        open_one = None
        for batch in batches:
            for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if open_one is None or key != open_one.key:
                    if open_one:
                        yield from open_one.edited()
                    open_one = _Conversation(key)
                open_one.add(*row)
        if open_one:
            yield from open_one.edited()

    for row in rows():
        out.append(row)
        size += len(row[-1]) + 100
        if size > OUT_BYTES:
            yield take()
            size = 0
    yield take()


def repair_log(rows: DataFrame) -> DataFrame:
    """The cheapest edits that turn each conversation of rows (conv_id, turn, role, text) into a sound one, in order.

    Sound is nothing at all, or perhaps one system row and then user and assistant by turns, the assistant last; a
    role counts by its initial. Rows are taken by turn, null turns first, rows of one turn by role and text. A row
    may have one fault: `blank` (only white space), `duplicate` (role and text came before) or `truncated` (the last
    character other than white space is not . ! or ?). Edits are K keep (0), R make it the user's or the assistant's (3),
    D delete (4; blank and duplicate rows always) and I insert an empty text (3). A truncated row that stays costs 3 more.
    Of equally cheap repairs, the one whose letters come first in ASCII order is taken.

    Null roles and texts count as empty, and rows with a null conv_id as one conversation. Other columns are ignored. No
    rows give none. A conversation is read by one task, whatever its length, in bounded memory.

    Returns one row for every edit, conversations together and in order: conv_id, turn, was (the role before), fault, edit,
    cost, role and text. The repaired conversation is the rows whose edit is not D; their turn is null if inserted.
    """
    said = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    first = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    seen = said.withColumn("nth", F.row_number().over(first))
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    ordered = seen.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
    return map_texts(ordered.select("conv_id", "turn", "role", "text", "fault"), _repair, LOG_SCHEMA)


_COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
_SUMMARY_TYPES = pa.schema([*((name, pa.int64()) for name in ("conv_id", *_COUNTS)), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Summary:
    """Counts and checksum of one conversation's edits, from its log read in order."""

    def __init__(self, key: int | None):
        self.key, self.counts = key, dict.fromkeys(_COUNTS, 0)
        self.turn, self.was, self.audit, self.digest, self.between = None, None, bytearray(), sha256(), ""

    def add(self, turn: int | None, was: str | None, fault: str | None, edit: str, cost: int, role: str, text: str) -> None:
        if edit != INSERT:
            self.counts["illegal"] += self.was is not None and self.was + was[:1] not in ("su", "ua", "au")
            self.was = was[:1]
        if turn is not None:
            self.counts["gaps"] += max(turn - self.turn - 1, 0) if self.turn is not None else 0
            self.turn = turn
        if fault:
            self.counts[fault] += 1
        self.counts["cost"] += cost
        self.audit += edit.encode()
        if edit != DELETE:
            self.digest.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"

    def row(self) -> dict:
        return {"conv_id": self.key, **self.counts, "audit": self.audit.decode(), "repaired_sha256": self.digest.hexdigest()}


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_one = None
    for batch in batches:
        done = []
        for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if open_one is None or key != open_one.key:
                done += [open_one.row()] if open_one else []
                open_one = _Summary(key)
            open_one.add(*row)
        yield pa.RecordBatch.from_pylist(done, schema=_SUMMARY_TYPES)
    yield pa.RecordBatch.from_pylist([open_one.row()] if open_one else [], schema=_SUMMARY_TYPES)


def repair_summary(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What `repair_log` finds and does in each of conversations (conv_id), also in those of which rows hold nothing.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the number of blank, duplicate and
    truncated rows, illegal (neighbours whose roles may not follow each other), cost, audit (the letters of all edits in
    order) and repaired_sha256 (of `role:text` of every row that the repair leaves, joined by line feeds).
    """
    types = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    found = repair_log(rows).mapInArrow(_summarise, types).withColumnRenamed("conv_id", "_id")
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    empty = {**dict.fromkeys(_COUNTS, 0), "audit": "", "repaired_sha256": sha256().hexdigest()}
    return ids.join(found, ids["conv_id"].eqNullSafe(found["_id"]), "left").select(
        "conv_id", *(F.coalesce(name, F.lit(value)).alias(name) for name, value in empty.items()))

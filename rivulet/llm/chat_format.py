"""Chat formatting: records of many layouts become turns, and turns become training text with a loss mask.

Data sets store conversations as message lists, prompts with answers, or instructions with inputs. A record's
layout is recognised by a fingerprint: a hash of the nested paths of its fields. The fingerprint selects a
declarative mapping that says where each turn's role and text stand. All steps are Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Listed:
    """A layout with one list of messages, each with a role and a text. Roles in `names` are renamed."""

    path: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return (self.path,)

    @property
    def optional(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self) -> Column:
        def turn(message: Column) -> Column:
            role = F.coalesce(message[self.role], F.lit(""))
            for old, new in self.names:
                role = F.when(message[self.role] == old, new).otherwise(role)
            return _turn(role, message[self.text])
        return F.transform(self.path, turn)


@dataclass(frozen=True)
class Fixed:
    """A layout with one field for each part of the exchange: user and assistant, and perhaps system and context.

    The context follows the user's text after an empty line.
    """

    user: str
    assistant: str
    system: str = "system"
    context: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        return self.user, self.assistant

    @property
    def optional(self) -> tuple[str, ...]:
        return (self.system, self.context) if self.context else (self.system,)

    def turns(self) -> Column:
        user = F.concat_ws("\n\n", self.user, F.when(F.col(self.context) != "", F.col(self.context))) if self.context else F.col(self.user)
        asked = F.array(_turn(F.lit("user"), user), _turn(F.lit("assistant"), F.col(self.assistant)))
        return F.when(F.col(self.system).isNull(), asked).otherwise(F.concat(F.array(_turn(F.lit("system"), F.col(self.system))), asked))


LAYOUTS = (
    Listed("messages", "role", "content"),
    Listed("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Fixed("prompt", "completion"),
    Fixed("prompt", "response"),
    Fixed("question", "answer"),
    Fixed("instruction", "output", context="input"),
)


@dataclass(frozen=True)
class Template:
    """The control strings around each turn's role and text, and others that a tokenizer would not read as text either.

    Each needs two characters or more, and its first one may not come again within any of them.
    """

    start: str = "<|start_header_id|>"
    middle: str = "<|end_header_id|>\n\n"
    end: str = "<|eot_id|>"
    others: tuple[str, ...] = ("<|begin_of_text|>", "<|end_of_text|>", "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")

    def _places(self, backslashes: str) -> str:
        """Where a control string stands in a text, with backslashes after its first character."""
        strings = [self.start, self.middle.rstrip(), self.end, *self.others]
        heads, tails = {re.escape(s[0]) for s in strings}, [re.escape(s[1:]) for s in strings]
        return f"([{''.join(sorted(heads))}]){backslashes}(?={'|'.join(tails)})"

    def escape(self, text: Column) -> Column:
        """Add a backslash inside every control string in a text, also in those that have some already."""
        return F.regexp_replace(text, self._places(r"(\\*)"), r"$1$2\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(r"(\\*)\\"), "$1$2")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _record_type(layouts: Iterable[Listed | Fixed]) -> str:
    """The type that holds every field that some layout reads; other fields of a record are not decoded."""
    lists: dict[str, dict[str, None]] = {}
    fields: dict[str, None] = {}
    for layout in layouts:
        if isinstance(layout, Listed):
            lists.setdefault(layout.path, {}).update({layout.role: None, layout.text: None})
        else:
            fields |= dict.fromkeys((*layout.required, *layout.optional))
    return ", ".join([f"`{f}` string" for f in fields]
                     + [f"`{path}` array<struct<{', '.join(f'`{f}`: string' for f in inner)}>>" for path, inner in lists.items()])


def _present_paths(layouts: Iterable[Listed | Fixed]) -> Column:
    """The paths of the record's fields that hold something: `prompt`, or `messages` and `messages[].role`."""
    found: dict[str, Column] = {}
    for layout in layouts:
        if isinstance(layout, Listed):
            found[layout.path] = F.col(layout.path).isNotNull()
            for path, field in zip(layout.optional, (layout.role, layout.text), strict=True):
                found[path] = F.array_size(F.array_compact(F.col(f"{layout.path}.{field}"))) > 0
        else:
            found |= {field: F.col(field).isNotNull() for field in (*layout.required, *layout.optional)}
    return F.array_compact(F.array(*(F.when(held, path) for path, held in found.items())))


def canonical_turns(records: DataFrame, column: str = "record", layouts: tuple[Listed | Fixed, ...] = LAYOUTS) -> DataFrame:
    """Add `turns`, a list of (role, text), to records whose `column` holds one JSON object of any of the layouts.

    A field that is null counts as absent. Missing roles and texts become empty. Fields of no layout are ignored. turns
    is null for a record that fits no layout or is not a JSON object, so that the caller can set it aside. No rows are
    dropped, and other columns stay as they are, also those named like a record's fields.
    """
    kinds: dict[str, int] = {}
    for number, layout in enumerate(layouts):
        for n in range(len(layout.optional) + 1):
            for some in combinations(layout.optional, n):
                kinds.setdefault("\n".join(sorted({*layout.required, *some})), number)
    numbers = F.create_map(*(F.lit(x) if isinstance(x, int) else F.xxhash64(F.lit(x)) for kind in kinds.items() for x in kind))

    options = {"maxStringLen": str((1 << 31) - 1)}
    others = F.struct(*(records[c] for c in records.columns if c != "turns")).alias("_row")
    read = records.select(others, F.from_json(records[column], _record_type(layouts), options).alias("_read")).select("_row", "_read.*")
    mark = F.xxhash64(F.array_join(F.array_sort(_present_paths(layouts)), "\n"))
    read = read.withColumn("_layout", F.try_element_at(numbers, mark))
    turns = F.lit(None)
    for number, layout in enumerate(layouts):
        turns = F.when(F.col("_layout") == number, layout.turns()).otherwise(turns)
    return read.select("_row", turns.alias("_turns")).select("_row.*", F.col("_turns").alias("turns"))


def format_turns(chats: DataFrame, template: Template = Template(), learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add `segments`, a list of (text, loss), to chats with `turns`. Joined, the texts are the training text.

    Every turn gives two segments: its role between control strings, and its text. Control strings inside roles and
    texts are escaped. loss is true for the texts of roles to learn; the control string that ends such a text stands
    in the next turn's head or, for the last, in a closing segment. No turns (or null) give no segments. A chat is one
    row, so it must fit into one: Spark's limit is 2 GB.
    """
    head = lambda turn, i: F.concat(F.when(i > 0, template.end).otherwise(""), F.lit(template.start), template.escape(turn["role"]), F.lit(template.middle))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.flatten(F.transform("turns", lambda turn, i: F.array(
        segment(head(turn, i), F.lit(False)), segment(template.escape(turn["text"]), turn["role"].isin(*learn)))))
    last = F.array(segment(F.lit(template.end), F.lit(False)))
    return chats.withColumn("segments", F.when(F.size("turns") > 0, F.concat(parts, last)).otherwise(F.array().cast("array<struct<text:string,loss:boolean>>")))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted text holds."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.middle, 1)
        text = F.substr(part, F.length(role) + len(template.middle) + 1)
        return _turn(template.unescape(F.substr(role, F.lit(len(template.start) + 1))), template.unescape(text))
    parts = F.split(text, re.escape(template.end), -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def message_records(rows: DataFrame) -> DataFrame:
    """conv_id and record, one JSON object with `messages`, from rows (conv_id, turn, role, text) in order of turn.

    Null turns come first, and rows of one turn in order of role and text. Other columns are ignored.
    """
    messages = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    message = lambda m: F.struct(m["role"].alias("role"), m["text"].alias("content"))
    grouped = rows.groupBy("conv_id").agg(messages.alias("messages"))
    return grouped.select("conv_id", F.to_json(F.struct(F.transform("messages", message).alias("messages"))).alias("record"))


def formatted_chats(records: DataFrame) -> DataFrame:
    """Format records (conv_id, record) and read the result back: counts and checksums of turns and learned text.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, a line feed after both), loss_chars and
    loss_sha256 (of the text to learn), and formatted_chars. They are null for records of an unknown layout.
    """
    known = lambda column: F.when(F.col("turns").isNotNull(), column)
    made = format_turns(canonical_turns(records)).select(
        "conv_id", known(F.array_join("segments.text", "")).alias("text"), known(learned_text(F.col("segments"))).alias("learned"))
    read = made.select("conv_id", "learned", F.length("text").cast("long").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")

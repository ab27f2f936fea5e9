import hashlib
import random
import re
from itertools import product

import pytest

from rivulet.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string, cost int"
PLACES = " \t\n\v\f\r"


def summary_by_search(rows):
    """Every repair of a conversation up to the cost of deleting all rows is tried; rows are (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(PLACES)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    ways = [("", "", (), 0)]  # edits, roles, rows, cost
    for (_, role, text), fault in zip(rows, faults, strict=True):
        onward = []
        for edits, roles, kept, cost in ways:
            for extra in ("", "u", "a", "ua", "au"):
                start = (edits + "I" * len(extra), roles + extra, kept + tuple(({"u": "user", "a": "assistant"}[c], "") for c in extra), cost + 3 * len(extra))
                options = [("D", "", (), 4)]
                if fault not in ("blank", "duplicate"):
                    more = 3 * (fault == "truncated")
                    options.append(("K", role[:1] or "-", ((role, text),), more))
                    options += [("R", name[0], ((name, text),), 3 + more) for name in ("user", "assistant")]
                onward += [tuple(x + y for x, y in zip(start, option, strict=True)) for option in options]
        ways = [w for w in onward if re.fullmatch("s?(ua)*u?", w[1]) and w[3] <= 4 * len(rows)]
    for edits, roles, kept, cost in ways:
        for extra in ("", "a", "ua"):
            if re.fullmatch("(s?(ua)+)?", roles + extra):
                end = (cost + 3 * len(extra), edits + "I" * len(extra), kept + tuple(({"u": "user", "a": "assistant"}[c], "") for c in extra))
                best = min(best or end, end)
    cost, audit, kept = best
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


@pytest.fixture(scope="module")
def damaged():
    """Conversations made up for the test, most of them broken in several ways."""
    rng = random.Random(11)
    chats = {i: [(t, role, f"{role} says.") for t, role in enumerate(roles)]
             for i, roles in enumerate(product(("system", "user", "assistant", ""), repeat=3))}
    for i in range(100, 200):
        chats[i] = [(rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]),
                     rng.choice(["Yes.", "No!", "and then", " ", "", "Why? \n", "é。"])) for _ in range(rng.randrange(1, 6))]
    return {i: sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])) for i, rows in chats.items()}


def report(spark, chats, ids=None):
    rows = spark.createDataFrame([(i, *r, "x", 7) for i, chat in chats.items() for r in reversed(chat)], SCHEMA)
    wanted = spark.createDataFrame([(i,) for i in (ids or chats)], "conv_id long")
    return {r[0]: tuple(r[1:]) for r in repair.repair_summary(rows, wanted).collect()}


def test_cheapest_repair_of_all(spark, damaged):
    found = report(spark, damaged)
    assert {i: row for i, row in found.items() if row != summary_by_search(damaged[i])} == {}
    assert len(found) == len(damaged)


def test_long_conversation_goes_to_a_file_and_over_batches(spark, damaged, monkeypatch):
    chat = [(t, ("user", "assistant")[t % 2], f"Turn {t}." + "x" * 50 + ".") for t in range(60_000)]
    chat[30_001] = (30_001, "assistant", " ")
    (row,) = report(spark, {5: chat}).values()
    assert row[:6] == (0, 1, 0, 0, 0, 7)
    assert row[6] == "K" * 30_001 + "DI" + "K" * 29_998


def test_conversations_without_rows_and_null_values(spark):
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert report(spark, {}, [1, 2, 2]) == {1: empty, 2: empty}
    rows = spark.createDataFrame([(None, None, None, None, None, None), (None, 3, "user", "Hello.", None, None)], SCHEMA)
    log = repair.repair_log(rows).collect()
    assert [(r["edit"], r["role"], r["text"]) for r in log] == [("D", "", ""), ("K", "user", "Hello."), ("I", "assistant", "")]

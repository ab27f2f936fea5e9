import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm.mixing import mix_sources, mixed_documents
from rivulet.llm.sharding import assign_shards, place, ring


def water_level(sizes):
    """Targets by sharing again, one round after another."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_sources = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and open_sources:
        total, given = sum(weights[s] for s in open_sources), 0.0
        for s in list(open_sources):
            more = min(left * weights[s] / total, 3 * sizes[s] - target[s])
            target[s] += more
            given += more
            if target[s] >= 3 * sizes[s] - 1e-9:
                open_sources.discard(s)
        left -= given
    return target


@pytest.fixture(scope="module")
def sources(table):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * 1 for _ in range(rng.choice([1, 5, 30, 200]))), rng.choice(["big", "big", "big", "big", "b", "c", None, "é"])) for i in range(3000)]
    return table([*rows, (3000, None, "empty"), (3001, "one", "tiny"), (3002, " ", "c")])


def test_sources_meet_their_targets(sources):
    found = mix_sources(sources).join(sources.select("doc_id", "source"), "doc_id").collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3 and len(r.shards) == r.copies and all(0 <= s < 8 for s in r.shards)
    targets = water_level(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 200, source
    again = mix_sources(sources.repartition(7)).collect()
    assert sorted((r.doc_id, r.shards) for r in found) == sorted((r.doc_id, r.shards) for r in again)
    load = Counter(s for r in found for s in r.shards)
    assert max(load.values()) < 2 * min(load.values())


def test_very_long_documents_do_not_move_a_source_off_its_target(table):
    rows = [("w " * 12_000 if i == 0 else "w " * 30, f"s{s:02}") for s in range(12) for i in range(401)] + [("w " * 30, "z")] * 6400
    docs = table([(i, *row) for i, row in enumerate(rows)])
    found = (mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
             .groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect())
    assert len(found) == 13
    assert {r.source: round(r.taken - r.target) for r in found if abs(r.taken - r.target) > 15} == {}


def test_mixed_documents_repeat_rows_as_planned(sources):
    mixed = mixed_documents(sources)
    assert mixed.columns == sources.columns
    plan = {r.doc_id: r.copies for r in mix_sources(sources).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == plan
    assert mixed_documents(sources.limit(0)).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(table, odd_texts):
    rows = [(i, t, None) for i, t in enumerate(odd_texts)] + [(None, "a", None), (None, "a", None), (3, odd_texts[3], "s")]
    found = assign_shards(table(rows)).collect()
    assert len(found) == len(rows)
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r.slot)
        if r.doc_id not in (None, 3):
            assert r["size"] == len((odd_texts[r.doc_id] or "").encode()) + 1
    assert sorted(shards) == list(range(8)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert assign_shards(table([])).count() == 0


def test_one_more_shard_moves_few_rows(table):
    docs = table([f"text {i}" for i in range(4000)])
    few, more = (assign_shards(docs, n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    moved = few.join(more, "doc_id").where("s8 != s9").count()
    assert moved < 0.6 * 4000  # a plain modulus moves eight ninths


def test_overflow_goes_on_clockwise():
    owned = ring(2)
    cell = min(owned)
    runs = place({cell: 10}, 2)
    assert [(r[3], r[2] - r[1]) for r in runs] == [(owned[cell], 5), (1 - owned[cell], 5)]


def test_mixed_rows_follow_their_shards_in_random_order(sources):
    shards = {r.doc_id: r.shards for r in mix_sources(sources).collect()}
    order = [r.doc_id for r in mixed_documents(sources).select("doc_id").collect()]
    assert Counter(order) == Counter(i for i, taken in shards.items() for _ in taken)
    at = 0
    for shard in range(8):
        expected = sorted(i for i, taken in shards.items() for s in taken if s == shard)
        found = order[at:at + len(expected)]
        assert sorted(found) == expected and (len(found) < 9 or found != expected)
        at += len(expected)


def test_an_id_in_two_sources_is_taken_as_each_source_asks(table):
    docs = table([(i, "w " * (5 if s == "a" else 50), s) for i in range(300) for s in ("a", "b")])
    taken = Counter((r.doc_id, r.source) for r in mixed_documents(docs).collect())
    targets = water_level({"a": 1500, "b": 15000})
    for source, words in (("a", 5), ("b", 50)):
        assert abs(sum(n * words for (_, s), n in taken.items() if s == source) - targets[source]) <= words
    assert max(taken.values()) <= 3


def test_small_sources_come_near_their_targets_too(table):
    rng = random.Random(6)
    docs = table([(i, "w " * rng.choice([40, 130, 310, 700, 1900]) + "w " * rng.randrange(30), f"s{i % 12:02}") for i in range(144)])
    rows = (mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
            .groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect())
    assert {r.source: round(r.taken / r.target - 1, 3) for r in rows if abs(r.taken - r.target) > 0.02 * r.target} == {}

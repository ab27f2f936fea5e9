import random
import re

import numpy as np
import pytest

from rivulet.llm import components
from rivulet.llm.components import linked_groups
from rivulet.llm.near_dedup import drop_near_copies, near_duplicate_groups, parities, signatures


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def smallest_reachable(sets):
    group = list(range(len(sets)))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            return group


@pytest.mark.parametrize("width", [4, 5])
def test_groups_match_brute_force(table, odd_texts, width):
    sets = [shingles(t, width) for t in odd_texts]
    expected = smallest_reachable(sets)
    found = {r.doc_id: r for r in near_duplicate_groups(table(odd_texts), width=width).collect()}
    assert len(found) == len(odd_texts)
    for i, row in found.items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), expected[i], expected[i] == i)


def test_chain_of_links_is_one_group(table):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, 100, 8)]  # only neighbours reach 80 per cent
    found = near_duplicate_groups(table(texts), width=4).collect()
    assert {r.component_id for r in found} == {0}


def test_signatures_estimate_overlap_and_survive_short_sets():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 1 << 62, 1500).astype(np.uint64)
    a, b, few, none = signatures([items[:1000], items[500:], items[:2], items[:0]], 180)
    assert abs((a == b).mean() - 1 / 3) < 0.12
    assert (few < np.iinfo(np.uint64).max).all() and (none == np.iinfo(np.uint64).max).all()


@pytest.mark.parametrize("links_per_task", [9, 1000])
def test_linked_groups_of_paths_cycles_and_self_links(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path = [(i, i + 1) for i in range(10, 40)]
    links = spark.createDataFrame([*path, (3, 5), (5, 7), (7, 3), (3, 5), (99, 99)], "a long, b long")
    found = {r["item"]: r["group"] for r in linked_groups(links).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 3: 3, 5: 3, 7: 3}


def test_stage_keeps_columns_unique_rows_and_empty_tables(table, odd_texts):
    docs = table(odd_texts)
    kept = drop_near_copies(docs)
    expected = smallest_reachable([shingles(t, 5) for t in odd_texts])
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, g in enumerate(expected) if i == g]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, size, size, np.uint64)) for size in (1, 5, 60, 400, 3000) for _ in range(6)] + [np.zeros(0, np.uint64)]
    bits = parities(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            differing = sum(int(x).bit_count() for x in bits[i] ^ bits[j])
            assert differing <= len(np.setxor1d(a, b)) and (i != j or not differing)


def test_edited_copies_are_linked_through_the_text_they_come_from(table):
    """Copies with four words changed differ too much from each other; only their source links them."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(210)]
    texts = []
    for copy in range(60):
        words = list(base)
        for place in rng.sample(range(5, 200, 5), 4):
            words[place] = f"x{copy}-{place}"
        texts.append(" ".join(words))
    far = " ".join(f"x{i}" if i % 12 == 0 else w for i, w in enumerate(base))
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(table([*texts, " ".join(base), far]), width=4).collect()}
    assert {groups[i] for i in range(61)} == {0} and groups[61] == 61

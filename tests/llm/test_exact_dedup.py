import hashlib
import random
import re

from rivulet.llm.exact_dedup import CuckooIndex, drop_exact_copies, exact_groups

fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_index_agrees_with_a_dict_through_inserts_deletes_and_growth():
    rng, index, known = random.Random(1), CuckooIndex(2), {}
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for step in range(12_000):
        digest = rng.choice(digests)
        assert index.find(digest) == known.get(digest)
        if digest in known:
            assert index.delete(digest)
            del known[digest]
        elif rng.random() < 0.8:
            index.insert(digest, step)
            known[digest] = step
    assert not index.delete(b"never added digest")
    assert len(index) == len(known) and dict(index.items()) == known


def test_groups_match_brute_force(table, odd_texts):
    found = exact_groups(table(odd_texts)).collect()
    groups = {}
    for i, text in enumerate(odd_texts):
        groups.setdefault(fold(text), []).append(i)
    assert len(found) == len(odd_texts)
    for row in found:
        own = groups[fold(odd_texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
        assert row.digest == hashlib.sha256(fold(odd_texts[row.doc_id]).encode()).digest()


def test_null_and_repeated_ids(table):
    found = exact_groups(table([(None, "a", None), (3, "A", "s"), (3, "a", "s"), (None, "b", None), (None, "b", None)]))
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found.collect()) == [
        ("3", "3", 3, True), ("3", "3", 3, True), ("None", "3", 3, False), ("None", "None", 2, True), ("None", "None", 2, True)]


def test_stage_keeps_columns_and_the_newest_copy(table):
    docs = table(["a", "A", "b", None, ""])
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert drop_exact_copies(docs.limit(0)).count() == 0

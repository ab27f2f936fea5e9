import hashlib
import random
import re

import numpy as np

from rivulet.llm.recompression import remove_repeats, window_symbols


def brute_force(texts, width=50):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, results = {}, []
    for i, own in enumerate(words):
        gone = set()
        for at in range(len(own) - width + 1):
            if first.setdefault(tuple(own[at:at + width]), i) < i:
                gone.update(range(at, at + width))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        results.append((len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return results


def test_removal_matches_brute_force(table, odd_texts):
    rng = random.Random(8)
    words = lambda n: [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(n)]
    passage = words(120)
    texts = [*odd_texts]
    for _ in range(80):  # parts of one passage, some just long enough, in changing surroundings
        start, n = rng.randrange(60), rng.choice([48, 49, 50, 51, 52, 60])
        texts.append(" ".join([*words(rng.randrange(60)), *passage[start:start + n], *words(rng.randrange(60))]))
    texts += ["a " * 60, "b " + "a " * 55 + "c", "a b " * 40, "x a b " + "a b " * 30]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(table(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_equal_windows_are_known_by_equal_symbols():
    rng = np.random.default_rng(7)
    shared = rng.integers(0, 30, 50).astype(np.uint64)
    for _ in range(300):
        sides = [rng.integers(0, 30, rng.integers(0, 40)).astype(np.uint64) for _ in range(4)]
        one, two = np.concatenate([sides[0], shared, sides[1]]), np.concatenate([sides[2], shared, sides[3]])
        at, _, known_by = window_symbols(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)]))
        of = dict(zip(at, known_by, strict=True))
        assert of[len(sides[0])] == of[len(one) + len(sides[2])]


def test_empty_table_and_repeated_ids(table):
    text = " ".join(f"w{i}" for i in range(60))
    assert remove_repeats(table([])).count() == 0
    rows = remove_repeats(table([(1, text, None), (1, text, None), (2, text + " x", None), (None, text, None)])).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in rows if r.doc_id == 2) == [(2, 60, "x")]
    assert [r.n_removed for r in rows if r.doc_id == 1] == [0, 0] and len(rows) == 3

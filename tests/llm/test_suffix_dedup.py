import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np

from rivulet.llm import suffix_dedup
from rivulet.llm.suffix_dedup import equal_suffixes, remove_repeated_bytes


def brute_force(texts, width=50):
    first, results = {}, []
    for i, text in enumerate(texts):
        own, gone = (text or "").encode(), set()
        for at in range(len(own) - width + 1):
            if first.setdefault(own[at:at + width], i) < i:
                gone.update(range(at, at + width))
        kept = bytes(b for k, b in enumerate(own) if k not in gone)
        results.append((len(own), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    return results


def test_removal_matches_brute_force(table, odd_texts):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcde é") for _ in range(n))
    passage = letters(150)
    texts = [t for t in odd_texts if len(t or "") < 20_000]
    for _ in range(60):
        start, n = rng.randrange(90), rng.choice([40, 48, 49, 50, 51, 60])
        texts.append(letters(rng.randrange(60)) + passage[start:start + n] + letters(rng.randrange(60)))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(table(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)
    assert remove_repeated_bytes(table([])).count() == 0


def test_a_phrase_in_most_texts_is_not_sorted_in_one_task(table, monkeypatch):
    sort = suffix_dedup._sort

    def sort_few(batches):
        batches = list(batches)
        symbols = Counter(s for b in batches for s in b.column("symbol").to_pylist())
        assert max(symbols.values(), default=0) <= 50
        yield from sort(batches)

    monkeypatch.setattr(suffix_dedup, "CROWD", 50, raising=False)
    monkeypatch.setattr(suffix_dedup, "_sort", sort_few)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcde é") for _ in range(n))
    common, rare = letters(47), letters(70)
    texts = [letters(60) + common + letters(60) + (rare[i % 9:] if i % 40 == 0 else "") for i in range(400)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(table(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_texts_with_one_id_are_told_apart(spark):
    rng = random.Random(8)
    passage, own = ("".join(rng.choice("abcde é") for _ in range(n)) for n in (80, 200))
    docs = spark.createDataFrame([(1, passage), (2, "x" * 30 + passage), (2, own), (2, own), (None, passage), (3, passage + own)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeated_bytes(docs).collect())
    n, m = len(passage.encode()), len(own.encode())
    assert found == sorted([(1, n, 0), (2, n + 30, n), (2, m, 0), (2, m, 0), (3, n + m, n + m)])


def test_texts_without_repeats_leave_little_on_disk(spark, table):
    """There is a stretch for 14 bytes of text; only those that documents share may be stored."""
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for _ in range(100)]
    stored = lambda: sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*"))
    before = stored()
    assert remove_repeated_bytes(table(texts)).where("n_removed > 0").count() == 0
    assert stored() - before < sum(map(len, texts)) / 2


def test_suffixes_are_sorted_and_grouped():
    rng = np.random.default_rng(2)
    body = np.tile(rng.integers(97, 99, 90).astype(np.uint8), 5)
    body[rng.integers(0, len(body), 6)] = 120
    at = np.arange(len(body) - 49)
    strings = [body[i:i + 50].tobytes() for i in at]
    groups = [g.tolist() for g in equal_suffixes(body, at)]
    assert sorted(i for g in groups for i in g) == at.tolist()
    assert all(len({strings[i] for i in g}) == 1 for g in groups)
    assert [strings[g[0]] for g in groups] == sorted(set(strings))

"""The queries over a stored folder of tables, compared with plain Python over the same rows."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from rivulet.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in queries.documents(spark, folder).select("doc_id", "text").collect()]


def test_quality_verdicts_hold_the_base_rules(spark, folder, texts):
    def measures(text):
        words = WORD.findall(text)
        runs = defaultdict(list)
        for i in range(len(words) - 4):
            runs[tuple(words[i:i + 5])].append(i)
        repeated = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(5)}
        return len(words), sum(map(len, words)), len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)

    found = queries.quality_verdicts(spark, folder)
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = found.collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.base_failed) for r in rows) == Counter((i, *measures(t)) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in rows)


def test_toxicity_scores_mark_the_held_out_fifth(spark, folder, texts):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows if r.doc_id is not None)


def test_exact_copies_keep_the_largest_id(spark, folder, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = defaultdict(list)
    for i, text in texts:
        groups[sha256(text.translate(lower).encode()).hexdigest()].append(i)
    rows = queries.exact_copies(spark, folder).collect()
    assert Counter((r.doc_id, r.text_sha256, r.group_size) for r in rows) == Counter((i, d, len(ids)) for d, ids in groups.items() for i in ids)
    assert all(r.keep_id == max((i for i in groups[r.text_sha256] if i is not None), default=None) for r in rows)


def test_source_mix_comes_near_its_targets(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, len(WORD.findall(t))) for i, t in texts)
    assert all(r.taken <= 3 * r.size for r in rows)
    assert abs(sum(r.taken for r in rows) / sum(r.size for r in rows) - 1) < 0.05


def test_near_duplicates_match_all_pairs(spark, folder, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, holders, link = defaultdict(set), defaultdict(set), {}
    for i, text in texts:
        words = WORD.findall(text.translate(lower))
        sets[i] |= {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    for i, own in sets.items():
        link[i] = i
        for shingle in own:
            holders[shingle].add(i)

    def root(i):
        while link[i] != i:
            i = link[i]
        return i

    for i, own in sets.items():
        for j, both in Counter(j for shingle in own for j in holders[shingle] if j < i).items():
            if 100 * both >= 80 * (len(own) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                link[b] = a
    rows = queries.near_duplicates(spark, folder).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(own), root(i), root(i) == i) for i, own in sets.items()}


def test_repeated_passages_match_all_windows(spark, folder, texts):
    first = {}
    split = sorted((i, WORD.findall(t)) for i, t in texts)
    for i, words in split:
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    expected = Counter()
    for i, words in split:
        gone = {k + n for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for n in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i, len(words), len(gone), sha256(kept.encode()).hexdigest()] += 1
    rows = queries.repeated_passages(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows) == expected


def test_license_notices_hold_the_exact_phrases(spark, folder, texts):
    phrases = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter()
    for i, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(lower))
        places = [(k, label) for phrase, label in phrases for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected[i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))] += 1
    rows = queries.license_notices(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows) == expected
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in rows)


def test_pipeline_stages_only_keep_documents_of_the_stage_before(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.documents(spark, folder)
    good = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    good_ids = {r.doc_id for r in good.select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and {r.doc_id for r in rows} <= good_ids
    assert all(r.exact and r.n_pieces == len(r.pieces) for r in rows)


def test_repeated_bytes_match_all_strings(spark, folder, texts):
    first, split = {}, sorted((i, t.encode()) for i, t in texts)
    for i, body in split:
        for k in range(len(body) - 49):
            first.setdefault(body[k:k + 50], i)
    expected = Counter()
    for i, body in split:
        gone = bytearray(len(body))
        for k in range(len(body) - 49):
            if first[body[k:k + 50]] < i:
                gone[k:k + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        expected[i, len(body), sum(gone), len(re.findall(b"\x01+", gone)), sha256(kept).hexdigest()] += 1
    rows = queries.repeated_bytes(spark, folder).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == expected


def test_shards_hold_equal_numbers_of_rows_without_gaps(spark, folder, texts):
    rows = queries.shard_assignment(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t.encode()) + 1, crc32(t.encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and {r.law for r in rows} == {"rows"}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

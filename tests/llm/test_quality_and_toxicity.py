import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import quality, toxicity
from rivulet.llm.text import slices


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_measures_match_brute_force(odd_texts):
    texts = [*odd_texts, "# a | b\n# a | b \n# a | b\n", "\na\n\na", "a b c d e a b c d e"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    at = 0
    for limit in (1 << 20, 100):
        for part, body, offsets in slices(iter([batch]), limit=limit):
            found = quality.measures(body, offsets)
            for i in range(part.num_rows):
                assert {k: int(v[i]) for k, v in found.items()} == brute_measures(texts[(at + i) % len(texts)])
            at += part.num_rows


@pytest.fixture(scope="module")
def marked(table, spark):
    """Plain random texts, and some with insults or symbols in between, made up for the test."""
    rng = random.Random(2)
    texts, marks = [], []
    for i in range(400):
        words = ["".join(rng.choice("aeiounst") for _ in range(rng.randrange(2, 8))) for _ in range(80)]
        if bad := i % 4 == 0:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(["idiot", "moron"])
            words = [w + "###" if rng.random() < 0.3 else w for w in words]
        texts.append(" ".join(words))
        marks.append((i, int(bad), int(not bad)))
    return table(texts), spark.createDataFrame(marks, "doc_id long, toxic int, quality int")


def test_toxicity_on_held_out_rows(marked):
    docs, labels = marked
    model = toxicity.train(docs, labels.where("doc_id % 5 != 0"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).where("doc_id % 5 = 0").collect()}
    assert np.mean([(s >= 0.5) == (i % 4 == 0) for i, s in scores.items()]) > 0.95


def test_quality_keeps_clean_rows_and_columns(marked):
    docs, labels = marked
    model = quality.train(docs, labels.where("doc_id % 5 != 0"))
    kept = quality.drop_low_quality(docs, model)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert np.mean([(i in ids) == (i % 4 != 0) for i in range(0, 400, 5)]) > 0.9


def test_odd_texts_score_and_missing_labels_teach_nothing(table, odd_texts, spark):
    docs = table(odd_texts)
    none = spark.createDataFrame([(None, 1, None), (1, None, None)], "doc_id long, toxic int, quality int")
    scores = toxicity.score(docs, toxicity.train(docs, none)).collect()
    assert len(scores) == len(odd_texts) and {r.score for r in scores} == {0.5}
    verdicts = {r.doc_id: r for r in quality.judge(docs, quality.train(docs, none)).collect()}
    for i, text in enumerate(odd_texts):
        base = brute_measures(text)
        failed = base["n_words"] < 10 or 100 * base["n_repeat_words"] > 20 * base["n_words"]
        assert (verdicts[i].base_failed, verdicts[i].kept) == (failed, not failed)
    assert quality.judge(docs.limit(0), quality.train(docs, none)).count() == 0

import random
import re
from collections import Counter

import pytest

from rivulet.llm import spelling


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def variants_by_comparison(texts, shortest, fewest, ratio):
    fold = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    counts = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= fewest}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    forms = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= ratio * counts[w]}
    rows = {}
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows[w] = (forms.get(w), root, n, len(near[w]), counts.get(forms.get(w)))
    return rows


@pytest.fixture(scope="module")
def misspelt():
    """Texts made up for the test: few letters and many repeats, so that most words have near ones, in chains too."""
    rng = random.Random(3)
    base = ["".join(rng.choice("abé") for _ in range(rng.randrange(2, 11))) for _ in range(60)]
    texts = []
    for w in base:
        wrong = list(w)
        wrong[rng.randrange(len(w))] = rng.choice("abÉ")
        worse = [*wrong, "b"]
        texts += [f"{w} " * 40, f"{''.join(wrong)}, " * 4, "-".join(["".join(worse).upper()] * 2)]
    return [*texts, None, "", "  12 ", "a" * 3000, "a" * 3000 + " " + "a" * 3001, "a" * 3001]


@pytest.mark.parametrize(("shortest", "fewest", "ratio"), [(7, 2, 10), (1, 1, 2), (3, 2, 3)])
def test_variants_equal_those_of_comparing_all_words(table, misspelt, shortest, fewest, ratio):
    rows = spelling.spelling_variants(table(misspelt), shortest, fewest, ratio).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    expected = variants_by_comparison(misspelt, shortest, fewest, ratio)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == expected


def test_odd_texts(table, odd_texts):
    rows = spelling.spelling_variants(table(odd_texts), 5).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == variants_by_comparison(odd_texts, 5, 2, 10)


def test_no_words(table):
    assert spelling.spelling_variants(table([])).collect() == []
    assert spelling.spelling_variants(table([None, "short words only"])).collect() == []


def test_acceptor_shares_endings():
    words = ["attending", "bending", "ending", "mending"]
    acceptor = spelling.Acceptor(words)
    assert len(acceptor.arcs) < sum(map(len, words)) / 2
    pairs = [sorted(pair) for pair in spelling.OneEdit(acceptor).pairs()]
    assert sorted(pairs) == [["bending", "ending"], ["bending", "mending"], ["ending", "mending"]]

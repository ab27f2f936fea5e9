import os
import random

import pyarrow as pa
import pytest

from rivulet.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return pieces.PieceModel(model_file)


def test_pieces_equal_the_librarys(model, model_file, odd_texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(1)
    texts = [*odd_texts, " " * 40, "a" + " " * 17 + "b", "aaaaaaaaaaaaaaaa", "def f(x):\n        return x ** 2\n", "𝄞𝄞", "▁x",
             *("".join(rng.choice("abeinrst  \n'éh,.1漢") for _ in range(rng.randrange(60))) for _ in range(2000))]
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == library.encode([t or "" for t in texts])


def test_texts_without_spaces_equal_the_librarys(model, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(2)
    texts = ["a" * 3001, "ab" * 500, "漢字" * 300, "𝄞" * 70,
             *("".join(rng.choice(letters) for _ in range(n)) for letters in ("ab", "aeinrst", "абвгд", "acgtn漢", "的一是不了人我在有他这", "xyz/._-AB01")
               for n in (pieces.BLOCK, pieces.BLOCK + 1, 2 * pieces.BLOCK, 700, 3000))]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_long_words_are_joined_from_blocks(model, monkeypatch):
    word = "".join(random.Random(3).choice("etaoinshrdlu") for _ in range(2000))
    whole = model._merged(word).tolist()
    monkeypatch.setattr(model, "_merged", None)  # only words whose blocks share no piece need it
    assert model._long_words([word])[0].tolist() == whole


def test_decoding_gives_texts_back(table, model, odd_texts):
    encoded = pieces.encode(table(odd_texts), model)
    assert all(r.exact and r.n_pieces == len(r.pieces) for r in encoded.collect())
    assert {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(odd_texts)}
    assert not pieces.encode(table(["▁"]), model).first().exact
    assert pieces.encode(table([]), model).count() == 0


def test_broken_bytes_and_null_lists(model):
    lists = pa.array([None, [], [int(model.bytes[0xE6])], [int(model.bytes[0x20]), int(model.bytes[0x41])]], pa.list_(pa.int32()))
    assert model.decode(lists).to_pylist() == ["", "", "", "A"]


def test_words_are_searched_once_and_together(model, monkeypatch):
    searched = []
    advance = model._advance
    monkeypatch.setattr(model, "_advance", lambda words, sizes: searched.append(words) or advance(words, sizes))
    seen = pieces.SeenSegments()
    first, second = pa.array(["the river runs to the sea", None]), pa.array(["the sea runs", "a river of stars"])
    found = [model.encode(texts, seen).to_pylist() for texts in (first, second)]
    assert [len(words) for words in searched] == [5, 3]
    assert found == [model.encode(texts).to_pylist() for texts in (first, second)]
    monkeypatch.setattr(pieces, "SEEN_BYTES", 0)
    assert model.encode(first, seen).to_pylist() == found[0] and len(seen.segments) == 5

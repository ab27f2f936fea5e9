import random

import pytest
from pyspark.sql import types as T

# Column names that operators use inside; a table may have them too.
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("source", T.StringType()), T.StructField("label", T.StringType()),
                       T.StructField("size", T.IntegerType()), T.StructField("digest", T.StringType())])


@pytest.fixture(scope="session")
def table(spark):
    """Make a documents table from texts or (doc_id, text, source) rows, with extra columns of clashing names."""
    def make(rows):
        rows = [(i, r, "a") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, tiny, huge, repeated and non-ASCII ones, near copies and passages."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeiou") for _ in range(rng.randrange(2, 8))) for _ in range(400)] + ["été", "漢字", "naïve"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [None, "", "   ", "\n\t ", "one", "one", "One", "two words", "a b c", "a  b\nc", "x" * 5000, " ".join(words(9000)), "\x00 \x1f b"]
    passage = words(70)
    for _ in range(12):
        base = words(rng.randrange(40, 160))
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base)]
        for _ in range(3):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:])]))
        texts.append(" ".join([*words(rng.randrange(30)), *passage, *words(rng.randrange(30))]))
    texts += ["la la la " * 30, "la " * 120, "same line\nsame line\nother\n\n\nsame line", " ".join(passage[:50]), " ".join(passage[:49])]
    return texts

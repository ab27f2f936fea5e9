"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .classifier import Classifier, NGrams, fit
from .text import map_texts, slices

FEATURES = NGrams(chars=(4,), fold_case=True)


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on docs (doc_id, text) and labels (doc_id, toxic); see `classifier.fit` for the sample and odd rows."""
    return fit(docs, labels.select("doc_id", F.col("toxic").alias("label")), FEATURES, scale_by_ratio=True)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score (0 to 1, the chance that the text is toxic) for every row of docs (doc_id, text).

    Whole texts are scored. Null, empty and very short texts have no n-grams and score what the model
    gives any text without evidence. Other columns are ignored; repeated rows stay repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body, offsets in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model(body, offsets))], ["doc_id", "score"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")

"""From raw documents to training tokens, in five stages over a stored `documents` table.

Each stage is a function (spark, docs, folder) whose result is stored and read again as the next one's
docs. folder holds the tables; only the quality stage needs another of them, `labels`, to learn from.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import exact_dedup, mixing, near_dedup, pieces, quality, queries


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_low_quality(docs, quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal text, keep the one with the largest doc_id."""
    return exact_dedup.drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target share asks, up to three times."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts into SentencePiece ids."""
    return pieces.encode(docs, queries.piece_model())


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a folder. Results between them are stored under spark.checkpoint.dir."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    store = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs

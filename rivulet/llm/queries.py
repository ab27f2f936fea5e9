"""Queries that apply the operators of this subpackage to a stored `documents` table.

Each takes (spark, folder) and returns one row per document. Operators return more than the queries do:
texts, spans and shares of their own; the queries keep ids, counts, checksums and verdicts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_dedup, license_scan, mixing, near_dedup, pieces, quality, recompression, sharding, suffix_dedup, toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingle sets share at least 80 per cent, to keep one of each group."""
    return near_dedup.near_duplicate_groups(documents(spark, folder), width=4)


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The SentencePiece model in a folder, by default the one that TOKENIZER_DIR names."""
    return pieces.PieceModel(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text into piece ids for training, and check that decoding gives it back."""
    return pieces.encode(documents(spark, folder), piece_model())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text for toxicity; a fifth of the documents is held out from learning, to measure accuracy on."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _labels(spark, folder).where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every text by the quality rules: counts, base rules and the classifier's verdict."""
    docs = documents(spark, folder)
    return quality.judge(docs, quality.train(docs, _labels(spark, folder)))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards with equal numbers of rows, for parallel training readers."""
    return (sharding.assign_shards(documents(spark, folder))
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training mix takes, so that sources meet their target shares."""
    return (mixing.mix_sources(documents(spark, folder))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has too."""
    return recompression.remove_repeats(documents(spark, folder)).drop("kept_text")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 50 bytes and more that an earlier document has too."""
    return suffix_dedup.remove_repeated_bytes(documents(spark, folder)).drop("kept_bytes")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal text, apart from the case of A-Z."""
    return (exact_dedup.exact_groups(documents(spark, folder))
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every text: exact phrases by place, and misspelt notices by label."""
    places, words = F.col("places"), F.transform("places", lambda p: p["word"])
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(x, lambda v: v["label"]) for x in lists)))), ",")
    best = F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0))
    return license_scan.scan(documents(spark, folder)).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels("places").alias("base_labels"), labels("places", "spans").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(best).alias("score"))

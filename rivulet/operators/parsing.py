"""Decoding, conforming and validating review messages and file lines.

Every ingestion job applies the same judgement (see
:mod:`rivulet.functions.payload`): a payload becomes ``(url, page_score)`` or
is rejected with a reason.  These operators add that verdict to a DataFrame
of messages or lines and conform accepted rows to the four-column review row.

Messages are judged per delivery, *before* de-duplication by ``msg_id``: the
shuffle that de-duplicates then carries the narrow verdict instead of the raw
payload (which may hold kilobytes of extra keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.judging import with_verdict_columns

REVIEW_COLUMNS = ["url", "page_score", "sentiment", "processing_time"]


def with_verdict(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``url``, ``page_score`` (INT) and ``reason`` judged from ``value``."""
    return with_verdict_columns(df, value)


def clean_line(value: str = "value", line_no: str = "line_no"):
    """Line text without one trailing carriage return, and without a BOM on line 1."""
    v = F.regexp_replace(F.col(value), r"\r\z", "")
    return F.when(F.col(line_no) == 1, F.regexp_replace(v, r"\A\x{FEFF}", "")).otherwise(v)


def judge_lines(lines: DataFrame) -> DataFrame:
    """File lines with their verdict: path, line_no, value, file_modified, url, page_score, reason."""
    return with_verdict(lines.withColumn("_clean", clean_line()), "_clean").drop("_clean")


MESSAGE_FIELDS = ("publish_time", "region")
VERDICT_FIELDS = ("url", "page_score", "reason")


def distinct_messages(messages: DataFrame, fields=MESSAGE_FIELDS, judged: bool = True) -> DataFrame:
    """One row per ``msg_id``: the message and how it was delivered.

    Columns: msg_id, the requested ``fields`` of the message (any of
    publish_time, region, value), first_received, deliveries, and with
    ``judged`` also url, page_score and reason.  The message's fields are
    those of its earliest delivery (deliveries at the same instant are
    copies).  Only the requested fields enter the shuffle: payloads are
    judged before it, so the raw text travels only when asked for.
    """
    df = with_verdict(messages) if judged else messages
    fields = list(fields) + (list(VERDICT_FIELDS) if judged else [])
    aggs = [F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("deliveries")]
    if fields:
        aggs.insert(0, F.min_by(F.struct(*fields), "received_at").alias("_first"))
    out = df.groupBy("msg_id").agg(*aggs)
    return out.select("msg_id", *[F.col(f"_first.{f}").alias(f) for f in fields],
                      "first_received", "deliveries")


def valid_messages(messages: DataFrame, fields=MESSAGE_FIELDS) -> DataFrame:
    """Distinct messages whose payload is accepted."""
    return distinct_messages(messages, fields).where(F.col("reason").isNull())


def conform(df: DataFrame) -> DataFrame:
    """Pad accepted rows to the review row: derived columns start out null."""
    return df.withColumns({
        "sentiment": F.lit(None).cast("string"),
        "processing_time": F.lit(None).cast("timestamp"),
    })


def require_valid(df: DataFrame, what: str = "payload") -> DataFrame:
    """Pass rows through, failing the query on the first rejected row.

    The guard sits in a filter so that it fires even when a later projection
    does not read the verdict columns.
    """
    guard = F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.col("reason"))))
    return df.where(guard.isNull())

"""Streaming sources: the message spool and the landing folder as streams.

A subscription's messages are read as a stream of Parquet files in a spool
folder (one file or folder per arrival batch, picked up in modification-time
order), or from any streaming DataFrame with the same columns, such as a
Kafka source projected to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("value", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
])


def read_message_stream(spark: SparkSession, spool: str, files_per_batch: int | None = 1) -> DataFrame:
    """Messages landing in ``spool`` as Parquet files, oldest first."""
    r = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(spool)


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Lines of files landing in ``landing`` (Parquet with path, line_no, value, file_modified)."""
    r = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)

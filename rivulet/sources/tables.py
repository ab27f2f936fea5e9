"""Access to the stored input tables and to the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "review_messages"
LINES = "review_lines"
CHECKED_LINES = "checked_lines"
REVIEW_TABLE = "review_table"
LAUNCHES = "launch_requests"
UDF_CATALOG = "udf_catalog"
PRODUCERS = "producer_regions"
TEMPLATES = "message_templates"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's tables, files and stream checkpoints.

    It lives under the cluster's shared ``spark.checkpoint.dir`` so that any
    executor, and a restarted job, can reach it.  There is no local fallback:
    a session without that setting is a configuration error.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return f"{base.rstrip('/')}/rivulet-{purpose}-{uuid.uuid4().hex[:12]}"

"""Jobs over the windowed file archive: fill its gaps, merge its files, audit it, and restore tables from its lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import timeparts
from rivulet.functions.encoding import JSON_OPTIONS, review_json
from rivulet.operators import parsing, sinks, udfs
from rivulet.operators.archive import TARGET_BYTES, Archive
from rivulet.operators.windows import WINDOW_MICROS
from rivulet.plans.ingest import run_clock
from rivulet.sources.tables import work_folder

REVIEW_LINE = "url STRING, page_score BIGINT, sentiment STRING, processing_time TIMESTAMP"


def _reviews(lines: DataFrame) -> DataFrame:
    """Archive lines as window_start, url, page_score and sentiment."""
    row = F.from_json("line", "url STRING, page_score INT, sentiment STRING")
    return lines.select("window_start", row.alias("row")).select("window_start", "row.*")


def published_reviews(messages: DataFrame) -> DataFrame:
    """window_start, url and page_score of each distinct valid message, by its publish time."""
    start = timeparts.window_start("publish_time", WINDOW_MICROS)
    return parsing.valid_messages(messages).select(start.alias("window_start"), "url", "page_score")


def fill_archive_gaps(messages: DataFrame, folder: str, clock: dt.datetime | None = None) -> DataFrame:
    """Add to the archive in ``folder`` the valid messages that it lacks, such as those it dropped as too late.

    Archived lines carry no message id, but messages of one window with equal url and score give equal lines. So it is
    enough to count them on both sides, and to write as many lines as are missing. Lines that are there stay untouched, and
    a second run, or one after a run that was cut off, adds only what is still missing. Returns the whole archive.
    """
    spark = messages.sparkSession
    key = ["window_start", "url", "page_score"]
    archive = Archive(spark, folder)
    kept = _reviews(archive.lines()).groupBy(*key).agg((-F.count("*")).alias("n"))
    wanted = published_reviews(messages).groupBy(*key).agg(F.count("*").alias("n"))
    missing = wanted.union(kept).groupBy(*key).agg(F.sum("n").alias("n")).where("n > 0")
    rows = missing.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    rows = udfs.apply_named_udf(parsing.conform(rows), udfs.SENTIMENT_LABELER, clock=run_clock(clock))
    archive.add(rows.select("window_start", review_json().alias("line")))
    return _reviews(Archive(spark, folder).lines())


def merge_archive_files(spark: SparkSession, folder: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the archive's many small files into a few for each day; returns its lines (window_start, line)."""
    archive = Archive(spark, folder)
    archive.compact(target_bytes)
    return archive.lines()


def archive_completeness(messages: DataFrame, folder: str) -> DataFrame:
    """For each window with valid messages, how many of them the archive in ``folder`` holds, and whether that is all."""
    archived = Archive(messages.sparkSession, folder).lines().groupBy("window_start").agg(F.lit(0).alias("messages"), F.count("*").alias("archived"))
    published = published_reviews(messages).groupBy("window_start").agg(F.count("*").alias("messages"), F.lit(0).alias("archived"))
    both = published.union(archived).groupBy("window_start").agg(F.sum("messages").alias("messages"), F.sum("archived").alias("archived"))
    return both.where("messages > 0").withColumns({"dropped": F.col("messages") - F.col("archived"), "complete": F.col("messages") == F.col("archived")})


def restore_table_from_files(spark: SparkSession, pattern: str, target: str | None = None) -> DataFrame:
    """Fill a new review table from JSON-lines files, as they were written: nothing is judged, labelled or stamped anew.

    Every line must be one object with exactly the four review keys, each null or of its type. Any other line fails
    the job and leaves no table. Returns the table.
    """
    lines = spark.read.text(pattern, lineSep="\n").select("value")
    row = F.from_json("value", REVIEW_LINE, JSON_OPTIONS)
    rows = lines.select("value", row.alias("row"))
    # Written again, a line that was read whole is the same line.
    same = F.col("value") == F.to_json("row", JSON_OPTIONS)
    guard = F.when(~F.coalesce(same, F.lit(False)), F.raise_error(F.concat(F.lit("not a review line: "), F.substring("value", 1, 200))))
    table = sinks.ParquetTable(spark, target or work_folder(spark, "restored-table"))
    table.replace(rows.where(guard.isNull()).select("row.*"))
    return table.read()

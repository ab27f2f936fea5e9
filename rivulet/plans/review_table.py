"""Reports over, and repair of, the append-only review table.

The table has no key: equal rows may be reruns, retried appends or genuine
separate reviews, so every report counts rows as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import sentiment
from rivulet.functions import timeparts as tp
from rivulet.operators import sinks
from rivulet.sources.tables import REVIEW_TABLE, read_table, work_folder

COLUMNS = ["url", "page_score", "sentiment", "processing_time"]


def _table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REVIEW_TABLE)


def audit_label_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels that disagree (case-sensitively) with the > 5 rule, grouped by row value."""
    t = _table(spark, root).where(F.col("sentiment").isNotNull() & F.col("page_score").isNotNull())
    expected = sentiment.label("page_score")
    return (t.where(F.col("sentiment") != expected)
             .groupBy("url", "page_score", "sentiment")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select("url", "page_score", "sentiment", sentiment.label("page_score").alias("expected"), "rows"))


def review_table_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Full rows stored more than once (nulls equal to nulls), with their number of copies."""
    return (_table(spark, root).groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def review_table_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of processing time: rows, labels as stored, unlabelled rows, distinct pages."""
    s = F.col("sentiment")
    return _table(spark, root).groupBy(tp.utc_day("processing_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(s == sentiment.POSITIVE, 1)).alias("positive"),
        F.count(F.when(s == sentiment.NEGATIVE, 1)).alias("negative"),
        F.count(F.when(s.isNull(), 1)).alias("unlabelled"),
        F.count(F.when(~s.isin(sentiment.POSITIVE, sentiment.NEGATIVE), 1)).alias("other_label"),
        F.count_distinct("url").alias("distinct_urls"))


def review_table_url_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per page as stored: rows, labels, unlabelled rows, mean score and last processing time."""
    s = F.col("sentiment")
    return _table(spark, root).groupBy("url").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(s == sentiment.POSITIVE, 1)).alias("positive"),
        F.count(F.when(s == sentiment.NEGATIVE, 1)).alias("negative"),
        F.count(F.when(s.isNull(), 1)).alias("unlabelled"),
        F.avg("page_score").alias("avg_score"),
        F.max("processing_time").alias("last_processed"))


def repaired_rows(table: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Rows with null sentiment and a score get the plug-in's label and a processing time."""
    fix = F.col("sentiment").isNull() & F.col("page_score").isNotNull()
    return table.select(
        "url", "page_score",
        F.when(fix, sentiment.label("page_score")).otherwise(F.col("sentiment")).alias("sentiment"),
        F.when(fix, sentiment.processing_time(clock)).otherwise(F.col("processing_time")).alias("processing_time"))


def repair_unlabelled_rows(spark: SparkSession, root: str, clock: dt.datetime | None = None,
                           target: str | None = None) -> DataFrame:
    """Backfill labels on unlabelled rows and replace the table's contents atomically.

    The stored table is copied into ``target`` (a fresh work folder unless
    given), then repaired by writing a new version and switching to it in
    one step; readers see the old rows or the new rows, never a mix.
    Running the repair again changes nothing.
    """
    target = target or work_folder(spark, "review-table")
    table = sinks.ParquetTable(spark, target)
    if not table.exists():
        table.replace(_table(spark, root).select(*COLUMNS))
    table.replace(repaired_rows(table.read(), clock))
    return table.read()


# Reference SQL (DuckDB) for the reports above.
AUDIT_LABEL_CONSISTENCY_SQL = """
SELECT url, page_score, sentiment,
       CASE WHEN page_score > 5 THEN 'positive' ELSE 'negative' END AS expected, count(*) AS rows
FROM review_table
WHERE sentiment IS NOT NULL AND page_score IS NOT NULL
  AND sentiment <> CASE WHEN page_score > 5 THEN 'positive' ELSE 'negative' END
GROUP BY url, page_score, sentiment
"""

REVIEW_TABLE_DUPLICATE_ROWS_SQL = """
SELECT url, page_score, sentiment, processing_time, count(*) AS copies
FROM review_table GROUP BY ALL HAVING count(*) > 1
"""

REVIEW_TABLE_DAILY_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', processing_time) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment IS NULL) AS unlabelled,
       count(*) FILTER (WHERE sentiment NOT IN ('positive', 'negative')) AS other_label,
       count(DISTINCT url) AS distinct_urls
FROM review_table GROUP BY 1
"""

REVIEW_TABLE_URL_SUMMARY_SQL = """
SELECT url, count(*) AS rows,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment IS NULL) AS unlabelled,
       avg(page_score) AS avg_score, max(processing_time) AS last_processed
FROM review_table GROUP BY url
"""

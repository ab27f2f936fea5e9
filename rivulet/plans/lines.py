"""Jobs and reports over the lines of landed review files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import parsing
from rivulet.sources.files import select_by_glob
from rivulet.sources.tables import LINES, read_table

ALL_FILES = "**"
BOM = "﻿"


def _lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    lines = read_table(spark, root, LINES)
    return lines if glob is None else select_by_glob(lines, glob)


def read_lines_by_glob(spark: SparkSession, root: str, glob: str = ALL_FILES) -> DataFrame:
    """Lines of the files a launch pattern names, verbatim; a pattern naming no file raises."""
    return _lines(spark, root, glob).select("path", "line_no", "value")


def parse_file_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Each line, cleaned of a trailing CR and a line-1 BOM, decoded or given its reject reason."""
    return parsing.judge_lines(_lines(spark, root, glob)).select(
        "path", "line_no", "url", "page_score", "reason")


def file_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines by outcome, blank lines, CRLF endings, a BOM, and its modification time."""
    judged = parsing.judge_lines(_lines(spark, root)).withColumn("_clean", parsing.clean_line())
    return judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("reason") == "missing_field", 1)).alias("missing_field"),
        F.count(F.when(F.col("reason") == "bad_type", 1)).alias("bad_type"),
        F.count(F.when(F.col("_clean").rlike(r"(?U)\A\s*\z"), 1)).alias("blank"),
        F.count(F.when(F.col("value").endswith("\r"), 1)).alias("crlf_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("value").startswith(BOM))), F.lit(False)).alias("has_bom"),
        F.max("file_modified").alias("file_modified"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per path: line count and a 128-bit order-sensitive fingerprint of its lines.

    The fingerprint is four sums of 32-bit halves of two independent 64-bit
    hashes of ``(line_no, value)``, so it is built with partial aggregation
    and no file is ever gathered into one row.
    """
    h1 = F.xxhash64(F.lit("rivulet-a"), "line_no", "value")
    h2 = F.xxhash64(F.lit("rivulet-b"), "line_no", "value")

    def lo(h):
        return F.col(h).bitwiseAND(F.lit(0xFFFFFFFF))

    def hi(h):
        return F.shiftrightunsigned(F.col(h), 32)

    return (lines.select("path", h1.alias("_h1"), h2.alias("_h2"))
                 .groupBy("path")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(lo("_h1")).alias("_a"), F.sum(hi("_h1")).alias("_b"),
                      F.sum(lo("_h2")).alias("_c"), F.sum(hi("_h2")).alias("_d")))


def duplicate_file_detection(spark: SparkSession, root: str) -> DataFrame:
    """Files that are exact line-for-line copies of another file, with their copy group."""
    fp = file_fingerprints(_lines(spark, root))
    key = ["lines", "_a", "_b", "_c", "_d"]
    groups = fp.groupBy(*key).agg(F.min("path").alias("group_first"), F.count(F.lit(1)).alias("copies"))
    return (fp.join(groups.where(F.col("copies") > 1), key)
              .select("path", "group_first", "copies", "lines"))

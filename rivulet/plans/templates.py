"""Test traffic: message templates and the review generator.

A template is JSON text with ``{{integer(lo, hi)}}`` placeholders (bounds
inclusive, spaces allowed inside the braces).  The generator renders each
enabled producer's template ``qps`` times per second with integers drawn
from a seeded hash of ``(seed, region, seq, placeholder position)``, so the
output does not depend on partitioning or reruns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import parsing
from rivulet.sources.tables import PRODUCERS, TEMPLATES, read_table

ANY_GROUP = r"(?s)\{\{.*?\}\}"
PLACEHOLDER = r"\{\{\s*integer\(\s*([+-]?\d+)\s*,\s*([+-]?\d+)\s*\)\s*\}\}"
DEFAULT_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DEFAULT_SEED = 42
# Rows generated per task-sized chunk of one producer's sequence.
CHUNK = 100_000


def _bounds(body: Column) -> tuple[Column, Column]:
    lo = F.transform(F.regexp_extract_all(body, F.lit(PLACEHOLDER), 1), lambda x: x.cast("decimal(38,0)"))
    hi = F.transform(F.regexp_extract_all(body, F.lit(PLACEHOLDER), 2), lambda x: x.cast("decimal(38,0)"))
    return lo, hi


def template_checks(templates: DataFrame) -> DataFrame:
    """Templates with ``placeholders`` and ``problem`` (null when the template is usable)."""
    body = F.col("body")
    lo, hi = _bounds(body)
    groups = F.regexp_count(body, F.lit(ANY_GROUP))
    good = F.regexp_count(body, F.lit(PLACEHOLDER))
    bad_bounds = F.exists(F.arrays_zip(lo.alias("lo"), hi.alias("hi")), lambda p: p["lo"] > p["hi"])
    df = templates.withColumns({
        "placeholders": groups.cast("int"),
        "_bad": (groups != good) | bad_bounds,
        "_at_lo": F.regexp_replace(body, PLACEHOLDER, "$1"),
        "_at_hi": F.regexp_replace(body, PLACEHOLDER, "$2"),
    })
    df = parsing.with_verdict(df, "_at_lo").withColumnRenamed("reason", "_r_lo").drop("url", "page_score")
    df = parsing.with_verdict(df, "_at_hi").withColumnRenamed("reason", "_r_hi").drop("url", "page_score")
    return df.withColumn("problem", F.when(F.col("_bad"), F.lit("bad_placeholder"))
                                     .otherwise(F.coalesce("_r_lo", "_r_hi"))
                         ).drop("_bad", "_at_lo", "_at_hi", "_r_lo", "_r_hi")


def validate_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Each template: placeholder count, and whether its renderings are accepted payloads."""
    t = template_checks(read_table(spark, root, TEMPLATES))
    return t.select("template_id", "placeholders", F.col("problem").isNull().alias("valid"), "problem")


def render_payloads(producers: DataFrame, templates: DataFrame, start: dt.datetime,
                    duration_s: int, seed: int) -> DataFrame:
    """Rendered messages: region, seq, publish_time, value for every enabled, valid producer."""
    prepared = prepared_producers(producers, templates, duration_s)
    # Two-level explosion: chunks first, spread over tasks, then the rows of each chunk.
    chunks = prepared.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                F.floor((F.col("n") - 1) / CHUNK).cast("bigint"))))
    chunks = chunks.where(F.col("n") > 0).repartition("region", "_chunk")
    rows = chunks.withColumn("seq", F.explode(F.sequence(
        F.col("_chunk") * CHUNK, F.least(F.col("_chunk") * CHUNK + CHUNK, F.col("n")) - 1)))
    return rows.select("region", "seq", publish_time(start, "seq", "qps").alias("publish_time"),
                       rendered_value(seed).alias("value"))


def prepared_producers(producers: DataFrame, templates: DataFrame, duration_s: int) -> DataFrame:
    """Enabled producers with a usable template: region, qps, n, template pieces and bounds."""
    usable = template_checks(templates).where(F.col("problem").isNull())
    lo, hi = _bounds(F.col("body"))
    return (producers.where(F.col("enabled"))
            .join(usable.select("template_id", "body"), "template_id")
            .select("region", F.col("qps").cast("bigint").alias("qps"),
                    (F.col("qps").cast("bigint") * duration_s).alias("n"),
                    F.split(F.col("body"), PLACEHOLDER, -1).alias("_lits"),
                    lo.alias("_lo"), hi.alias("_hi")))


def publish_time(start: dt.datetime, seq: str, qps: str):
    """T + seq / qps seconds, in whole microseconds."""
    start_us = int(start.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(start_us) + F.floor(F.col(seq) * 1_000_000 / F.col(qps)).cast("bigint"))


def rendered_value(seed: int):
    """The template with each placeholder replaced by its seeded draw from [lo, hi]."""
    def draw(i):
        span = (F.col("_hi")[i] - F.col("_lo")[i] + 1).cast("decimal(38,0)")
        h = F.xxhash64(F.lit(seed), F.col("region"), F.col("seq"), i).cast("decimal(38,0)")
        return (F.col("_lo")[i] + F.pmod(h, span)).cast("decimal(38,0)").cast("string")

    pieces = F.transform(F.col("_lits"), lambda lit, i: F.concat(
        lit, F.when(i < F.size("_lo"), draw(i)).otherwise(F.lit(""))))
    return F.array_join(pieces, "")


def generate_reviews(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_START,
                     duration_s: int = 60, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible test payloads from each enabled producer's template at its configured rate."""
    return render_payloads(read_table(spark, root, PRODUCERS), read_table(spark, root, TEMPLATES),
                           start, duration_s, seed)

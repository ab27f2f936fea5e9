"""Test traffic as a stream: every enabled producer publishing at its configured rate.

The stream is driven by Spark's ``rate-micro-batch`` source, whose row
values are consecutive integers fixed by the batch id, so a restart from the
checkpoint continues without gaps or repeats.  Value ``v`` is second
``v // R`` of publish time and slot ``v % R`` of that second, where ``R`` is
the producers' total rate; slots are dealt to producers in proportion to
their ``qps``.  Rendering is that of :func:`rivulet.plans.templates.generate_reviews`,
so the stream yields exactly the same rows for the same start, duration
and seed.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import sinks
from rivulet.plans import templates as tpl
from rivulet.sources.tables import PRODUCERS, TEMPLATES, read_table


def slot_table(prepared: DataFrame) -> tuple[DataFrame, int]:
    """One row per slot of a second: slot -> producer; and the total rate R.

    Its size is the producers' total messages per second, fixed by
    configuration rather than by data volume, so it is broadcast.
    """
    ordered = prepared.withColumn("_first", F.sum("qps").over(
        Window.orderBy("region").rowsBetween(Window.unboundedPreceding, -1)))
    ordered = ordered.withColumn("_first", F.coalesce("_first", F.lit(0)).cast("bigint"))
    total = ordered.agg(F.sum("qps")).first()[0] or 0
    slots = ordered.select("*", F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("qps") - 1)).alias("slot"))
    return slots, int(total)


def review_stream(spark: SparkSession, root: str, table_path: str, checkpoint: str,
                  start: dt.datetime = tpl.DEFAULT_START, duration_s: int = 60, seed: int = tpl.DEFAULT_SEED,
                  seconds_per_batch: int = 10) -> StreamingQuery:
    """Publish ``duration_s`` seconds of traffic into ``table_path``; returns the stopped query."""
    prepared = tpl.prepared_producers(read_table(spark, root, PRODUCERS), read_table(spark, root, TEMPLATES),
                                      duration_s)
    slots, total = slot_table(prepared)
    table = sinks.ParquetTable(spark, table_path)
    if total == 0:
        raise ValueError("no enabled producer has a usable template")
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", total * seconds_per_batch).load())
    rows = (rate.select(F.col("value").alias("msg_id"),
                        F.floor(F.col("value") / total).cast("bigint").alias("_second"),
                        F.pmod(F.col("value"), F.lit(total)).alias("slot"))
                .where(F.col("_second") < duration_s)
                .join(F.broadcast(slots), "slot")
                .withColumn("seq", F.col("_second") * F.col("qps") + F.col("slot") - F.col("_first")))
    out = rows.select("msg_id", "region", "seq", tpl.publish_time(start, "seq", "qps").alias("publish_time"),
                      tpl.rendered_value(seed).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.insert_missing(batch, ["region", "seq"])

    query = (out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                .trigger(processingTime="0 seconds").start())
    batches = -(-duration_s // seconds_per_batch)
    while True:
        progress = query.lastProgress
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive:
            raise RuntimeError("the stream was stopped before all traffic was published")
        if progress and progress["batchId"] >= batches - 1 and progress["numInputRows"] >= 0:
            break
        time.sleep(0.5)
    query.stop()
    return query

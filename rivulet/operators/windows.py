"""Event-time windows, the watermark and late data.

The archive sink puts each message in a one-minute tumbling window of its
publish time and accepts late messages for one more minute (the allowed
lateness).  The watermark a delivery sees is the largest publish time among
all deliveries received strictly before it.

That watermark is a running maximum over the global arrival order.  A window
``orderBy`` without ``partitionBy`` would funnel every delivery through one
task, so it is computed hierarchically instead: maxima per UTC day, per
second and per distinct arrival instant, each level a prefix over a bounded
number of siblings (days of the data span; 86,400 seconds per day; at most a
million microseconds per second).  Every step is an aggregate or a window
partitioned by the parent unit, and a busy instant is pre-aggregated before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import timeparts as tp

WINDOW_MICROS = tp.MICROS_PER_MINUTE
LATENESS_MICROS = tp.MICROS_PER_MINUTE


def assign_fixed_windows(df: DataFrame, time_col: str = "publish_time",
                         size_micros: int = WINDOW_MICROS) -> DataFrame:
    """Add ``window_start`` and ``window_end``: epoch-aligned ``[start, start + size)``."""
    return df.withColumns({
        "window_start": tp.window_start(time_col, size_micros),
        "window_end": tp.add_micros(tp.window_start(time_col, size_micros), size_micros),
    })


def watermark_before(deliveries: DataFrame, arrival: str = "received_at",
                     event: str = "publish_time") -> DataFrame:
    """For each distinct arrival instant: the largest event time received strictly earlier.

    Returns ``(arrival, watermark)``; the watermark is null before the first
    arrival.  Rows with equal arrival instants do not see each other.
    """
    per_instant = (deliveries.groupBy(F.col(arrival).alias("_t"))
                             .agg(F.max(event).alias("_m"))
                             .withColumns({"_u": F.unix_micros("_t")})
                             .withColumns({"_s": F.floor(F.col("_u") / tp.MICROS_PER_SECOND).cast("bigint")})
                             .withColumns({"_d": F.floor(F.col("_s") / 86_400).cast("bigint")}))
    earlier = Window.unboundedPreceding, -1
    # Within a second: instants before this one.
    in_second = per_instant.withColumn(
        "_w_u", F.max("_m").over(Window.partitionBy("_s").orderBy("_u").rowsBetween(*earlier)))
    # Within a day: seconds before this one.
    seconds = (per_instant.groupBy("_d", "_s").agg(F.max("_m").alias("_ms"))
               .withColumn("_w_s", F.max("_ms").over(
                   Window.partitionBy("_d").orderBy("_s").rowsBetween(*earlier)))
               .select("_s", "_w_s"))
    # Days before this one: one row per day of the data span, so a single
    # ordered partition stays small and the result is safe to broadcast.
    days = (per_instant.groupBy("_d").agg(F.max("_m").alias("_md"))
            .withColumn("_w_d", F.max("_md").over(Window.orderBy("_d").rowsBetween(*earlier)))
            .select("_d", "_w_d"))
    return (in_second.join(seconds, "_s", "left")
                     .join(F.broadcast(days), "_d", "left")
                     .select(F.col("_t").alias(arrival),
                             F.greatest("_w_u", "_w_s", "_w_d").alias("watermark")))


def judge_lateness(messages: DataFrame, deliveries: DataFrame,
                   size_micros: int = WINDOW_MICROS,
                   lateness_micros: int = LATENESS_MICROS) -> DataFrame:
    """Mark each message late or not, judged by its earliest delivery.

    ``messages`` has one row per message with ``publish_time`` and
    ``first_received``; ``deliveries`` holds every delivery (valid or not)
    and sets the watermark.  Adds ``window_start``, ``watermark`` and
    ``late``: the window end plus the lateness is at or before the watermark.
    """
    wm = watermark_before(deliveries).withColumnRenamed("received_at", "first_received")
    start = tp.window_start("publish_time", size_micros)
    deadline = F.unix_micros(start) + F.lit(size_micros + lateness_micros)
    return (messages.join(wm, "first_received", "left")
                    .withColumns({
                        "window_start": start,
                        "late": F.coalesce(deadline <= F.unix_micros("watermark"), F.lit(False)),
                    }))

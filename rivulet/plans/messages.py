"""Jobs and reports over the subscription's delivered messages.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the stored tables, and returns a DataFrame.  "Messages" means distinct
``msg_id`` values: the subscription delivers at least once, and a message id
always carries the same publish time, region and payload.  "Valid" means the
payload passes :func:`rivulet.functions.payload.judge`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import sentiment
from rivulet.functions import timeparts as tp
from rivulet.functions.judging import is_canonical, payload_keys
from rivulet.functions.encoding import review_json
from rivulet.functions.urls import canonical_url
from rivulet.operators import parsing, udfs
from rivulet.operators import windows as win
from rivulet.operators.quantiles import nearest_rank_percentiles
from rivulet.sources.tables import MESSAGES, PRODUCERS, UDF_CATALOG, read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MESSAGES)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return parsing.valid_messages(_messages(spark, root))


def _ratio(num, den):
    return (F.col(num) / F.col(den)).cast("double")


# ---------------------------------------------------------------- judging

def parse_json_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message decoded into url and page_score, or its reject reason."""
    return (parsing.distinct_messages(_messages(spark, root), fields=())
            .select("msg_id", "url", "page_score", "reason"))


def label_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages labelled 'positive' (score > 5) or 'negative'."""
    return _valid(spark, root).select("msg_id", "page_score",
                                      sentiment.label("page_score").alias("sentiment"))


def enrich_reviews(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Valid messages through the shipped sentiment plug-in (label and processing time)."""
    rows = parsing.conform(_valid(spark, root))
    rows = udfs.apply_expression_plugin(rows, udfs.sentiment_labeler, clock)
    return rows.select("msg_id", "url", "page_score", "sentiment", "processing_time")


def apply_named_udf(spark: SparkSession, root: str, name: str | None = udfs.SENTIMENT_LABELER,
                    clock: dt.datetime | None = None) -> DataFrame:
    """Valid messages through the plug-in chosen by name, resolved against the catalog."""
    rows = parsing.conform(_valid(spark, root))
    catalog = read_table(spark, root, UDF_CATALOG)
    rows = udfs.apply_named_udf(rows, name, catalog, clock)
    return rows.select("msg_id", "url", "page_score", "sentiment", "processing_time")


def rows_to_json(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Enriched reviews encoded as the JSON lines the archive writes."""
    return enrich_reviews(spark, root, clock).select("msg_id", review_json().alias("line"))


def score_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted reviews whose score lies outside 0..10."""
    return (_valid(spark, root)
            .where((F.col("page_score") < 0) | (F.col("page_score") > 10))
            .select("msg_id", "url", "page_score",
                    sentiment.label("page_score").alias("sentiment"), "publish_time"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per region, UTC hour and reason, with their share of the group."""
    msgs = parsing.distinct_messages(_messages(spark, root)).withColumn("hour", tp.utc_hour("publish_time"))
    groups = ["region", "hour"]
    totals = Window.partitionBy(*groups)
    per_reason = (msgs.groupBy(*groups, "reason").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("messages", F.sum("n").over(totals)))
    return (per_reason.where(F.col("reason").isNotNull())
                      .select("region", "hour", "reason", F.col("n").alias("rejected"), "messages",
                              _ratio("n", "messages").alias("share")))


def unknown_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload keys other than url and page_score, which ingestion ignores.

    Canonical payloads hold exactly url and page_score, so only the others
    are read in Python.
    """
    msgs = parsing.distinct_messages(_messages(spark, root), ("publish_time", "value"), judged=False)
    keys = msgs.where(~is_canonical("value")).select(
        "msg_id", "publish_time", F.explode(payload_keys("value")).alias("key_name"))
    return (keys.where(~F.col("key_name").isin("url", "page_score"))
                .groupBy("key_name")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.min("publish_time").alias("first_seen"),
                     F.min("msg_id").alias("example_msg_id")))


# ---------------------------------------------------------------- delivery

def dedupe_messages_frame(spark: SparkSession, root: str) -> DataFrame:
    """The spool compacted to one row per message with its first arrival and delivery count."""
    return (parsing.distinct_messages(_messages(spark, root), ("publish_time", "region", "value"), judged=False)
            .select("msg_id", "publish_time", "first_received", "region", "value", "deliveries"))


def duplicate_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once: how often, how many exact copies, over what span."""
    m = _messages(spark, root)
    per_row = m.groupBy(*m.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("msg_id")
                   .agg(F.sum("_copies").alias("deliveries"),
                        F.count(F.lit(1)).alias("_distinct"),
                        F.min("received_at").alias("first_received"),
                        F.max("received_at").alias("last_received"),
                        F.any_value("publish_time").alias("publish_time"))
                   .where(F.col("deliveries") > 1)
                   .select("msg_id", "deliveries",
                           (F.col("deliveries") - F.col("_distinct")).alias("exact_copies"),
                           "first_received", "last_received", "publish_time"))


def redelivery_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region and UTC day: messages, deliveries, redelivered messages and the rate."""
    msgs = parsing.distinct_messages(_messages(spark, root), judged=False)
    return (msgs.groupBy("region", tp.utc_day("publish_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.sum("deliveries").alias("deliveries"),
                     F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered"))
                .withColumn("rate", _ratio("redelivered", "messages")))


def delivery_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank publish-to-first-arrival latency percentiles per region and hour."""
    msgs = (parsing.distinct_messages(_messages(spark, root), judged=False)
            .select("region", tp.utc_hour("publish_time").alias("hour"),
                    (F.unix_micros("first_received") - F.unix_micros("publish_time")).alias("lat_us")))
    keys = ["region", "hour"]
    stats = msgs.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.max("lat_us").alias("max_us"))
    pct = nearest_rank_percentiles(msgs, keys, "lat_us", {"p50": 50, "p95": 95, "p99": 99})
    joined = stats.join(pct, [stats[k].eqNullSafe(pct[k]) for k in keys]).select(
        stats["region"], stats["hour"], "messages", "p50", "p95", "p99", "max_us")
    def ms(c):
        return F.col(c) / F.lit(1000.0)

    return joined.select("region", "hour", "messages", ms("p50").alias("p50_ms"), ms("p95").alias("p95_ms"),
                         ms("p99").alias("p99_ms"), ms("max_us").alias("max_ms"))


def message_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily payload sizes per region: volume, median and largest, long and multi-line payloads."""
    msgs = (parsing.distinct_messages(_messages(spark, root), ("publish_time", "region", "value"), judged=False)
            .select("region", tp.utc_day("publish_time").alias("day"),
                    F.octet_length("value").cast("bigint").alias("size"),
                    F.instr("value", "\n").alias("_lf")))
    keys = ["region", "day"]
    stats = msgs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"), F.count(F.when(F.col("size") > 4096, 1)).alias("over_4kb"),
        F.count(F.when(F.col("_lf") > 0, 1)).alias("multiline"))
    pct = nearest_rank_percentiles(msgs, keys, "size", {"p50_bytes": 50})
    return (stats.join(pct, [stats[k].eqNullSafe(pct[k]) for k in keys])
                 .select(stats["region"], stats["day"], "messages", "total_bytes",
                         F.col("p50_bytes").cast("bigint").alias("p50_bytes"), "max_bytes",
                         "over_4kb", "multiline"))


def region_throughput_vs_quota(spark: SparkSession, root: str) -> DataFrame:
    """Messages per region and UTC minute against the producer's configured rate."""
    msgs = parsing.distinct_messages(_messages(spark, root), judged=False)
    counts = msgs.groupBy("region", tp.utc_minute("publish_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"))
    # One row per producer region: a small fixed table.
    producers = read_table(spark, root, PRODUCERS).select(
        F.col("region").alias("_region"),
        F.when(F.col("enabled"), F.col("qps").cast("bigint") * 60).otherwise(F.lit(0).cast("bigint")).alias("quota"))
    joined = counts.join(F.broadcast(producers), counts["region"] == producers["_region"], "left")
    return joined.select("region", "minute", "messages", "quota",
                         (F.col("messages") > F.col("quota")).alias("over"))


# ---------------------------------------------------------------- event time

def assign_fixed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each valid message in its one-minute epoch-aligned event-time window."""
    return win.assign_fixed_windows(_valid(spark, root)).select(
        "msg_id", "publish_time", "window_start", "window_end")


def _lateness(spark: SparkSession, root: str) -> DataFrame:
    m = _messages(spark, root)
    valid = parsing.valid_messages(m).select("msg_id", "publish_time", "first_received",
                                             "url", "page_score")
    return win.judge_lateness(valid, m.select("received_at", "publish_time"))


def drop_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whether each valid message arrives too late for its window plus one minute of lateness."""
    return _lateness(spark, root).select("msg_id", "window_start", "watermark", "late")


def late_rows_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per one-minute window: valid messages, how many are late, and the worst delay."""
    judged = _lateness(spark, root)
    return (judged.groupBy("window_start")
                  .agg(F.count(F.lit(1)).alias("messages"),
                       F.count(F.when(F.col("late"), 1)).alias("late"),
                       F.max(F.unix_micros("first_received") - F.unix_micros("publish_time")).alias("_d"))
                  .select("window_start", "messages", "late", (F.col("_d") / F.lit(1000.0)).alias("max_delay_ms")))


def watermark_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per minute of arrival: deliveries, the watermark reached by its end, late messages brought in."""
    m = _messages(spark, root)
    per_minute = (m.groupBy(tp.utc_minute("received_at").alias("minute"))
                   .agg(F.count(F.lit(1)).alias("deliveries"), F.max("publish_time").alias("_m"))
                   .withColumn("_d", tp.utc_day("minute")))
    # Running maximum: minutes within a day (at most 1,440 rows per
    # partition), then days before it (one row per day of the data span).
    per_minute = per_minute.withColumn("_in_day", F.max("_m").over(
        Window.partitionBy("_d").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)))
    days = (per_minute.groupBy("_d").agg(F.max("_m").alias("_md"))
            .withColumn("_before", F.max("_md").over(
                Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, -1))))
    timeline = per_minute.join(F.broadcast(days.select("_d", "_before")), "_d").select(
        "minute", "deliveries", F.greatest("_in_day", "_before").alias("max_publish_time"))
    late = (_lateness(spark, root).where(F.col("late"))
            .groupBy(tp.utc_minute("first_received").alias("minute"))
            .agg(F.count(F.lit(1)).alias("late_messages")))
    return (timeline.join(late, "minute", "left")
                    .select("minute", "deliveries", "max_publish_time",
                            F.coalesce("late_messages", F.lit(0)).alias("late_messages")))


def sentiment_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative valid messages per one-minute window, late ones included."""
    v = _valid(spark, root)
    return (v.groupBy(tp.window_start("publish_time").alias("window_start"))
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.count(F.when(F.col("page_score") > sentiment.THRESHOLD, 1)).alias("positive"),
                  F.count(F.when(F.col("page_score") <= sentiment.THRESHOLD, 1)).alias("negative"),
                  F.avg("page_score").alias("avg_score")))


def rolling_sentiment_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute windows sliding every minute, per page: messages, positive, negative.

    Messages are counted by page and minute first. Each window then comes from the earliest minute in it that has
    messages, which sees the counts of the nine minutes after it, so no message is multiplied by its windows.
    """
    counted = ["messages", "positive", "negative"]
    minute = (F.unix_micros(tp.window_start("publish_time", tp.MICROS_PER_MINUTE)) / tp.MICROS_PER_MINUTE).cast("bigint")
    minutes = (_valid(spark, root).where("publish_time is not null").groupBy("url", minute.alias("minute"))
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count(F.when(F.col("page_score") > sentiment.THRESHOLD, 1)).alias("positive"),
                    F.count(F.when(F.col("page_score") <= sentiment.THRESHOLD, 1)).alias("negative")))
    by_minute = Window.partitionBy("url").orderBy("minute")
    first = F.greatest(F.col("minute") - 9, F.lag("minute").over(by_minute) + 1)
    near = minutes.select("url", F.sequence(first, F.col("minute")).alias("starts"),
                          F.collect_list(F.struct("minute", *counted)).over(by_minute.rangeBetween(0, 9)).alias("near"))
    windows = near.select("url", "near", F.explode("starts").alias("start"))
    inside = F.filter("near", lambda m: m["minute"] < F.col("start") + 10)
    total = lambda name: F.aggregate(inside, F.lit(0).cast("bigint"), lambda n, m: n + m[name]).alias(name)
    return windows.select("url", F.timestamp_micros(F.col("start") * tp.MICROS_PER_MINUTE).alias("window_start"), *map(total, counted))


# ---------------------------------------------------------------- pages and regions

def url_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per page: volume, score statistics, sentiment split, first and last review."""
    v = _valid(spark, root)
    return v.groupBy("url").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("page_score").alias("avg_score"),
        F.min("page_score").alias("min_score"),
        F.max("page_score").alias("max_score"),
        F.count(F.when(F.col("page_score") > sentiment.THRESHOLD, 1)).alias("positive"),
        F.count(F.when(F.col("page_score") <= sentiment.THRESHOLD, 1)).alias("negative"),
        F.min("publish_time").alias("first_review"),
        F.max("publish_time").alias("last_review"))


def top_urls_per_day(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The most-reviewed pages of each UTC day (ties by url), ranks 1..10."""
    v = _valid(spark, root)
    per_day = v.groupBy(tp.utc_day("publish_time").alias("day"), "url").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("page_score").alias("avg_score"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("messages"), F.asc("url")))
    return (per_day.withColumn("rank", rank).where(F.col("rank") <= top)
                   .select("day", F.col("rank").cast("int").alias("rank"), "url", "messages", "avg_score"))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Accepted scores, their counts and share, with the label each receives."""
    v = _valid(spark, root)
    counts = v.groupBy("page_score").agg(F.count(F.lit(1)).alias("messages"))
    # One row per distinct score: a handful of values.
    return counts.select("page_score", "messages",
                         (F.col("messages") / F.sum("messages").over(Window.partitionBy())).alias("share"),
                         sentiment.label("page_score").alias("sentiment"))


def reviews_per_canonical_url(spark: SparkSession, root: str) -> DataFrame:
    """Reviews grouped by page with cosmetic URL differences removed, with variant counts."""
    v = _valid(spark, root)
    per_raw = v.groupBy("url").agg(F.count(F.lit(1)).alias("_n"), F.sum("page_score").alias("_s"))
    return (per_raw.groupBy(canonical_url("url").alias("canonical_url"))
                   .agg(F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("variants"),
                        (F.sum("_s") / F.sum("_n")).alias("avg_score")))


def region_sentiment_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly volume, sentiment split and mean score per producer region."""
    v = _valid(spark, root)
    return v.groupBy("region", tp.utc_hour("publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("page_score") > sentiment.THRESHOLD, 1)).alias("positive"),
        F.count(F.when(F.col("page_score") <= sentiment.THRESHOLD, 1)).alias("negative"),
        F.avg("page_score").alias("avg_score"))


def approx_distinct_urls_per_hour(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct pages per UTC hour from mergeable theta sketches, exact below 2^lg_k pages."""
    v = _valid(spark, root)
    return (v.groupBy(tp.utc_hour("publish_time").alias("hour"))
             .agg(F.theta_sketch_estimate(F.theta_sketch_agg("url", lg_k)).cast("double").alias("approx_urls")))


def approx_score_quantiles_per_url(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile score per page from bounded-size quantile sketches."""
    v = _valid(spark, root)
    q = F.percentile_approx("page_score", [0.5, 0.9], accuracy)
    return (v.groupBy("url").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
             .select("url", "messages", F.col("_q")[0].cast("int").alias("median_score"),
                     F.col("_q")[1].cast("int").alias("p90_score")))


# ---------------------------------------------------------------- planning and anomalies

def hourly_region_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages per producer region and UTC hour of publish time."""
    msgs = parsing.distinct_messages(_messages(spark, root), ("publish_time", "region"), judged=False)
    return msgs.groupBy("region", tp.utc_hour("publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"))


def _with_observed_hours(rows: DataFrame, hours: DataFrame) -> DataFrame:
    """Add first and last, the first and last of hours (hours since the epoch), to every row."""
    span = hours.agg(F.min("h").alias("first"), F.max("h").alias("last"), F.lit(1).alias("_one"))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(span), "_one").drop("_one")


def forecast_messages_per_region(spark: SparkSession, root: str, half_life_days: float = 7.0) -> DataFrame:
    """Hourly message volume per region for the UTC day after the observed history.

    Each hour gets the weighted mean of the same hour of day over all observed
    days; a day's weight halves with every ``half_life_days`` of age.  Hours
    without messages count as zero, and hours that the history does not reach
    do not count, so an unfinished last day does no harm.  The producer's
    configured hourly capacity (qps x 3600, 0 when disabled) is given alongside.
    """
    hour = F.floor(F.unix_micros("hour") / tp.MICROS_PER_HOUR)
    volume = hourly_region_volume(spark, root).select("region", "messages", hour.alias("h"))
    day = lambda c: F.floor(F.col(c) / 24)
    seen = _with_observed_hours(volume, volume).select(
        "region", "first", "last", F.pmod("h", F.lit(24)).alias("of_day"), (day("last") - day("h")).alias("age"), "messages")
    silent = seen.select("region", "first", "last").distinct().select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"), F.lit(0).alias("age"), F.lit(0).alias("messages"))
    decay = F.lit(0.5 ** (1 / half_life_days))
    sums = (seen.unionByName(silent).groupBy("region", "first", "last", "of_day")
                .agg(F.sum(F.col("messages") * F.pow(decay, "age")).alias("weighted")))
    newest = F.when(F.col("of_day") <= F.pmod("last", F.lit(24)), 0).otherwise(1)
    oldest = day("last") - day("first") - F.when(F.col("of_day") >= F.pmod("first", F.lit(24)), 0).otherwise(1)
    weights = (F.pow(decay, newest) - F.pow(decay, oldest + 1)) / (1 - decay)
    producers = read_table(spark, root, PRODUCERS).select(
        F.col("region").alias("_region"),
        F.when(F.col("enabled"), F.col("qps").cast("bigint") * 3600).otherwise(F.lit(0).cast("bigint"))
         .alias("hourly_capacity"))
    out = sums.select(
        "region", F.timestamp_micros(((day("last") + 1) * 24 + F.col("of_day")) * tp.MICROS_PER_HOUR).alias("hour"),
        F.when(newest <= oldest, F.col("weighted") / weights).otherwise(0.0).alias("forecast_messages"))
    return out.join(F.broadcast(producers), out["region"] == producers["_region"], "left").drop("_region")


def anomalous_url_activity(spark: SparkSession, root: str, z: float = 3.0, min_messages: int = 5) -> DataFrame:
    """Page-hours whose review volume or positive share departs from the page's own baseline.

    Baseline per page: mean and standard deviation of its hourly volume over
    all observed hours, silent ones included, and its overall positive share.  A page-hour
    is flagged when it has at least ``min_messages`` reviews and either its
    volume is ``z`` standard deviations above the mean (a burst, as in
    review bombing) or its positive count is ``z`` binomial standard
    deviations away from what the page's share predicts.
    """
    v = _valid(spark, root)
    hourly = v.groupBy("url", tp.utc_hour("publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("page_score") > sentiment.THRESHOLD, 1)).alias("positive"))
    base = hourly.groupBy("url").agg(
        F.sum("messages").alias("_total"), F.sum(F.col("messages") * F.col("messages")).alias("_squares"),
        (F.sum("positive") / F.sum("messages")).alias("baseline_share"))
    hours = F.col("last") - F.col("first") + 1
    base = _with_observed_hours(base, hourly.select(F.floor(F.unix_micros("hour") / tp.MICROS_PER_HOUR).alias("h"))).select(
        "url", "baseline_share", (F.col("_total") / hours).alias("baseline_mean"),
        F.sqrt(F.greatest(F.col("_squares") / hours - F.pow(F.col("_total") / hours, F.lit(2)), F.lit(0.0))).alias("baseline_std"))
    j = hourly.join(base, "url")
    volume_z = F.when(F.col("baseline_std") > 0,
                      (F.col("messages") - F.col("baseline_mean")) / F.col("baseline_std"))
    expected = F.col("messages") * F.col("baseline_share")
    spread = F.sqrt(F.col("messages") * F.col("baseline_share") * (1 - F.col("baseline_share")))
    share_z = F.when(spread > 0, (F.col("positive") - expected) / spread)
    scored = j.select("url", "hour", "messages", "positive",
                      (F.col("positive") / F.col("messages")).alias("positive_share"),
                      "baseline_mean", "baseline_share", volume_z.alias("volume_z"), share_z.alias("share_z"))
    burst = F.coalesce(F.col("volume_z") >= z, F.lit(False))
    shift = F.coalesce(F.abs(F.col("share_z")) >= z, F.lit(False))
    return (scored.where((F.col("messages") >= min_messages) & (burst | shift))
                  .withColumn("reason", F.when(burst & shift, F.lit("volume_and_mix"))
                                         .when(burst, F.lit("volume")).otherwise(F.lit("score_mix"))))

"""Structured Streaming ingestion jobs.

Each job takes a streaming DataFrame of subscription messages
``(msg_id, publish_time, received_at, region, value)`` (see
:func:`rivulet.sources.stream.read_message_stream`), output folders and a
checkpoint folder, and returns the started ``StreamingQuery``.

Table writes go through ``foreachBatch`` into :class:`ParquetTable`:

* appends are named after the query and the batch, so that a retried batch
  adds only what its first attempt did not;
* keyed writes use ``insert_missing``, so a retried batch changes nothing.

Redeliveries are dropped however late they come, and no message is dropped
for its age: the ids seen are kept as stream state.  That state grows with the
stream, so it lives in RocksDB on the executors' disks, split by id, and a
batch looks up only its own ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions import sentiment
from rivulet.operators import parsing, sinks, udfs
from rivulet.functions.encoding import review_json

LOADED = "loaded"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _clock(clock: dt.datetime | None) -> dt.datetime:
    """The given time, or the present; called in each batch, so that a long-running stream stamps its batch's time."""
    return sentiment.truncate_to_ms(clock or dt.datetime.now(dt.timezone.utc))


def without_redeliveries(messages: DataFrame) -> DataFrame:
    """Drop later deliveries of each message id. The session then keeps stream state in RocksDB, and does not count its rows."""
    conf = messages.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # To count them, Spark would look up each id once more when it is stored and when it is removed.
    conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    return messages.dropDuplicates(["msg_id"])


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """The same name in every attempt at a batch; another query, or one with a new checkpoint, has other names."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def stream_to_table(messages: DataFrame, table_path: str, checkpoint: str,
                    name: str | None = udfs.SENTIMENT_LABELER, catalog: DataFrame | None = None,
                    clock: dt.datetime | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's labelled messages to the review table.

    A batch holding an invalid message fails, and with it the query; after
    a restart the same batch fails again, while earlier batches' rows stay
    in the table.
    """
    spark = messages.sparkSession
    table = sinks.ParquetTable(spark, table_path)
    udfs.resolve_name(name, catalog)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parsing.require_valid(parsing.with_verdict(batch), "message")
        rows = udfs.apply_named_udf(parsing.conform(rows), name, catalog, _clock(clock))
        table.append(sinks.to_table_schema(rows), batch_name(batch, batch_id))

    return _start(without_redeliveries(messages.select("msg_id", "value")).writeStream.foreachBatch(write), checkpoint, trigger)


def outcome_rows(batch: DataFrame, name, catalog, clock) -> DataFrame:
    """Judged messages with outcome, review columns for loaded rows and raw payload for rejects."""
    judged = parsing.with_verdict(batch)
    out = udfs.apply_named_udf(parsing.conform(judged), name, catalog, clock)
    ok = F.col("reason").isNull()
    return out.select(
        "msg_id", "publish_time",
        F.coalesce(F.col("reason"), F.lit(LOADED)).alias("outcome"),
        "url", F.col("page_score").cast("bigint").alias("page_score"),
        F.when(ok, F.col("sentiment")).alias("sentiment"),
        F.when(ok, F.col("processing_time")).alias("processing_time"),
        F.when(~ok, F.col("value")).alias("raw"))


def stream_to_table_with_quarantine(messages: DataFrame, folder: str, checkpoint: str,
                                    name: str | None = udfs.SENTIMENT_LABELER,
                                    catalog: DataFrame | None = None, clock: dt.datetime | None = None,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Valid messages to ``<folder>/review_table``, invalid ones to ``<folder>/dead_letter``.

    The stream never stops on bad input.  ``<folder>/outcomes`` records each
    message's outcome for audit.
    """
    spark = messages.sparkSession
    review = sinks.ParquetTable(spark, f"{folder}/review_table")
    dead = sinks.ParquetTable(spark, f"{folder}/dead_letter")
    log = sinks.ParquetTable(spark, f"{folder}/outcomes")

    def write(batch: DataFrame, batch_id: int) -> None:
        once = batch_name(batch, batch_id)
        out = outcome_rows(batch, name, catalog, _clock(clock)).persist()
        try:
            review.append(sinks.to_table_schema(out.where(F.col("outcome") == LOADED)), once)
            dead.append(out.where(F.col("outcome") != LOADED)
                           .select("msg_id", "publish_time", F.col("outcome").alias("reason"), "raw"), once)
            log.append(out, once)
        finally:
            out.unpersist()

    return _start(without_redeliveries(messages).writeStream.foreachBatch(write), checkpoint, trigger)


def stream_to_keyed_table(messages: DataFrame, folder: str, checkpoint: str,
                          clock: dt.datetime | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Merge valid messages into ``<folder>/review_table`` keyed by msg_id (first write wins).

    Redeliveries, exact copies, retried batches and restarts leave one row
    per message; no stream state is needed.  Invalid messages go to
    ``<folder>/dead_letter``, also keyed by msg_id.
    """
    spark = messages.sparkSession
    keyed = sinks.ParquetTable(spark, f"{folder}/review_table")
    dead = sinks.ParquetTable(spark, f"{folder}/dead_letter")

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("msg_id").agg(
            F.min_by(F.struct("publish_time", "value"), "received_at").alias("_m"))
        first = first.select("msg_id", "_m.publish_time", "_m.value")
        out = outcome_rows(first, udfs.SENTIMENT_LABELER, None, _clock(clock)).persist()
        try:
            keyed.insert_missing(out.where(F.col("outcome") == LOADED).select(
                "msg_id", "publish_time", "url", "page_score", "sentiment", "processing_time"), ["msg_id"])
            dead.insert_missing(out.where(F.col("outcome") != LOADED).select(
                "msg_id", "publish_time", F.col("outcome").alias("reason"), "raw"), ["msg_id"])
        finally:
            out.unpersist()

    return _start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def _archive_rows(messages: DataFrame, name, catalog, clock, window: str, lateness: str) -> DataFrame:
    """Kept, labelled messages as ``(window_start_ms, value)`` archive lines.

    The watermark (largest publish time seen, minus the lateness) drops a
    message once its window plus the lateness has passed.  De-duplication
    by ``(window, msg_id)`` is the stateful step that applies it; it also
    drops redeliveries, and its state holds keys only.  An invalid message
    stops the stream.
    """
    valid = parsing.require_valid(parsing.with_verdict(messages), "message")
    keyed = (valid.withWatermark("publish_time", lateness)
                  .withColumn("window", F.window("publish_time", window))
                  .dropDuplicates(["window", "msg_id"]))
    # Without a given clock, Spark stamps each batch with its own time.
    rows = udfs.apply_named_udf(parsing.conform(keyed), name, catalog, clock)
    return rows.select((F.unix_micros(F.col("window.start")) / 1000).cast("bigint").alias("window_start_ms"),
                       review_json().alias("value"))


def stream_to_files(messages: DataFrame, folder: str, checkpoint: str | None = None,
                    name: str | None = udfs.SENTIMENT_LABELER, catalog: DataFrame | None = None,
                    clock: dt.datetime | None = None, window: str = "1 minute",
                    lateness: str = "1 minute", trigger: dict | None = None,
                    writers_per_window: int = 1) -> StreamingQuery:
    """Archive labelled messages as JSON lines in one folder per one-minute event-time window.

    Spark's file sink writes ``window_start_ms=<ms>/`` folders and records
    each batch's files in its manifest, so a restart from the checkpoint
    (kept inside the output folder by default) never rewrites or duplicates
    committed files.  Rows are clustered by window before writing, so each
    window gets ``writers_per_window`` files per batch; raise it for minutes
    too busy for one writer.
    """
    rows = _archive_rows(messages, name, catalog, clock, window, lateness)
    salt = F.pmod(F.xxhash64("value"), F.lit(writers_per_window))
    writer = (rows.repartition("window_start_ms", salt).writeStream.outputMode("append")
                  .format("text").partitionBy("window_start_ms").option("path", folder))
    return _start(writer, checkpoint or f"{folder.rstrip('/')}/_checkpoint", trigger)


def stream_to_panes(messages: DataFrame, folder: str, checkpoint: str,
                    name: str | None = udfs.SENTIMENT_LABELER, catalog: DataFrame | None = None,
                    clock: dt.datetime | None = None, window: str = "1 minute",
                    lateness: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Archive as :func:`stream_to_files`, keeping each firing (pane) in its own folder.

    A pane is one window's rows emitted by one micro-batch; it is written
    to ``window_start_ms=<ms>/pane=<batch>/``, and a retried batch replaces
    exactly its own panes.
    """
    rows = _archive_rows(messages, name, catalog, clock, window, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.repartition("window_start_ms")
              .withColumn("pane", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("window_start_ms", "pane").text(folder))

    return _start(rows.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines: window_start and line (and pane, for a pane archive)."""
    with sinks.listing_parallelism(spark):
        df = spark.read.text(folder)
    cols = [F.timestamp_millis(F.col("window_start_ms").cast("bigint")).alias("window_start")]
    if "pane" in df.columns:
        cols.append(F.col("pane").cast("bigint").alias("pane"))
    return df.select(*cols, F.col("value").alias("line"))


def sentiment_counts_per_window(messages: DataFrame, table_path: str, checkpoint: str,
                                window: str = "1 minute", lateness: str = "1 minute",
                                trigger: dict | None = None) -> StreamingQuery:
    """Per-window positive and negative counts, each window appended once when it closes.

    Redeliveries are counted once, by ``(window, msg_id)`` state that expires
    with its window. Invalid messages are skipped only after that, so that
    they advance the watermark too.
    """
    spark = messages.sparkSession
    table = sinks.ParquetTable(spark, table_path)
    once = (messages.withWatermark("publish_time", lateness)
                    .withColumn("window", F.window("publish_time", window))
                    .dropDuplicates(["window", "msg_id"]))
    valid = parsing.with_verdict(once).where(F.col("reason").isNull())
    counts = valid.groupBy("window").agg(
        F.count(F.when(F.col("page_score") > sentiment.THRESHOLD, 1)).alias("positive"),
        F.count(F.when(F.col("page_score") <= sentiment.THRESHOLD, 1)).alias("negative"))
    out = counts.select(F.col("window.start").alias("window_start"), "positive", "negative")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_name(batch, batch_id))

    return _start(out.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def reject_rates(messages: DataFrame, table_path: str, checkpoint: str, window: str = "5 minutes",
                 threshold: float = 0.05, trigger: dict | None = None) -> StreamingQuery:
    """Per region and five-minute window of publish time: messages, rejects, rate and an alert flag.

    No lateness limit: every message counts, so window counts are updated
    as batches arrive and the table is republished with the updated rows.
    """
    spark = messages.sparkSession
    table = sinks.ParquetTable(spark, table_path)
    judged = parsing.with_verdict(without_redeliveries(messages))
    counts = judged.groupBy("region", F.window("publish_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("region", F.col("w.start").alias("window_start"), "messages", "rejected",
                            (F.col("rejected") / F.col("messages")).alias("rate"))
        rows = rows.withColumn("alert", F.col("rate") > F.lit(threshold))
        if table.exists():
            table.replace(_upsert(table.read(), rows, ["region", "window_start"]))
        else:
            table.replace(rows)

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def _upsert(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is not updated, plus the updated rows (null keys match null keys)."""
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(u[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = stored.join(u, cond, "left_anti")
    return kept.unionByName(updates)


def latest_per_url(messages: DataFrame, table_path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per url with its newest valid review (publish time, then msg_id).

    Each batch is reduced to its newest review per url and merged into the
    table, which is republished atomically; an older review never replaces
    a newer one, so late messages, redeliveries and restarts change nothing.
    """
    spark = messages.sparkSession
    table = sinks.ParquetTable(spark, table_path)

    def newest(df: DataFrame) -> DataFrame:
        best = F.max_by(F.struct("msg_id", "publish_time", "page_score"),
                        F.struct("publish_time", "msg_id"))
        return (df.groupBy("url").agg(best.alias("_b"))
                  .select("url", "_b.msg_id", "_b.publish_time", "_b.page_score"))

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = parsing.with_verdict(batch).where(F.col("reason").isNull())
        fresh = newest(valid.select("url", "msg_id", "publish_time", "page_score"))
        merged = fresh if not table.exists() else newest(
            table.read().select("url", "msg_id", "publish_time", "page_score").unionByName(fresh))
        table.replace(merged.withColumn("sentiment", sentiment.label("page_score")))

    return _start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def file_lines_with_quarantine(lines: DataFrame, folder: str, checkpoint: str,
                               name: str | None = udfs.SENTIMENT_LABELER, catalog: DataFrame | None = None,
                               clock: dt.datetime | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Load each newly landed file's lines once: valid lines appended, invalid ones quarantined.

    ``lines`` is a stream of ``(path, line_no, value, file_modified)`` whose
    source tracks processed files in its checkpoint.  ``<folder>/load_log``
    records one row per line with its outcome.
    """
    spark = lines.sparkSession
    review = sinks.ParquetTable(spark, f"{folder}/review_table")
    quarantine = sinks.ParquetTable(spark, f"{folder}/quarantine")
    log = sinks.ParquetTable(spark, f"{folder}/load_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        once = batch_name(batch, batch_id)
        judged = udfs.apply_named_udf(parsing.conform(parsing.judge_lines(batch)), name, catalog, _clock(clock))
        ok = F.col("reason").isNull()
        out = judged.select(
            "path", "line_no", F.coalesce(F.col("reason"), F.lit(LOADED)).alias("outcome"), "url",
            F.col("page_score").cast("bigint").alias("page_score"),
            F.when(ok, F.col("sentiment")).alias("sentiment"),
            F.when(ok, F.col("processing_time")).alias("processing_time"),
            F.when(~ok, F.col("value")).alias("raw")).persist()
        try:
            review.append(sinks.to_table_schema(out.where(F.col("outcome") == LOADED)), once)
            quarantine.append(out.where(F.col("outcome") != LOADED)
                                 .select("path", "line_no", F.col("outcome").alias("reason"), "raw"), once)
            log.insert_missing(out, ["path", "line_no"])
        finally:
            out.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def await_drained(query: StreamingQuery) -> None:
    """Wait until an available-now query has read all of its input, however long; its failure is raised here."""
    query.awaitTermination()

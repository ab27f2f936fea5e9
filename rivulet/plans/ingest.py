"""Batch ingestion jobs: landed files or the stored message spool into tables and files.

Every job stamps one processing time per run (the ``clock``, by default the
driver's clock at job start, truncated to milliseconds), so a recomputed
partition after an executor loss carries the same stamp as the rest.

Jobs that write take a ``target`` folder; without one they write into a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import sentiment
from rivulet.functions.judging import repaired_verdict
from rivulet.operators import parsing, sinks, udfs
from rivulet.sources.files import read_text_lines, select_by_glob
from rivulet.sources.tables import CHECKED_LINES, LINES, MESSAGES, UDF_CATALOG, read_table, work_folder

ALL_FILES = "**"
LOADED = "loaded"
# The constant event time of file lines, which carry none: the epoch.
FILE_WINDOW_START = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def run_clock(clock: dt.datetime | None) -> dt.datetime:
    return sentiment.truncate_to_ms(clock or dt.datetime.now(dt.timezone.utc))


def labelled(rows: DataFrame, name: str | None, catalog: DataFrame | None, clock: dt.datetime) -> DataFrame:
    """Accepted rows conformed to the review row and passed through the named plug-in."""
    return udfs.apply_named_udf(parsing.conform(rows), name, catalog, clock)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UDF_CATALOG)


def _selected_lines(spark: SparkSession, root: str, glob: str, lines: str = LINES) -> DataFrame:
    return select_by_glob(read_table(spark, root, lines), glob)


def files_to_table(spark: SparkSession, root: str, glob: str = ALL_FILES,
                   name: str | None = udfs.SENTIMENT_LABELER, clock: dt.datetime | None = None,
                   target: str | None = None, lines: str = CHECKED_LINES) -> DataFrame:
    """Load file lines into the review table; any invalid line fails the job with nothing appended.

    The guard runs inside the single write job, and Spark commits a write
    job's files only when every task succeeded, so one bad line anywhere
    leaves the table untouched.  Returns the rows this run appended.
    """
    table = sinks.ParquetTable(spark, target or work_folder(spark, "review-table"))
    run = load_lines(_selected_lines(spark, root, glob, lines), table, name, _catalog(spark, root), clock)
    return table.read_run(run)


def load_lines(lines: DataFrame, table: "sinks.ParquetTable", name: str | None = udfs.SENTIMENT_LABELER,
               catalog: DataFrame | None = None, clock: dt.datetime | None = None) -> str:
    """Strictly append file lines ``(path, line_no, value)`` to ``table``; returns the run id."""
    rows = parsing.require_valid(parsing.judge_lines(lines), "line")
    return table.append(sinks.to_table_schema(labelled(rows, name, catalog, run_clock(clock))))


def files_to_files(spark: SparkSession, root: str, glob: str = ALL_FILES,
                   name: str | None = udfs.SENTIMENT_LABELER, clock: dt.datetime | None = None,
                   target: str | None = None, lines: str = CHECKED_LINES) -> DataFrame:
    """Rewrite file lines as labelled JSON lines in one window folder; any invalid line fails the job."""
    clock = run_clock(clock)
    catalog = _catalog(spark, root)
    rows = parsing.require_valid(parsing.judge_lines(_selected_lines(spark, root, glob, lines)), "line")
    out = labelled(rows, name, catalog, clock).withColumn(
        "window_start", F.lit(FILE_WINDOW_START).cast("timestamp"))
    folder = target or work_folder(spark, "archive")
    sinks.write_windowed_files(out, folder)
    return sinks.read_windowed_files(spark, folder)


def _with_outcome(judged: DataFrame, name, catalog, clock, raw: str = "value") -> DataFrame:
    """Rows with ``outcome`` and the loaded review columns, or ``raw`` for rejects."""
    out = labelled(judged, name, catalog, clock)
    ok = F.col("reason").isNull()
    return out.withColumns({
        "outcome": F.coalesce(F.col("reason"), F.lit(LOADED)),
        "page_score": F.col("page_score").cast("bigint"),
        "sentiment": F.when(ok, F.col("sentiment")),
        "processing_time": F.when(ok, F.col("processing_time")),
        "raw": F.when(~ok, F.col(raw)),
    })


def files_to_table_with_quarantine(spark: SparkSession, root: str, glob: str = ALL_FILES,
                                   name: str | None = udfs.SENTIMENT_LABELER,
                                   clock: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """Load valid lines into the review table and set invalid lines aside with their reason.

    Lines are judged once and kept (memory and disk) for the two appends;
    lost blocks are recomputed from the same deterministic plan.
    """
    clock = run_clock(clock)
    catalog = _catalog(spark, root)
    folder = target or work_folder(spark, "load")
    judged = _with_outcome(parsing.judge_lines(_selected_lines(spark, root, glob)), name, catalog, clock)
    judged = judged.persist()
    try:
        review = sinks.ParquetTable(spark, f"{folder}/review_table")
        quarantine = sinks.ParquetTable(spark, f"{folder}/quarantine")
        review.append(sinks.to_table_schema(judged.where(F.col("outcome") == LOADED)))
        quarantine.append(judged.where(F.col("outcome") != LOADED)
                                .select("path", "line_no", F.col("outcome").alias("reason"), "raw"))
        result = judged.select("path", "line_no", "outcome", "url", "page_score", "sentiment",
                               "processing_time", "raw")
        log = sinks.ParquetTable(spark, f"{folder}/load_log")
        return log.read_run(log.append(result))
    finally:
        judged.unpersist()


def text_files_to_table(spark: SparkSession, pattern: str, name: str | None = udfs.SENTIMENT_LABELER,
                        catalog: DataFrame | None = None, clock: dt.datetime | None = None,
                        target: str | None = None) -> DataFrame:
    """Load the lines of the text files that ``pattern`` names, plain or compressed, and quarantine invalid ones.

    Lines are read and judged once, and stored as the load's log; valid ones are then appended to
    ``<target>/review_table``, and invalid ones to ``<target>/quarantine`` with their reason. Returns the log:
    path, outcome, the review columns of loaded lines, and the raw text of others.
    """
    folder = target or work_folder(spark, "text-load")
    judged = parsing.with_verdict(read_text_lines(spark, pattern))
    outcomes = _with_outcome(judged, name, catalog, run_clock(clock))
    log = sinks.ParquetTable(spark, f"{folder}/load_log")
    stored = log.read_run(log.append(outcomes.select("path", "outcome", "url", "page_score", "sentiment", "processing_time", "raw")))
    loaded = F.col("outcome") == LOADED
    sinks.ParquetTable(spark, f"{folder}/review_table").append(sinks.to_table_schema(stored.where(loaded)))
    sinks.ParquetTable(spark, f"{folder}/quarantine").append(stored.where(~loaded).select("path", F.col("outcome").alias("reason"), "raw"))
    return stored


def messages_through_plugin(messages: DataFrame, plugin: str, target: str | None = None) -> DataFrame:
    """Append the distinct valid messages to the review table, through a row plug-in of the user's own.

    ``plugin`` is the full name of a Python class, ``package.module.Class``, with ``apply(row: dict) -> dict``; see
    :func:`rivulet.operators.udfs.apply_row_udf`. If it fails on any row, nothing is appended. Returns the appended rows.
    """
    spark = messages.sparkSession
    factory = udfs.load_plugin(plugin)
    rows = sinks.to_table_schema(parsing.conform(parsing.valid_messages(messages, ())))
    table = sinks.ParquetTable(spark, target or work_folder(spark, "plugin-table"))
    return table.read_run(table.append(udfs.apply_row_udf(rows, factory)))


def files_to_table_idempotent(spark: SparkSession, root: str, globs: tuple[str, ...] = (ALL_FILES, ALL_FILES),
                              clocks: tuple[dt.datetime | None, ...] | None = None,
                              target: str | None = None) -> DataFrame:
    """Load lines into a table keyed by (path, line_no); reruns and overlapping globs add nothing twice.

    Each run merges its valid lines by key (the first load wins) and
    quarantines invalid ones.  Returns the keyed table after all runs.
    """
    folder = target or work_folder(spark, "keyed-load")
    keyed = sinks.ParquetTable(spark, f"{folder}/review_table")
    quarantine = sinks.ParquetTable(spark, f"{folder}/quarantine")
    for i, glob in enumerate(globs):
        clock = run_clock(clocks[i] if clocks else None)
        judged = parsing.judge_lines(_selected_lines(spark, root, glob))
        rows = labelled(judged.where(F.col("reason").isNull()), udfs.SENTIMENT_LABELER, None, clock)
        keyed.insert_missing(rows.select("path", "line_no", "url", F.col("page_score").cast("bigint"),
                                         "sentiment", "processing_time"), ["path", "line_no"])
        quarantine.insert_missing(judged.where(F.col("reason").isNotNull())
                                        .select("path", "line_no", "reason", F.col("value").alias("raw")),
                                  ["path", "line_no"])
    return keyed.read()


def judged_spool(messages: DataFrame, name, catalog, clock) -> DataFrame:
    """One row per message with its outcome, as the quarantining ingestion appends it."""
    msgs = parsing.distinct_messages(messages, ("publish_time", "value"))
    out = _with_outcome(msgs, name, catalog, clock)
    return out.select("msg_id", "publish_time", "outcome", "url", "page_score", "sentiment",
                      "processing_time", "raw")


def replay_spool_to_table(spark: SparkSession, root: str, name: str | None = udfs.SENTIMENT_LABELER,
                          clock: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """Replay the stored spool in one batch: valid messages to the review table, invalid to dead letters."""
    clock = run_clock(clock)
    folder = target or work_folder(spark, "replay")
    judged = judged_spool(read_table(spark, root, MESSAGES), name, _catalog(spark, root), clock).persist()
    try:
        review = sinks.ParquetTable(spark, f"{folder}/review_table")
        dead = sinks.ParquetTable(spark, f"{folder}/dead_letter")
        review.append(sinks.to_table_schema(judged.where(F.col("outcome") == LOADED)))
        dead.append(judged.where(F.col("outcome") != LOADED)
                          .select("msg_id", "publish_time", F.col("outcome").alias("reason"), "raw"))
        log = sinks.ParquetTable(spark, f"{folder}/replay_log")
        return log.read_run(log.append(judged))
    finally:
        judged.unpersist()


def reprocess_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Repair dead letters whose only fault is the case of keys or an array around the object, and load them.

    ``folder`` holds ``review_table`` and ``dead_letter`` (msg_id, publish_time, reason, raw), as the ingestion jobs write
    them. All dead letters are judged anew into ``<folder>/reprocessed``. Then the dead-letter table is replaced by the
    rest, and last the repaired messages are appended to the review table. If the job stops in between, the next run
    first appends what an earlier one took out of the dead letters, so no message is lost or loaded twice.

    Returns the judged dead letters: msg_id, reason, repaired, and for repaired ones url, page_score and sentiment.
    """
    review, dead, judged = (sinks.ParquetTable(spark, f"{folder}/{name}") for name in ("review_table", "dead_letter", "reprocessed"))

    def append_repaired() -> None:
        for name in filter(None, dead.replacements()):
            if judged.holds(name) and not review.holds(name):
                review.append(sinks.to_table_schema(judged.read_run(f"{name}-*").where("repaired")), name)

    append_repaired()
    name = uuid4().hex
    letters = dead.read().withColumn("_new", repaired_verdict("raw"))
    ok = F.col("_new.reason").isNull() & F.col("raw").isNotNull()
    rows = letters.select("msg_id", "publish_time", F.col("reason"), "raw", ok.alias("repaired"), F.when(ok, F.col("_new.url")).alias("url"),
                          F.when(ok, F.col("_new.page_score").cast("bigint")).alias("page_score"))
    labels = {"sentiment": F.when(F.col("repaired"), sentiment.label("page_score")),
              "processing_time": F.when(F.col("repaired"), sentiment.processing_time(run_clock(None)))}
    run = judged.append(rows.withColumns(labels), name)
    stored = judged.read_run(run)
    dead.replace(stored.where("not repaired").select("msg_id", "publish_time", "reason", "raw"), name)
    append_repaired()
    return stored.select("msg_id", "reason", "repaired", "url", "page_score", "sentiment")


def dedupe_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compact the delivered-message spool to one row per message and write it as a table."""
    from rivulet.plans.messages import dedupe_messages_frame

    table = sinks.ParquetTable(spark, target or work_folder(spark, "spool"))
    return table.read_run(table.append(dedupe_messages_frame(spark, root)))

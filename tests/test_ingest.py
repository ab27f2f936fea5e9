"""Batch ingestion: strict loads, quarantine, keyed loads and the table repair."""

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.operators import sinks
from rivulet.plans import ingest, review_table

CLOCK = dt.datetime(2024, 1, 1, 0, 0, 0, 987654, tzinfo=dt.timezone.utc)


@pytest.fixture()
def clean_root(spark, sf001):
    """A table folder whose landed lines are all valid (made up for the test)."""
    root = tempfile.mkdtemp(prefix="clean-tables-")
    spark.read.parquet(os.path.join(sf001, "udf_catalog.parquet")).write.parquet(
        os.path.join(root, "udf_catalog.parquet"))
    rows = [("gs://b/reviews/a.jsonl", 1, '{"url":"https://x.example/a","page_score":6}\r'),
            ("gs://b/reviews/a.jsonl", 2, "{'url':'https://x.example/b','page_score':'5'}"),
            ("gs://b/reviews/reupload/a.jsonl", 1, '{"url":"https://x.example/a","page_score":6}\r'),
            ("gs://b/other/c.jsonl", 1, "not json")]
    df = spark.createDataFrame(rows, "path STRING, line_no BIGINT, value STRING").withColumn(
        "file_modified", F.lit(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)))
    df.write.parquet(os.path.join(root, "review_lines.parquet"))
    return root


def test_strict_load_fails_and_appends_nothing(spark, clean_root):
    target = tempfile.mkdtemp(prefix="tbl-")
    with pytest.raises(Exception, match="invalid line"):
        ingest.files_to_table(spark, clean_root, lines="review_lines", glob="gs://b/**", clock=CLOCK, target=target).collect()
    assert sinks.ParquetTable(spark, target).read().count() == 0


def test_strict_load_appends_every_line(spark, clean_root):
    target = tempfile.mkdtemp(prefix="tbl-")
    got = ingest.files_to_table(spark, clean_root, lines="review_lines", glob="gs://b/reviews/**", clock=CLOCK, target=target)
    rows = sorted((r.url, r.page_score, r.sentiment, r.processing_time) for r in got.collect())
    stamp = dt.datetime(2024, 1, 1, 0, 0, 0, 987000)
    assert [r[:3] for r in rows] == [("https://x.example/a", 6, "positive"), ("https://x.example/a", 6, "positive"),
                                     ("https://x.example/b", 5, "negative")]
    assert {r[3].replace(tzinfo=None) for r in rows} == {stamp}
    # A rerun appends the same rows again.
    ingest.files_to_table(spark, clean_root, lines="review_lines", glob="gs://b/reviews/**", clock=CLOCK, target=target)
    assert sinks.ParquetTable(spark, target).read().count() == 6


def test_unloadable_plugin_passes_rows_and_non_plugin_fails(spark, clean_root):
    target = tempfile.mkdtemp(prefix="tbl-")
    got = ingest.files_to_table(spark, clean_root, lines="review_lines", glob="gs://b/reviews/*.jsonl",
                                name="io.quillmark.reviews.udf.HiddenLabeler", target=target).collect()
    assert len(got) == 2 and all(r.sentiment is None and r.processing_time is None for r in got)
    with pytest.raises(TypeError):
        ingest.files_to_table(spark, clean_root, lines="review_lines", name="io.quillmark.reviews.util.ClockSource",
                              target=tempfile.mkdtemp(prefix="tbl-"))


def test_glob_that_matches_nothing_raises(spark, clean_root):
    with pytest.raises(FileNotFoundError):
        ingest.files_to_table(spark, clean_root, lines="review_lines", glob="gs://b/none/*", target=tempfile.mkdtemp(prefix="tbl-"))


def test_quarantine_splits_lines(spark, clean_root):
    folder = tempfile.mkdtemp(prefix="load-")
    got = {(r.path, r.line_no): r for r in
           ingest.files_to_table_with_quarantine(spark, clean_root, clock=CLOCK, target=folder).collect()}
    assert len(got) == 4
    bad = got[("gs://b/other/c.jsonl", 1)]
    assert bad.outcome == "malformed" and bad.raw == "not json" and bad.url is None
    assert sinks.ParquetTable(spark, f"{folder}/review_table").read().count() == 3
    assert sinks.ParquetTable(spark, f"{folder}/quarantine").read().count() == 1


def test_keyed_load_is_idempotent(spark, clean_root):
    folder = tempfile.mkdtemp(prefix="keyed-")
    later = CLOCK + dt.timedelta(hours=1)
    got = ingest.files_to_table_idempotent(spark, clean_root, globs=("gs://b/reviews/*.jsonl", "**"),
                                           clocks=(CLOCK, later), target=folder).collect()
    by_key = {(r.path, r.line_no): r for r in got}
    assert len(got) == len(by_key) == 3
    assert by_key[("gs://b/reviews/a.jsonl", 1)].processing_time.replace(tzinfo=None) == \
        dt.datetime(2024, 1, 1, 0, 0, 0, 987000)
    assert by_key[("gs://b/reviews/reupload/a.jsonl", 1)].processing_time.replace(tzinfo=None) == \
        dt.datetime(2024, 1, 1, 1, 0, 0, 987000)


def test_repair_is_idempotent(spark, odd):
    target = tempfile.mkdtemp(prefix="repair-")
    first = sorted(map(tuple, review_table.repair_unlabelled_rows(spark, odd, clock=CLOCK, target=target).collect()),
                   key=repr)
    second = sorted(map(tuple, review_table.repair_unlabelled_rows(spark, odd, clock=CLOCK, target=target).collect()),
                    key=repr)
    stored = spark.read.parquet(os.path.join(odd, "review_table.parquet"))
    assert first == second and len(first) == stored.count()
    assert all(r[2] is not None for r in first if r[1] is not None)


def test_text_files_are_loaded_and_bad_lines_set_aside(spark):
    landing, target = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="load-")
    # Lines made up for the test.
    with open(os.path.join(landing, "a.jsonl"), "wb") as f:
        f.write('﻿{"url":"a","page_score":6}\r\n\r{\'url\':\'b\',\'page_score\':\'5\'}\n{"url":"a"}'.encode())
    with gzip.open(os.path.join(landing, "b.jsonl.gz"), "wb") as f:
        f.write(b'{"url":"a","page_score":6}\n' * 2)
    rows = ingest.text_files_to_table(spark, f"{landing}/*", clock=CLOCK, target=target).collect()
    found = sorted((os.path.basename(r.path), r.outcome, r.url or "", r.page_score or 0, r.sentiment or "", r.raw or "") for r in rows)
    assert found == [("a.jsonl", "loaded", "a", 6, "positive", ""), ("a.jsonl", "loaded", "b", 5, "negative", ""),
                     ("a.jsonl", "malformed", "", 0, "", ""), ("a.jsonl", "missing_field", "", 0, "", '{"url":"a"}'),
                     ("b.jsonl.gz", "loaded", "a", 6, "positive", ""), ("b.jsonl.gz", "loaded", "a", 6, "positive", "")]
    assert [r.raw for r in rows if r.outcome == "malformed"] == [""]
    assert sinks.ParquetTable(spark, f"{target}/review_table").read().count() == 4
    quarantine = sinks.ParquetTable(spark, f"{target}/quarantine").read().collect()
    assert sorted(r.reason for r in quarantine) == ["malformed", "missing_field"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.text_files_to_table(spark, f"{landing}/none/*", target=target)


LETTERS = [(1, "malformed", '[{"url":"a","page_score":6}]'), (2, "missing_field", '{"URL":"b","page_score":2}'),
           (3, "bad_type", '{"url":"c","page_score":7.5}'), (4, "malformed", "")]


@pytest.mark.parametrize("stop", [None, "replace", "append"])
def test_dead_letters_are_repaired_once_even_after_a_stop(spark, monkeypatch, stop):
    """Payloads made up for the test. The job stops before it replaces the dead letters, or before it loads the repaired ones."""
    folder = tempfile.mkdtemp(prefix="letters-")
    schema = "msg_id BIGINT, publish_time TIMESTAMP, reason STRING, raw STRING"
    dead = sinks.ParquetTable(spark, f"{folder}/dead_letter")
    dead.append(spark.createDataFrame([(i, None, reason, raw) for i, reason, raw in LETTERS], schema))
    if stop:
        whole = getattr(sinks.ParquetTable, stop)

        def stopping(self, *args):
            if self.path.endswith("dead_letter" if stop == "replace" else "review_table"):
                raise KeyboardInterrupt
            return whole(self, *args)

        monkeypatch.setattr(sinks.ParquetTable, stop, stopping)
        with pytest.raises(KeyboardInterrupt):
            ingest.reprocess_dead_letters(spark, folder)
        monkeypatch.undo()
    else:
        rows = {r.msg_id: tuple(r)[1:] for r in ingest.reprocess_dead_letters(spark, folder).collect()}
        assert rows == {1: ("malformed", True, "a", 6, "positive"), 2: ("missing_field", True, "b", 2, "negative"),
                        3: ("bad_type", False, None, None, None), 4: ("malformed", False, None, None, None)}
    dead.append(spark.createDataFrame([(5, None, "malformed", "[{'url':'e','page_score':1}]")], schema))
    ingest.reprocess_dead_letters(spark, folder)
    assert not [r for r in ingest.reprocess_dead_letters(spark, folder).collect() if r.repaired]
    assert sorted(r.url for r in sinks.ParquetTable(spark, f"{folder}/review_table").read().collect()) == ["a", "b", "e"]
    assert sorted(r.msg_id for r in dead.read().collect()) == [3, 4]

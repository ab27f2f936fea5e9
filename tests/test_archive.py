"""Upkeep of the file archive: gaps, merging, completeness and restoring a table from its lines."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.functions.encoding import review_json
from rivulet.operators import sinks
from rivulet.operators.archive import Archive
from rivulet.plans import archive as plans
from rivulet.sources.stream import MESSAGE_SCHEMA

CLOCK = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture()
def messages(spark):
    """Messages made up for the test: two days, equal reviews, redeliveries and invalid payloads."""
    rows = []
    for i in range(90):
        at = DAY + dt.timedelta(seconds=i * 1700)
        value = f'{{"url": "https://x.example/é{i % 3}", "page_score": {i % 7}}}' if i % 10 else "no json"
        rows += [(i, at, at + dt.timedelta(seconds=n), None, value) for n in range(1 + (i % 9 == 0))]
        rows += [(1000 + i, at, at, "eu", value)] * (i % 5 == 0)
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def write(rows, folder):
    labelled = rows.withColumns({"sentiment": F.when(F.col("page_score") > 5, "positive").otherwise("negative"), "processing_time": F.lit(CLOCK)})
    sinks.write_windowed_files(labelled, folder)


def content(rows):
    return Counter(map(tuple, rows.collect()))


def test_merging_keeps_every_line_and_ends(spark, messages):
    folder = tempfile.mkdtemp(prefix="archive-")
    write(plans.published_reviews(messages), folder)
    before = content(Archive(spark, folder).lines())
    assert sum(before.values()) == content(plans.published_reviews(messages)).total()
    target = 1500
    assert content(plans.merge_archive_files(spark, folder, target)) == before
    days = {}
    for row in Archive(spark, folder).files().collect():
        days.setdefault(row["day"], []).append(row["bytes"])
    assert len(days) == 2
    for sizes in days.values():
        assert len(sizes) <= -(-sum(sizes) // target) + 1 < 20
    assert not Archive(spark, folder).compact(target)
    # Of the windows added later one is far beyond the target, and is spread over files.
    window = F.timestamp_seconds(F.lit(DAY.timestamp()) + F.greatest(F.col("id") - 480, F.lit(0)) * 60)
    busy = spark.range(500).select(window.alias("window_start"), F.concat(F.lit('{"n":'), "id", F.lit("}")).alias("line"))
    Archive(spark, folder).add(busy)
    Archive(spark, folder).add(busy.limit(1))
    after = before + content(busy) + content(busy.limit(1))
    assert content(Archive(spark, folder).lines()) == after
    assert Archive(spark, folder).compact(target)
    assert content(Archive(spark, folder).lines()) == after
    assert max(row["bytes"] for row in Archive(spark, folder).files().collect()) < 3 * target


def test_a_merge_that_is_cut_off_or_overtaken_changes_nothing(spark, messages, monkeypatch):
    folder = tempfile.mkdtemp(prefix="archive-")
    write(plans.published_reviews(messages), folder)
    before = content(Archive(spark, folder).lines())
    publish = sinks.Versions.publish

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks.Versions, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        Archive(spark, folder).compact()
    assert content(Archive(spark, folder).lines()) == before

    def overtaken(self, number, lines):
        monkeypatch.setattr(sinks.Versions, "publish", publish)
        assert Archive(spark, folder).compact()
        publish(self, number, lines)

    monkeypatch.setattr(sinks.Versions, "publish", overtaken)
    with pytest.raises(Exception, match="exist"):
        Archive(spark, folder).compact()
    assert content(Archive(spark, folder).lines()) == before


def test_gaps_are_filled_once(spark, messages):
    folder = tempfile.mkdtemp(prefix="archive-")
    every = plans.published_reviews(messages)
    write(every.where("minute(window_start) % 3 > 0").union(every.where("minute(window_start) % 3 = 0").limit(5)), folder)
    old = content(Archive(spark, folder).lines())
    audit = plans.archive_completeness(messages, folder).collect()
    assert sum(r["messages"] for r in audit) == every.count() and sum(r["archived"] for r in audit) == old.total()
    assert {r["complete"] for r in audit} == {True, False}
    filled = plans.fill_archive_gaps(messages, folder, CLOCK)
    assert content(filled.select("window_start", "url", "page_score")) == content(every)
    assert all((r["sentiment"] == "positive") == (r["page_score"] > 5) for r in filled.collect())
    lines = content(Archive(spark, folder).lines())
    assert lines > old
    plans.fill_archive_gaps(messages, folder)
    assert content(Archive(spark, folder).lines()) == lines
    assert all(r["complete"] and not r["dropped"] for r in plans.archive_completeness(messages, folder).collect())


def test_an_empty_archive_is_filled_whole(spark, messages):
    folder = tempfile.mkdtemp(prefix="archive-")
    assert Archive(spark, folder).lines().count() == 0 and not Archive(spark, folder).compact()
    assert {r["archived"] for r in plans.archive_completeness(messages, folder).collect()} == {0}
    assert plans.fill_archive_gaps(messages, folder).count() == plans.published_reviews(messages).count()


def test_restored_table_equals_the_old_one(spark, odd):
    old = spark.read.parquet(f"{odd}/review_table.parquet")
    extra = spark.createDataFrame([(' "q"\t\r\n\\ \u0000  漢 ', 2**40, "Positive", CLOCK), (None,) * 4], old.schema)
    old = old.union(extra)
    folder, target = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="table-")
    old.select(review_json().alias("value")).write.mode("overwrite").text(folder)
    restored = plans.restore_table_from_files(spark, folder, target)
    assert content(restored) == content(old.withColumn("processing_time", F.date_trunc("millisecond", "processing_time")))


@pytest.mark.parametrize("line", ["", "null", "[]", '{"url":"a"}', '{"url":7,"page_score":1,"sentiment":null,"processing_time":null}',
                                  '{"url":"a","page_score":1.5,"sentiment":null,"processing_time":null}',
                                  '{"url":"a","page_score":1,"sentiment":null,"processing_time":null} x'])
def test_a_bad_line_leaves_no_table(spark, line):
    folder, target = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="table-")
    good = '{"url":"a","page_score":1,"sentiment":null,"processing_time":"2026-03-09T00:00:00.000Z"}'
    spark.createDataFrame([(good,), (line,)], "value STRING").write.mode("overwrite").text(folder)
    with pytest.raises(Exception, match="not a review line"):
        plans.restore_table_from_files(spark, folder, target)
    assert not sinks.ParquetTable(spark, target).exists()

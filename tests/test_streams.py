import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from rivulet.functions.payload import to_int32
from rivulet.operators import sinks
from rivulet.streaming import jobs, sketches

MESSAGES = "msg_id long, publish_time timestamp, received_at timestamp, region string, value string"


def at(hour, minute, second=0):
    return dt.datetime(2026, 3, 2, hour, minute, second)


@pytest.fixture
def spool(spark, tmp_path):
    """Write batches of made-up messages, and read them as a stream, one batch after another."""
    def make(*batches):
        for i, rows in enumerate(batches):
            spark.createDataFrame([(n, t, t, "r", v) for n, t, v in rows], MESSAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "spool"))
        return spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "spool"))
    return make


def test_invalid_messages_close_windows(spark, spool, tmp_path):
    good = '{"url": "https://a.example/", "page_score": 8}'
    stream = spool([(1, at(10, 0, 5), good), (1, at(10, 0, 5), good), (2, at(10, 0, 9), "broken")], [(3, at(12, 0), "broken")])
    jobs.await_drained(jobs.sentiment_counts_per_window(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    rows = sinks.ParquetTable(spark, str(tmp_path / "table")).read().where("positive + negative > 0").collect()
    assert [(r.window_start, r.positive, r.negative) for r in rows] == [(at(10, 0), 1, 0)]


def test_each_batch_stamps_its_own_time(spark, spool, tmp_path):
    good = '{"url": "https://a.example/", "page_score": 8}'
    stream = spool([(1, at(10, 0), good)], [(2, at(10, 1), good)])
    jobs.await_drained(jobs.stream_to_table(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    assert sinks.ParquetTable(spark, str(tmp_path / "table")).read().select("processing_time").distinct().count() == 2


GOOD = '{"url": "https://a.example/", "page_score": 8}'


def test_redeliveries_count_once_and_old_messages_stay(spark, spool, tmp_path):
    """Message 1 comes again after weeks; message 3 comes for the first time, weeks behind the others."""
    late = dt.timedelta(days=18)
    stream = spool([(1, at(10, 0), GOOD)], [(2, at(10, 0) + late, GOOD)], [(1, at(10, 0) + late, GOOD), (3, at(9, 0), GOOD)])
    jobs.await_drained(jobs.stream_to_table_with_quarantine(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    rows = sinks.ParquetTable(spark, str(tmp_path / "out/outcomes")).read().collect()
    assert sorted(r.msg_id for r in rows) == [1, 2, 3]


def test_each_message_is_looked_up_once(spark, spool, tmp_path):
    stream = spool([(n, at(10, 0), GOOD) for n in range(100)])
    query = jobs.stream_to_table(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    jobs.await_drained(query)
    lookups = [state.customMetrics["rocksdbGetCount"] for progress in query.recentProgress for state in progress.stateOperators]
    assert sum(lookups) == 100


def run_broken_then_again(monkeypatch, start, method, folder):
    """Run a stream whose first write to a folder breaks off when it is done, then restart it."""
    whole = getattr(sinks.ParquetTable, method)

    def breaks(table, *args):
        whole(table, *args)
        if table.path.endswith(folder):
            raise OSError("made up: the connection is lost")

    with monkeypatch.context() as patch:
        patch.setattr(sinks.ParquetTable, method, breaks)
        with pytest.raises(StreamingQueryException):
            jobs.await_drained(start())
    jobs.await_drained(start())


@pytest.mark.parametrize("folder", ["review_table", "dead_letter", "outcomes"])
def test_a_retried_batch_adds_no_row_twice(spark, spool, tmp_path, monkeypatch, folder):
    stream = spool([(1, at(10, 0), GOOD), (2, at(10, 0), "broken")], [(3, at(10, 1), GOOD)])
    out = str(tmp_path / "out")
    run_broken_then_again(monkeypatch, lambda: jobs.stream_to_table_with_quarantine(stream, out, str(tmp_path / "checkpoint")),
                          "append", folder)
    counts = {name: sinks.ParquetTable(spark, f"{out}/{name}").read().count() for name in ("review_table", "dead_letter", "outcomes")}
    assert counts == {"review_table": 2, "dead_letter": 1, "outcomes": 3}


def test_a_retried_batch_is_counted_once(spark, spool, tmp_path, monkeypatch):
    other = GOOD.replace("a.example", "b.example")
    stream = spool([(1, at(10, 0), GOOD), (2, at(10, 0), GOOD), (3, at(10, 0), "broken")], [(2, at(10, 1), GOOD), (4, at(10, 1), other)])
    out = str(tmp_path / "out")
    run_broken_then_again(monkeypatch, lambda: sketches.heavy_hitters(stream, out, str(tmp_path / "checkpoint")), "replace", "counters")
    assert {tuple(r) for r in sketches.read_heavy_hitters(spark, out).collect()} == {("https://a.example/", 2), ("https://b.example/", 1)}


@pytest.mark.parametrize("folder", ["bits", "messages"])
def test_the_filter_outgrows_its_capacity_and_survives_a_retry(spark, spool, tmp_path, monkeypatch, folder):
    """600 messages pass a filter made for 50; every batch brings half of the last one again."""
    stream = spool(*[[(n, at(10, i), f"message {n}") for n in range(100 * i, 100 * i + 200)] for i in range(5)])
    out = str(tmp_path / "out")
    run_broken_then_again(monkeypatch, lambda: sketches.bloom_dedupe(stream, out, str(tmp_path / "checkpoint"), 50, 1e-6), "append", folder)
    rows = sinks.ParquetTable(spark, f"{out}/messages").read().collect()
    assert sorted((r.msg_id, r.value) for r in rows) == [(n, f"message {n}") for n in range(600)]


def test_the_filter_stores_blocks_and_not_single_bits(spark, spool, tmp_path):
    stream = spool([(n, at(10, 0), f"message {n}") for n in range(300)])
    out = str(tmp_path / "out")
    sketches.bloom_dedupe(stream, out, str(tmp_path / "checkpoint"), 600).awaitTermination()
    assert sinks.ParquetTable(spark, f"{out}/messages").read().count() == 300
    assert sinks.ParquetTable(spark, f"{out}/bits").read().count() == 1


def test_a_write_that_was_cut_off_is_not_read(spark, tmp_path):
    table = sinks.ParquetTable(spark, str(tmp_path / "table"))
    table.append(spark.range(3))
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(tmp_path / "table/v=0/run=cut"))
    assert table.read().count() == 3


@pytest.mark.parametrize("text, value", [("7.0", 7), ("1e1", 10), ("7.00000000000000000001", None), ("0e999999", 0), ("1e999999", None),
                                         ("2147483647.0", 2147483647), ("2147483648", None), ("70e-1", 7), ("1e-999", None)])
def test_scores_are_integral_and_in_range(text, value):
    assert to_int32(text) == value

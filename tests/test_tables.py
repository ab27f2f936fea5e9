"""Tables that several jobs write to at once."""

import tempfile

import pytest

from rivulet.operators.sinks import ParquetTable


def ids(table):
    return sorted(r["id"] for r in table.read().collect())


def test_two_jobs_create_one_table(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="table-")
    first, second = ParquetTable(spark, path), ParquetTable(spark, path)
    exists = ParquetTable.exists
    answers = iter([False])
    monkeypatch.setattr(second, "exists", lambda: next(answers, None) is not False and exists(second))
    first.append(spark.range(3))
    second.append(spark.range(3, 5))
    assert ids(first) == ids(second) == [0, 1, 2, 3, 4]


def test_rows_appended_during_a_replacement_stay(spark):
    path = tempfile.mkdtemp(prefix="table-")
    table = ParquetTable(spark, path)
    table.append(spark.range(3))
    doubled = table.read().selectExpr("id * 10 as id")
    ParquetTable(spark, path).append(spark.range(7, 9))
    table.replace(doubled)
    assert ids(table) == [0, 7, 8, 10, 20]
    table.replace(table.read().where("id > 7"))
    assert ids(table) == [8, 10, 20]
    ParquetTable(spark, path).append(spark.range(1, 2))
    table.replace(spark.range(5, 6))
    assert ids(table) == [1, 5]
    # Without a read before it, a replacement takes the place of everything.
    ParquetTable(spark, path).replace(spark.range(6, 7))
    assert ids(table) == [6]


def test_of_two_replacements_the_second_fails_and_changes_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="table-")
    table, other = ParquetTable(spark, path), ParquetTable(spark, path)
    table.append(spark.range(3))
    publish = other._markers.publish

    def overtaken(*args):
        table.replace(spark.range(1))
        publish(*args)

    monkeypatch.setattr(other._markers, "publish", overtaken)
    with pytest.raises(Exception, match="exist"):
        other.replace(spark.range(9))
    assert ids(table) == [0]


def test_named_writes_count_once_even_after_a_replacement(spark):
    table = ParquetTable(spark, tempfile.mkdtemp(prefix="table-"))
    run = table.append(spark.range(3), once="batch-1")
    assert table.read_run(run).count() == 3
    table.replace(table.read().where("id = 0"))
    assert table.append(spark.range(3), once="batch-1") is None
    assert ids(table) == [0]

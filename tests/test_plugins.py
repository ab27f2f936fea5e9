"""Row plug-ins that users write: loaded by name, sent to workers, checked, and set up once on each."""

import datetime as dt
import os
import sys
import tempfile

import pytest

from rivulet.operators import sinks, udfs
from rivulet.plans import ingest
from rivulet.sources.stream import MESSAGE_SCHEMA

PLUGINS = '''
import os

class Counted:
    """Writes which process set it up, and how often, into the url."""
    set_up = 0

    def __init__(self):
        type(self).set_up += 1

    def apply(self, row):
        return row | {"url": f"{os.getpid()} {self.set_up}", "sentiment": str(row["page_score"])}

class Failing:
    def apply(self, row):
        if row["page_score"] == 7:
            raise RuntimeError("seven")
        return row

class Dropping:
    def apply(self, row):
        return None if row["page_score"] == 7 else row

class Nulling:
    def apply(self, row):
        return row | {"url": None if row["page_score"] == 7 else row["url"]}

class Renaming:
    def apply(self, row):
        return {"link": row["url"]}

class NoPlugin:
    pass

def function(row):
    return row
'''


@pytest.fixture(scope="module")
def plugins():
    """A module that only this process can import."""
    folder = tempfile.mkdtemp(prefix="plugins-")
    with open(os.path.join(folder, "users_own_plugins.py"), "w") as f:
        f.write(PLUGINS)
    sys.path.insert(0, folder)
    yield "users_own_plugins"
    sys.path.remove(folder)


@pytest.fixture(scope="module")
def messages(spark):
    """Messages made up for the test; one id is delivered twice and one is invalid."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, at, at, None, f'{{"url":"u{i % 4}","page_score":{i % 8}}}') for i in [*range(60), 0]]
    return spark.createDataFrame([*rows, (99, at, at, None, "no json")], MESSAGE_SCHEMA).repartition(12)


def test_plugin_is_set_up_once_per_worker(spark, messages, plugins):
    rows = ingest.messages_through_plugin(messages, f"{plugins}.Counted", tempfile.mkdtemp(prefix="table-")).collect()
    assert sorted(r.sentiment for r in rows) == sorted(str(i % 8) for i in range(60))
    assert {r.url.split()[1] for r in rows} == {"1"}
    assert os.getpid() not in {int(r.url.split()[0]) for r in rows}


@pytest.mark.parametrize("name", ["Failing", "Dropping", "Nulling", "Renaming"])
def test_plugin_that_fails_appends_nothing(spark, messages, plugins, name):
    target = tempfile.mkdtemp(prefix="table-")
    table = sinks.ParquetTable(spark, target)
    table.append(spark.createDataFrame([("old", 1, None, None)], "url STRING, page_score BIGINT, sentiment STRING, processing_time TIMESTAMP"))
    with pytest.raises(Exception, match="seven|a row plug-in must return|required field url"):
        ingest.messages_through_plugin(messages, f"{plugins}.{name}", target)
    assert [r.url for r in table.read().collect()] == ["old"]


@pytest.mark.parametrize(("name", "error"), [("Missing", LookupError), ("NoPlugin", TypeError), ("function", TypeError)])
def test_names_that_are_no_plugins(plugins, name, error):
    with pytest.raises(error):
        udfs.load_plugin(f"{plugins}.{name}")
    with pytest.raises(LookupError):
        udfs.load_plugin("Plain")

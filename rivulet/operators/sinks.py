"""Sinks: the review table and the windowed JSON-lines archive.

``ParquetTable`` is a folder-backed table with three write modes:

* ``append`` adds rows (create if missing, never truncate); a write that is
  named adds them once, however often it is retried;
* ``insert_missing`` adds only rows whose key is not stored yet (the first
  write wins), so a retried or repeated batch changes nothing;
* ``replace`` writes new contents for the rows that were read before, and
  then publishes them: readers see the old rows or the new rows, never a mix.

Data lives in ``<path>/v=<n>/run=<id>/``: every write is one run folder, and
readers take only runs that hold the ``_SUCCESS`` file which Spark writes
last, so a write that is cut off adds nothing.  A marker file ``_version=<n>``
publishes each replacement: it names the new run and all runs replaced so far.
Runs that it does not name stay part of the table, so rows appended while a
replacement is being written are kept.  Replaced runs are left in place.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.encoding import review_json

_MARKER = re.compile(r"_version=(\d+)\Z")
_END = "end"


def read_through(df: DataFrame) -> None:
    """Compute df and keep nothing: a stream saves its state only for batches that are read to the end."""
    df.write.format("noop").mode("overwrite").save()


class Versions:
    """Numbered marker files in a folder, each a list of lines. A number can be published once."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.folder = folder.rstrip("/")
        self._fs = self._jpath(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def found(self, pattern: str) -> list[str]:
        """Paths below the folder that match a pattern, without the folder's own."""
        root = self._jpath(self.folder).toUri().getPath()
        paths = self._fs.globStatus(self._jpath(f"{self.folder}/{pattern}")) or []
        return [status.getPath().toUri().getPath().removeprefix(f"{root}/") for status in paths]

    def all(self) -> dict[int, list[str]]:
        """The lines of every published version. A marker without its last line is still being written."""
        out = {}
        for name in self.found("_version=*"):
            if m := _MARKER.match(name):
                stream = self._fs.open(self._jpath(f"{self.folder}/{name}"))
                lines = bytes(stream.readAllBytes()).decode().splitlines()
                stream.close()
                if lines and lines[-1] == _END:
                    out[int(m.group(1))] = lines[:-1]
        return dict(sorted(out.items()))

    def publish(self, number: int, lines: list[str]) -> None:
        """Create a version's marker; fails if it exists."""
        stream = self._fs.create(self._jpath(f"{self.folder}/_version={number}"), False)
        stream.write(bytearray("".join(f"{line}\n" for line in [*lines, _END]).encode()))
        stream.close()


class ParquetTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._markers = Versions(spark, self.path)
        self._read: list[str] | None = None

    def current_version(self) -> int | None:
        return max(self._markers.all(), default=None)

    def exists(self) -> bool:
        return self.current_version() is not None

    # -- reads and writes
    def read(self) -> DataFrame:
        runs = self._current_runs()
        if runs is None:
            raise FileNotFoundError(f"table {self.path} does not exist")
        self._read = runs
        return self.spark.read.parquet(*(f"{self.path}/{run}" for run in runs))

    def _current_runs(self) -> list[str] | None:
        """Complete runs, without those replaced and those of replacements that were never published."""
        versions = self._markers.all()
        if not versions:
            return None
        new, *replaced = versions[max(versions)] or [None]
        gone = set(replaced)
        return [run for run in self._complete_runs("v=*/run=*") if run == new or (run not in gone and "/run=replaced-" not in run)]

    def _complete_runs(self, pattern: str) -> list[str]:
        return [name.removesuffix("/_SUCCESS") for name in self._markers.found(f"{pattern}/_SUCCESS")]

    def holds(self, once: str) -> bool:
        """Whether a write of this name is complete, in the current version or an earlier one."""
        return bool(self._complete_runs(f"v=*/run={once}-*"))

    def read_run(self, run: str) -> DataFrame:
        """Rows written by one ``append``/``insert_missing`` call."""
        return self.spark.read.parquet(*(f"{self.path}/{found}" for found in self._complete_runs(f"v=*/run={run}")))

    def replacements(self) -> list[str]:
        """Names of all replacements published so far."""
        return [lines[0].partition("/run=replaced-")[2] for lines in self._markers.all().values() if lines]

    def create_if_missing(self, schema) -> None:
        """Create an empty table. Of jobs that do so at once, each may go on with the table."""
        if not self.exists():
            self.spark.createDataFrame([], schema).write.parquet(f"{self.path}/v=0/run=created-{uuid.uuid4().hex}")
            try:
                self._markers.publish(0, [])
            except Exception:
                if not self.exists():
                    raise

    def append(self, df: DataFrame, once: str | None = None) -> str | None:
        """Append rows; the table is created with their schema if missing. Returns the run id.

        once: a name for this write. If a write of that name is complete, df is read but not written.
        """
        self.create_if_missing(df.schema)
        if once and self.holds(once):
            read_through(df)
            return None
        run = f"{once or 'r'}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/v={self.current_version()}/run={run}")
        return run

    def insert_missing(self, df: DataFrame, keys: list[str]) -> str:
        """Append the rows whose key is not stored yet; within ``df`` the first row per key wins."""
        self.create_if_missing(df.schema)
        stored = self.read().select(*keys)
        return self.append(df.dropDuplicates(keys).join(stored, keys, "left_anti"))

    def replace(self, df: DataFrame, name: str | None = None) -> None:
        """Publish ``df`` in place of the rows that this object last read, or of all rows if it read none.

        Rows that other jobs appended since then stay. Of two replacements at once, the second fails. A ``name`` shows
        up in ``replacements`` from the moment that readers see the new rows.
        """
        versions = self._markers.all()
        number = max(versions, default=-1) + 1
        old = (self._read if self._read is not None else self._current_runs()) or []
        run = f"v={number}/run=replaced-{name or uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{run}")
        self._markers.publish(number, [run, *(versions[number - 1][1:] if number else []), *old])
        self._read = None


def to_table_schema(df: DataFrame) -> DataFrame:
    """Review rows as the table stores them: page_score widened to BIGINT, envelope dropped."""
    return df.select(F.col("url").cast("string"), F.col("page_score").cast("bigint"),
                     F.col("sentiment").cast("string"), F.col("processing_time").cast("timestamp"))


def write_windowed_files(df: DataFrame, folder: str) -> None:
    """Write review rows as JSON lines into one folder per window start.

    ``df`` needs ``window_start`` and the review columns.  Folders follow
    ``window_start_ms=<epoch ms>/``; the location is always a folder.
    """
    out = folder if folder.endswith("/") else folder + "/"
    (df.select((F.unix_micros("window_start") / 1000).cast("bigint").alias("window_start_ms"),
               review_json().alias("value"))
       .write.mode("append").partitionBy("window_start_ms").text(out))


class listing_parallelism:
    """Temporarily cap the tasks Spark starts to list a folder with many window subfolders.

    Partition discovery lists folders in a Spark job with one task per
    folder (up to 10,000), which costs more than the listing itself when
    the folders are small.
    """

    KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

    def __init__(self, spark: SparkSession, tasks: int | None = None):
        self.spark = spark
        self.tasks = tasks or max(8, spark.sparkContext.defaultParallelism * 4)

    def __enter__(self):
        self.old = self.spark.conf.get(self.KEY, None)
        self.spark.conf.set(self.KEY, str(self.tasks))
        return self

    def __exit__(self, *exc):
        if self.old is None:
            self.spark.conf.unset(self.KEY)
        else:
            self.spark.conf.set(self.KEY, self.old)
        return False


def read_windowed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written by :func:`write_windowed_files`: window_start and line."""
    with listing_parallelism(spark):
        df = spark.read.text(folder)
    return df.select(F.timestamp_millis(F.col("window_start_ms").cast("bigint")).alias("window_start"),
                     F.col("value").alias("line"))

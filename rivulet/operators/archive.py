"""Upkeep of the windowed file archive: late additions, and small files merged into large ones.

The archive is a folder with one subfolder per event-time window, ``window_start_ms=<ms>/``, each holding text files of
JSON lines.  Two things change it after the fact, and neither touches a file that is already there:

* ``add`` writes lines into ``window_start_ms=<ms>/added=<id>/`` of their windows;
* ``compact`` writes the lines of whole days into a few Parquet files under ``_merged/run=<id>/``, with the list of the
  files that they replace, and publishes both with one marker file, ``_merged/_version=<n>``, which names the run.

``lines`` reads what is current: merged days, and all files that no published version replaces.  So a run that is cut
off changes nothing, and of two runs at once only one is published.  Replaced files stay in place, as other programs
may still read them; ``replaced_files`` lists them for whoever clears them away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.sinks import Versions, listing_parallelism

TARGET_BYTES = 128 << 20
MS_PER_DAY = 86_400_000
LINE_SCHEMA = "window_start_ms BIGINT, value STRING, file STRING"


def _day():
    return F.floor(F.col("window_start_ms") / MS_PER_DAY).cast("int")


class Archive:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._merges = Versions(spark, f"{self.folder}/_merged")
        self._found = Versions(spark, self.folder).found

    def _scan(self, kind: str = "text") -> DataFrame:
        """The window files, replaced or not. A stream's own log says which of its files count."""
        added = "window_start_ms=*/added=*"
        sources = [f"{self.folder}/{added}"] if self._found(added) else []
        if self._found("_spark_metadata"):
            sources.append(self.folder)
        elif self._found("window_start_ms=*/part-*"):
            sources.append(f"{self.folder}/window_start_ms=*/part-*")
        value = F.col("value") if kind == "text" else F.lit(None).cast("string")
        rows = self.spark.createDataFrame([], LINE_SCHEMA)
        for source in sources:
            with listing_parallelism(self.spark):
                found = self.spark.read.format(kind).option("basePath", self.folder).load(source)
            rows = rows.union(found.select(F.col("window_start_ms").cast("bigint"), value, F.col("_metadata.file_path")))
        return rows

    def _runs(self) -> list[str]:
        """The folders of all published merges, oldest first."""
        return [f"_merged/{run}" for run, in self._merges.all().values()]

    def replaced_files(self) -> DataFrame:
        """file: the files whose lines have been merged."""
        runs = [f"{self.folder}/{run}/replaced" for run in self._runs()]
        return self.spark.read.schema("file STRING").parquet(*runs) if runs else self.spark.createDataFrame([], "file STRING")

    def _merged_days(self) -> dict[int, str]:
        """The folder of every merged day; a later run over a day holds all of the earlier one."""
        return {int(found.rpartition("=")[2]): f"{self.folder}/{found}" for run in self._runs() for found in self._found(f"{run}/lines/day=*")}

    def _small(self) -> DataFrame:
        """Lines of the window files that are current. Days without such files are not read."""
        rows = self._scan()
        if not self._runs():
            return rows
        replaced = self.replaced_files()
        days = self._scan("binaryFile").join(replaced, "file", "left_anti").select(_day().alias("day")).distinct().collect()
        return rows.where(_day().isin([r["day"] for r in days])).join(replaced, "file", "left_anti").select(*rows.columns)

    def _merged(self, days: dict[int, str]) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], LINE_SCHEMA)
        read = self.spark.read.schema("window_start_ms BIGINT, value STRING").option("recursiveFileLookup", True).parquet(*days.values())
        return read.select("window_start_ms", "value", "_metadata.file_path")

    def _current(self) -> DataFrame:
        return self._small().union(self._merged(self._merged_days()))

    def lines(self) -> DataFrame:
        """window_start and line, one row for each line of the archive."""
        return self._current().select(F.timestamp_millis("window_start_ms").alias("window_start"), F.col("value").alias("line"))

    def files(self) -> DataFrame:
        """day (days since 1970), file and bytes of text: the files that hold the archive's lines."""
        return self._current().groupBy(_day().alias("day"), "file").agg(F.sum(F.octet_length("value") + 1).alias("bytes"))

    def add(self, rows: DataFrame) -> None:
        """Write more lines (window_start, line) into their windows' folders.

        A run that is cut off may have added some of them; whoever adds what is missing can just run again.
        """
        out = rows.select(F.unix_millis("window_start").alias("window_start_ms"), F.lit(uuid.uuid4().hex).alias("added"), "line")
        # With a number of its own, Spark does not merge the tasks: few bytes may still be thousands of files.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        out.repartition(tasks, "window_start_ms").write.mode("append").partitionBy("window_start_ms", "added").text(self.folder)

    def compact(self, target_bytes: int = TARGET_BYTES) -> bool:
        """Merge the files of each day that has more of them than its text needs; returns whether there were any.

        Afterwards such a day has at most one file for every ``target_bytes`` of text, rounded up. The lines of a
        window stay in one file unless they alone exceed the target.
        """
        number, run = len(self._runs()), f"run={uuid.uuid4().hex}"
        work = f"{self.folder}/_merged/{run}"
        current = self._current()
        sizes = current.groupBy("window_start_ms", "file").agg(F.sum(F.octet_length("value") + 1).alias("bytes")).withColumn("day", _day())
        sizes.write.parquet(f"{work}/found")
        sizes = self.spark.read.parquet(f"{work}/found")
        due = sizes.groupBy("day").agg(F.countDistinct("file").alias("files"), F.sum("bytes").alias("bytes"))
        due = [r["day"] for r in due.where(F.col("files") > F.ceil(F.col("bytes") / target_bytes) + 1).collect()]
        if not due:
            return False
        sizes = sizes.where(F.col("day").isin(due))

        earlier = Window.partitionBy("day").orderBy("window_start_ms").rowsBetween(Window.unboundedPreceding, -1)
        windows = (sizes.groupBy("day", "window_start_ms").agg(F.sum("bytes").alias("bytes"))
                   .withColumn("before", F.coalesce(F.sum("bytes").over(earlier), F.lit(0))))
        spread = F.when(F.col("bytes") > target_bytes, F.pmod(F.xxhash64("value", F.monotonically_increasing_id()), F.col("bytes"))).otherwise(0)
        placed = current.where(_day().isin(due)).join(windows, "window_start_ms").withColumn("part", F.floor((F.col("before") + spread) / target_bytes))
        (placed.select("window_start_ms", "value", "day", "part").repartition("day", "part")
               .sortWithinPartitions("day", "part", "window_start_ms").write.partitionBy("day", "part").parquet(f"{work}/lines"))
        sizes.select("file").distinct().write.parquet(f"{work}/replaced")
        self._merges.publish(number, [run])
        return True

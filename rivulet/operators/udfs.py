"""Row plug-ins: the pluggable transform every ingestion job applies.

A plug-in takes review rows ``(url, page_score, sentiment, processing_time)``
and returns rows of the same shape, one out for one in.  Two forms exist:

* an *expression plug-in* returns ``{column: Column}`` and stays in the JVM
  (the shipped sentiment labeller is one);
* a *row plug-in* is any Python class with ``apply(row: dict) -> dict``, named
  in full, set up once per worker and run on Arrow batches with ``mapInArrow``.

A job names its plug-in at launch.  The name is resolved once, on the driver,
against the catalog of plug-ins deployed on the workers:

=============================================  =====================================
name                                           effect
=============================================  =====================================
null, empty or only white space                rows pass unchanged
a usable row plug-in of the catalog            the plug-in runs
a Python class that the user wrote             the plug-in runs, see ``load_plugin``
in the catalog or a class, but not a plug-in   the job fails
anything else, or no usable constructor        failure logged, rows pass unchanged
=============================================  =====================================
"""

from __future__ import annotations

import datetime as dt
import importlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import sentiment

log = logging.getLogger(__name__)

# Fully qualified class names of the plug-ins deployed with the ingestion jobs.
SENTIMENT_LABELER = "io.quillmark.reviews.udf.SentimentLabeler"
PASSTHROUGH = "io.quillmark.reviews.udf.Passthrough"
SCORE_CLAMP = "io.quillmark.reviews.udf.ScoreClamp"

# Resolution outcomes of a plug-in name, in the order they are tested.
NONE, NOT_FOUND, NOT_UDF, UNUSABLE, LOADED = "none", "not_found", "not_udf", "unusable", "loaded"
USABLE_CONSTRUCTOR = "public_no_arg"

REVIEW_COLUMNS = ("url", "page_score", "sentiment", "processing_time")

ExpressionPlugin = Callable[[DataFrame, "dt.datetime | None"], dict]


def sentiment_labeler(df: DataFrame, clock: dt.datetime | None = None) -> dict[str, Column]:
    """The shipped plug-in: label sentiment by score and stamp the processing time."""
    return {"sentiment": sentiment.label("page_score"),
            "processing_time": sentiment.processing_time(clock)}


def passthrough(df: DataFrame, clock: dt.datetime | None = None) -> dict[str, Column]:
    return {}


# Scores are clamped into this inclusive range by the clamp plug-in.
CLAMP_LOW, CLAMP_HIGH = 0, 10


def score_clamp(df: DataFrame, clock: dt.datetime | None = None) -> dict[str, Column]:
    """Limit page_score to 0..10; other columns are kept."""
    s = F.col("page_score")
    return {"page_score": F.least(F.greatest(s, F.lit(CLAMP_LOW)), F.lit(CLAMP_HIGH)).cast(
        df.schema["page_score"].dataType)}


EXPRESSION_PLUGINS: dict[str, ExpressionPlugin] = {
    SENTIMENT_LABELER: sentiment_labeler,
    PASSTHROUGH: passthrough,
    SCORE_CLAMP: score_clamp,
}


def is_blank(name: str | None) -> bool:
    return name is None or name.strip() == ""


@dataclass(frozen=True)
class Resolution:
    name: str | None
    resolution: str
    class_name: str | None = None

    @property
    def runs_udf(self) -> bool:
        return self.resolution == LOADED


def resolve_name(name: str | None, catalog: DataFrame | None) -> Resolution:
    """Resolve a launch's plug-in name against the catalog, once, on the driver.

    The catalog has one row per deployed class, so the lookup returns at most
    one small row.  Without a catalog, names of the built-in plug-ins load.
    """
    if is_blank(name):
        return Resolution(name, NONE)
    if catalog is None:
        if name in EXPRESSION_PLUGINS:
            return Resolution(name, LOADED, name)
        return Resolution(name, NOT_FOUND)
    rows = (catalog.where(F.col("class_name") == F.lit(name))
                   .select("implements_udf", "constructor").limit(1).collect())
    if not rows:
        return Resolution(name, NOT_FOUND)
    if not rows[0]["implements_udf"]:
        return Resolution(name, NOT_UDF)
    if rows[0]["constructor"] != USABLE_CONSTRUCTOR:
        return Resolution(name, UNUSABLE)
    return Resolution(name, LOADED, name)


def apply_expression_plugin(df: DataFrame, plugin: ExpressionPlugin,
                            clock: dt.datetime | None = None) -> DataFrame:
    cols = plugin(df, clock)
    return df.withColumns(cols) if cols else df


def apply_named_udf(df: DataFrame, name: str | None, catalog: DataFrame | None = None,
                    clock: dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """Transform review rows with the plug-in chosen by ``name``.

    A blank or unloadable name leaves the rows unchanged (logged; with
    ``strict`` it raises instead).  A class that is not a row plug-in raises
    ``TypeError``.  Names that the catalog does not know may be those of Python
    classes, ``package.module.Class``.
    """
    res = resolve_name(name, catalog)
    if res.resolution == NONE:
        return df
    if res.resolution == NOT_UDF:
        raise TypeError(f"{name!r} is not a row plug-in")
    if res.class_name in EXPRESSION_PLUGINS:
        return apply_expression_plugin(df, EXPRESSION_PLUGINS[res.class_name], clock)
    try:
        if res.resolution == UNUSABLE:
            raise LookupError(f"plug-in {name!r} cannot be loaded ({UNUSABLE})")
        return apply_row_udf(df, load_plugin(name))
    except LookupError as missing:
        if strict:
            raise
        log.error("%s; rows pass unchanged", missing)
        return df


def load_plugin(name: str) -> type:
    """The row plug-in class of a full name, ``package.module.Class``.

    A name that cannot be loaded raises ``LookupError``; a class without an ``apply`` method raises ``TypeError``.
    The class is sent to the workers by value, so its module need not be installed there. Packages that it
    imports must be, or be added with ``SparkContext.addPyFile``.
    """
    module, _, attribute = name.strip().rpartition(".")
    try:
        loaded = importlib.import_module(module)
        plugin = getattr(loaded, attribute)
    except (ImportError, AttributeError, ValueError) as missing:
        raise LookupError(f"plug-in {name!r} cannot be loaded: {missing}") from missing
    if not isinstance(plugin, type) or not callable(getattr(plugin, "apply", None)):
        raise TypeError(f"{name!r} is not a row plug-in: it needs a class with an apply method")
    if not module.startswith("rivulet."):
        cloudpickle.register_pickle_by_value(loaded)
    return plugin


# Plug-ins that this worker process has set up, by the launch that asked for them.
_SET_UP: dict[str, object] = {}


def apply_row_udf(df: DataFrame, factory: Callable[[], object],
                  required: tuple[str, ...] = ("url", "page_score")) -> DataFrame:
    """Run a Python row plug-in ``factory().apply(row) -> row`` on every row.

    ``factory`` is called once in each worker process, however many tasks it runs. The plug-in sees the four review
    columns and returns the same; other columns of ``df`` are kept beside them. Each input row yields exactly one
    output row. A plug-in that raises, returns something else, or leaves a required field null fails the task, and
    with it the job. Rejected rows, whose required fields are null to begin with, pass it by.
    """
    schema = df.schema
    names = set(REVIEW_COLUMNS)
    launch = uuid.uuid4().hex

    def checked(row: dict) -> dict:
        if not isinstance(row, dict) or row.keys() != names:
            raise ValueError(f"a row plug-in must return a row with the columns {sorted(names)}")
        for field in required:
            if row[field] is None:
                raise ValueError(f"the row plug-in left the required field {field} null")
        return row

    def run(batches):
        # The module's own dictionary: this function is sent with a copy of what it names.
        held = importlib.import_module("rivulet.operators.udfs")._SET_UP
        if launch not in held:
            held.clear()
            held[launch] = factory()
        apply = held[launch].apply

        def changed(row: dict) -> dict:
            if any(row[field] is None for field in required):
                return row
            return row | checked(apply({name: row[name] for name in REVIEW_COLUMNS}))

        for batch in batches:
            yield pa.RecordBatch.from_pylist([changed(row) for row in batch.to_pylist()], schema=batch.schema)

    return df.mapInArrow(run, schema)

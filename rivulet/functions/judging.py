"""Spark column that judges review payloads.

``with_verdict_columns`` adds ``url STRING``, ``page_score INT`` and ``reason STRING``.

Each payload is looked at once:

* the canonical shapes, ``{"url": "...", "page_score": 7}`` in either key
  order with any JSON whitespace, a url without escapes and a plain integer
  score, are recognised by one anchored regular expression in the JVM, which
  leaves only the score and the url of them;
* an Arrow-batched UDF takes those apart in bulk, and hands every other
  payload to :func:`rivulet.functions.payload.judge`.

The UDF is declared nondeterministic, which it is not: Spark would otherwise
repeat it, regular expression included, for each filter on the verdict.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import payload as P

VERDICT_TYPE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("page_score", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

_WS = r"[ \t\n\r]*"
_URL = r'"([^"\\\x00-\x1f]*)"'
_INT = r"(-?(?:0|[1-9][0-9]{0,10}))"
_URL_PAIR = r'"url"' + _WS + ":" + _WS + _URL
_SCORE_PAIR = r'"page_score"' + _WS + ":" + _WS + _INT
# Canonical payloads: url first, or page_score first.
CANONICAL = (r"\A" + _WS + r"\{" + _WS + "(?:" + _URL_PAIR + _WS + "," + _WS + _SCORE_PAIR + "|"
             + _SCORE_PAIR + _WS + "," + _WS + _URL_PAIR + ")" + _WS + r"\}" + _WS + r"\z")
# What is left of them: score and url, each after a character that neither holds and no valid payload begins with.
_MARK = "\x1f"
_SHORT = f"{_MARK}$2$3{_MARK}$1$4"


def _verdicts(values: pa.Array, judge: Callable) -> pa.Array:
    verdicts = [(None, None, None) if text is None else judge(text) for text in values.to_pylist()]
    urls, scores, reasons = zip(*verdicts, strict=True) if verdicts else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(urls, pa.string()), pa.array(scores, pa.int32()), pa.array(reasons, pa.string())],
        names=["url", "page_score", "reason"],
    )


def _short_verdicts(values: pa.Array) -> pa.Array:
    """Verdicts of canonical payloads, of which score and url are left."""
    parts = pc.split_pattern(values, _MARK).flatten()
    scores = parts[1::3].cast(pa.int64())
    fits = pc.and_(pc.greater_equal(scores, P.INT32_MIN), pc.less_equal(scores, P.INT32_MAX))
    return pa.StructArray.from_arrays(
        [pc.if_else(fits, parts[2::3], pa.scalar(None, pa.string())),
         pc.if_else(fits, scores, pa.scalar(None, pa.int64())).cast(pa.int32()),
         pc.if_else(fits, pa.scalar(None, pa.string()), P.BAD_TYPE)],
        names=["url", "page_score", "reason"],
    )


@F.arrow_udf(VERDICT_TYPE)
def _judge(values: pa.Array) -> pa.Array:
    short = pc.starts_with(values, _MARK)
    found = pa.concat_arrays([_short_verdicts(values.filter(short)), _verdicts(values.filter(pc.invert(short)), P.judge)])
    first = short.to_numpy(zero_copy_only=False)
    return found.take(pa.array(np.where(first, np.cumsum(first), first.sum() + np.cumsum(~first)) - 1))


@F.arrow_udf(VERDICT_TYPE)
def repaired_verdict(values: pa.Array) -> pa.Array:
    """``url``, ``page_score`` and ``reason`` of each payload after repairs, see :func:`rivulet.functions.payload.judge_repaired`."""
    return _verdicts(values, P.judge_repaired)


def is_canonical(value: Column | str) -> Column:
    """True for payloads that are exactly url and page_score in a canonical shape."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.rlike(CANONICAL), F.lit(False))


def with_verdict_columns(df: DataFrame, value: str, prefix: str = "") -> DataFrame:
    """Add ``url``, ``page_score`` and ``reason`` judged from column ``value``."""
    v = F.col(value)
    # Payloads that are null or begin with the mark are as malformed as an empty one.
    text = F.when(v.isNull() | v.startswith(_MARK), "").otherwise(F.regexp_replace(v, CANONICAL, _SHORT))
    judged = df.withColumn("_jv", _judge.asNondeterministic()(text))
    return judged.withColumns({prefix + name: F.col(f"_jv.{name}") for name in VERDICT_TYPE.names}).drop("_jv")


@F.arrow_udf(T.ArrayType(T.StringType()))
def payload_keys(values: pa.Array) -> pa.Array:
    """Distinct top-level keys of each payload that is one object, else null."""
    return pa.array([P.top_level_keys(t) for t in values.to_pylist()], pa.list_(pa.string()))

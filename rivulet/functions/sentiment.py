"""Column expressions of the shipped sentiment plug-in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
# Scores above this are positive; this score and below are negative.
THRESHOLD = 5


def label(score: Column | str) -> Column:
    """'positive' when score > 5, 'negative' when score <= 5, null for a null score."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > THRESHOLD, F.lit(POSITIVE)).when(s <= THRESHOLD, F.lit(NEGATIVE))


def truncate_to_ms(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.replace(microsecond=value.microsecond // 1000 * 1000)


def processing_time(clock: dt.datetime | None = None) -> Column:
    """Processing-time stamp, truncated to milliseconds.

    With ``clock`` the stamp is that fixed instant (tests and replays);
    otherwise it is the query's current time, one value per query or
    micro-batch.
    """
    if clock is None:
        return F.date_trunc("millisecond", F.current_timestamp())
    micros = int(truncate_to_ms(clock).timestamp() * 1_000_000)
    micros = micros // 1000 * 1000
    return F.timestamp_micros(F.lit(micros))

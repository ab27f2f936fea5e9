"""JSON encoding of review rows, as written to the archive files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVIEW_KEYS = ("url", "page_score", "sentiment", "processing_time")
# Options of the archive line format: explicit nulls, UTC milliseconds with a Z.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def review_json(keys: tuple[str, ...] = REVIEW_KEYS) -> Column:
    """One compact JSON object per row with the review keys in order."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]), JSON_OPTIONS)

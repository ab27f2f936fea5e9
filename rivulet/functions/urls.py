"""Canonical form of review URLs, to group cosmetic spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_url(url: Column | str) -> Column:
    """URL with cosmetic differences removed.

    Leading and trailing white space is trimmed.  For a URL with ``://``, the
    scheme and host (up to the first ``/`` after ``://``) are lower-cased in
    ASCII, a fragment from the first ``#`` is dropped, and then one trailing
    ``/`` is dropped when the path is longer than ``/``.  Query strings,
    percent-escapes and non-ASCII characters are kept.  A URL without ``://``
    is only trimmed.
    """
    u = F.col(url) if isinstance(url, str) else url
    t = F.regexp_replace(u, r"\A\s+|\s+\z", "")
    sep = F.instr(t, "://")
    # Authority ends at the first '/' after '://' (or at the end).
    rest = F.substring(t, sep + 3, 1 << 30)
    slash = F.instr(rest, "/")
    head_len = F.when(slash > 0, sep + 2 + slash - 1).otherwise(F.length(t))
    head = F.substring(t, 1, head_len)
    tail = F.substring(t, head_len + 1, 1 << 30)
    lowered = F.translate(head, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    joined = F.concat(lowered, tail)
    no_fragment = F.regexp_replace(joined, "#.*\\z", "")
    path = F.substring(no_fragment, head_len + 1, 1 << 30)
    trimmed = F.when(
        no_fragment.endswith("/") & (F.length(path) > 1),
        F.substring(no_fragment, 1, F.length(no_fragment) - 1)).otherwise(no_fragment)
    return F.when(sep > 0, trimmed).otherwise(t)

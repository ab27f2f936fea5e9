"""Lenient judgement of one review payload, as plain Python.

This is the per-row helper behind :func:`rivulet.functions.judging.with_verdict_columns`.
It only runs inside Spark tasks, on Arrow batches, and only for payloads that
the JVM-side fast path could not classify (anything other than the two
canonical compact/spaced two-key objects).

A payload is accepted when its non-blank text is exactly one JSON object, read
leniently: whitespace anywhere, single-quoted strings, unquoted keys, unquoted
single-word values and comments (``/* */``, ``//`` and ``#``) are allowed, and
nothing but whitespace or comments may follow the object.  Keys are
case-sensitive, unknown keys are ignored and a repeated key keeps its last
value.

``url`` must be present and not null: a string is kept exactly, a number or an
unquoted word keeps its literal text and a boolean becomes ``true``/``false``.
``page_score`` must be present and not null: a number, numeric string or
unquoted numeric word whose value is integral and within the signed 32-bit
range.  The reason of a rejected payload is the first failing of
``malformed``, ``missing_field`` and ``bad_type``.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

_WHITESPACE = " \t\n\r"
# Characters that end an unquoted word (key or value).
_WORD = re.compile(r"[^/\\;#={}\[\]:, \t\f\r\n]+")
_STRING_BODY = {'"': re.compile(r'[^"\\]*'), "'": re.compile(r"[^'\\]*")}
_HEX4 = re.compile(r"[0-9a-fA-F]{4}")
# Escapes accepted inside quoted strings, and what they stand for.
_ESCAPES = {
    '"': '"', "'": "'", "\\": "\\", "/": "/",
    "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "\n": "\n",
}
_NUMERIC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_INTEGER = re.compile(r"[+-]?[0-9]+")
_SURROGATE = re.compile("[\ud800-\udfff]")
# Characters trimmed around a numeric string (all control characters and space).
_NUMBER_TRIM = "".join(chr(c) for c in range(33))
# Unquoted words that are not text.
_LITERALS = {"true": True, "false": False, "null": None}


class _Malformed(Exception):
    pass


def _skip(s: str, i: int, n: int) -> int:
    """Skip whitespace and comments from position i."""
    while i < n:
        c = s[i]
        if c in _WHITESPACE:
            i += 1
        elif c == "/" and i + 1 < n and s[i + 1] == "*":
            j = s.find("*/", i + 2)
            if j < 0:
                raise _Malformed
            i = j + 2
        elif c == "#" or (c == "/" and i + 1 < n and s[i + 1] == "/"):
            while i < n and s[i] not in "\r\n":
                i += 1
        else:
            break
    return i


def _string(s: str, i: int, n: int) -> tuple[str, int]:
    quote = s[i]
    body = _STRING_BODY[quote]
    i += 1
    parts = []
    while True:
        j = body.match(s, i).end()
        if j >= n:
            raise _Malformed
        parts.append(s[i:j])
        if s[j] == quote:
            return "".join(parts), j + 1
        if j + 1 >= n:
            raise _Malformed
        e = s[j + 1]
        if e == "u":
            if not _HEX4.match(s, j + 2):
                raise _Malformed
            parts.append(chr(int(s[j + 2:j + 6], 16)))
            i = j + 6
        elif e in _ESCAPES:
            parts.append(_ESCAPES[e])
            i = j + 2
        else:
            raise _Malformed


def _key(s: str, i: int, n: int) -> tuple[str, int]:
    """An object's key and the position after its colon."""
    if i < n and s[i] in "\"'":
        key, i = _string(s, i, n)
    elif m := _WORD.match(s, i):
        key, i = m.group(), m.end()
    else:
        raise _Malformed
    i = _skip(s, i, n)
    if i >= n or s[i] != ":":
        raise _Malformed
    return key, _skip(s, i + 1, n)


def _container(s: str, i: int, n: int):
    """The object or array that begins at i, however deep, and the position after it."""
    outermost = {} if s[i] == "{" else []
    within, i, first = [outermost], i + 1, True
    while within:
        i = _skip(s, i, n)
        if i >= n:
            raise _Malformed
        holder = within[-1]
        closing = "}" if isinstance(holder, dict) else "]"
        if s[i] == closing and first is not None:
            within.pop()
            i, first = i + 1, False
            continue
        if first is False:  # an item has ended, and another follows
            if s[i] != ",":
                raise _Malformed
            i, first = i + 1, None
            continue
        key = None
        if isinstance(holder, dict):
            key, i = _key(s, i, n)
            holder.pop(key, None)  # a repeated key moves to its last place
        if i < n and s[i] in "{[":
            item = {} if s[i] == "{" else []
            within.append(item)
            i, first = i + 1, True
        elif i < n and s[i] in "\"'":
            (item, i), first = _string(s, i, n), False
        elif m := _WORD.match(s, i):
            item, i, first = _LITERALS.get(m.group(), m.group()), m.end(), False
        else:
            raise _Malformed
        if key is None:
            holder.append(item)
        else:
            holder[key] = item
    return outermost, i


def _in_last_places(pairs: list[tuple]) -> dict:
    """A strict object whose repeated keys stand where they came last."""
    out: dict = {}
    for key, value in pairs:
        out.pop(key, None)
        out[key] = value
    return out


def _read(text: str, hook=None):
    """The object or array that a payload holds, or None when malformed or another value."""
    try:
        return json.loads(text, parse_int=str, parse_float=str, parse_constant=str, strict=False, object_pairs_hook=hook)
    except (ValueError, RecursionError):
        pass
    n = len(text)
    try:
        i = _skip(text, 0, n)
        if i >= n or text[i] not in "{[":
            return None
        found, i = _container(text, i, n)
        return found if _skip(text, i, n) == n else None
    except _Malformed:
        return None


def read_object(text: str):
    """Return the payload's top-level object as a dict, or None when malformed.

    Numbers come back as their literal text.  Strict JSON goes through the
    C decoder; only lenient syntax, and very deep nesting, reach the
    hand-written scanner, which keeps its own stack.
    """
    found = _read(text)
    return found if isinstance(found, dict) else None


def to_int32(text: str) -> int | None:
    """Integral value of a numeric text within the signed 32-bit range, else None."""
    t = text.strip(_NUMBER_TRIM)
    if not _NUMERIC.fullmatch(t):
        return None
    if _INTEGER.fullmatch(t):
        if len(t.lstrip("+-").lstrip("0")) > 10:
            return None
        v = int(t)
    else:
        f = Decimal(t)
        if f and f.adjusted() > 10 or f != f.to_integral_value():
            return None
        v = int(f)
    return v if INT32_MIN <= v <= INT32_MAX else None


def _clean_text(s: str) -> str:
    if _SURROGATE.search(s):
        return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return s


def judge(text: str | None) -> tuple[str | None, int | None, str | None]:
    """Judge one payload: ``(url, page_score, None)`` or ``(None, None, reason)``."""
    if text is None:
        return None, None, MALFORMED
    return _judge_object(read_object(text))


def judge_repaired(text: str | None) -> tuple[str | None, int | None, str | None]:
    """Judge a payload after two repairs: an array around one object is removed, and the case of keys mended.

    If no key is exactly ``url``, the last one equal to it but for ASCII case counts as ``url``; likewise
    ``page_score``.  An exact key that holds null stays as it is.
    """
    obj = None if text is None else _read(text, _in_last_places)
    if isinstance(obj, list) and len(obj) == 1:
        obj = obj[0]
    if isinstance(obj, dict):
        found = {key.lower(): value for key, value in obj.items() if key.isascii()}
        obj = {name: obj[name] if name in obj else found.get(name) for name in ("url", "page_score")}
    return _judge_object(obj if isinstance(obj, dict) else None)


def _judge_object(obj: dict | None) -> tuple[str | None, int | None, str | None]:
    if obj is None:
        return None, None, MALFORMED
    url = obj.get("url")
    score = obj.get("page_score")
    if url is None or score is None:
        return None, None, MISSING_FIELD
    if isinstance(url, bool):
        url = "true" if url else "false"
    elif not isinstance(url, str):
        return None, None, BAD_TYPE
    if isinstance(score, bool) or not isinstance(score, str):
        return None, None, BAD_TYPE
    value = to_int32(score)
    if value is None:
        return None, None, BAD_TYPE
    return _clean_text(url), value, None


def top_level_keys(text: str | None) -> list[str] | None:
    """Distinct top-level keys of a payload that is one object, else None."""
    if text is None:
        return None
    obj = read_object(text)
    if obj is None:
        return None
    return [_clean_text(k) for k in obj]

"""Find short license notices, also misspelt ones.

A notice that may have k errors is cut into k + 1 seeds; any such match holds one of them unchanged.
One automaton finds all seeds, and bounded-error matching verifies the text around each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LOWER, map_texts, slices, word_spans

# Phrases that name a license outright, word for word.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

# Short notices as they are usually written, in lower case.
NOTICES = {
    "mit": ["released under the mit license", "licensed under the mit license"],
    "apache-2": ["licensed under the apache license, version 2.0"],
    "cc-by": ["licensed under cc by 4.0", "creative commons attribution 4.0"],
    "cc-by-sa": ["licensed under cc by-sa 4.0", "creative commons attribution-sharealike 4.0"],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "creative commons attribution-noncommercial 4.0"],
    "cc0-1": ["creative commons zero v1.0 universal"],
    "gpl-3": ["gnu general public license, version 3"],
    "gpl-2": ["gnu general public license, version 2"],
    "agpl-3": ["gnu affero general public license, version 3"],
    "lgpl-3": ["gnu lesser general public license"],
    "mpl-2": ["mozilla public license, version 2.0", "mozilla public license, v. 2.0"],
    "epl-2": ["eclipse public license, version 2.0", "eclipse public license - v 2.0"],
    "bsd-3": ["licensed under the bsd 3-clause license"],
    "bsd-2": ["licensed under the bsd 2-clause license"],
    "isc": ["licensed under the isc license"],
    "zlib": ["released under the zlib license", "licensed under the zlib license"],
    "boost-1": ["boost software license, version 1.0", "boost software license - version 1.0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}
ERRORS = 3
# What tells one license from another in few characters.
_EXACT = re.compile(r"\d|\b(?:mit|isc|bsd|gpl|zlib|nc|nd|sa)\b")

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_WORD, _GAP = rb"0-9a-z\x80-\xff", rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"


@dataclass(frozen=True)
class Scanner:
    """Finds notices with up to `errors` edits in lower-case text.

    Digits and short names may not differ, so that one license or version is not taken for another.
    """

    notices: dict[str, list[str]] = field(default_factory=lambda: NOTICES)
    errors: int = ERRORS

    def __post_init__(self):
        seeds: dict[str, list[tuple[int, int]]] = {}
        known = [(label, notice) for label, all_of in self.notices.items() for notice in all_of]
        for number, (_, notice) in enumerate(known):
            cuts = np.linspace(0, len(notice), self.errors + 2).astype(int)
            for a, b in zip(cuts, cuts[1:], strict=False):
                seeds.setdefault(notice[a:b], []).append((number, int(b)))
        automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            automaton.add_word(seed, places)
        automaton.make_automaton()
        patterns = [regex.compile(rf"(?b)(?<!\w)(?:{regex.escape(n)}){{e<={self.errors}}}(?!\w)") for _, n in known]
        for name, value in (("known", known), ("automaton", automaton), ("patterns", patterns)):
            object.__setattr__(self, name, value)

    def __reduce__(self):
        return Scanner, (self.notices, self.errors)

    def __call__(self, text: str) -> list[tuple[str, int, int, int]]:
        """(label, start, end, errors) of every notice found, without repeats."""
        places_near: set[tuple[int, int]] = set()
        for last, places in self.automaton.iter(text):
            for number, end in places:
                places_near.add((number, last + 1 - end - self.errors - 1))
        found = set()
        for number, start in places_near:  # each by itself, since the best of several matches would hide the others
            label, notice = self.known[number]
            stop = start + len(notice) + 2 * self.errors + 2
            for match in self.patterns[number].finditer(text, max(0, start), min(len(text), stop)):
                whole = match.end() < stop or stop >= len(text)
                if whole and _EXACT.findall(match[0]) == _EXACT.findall(notice):
                    found.add((label, match.start(), match.end(), sum(match.fuzzy_counts)))
        return sorted(found)


_PHRASE_PATTERNS = {
    label: (phrase.split()[-1].encode() if label != "apache-2" else b"apache",
            re.compile(rb"(?<![" + _WORD + rb"])" + _GAP.join(phrase.encode().split()) + rb"(?![" + _WORD + rb"])"))
    for label, phrase in PHRASES.items()}


def scan(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Notices in every whole text of docs (doc_id, text), with A-Z lower-cased.

    Words are runs of digits, letters and non-ASCII characters. `places` are the words at which one of PHRASES
    stands, word for word; `spans` are the notices that the scanner finds, with character offsets and errors.
    Null, empty and blank texts have no words, places or spans. Other columns are ignored; repeated rows
    stay repeated.

    Returns doc_id, n_words, places (label, word) and spans (label, start, end, errors, similarity).
    """
    scanner = scanner or Scanner()
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body, offsets in slices(batches):
            body = LOWER[body]
            starts, _, firsts = word_spans(body, offsets, _IN_WORD[body])
            places, spans = [], []
            for i in range(len(offsets) - 1):
                text = body[offsets[i]:offsets[i + 1]].tobytes()
                words = starts[firsts[i]:firsts[i + 1]] - offsets[i]
                places.append([{"label": label, "word": int(np.searchsorted(words, m.start()))}
                               for label, (rare, pattern) in _PHRASE_PATTERNS.items() if rare in text for m in pattern.finditer(text)])
                spans.append([{"label": label, "start": a, "end": b, "errors": e, "similarity": 1 - e / (b - a)}
                              for label, a, b, e in scanner(text.decode())])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(firsts), pa.int64()), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))],
                ["doc_id", "n_words", "places", "spans"])

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), run,
        "doc_id long, n_words long, places array<struct<label: string, word: long>>, "
        "spans array<struct<label: string, start: long, end: long, errors: int, similarity: double>>")

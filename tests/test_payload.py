"""The payload judge: example cases, and the JVM fast path against the Python rules."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.functions.payload import judge, judge_repaired
from rivulet.operators import parsing

CASES = [
    ('{"url":"u","page_score":6}', ("u", 6, None)),
    ('{"url":"u","page_score":"7"}', ("u", 7, None)),
    ('{"url":"u","page_score":7.0}', ("u", 7, None)),
    ('{"url":"u","page_score":1e1}', ("u", 10, None)),
    ('{"url":"","page_score":-3,"sentiment":"x"}', ("", -3, None)),
    ('{"url":123,"page_score":1}', ("123", 1, None)),
    ('{"url":true,"page_score":1}', ("true", 1, None)),
    ('{"url":1.50,"page_score":1}', ("1.50", 1, None)),
    ('{"url":"u","page_score":1,"page_score":9}', ("u", 9, None)),
    ("{'url':'u','page_score':1}", ("u", 1, None)),
    ('{url:"u",page_score:1}', ("u", 1, None)),
    ('{"url":u,"page_score":1}', ("u", 1, None)),
    ('{"url":"u",/*c*/"page_score":1}', ("u", 1, None)),
    ('{"url":"u","page_score":1} // trailing comment', ("u", 1, None)),
    ('{\n  "url": " U ",\n  "page_score": 3\n}', (" U ", 3, None)),
    ('{"url":"u","page_score":7.5}', (None, None, "bad_type")),
    ('{"url":"u","page_score":2147483648}', (None, None, "bad_type")),
    ('{"url":"u","page_score":-2147483648}', ("u", -2147483648, None)),
    ('{"url":"u","page_score":true}', (None, None, "bad_type")),
    ('{"url":"u","page_score":"abc"}', (None, None, "bad_type")),
    ('{"url":{"a":1},"page_score":1}', (None, None, "bad_type")),
    ('{"url":["a"],"page_score":1}', (None, None, "bad_type")),
    ('{"url":"u"}', (None, None, "missing_field")),
    ('{"url":null,"page_score":1}', (None, None, "missing_field")),
    ('{"URL":"u","page_score":1}', (None, None, "missing_field")),
    ('{"url":{"a":1}}', (None, None, "missing_field")),
    ('[{"url":"u","page_score":1}]', (None, None, "malformed")),
    ('{"url":"u","page_sc', (None, None, "malformed")),
    ("null", (None, None, "malformed")),
    ("", (None, None, "malformed")),
    (" \t ", (None, None, "malformed")),
    ('{"url":"u","page_score":1} x', (None, None, "malformed")),
    ('{"url":"u","page_score":1}}', (None, None, "malformed")),
    ("﻿" + '{"url":"u","page_score":1}', (None, None, "malformed")),
    ("page_score=7&url=x", (None, None, "malformed")),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_judge_examples(text, expected):
    assert judge(text) == expected


def test_spark_judge_matches_python(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "id INT, value STRING")
    got = {r.id: (r.url, r.page_score, r.reason) for r in parsing.with_verdict(df).collect()}
    for i, (t, _) in enumerate(CASES):
        assert got[i] == judge(t), t
    assert got[len(CASES)] == (None, None, "malformed")


urls = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
scores = st.one_of(st.integers(-3_000_000_000, 3_000_000_000), st.integers(-20, 20))
spaces = st.sampled_from(["", " ", "\n", "  \t", "\r\n"])


@st.composite
def payloads(draw):
    url, score = draw(urls), draw(scores)
    s1, s2, s3 = draw(spaces), draw(spaces), draw(spaces)
    pairs = [f'"url"{s1}:{s2}{json.dumps(url, ensure_ascii=draw(st.booleans()))}',
             f'"page_score"{s2}:{s3}{score}']
    if draw(st.booleans()):
        pairs.reverse()
    return f"{s1}{{{s2}{','.join(pairs)}{s3}}}{s1}"


@settings(max_examples=1, deadline=None)
@given(st.lists(payloads(), min_size=200, max_size=200))
def test_fast_path_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, value STRING")
    got = {r.id: (r.url, r.page_score, r.reason) for r in parsing.with_verdict(df).collect()}
    assert got == {i: judge(t) for i, t in enumerate(texts)}


def test_fast_path_is_taken_for_canonical_payloads(spark):
    from rivulet.functions.judging import is_canonical

    df = spark.createDataFrame([('{"url":"a","page_score":1}',), ('{ "page_score": 2, "url": "b" }',),
                                ("{'url':'a','page_score':1}",)], "value STRING")
    assert [r[0] for r in df.select(is_canonical("value")).collect()] == [True, True, False]


def test_line_cleaning(spark):
    # Lines made up for the test: a CRLF ending, a BOM on line 1 and on line 2.
    df = spark.createDataFrame([("f", 1, '﻿{"url":"a","page_score":1}\r'),
                                ("f", 2, '﻿{"url":"a","page_score":1}'),
                                ("f", 3, '{"url":"a","page_score":1}\r\r'),
                                ("f", 4, "\r")], "path STRING, line_no BIGINT, value STRING")
    got = {r.line_no: r.reason for r in parsing.judge_lines(df).collect()}
    # Only one CR is removed; the second is JSON white space after the object.
    assert got == {1: None, 2: "malformed", 3: None, 4: "malformed"}


@pytest.mark.parametrize("depth", [401, 10_000])
def test_deep_nesting_is_accepted(depth):
    for opening, closing in (("[", "]"), ("{a:", "}"), ('{"a":', "}")):
        inner = opening * depth + "1" + closing * depth
        assert judge(f"{{'url':'u','page_score':1,x:{inner}}}") == ("u", 1, None)
        assert judge(f"{{'url':'u','page_score':1,x:{inner}") == (None, None, "malformed")


@pytest.mark.parametrize("text", ["{a:1,}", "{,}", "[1,]", "{a}", "{a:}", "{a:1 b:2}", "{a:[1}}", "{a:{]}", "{a:1]", "{a:[1,,2]}", "{"])
def test_broken_containers(text):
    assert judge(text) == (None, None, "malformed")


@pytest.mark.parametrize(("text", "expected"), [
    ('[{"url":"u","page_score":1}]', ("u", 1, None)),
    (" [ {'URL':'u',Page_Score:'6'} ] // end", ("u", 6, None)),
    ('{"URL":"a","Url":"b","URL":"c","page_score":1}', ("c", 1, None)),
    ("{URL:a,Url:b,URL:c,page_score:1}", ("c", 1, None)),
    ('{"url":null,"URL":"a","page_score":1}', (None, None, "missing_field")),
    ('{"url":"a","URL":"b","PAGE_SCORE":7.5}', (None, None, "bad_type")),
    ('[[{"url":"u","page_score":1}]]', (None, None, "malformed")),
    ('[{"url":"u","page_score":1},1]', (None, None, "malformed")),
    ('[{"url":"u","page_score":1}] x', (None, None, "malformed")),
    ('{"url":"u","page_sc', (None, None, "malformed")), ("", (None, None, "malformed")), ("7", (None, None, "malformed")),
])
def test_repairs(text, expected):
    assert judge_repaired(text) == expected


def test_payloads_are_judged_once_per_row(spark):
    from rivulet.functions.judging import with_verdict_columns

    values = ['{"url":"a","page_score":7}', '{ "page_score" : -2 ,\n"url":"é"}', '{"url":"a","page_score":2147483648}', "{url: b, page_score: '3'}",
              "\x1f5\x1fa", "", None]
    judged = with_verdict_columns(spark.createDataFrame([(v,) for v in values], "value STRING"), "value")
    assert [tuple(r)[1:] for r in judged.collect()] == [judge(v) for v in values]
    valid = judged.where("reason IS NULL")
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("regexp_replace(") == 1 and plan.count("ArrowEvalPython") == 1 and "RLIKE" not in plan
    assert valid.count() == 3

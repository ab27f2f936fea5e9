"""Message jobs checked against brute-force versions computed in plain Python."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from rivulet.functions.payload import judge
from rivulet.plans import messages as M


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _us(ts):
    return int(pd.Timestamp(ts).value // 1000)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def messages(root):
    return _table(root, "review_messages")


def _distinct(messages):
    first = {}
    for r in messages.itertuples(index=False):
        cur = first.get(r.msg_id)
        if cur is None or r.received_at < cur["first_received"]:
            first[r.msg_id] = {"publish_time": r.publish_time, "region": r.region, "value": r.value,
                               "first_received": r.received_at}
    return first


def test_parse_matches_python_judge(spark, root, messages):
    got = {r.msg_id: (r.url, r.page_score, r.reason) for r in M.parse_json_messages(spark, root).collect()}
    expected = {m: judge(v["value"]) for m, v in _distinct(messages).items()}
    assert got == expected


def test_drop_late_rows_brute_force(spark, root, messages):
    rows = list(messages.itertuples(index=False))
    valid = {m for m, v in _distinct(messages).items() if judge(v["value"])[2] is None}
    first = _distinct(messages)
    expected = {}
    for m in valid:
        t = first[m]["first_received"]
        earlier = [r.publish_time for r in rows if r.received_at < t]
        wm = max(earlier) if earlier else None
        start = _us(first[m]["publish_time"]) // 60_000_000 * 60_000_000
        late = wm is not None and start + 120_000_000 <= _us(wm)
        expected[m] = (start, None if wm is None else _us(wm), late)
    got = {r.msg_id: (_us(r.window_start), None if r.watermark is None else _us(r.watermark), r.late)
           for r in M.drop_late_rows(spark, root).collect()}
    assert got == expected


def _nearest_rank(values, p):
    s = sorted(values)
    k = math.ceil(p * len(s) / 100)
    return s[max(k, 1) - 1]


def test_latency_percentiles_brute_force(spark, root, messages):
    groups = defaultdict(list)
    for m, v in _distinct(messages).items():
        hour = _us(v["publish_time"]) // 3_600_000_000
        groups[(v["region"], hour)].append(_us(v["first_received"]) - _us(v["publish_time"]))
    expected = {k: (len(v), _nearest_rank(v, 50) / 1000, _nearest_rank(v, 95) / 1000,
                    _nearest_rank(v, 99) / 1000, max(v) / 1000) for k, v in groups.items()}
    got = {(r.region, _us(r.hour) // 3_600_000_000): (r.messages, r.p50_ms, r.p95_ms, r.p99_ms, r.max_ms)
           for r in M.delivery_latency_percentiles(spark, root).collect()}
    assert got == expected


def test_labels_follow_threshold(spark, root):
    for r in M.label_sentiment(spark, root).collect():
        assert r.sentiment == ("positive" if r.page_score > 5 else "negative")


def test_rows_to_json_round_trips(spark, root):
    from datetime import datetime, timezone
    clock = datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=timezone.utc)
    parsed = {r.msg_id: (r.url, r.page_score) for r in M.parse_json_messages(spark, root).collect()}
    for r in M.rows_to_json(spark, root, clock=clock).collect():
        url, score, reason = judge(r.line)
        assert reason is None and (url, score) == parsed[r.msg_id]
        assert r.line.endswith('"processing_time":"2024-01-01T00:00:00.123Z"}')


def test_top_urls_per_day_brute_force(spark, root, messages):
    counts = defaultdict(int)
    for m, v in _distinct(messages).items():
        url, score, reason = judge(v["value"])
        if reason is None:
            counts[(pd.Timestamp(v["publish_time"]).tz_convert("UTC").date(), url)] += 1
    by_day = defaultdict(list)
    for (day, url), n in counts.items():
        by_day[day].append((-n, url.encode("utf-8"), url))
    expected = {}
    for day, items in by_day.items():
        for rank, (neg, _, url) in enumerate(sorted(items)[:10], start=1):
            expected[(day, rank)] = (url, -neg)
    got = {(r.day, r.rank): (r.url, r.messages) for r in M.top_urls_per_day(spark, root).collect()}
    assert got == expected


def test_approx_distinct_urls_within_bounds(spark, root):
    from pyspark.sql import functions as F

    from rivulet.functions import timeparts as tp

    approx = M.approx_distinct_urls_per_hour(spark, root)
    exact = M._valid(spark, root).groupBy(tp.utc_hour("publish_time").alias("hour")).agg(
        F.count_distinct("url").alias("n"))
    for r in approx.join(exact, "hour").collect():
        if r.n <= 100:
            assert r.approx_urls == r.n
        else:
            assert abs(r.approx_urls - r.n) <= 0.15 * r.n


def test_sliding_windows_do_not_multiply_messages(spark, tmp_path):
    """Messages made up for the test; counts are right, and no message is copied into each of its ten windows before they are counted."""
    start = pd.Timestamp("2026-03-02 10:00", tz="UTC").to_pydatetime()
    minutes = [0, 0, 3, 9, 10, 25, 25, 60]
    rows = [(i, start + pd.Timedelta(minutes=m, seconds=i).to_pytimedelta(), start, None, f'{{"url": "u{i % 2}", "page_score": {i}}}') for i, m in enumerate(minutes)]
    schema = "msg_id BIGINT, publish_time TIMESTAMP, received_at TIMESTAMP, region STRING, value STRING"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "review_messages.parquet"))
    expected = defaultdict(lambda: [0, 0, 0])
    for i, m in enumerate(minutes):
        for first in range(m - 9, m + 1):
            for k, counts in enumerate((True, i > 5, i <= 5)):
                expected[f"u{i % 2}", _us(start) + first * 60_000_000][k] += counts
    found = M.rolling_sentiment_per_url(spark, str(tmp_path))
    micros = found.selectExpr("url", "unix_micros(window_start) AS at", "messages", "positive", "negative").collect()
    assert len(micros) == len(expected)
    assert {(r.url, r["at"]): [r.messages, r.positive, r.negative] for r in micros} == expected
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()

"""Forecasts and anomalies over made-up message histories."""

import datetime as dt

import pytest

from rivulet.plans import messages

FIRST = dt.datetime(2026, 3, 2)


@pytest.fixture
def history(spark, tmp_path):
    """Store messages given as (hours after the first midnight, region, url); returns their folder."""
    def make(rows):
        at = lambda hours: FIRST + dt.timedelta(hours=hours, minutes=5)
        spark.createDataFrame([(i, at(h), at(h), region, f'{{"url": "{url}", "page_score": 8}}') for i, (h, region, url) in enumerate(rows)],
                              "msg_id long, publish_time timestamp, received_at timestamp, region string, value string"
                              ).write.parquet(str(tmp_path / "review_messages.parquet"))
        spark.createDataFrame([("eu", 2, True)], "region string, qps int, enabled boolean").write.parquet(str(tmp_path / "producer_regions.parquet"))
        return str(tmp_path)
    return make


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_forecast_weighs_days_and_ignores_hours_to_come(spark, history, zone):
    """Two days, the second unfinished: hour 3 brings 4 and then 1 messages, hour 20 brings 5 on the first day."""
    folder = history([(0, "eu", "u")] + [(3, "eu", "u")] * 4 + [(20, "eu", "u")] * 5 + [(27, "eu", "u"), (28, None, "u")])
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = messages.forecast_messages_per_region(spark, folder, half_life_days=1).selectExpr(
            "region", "unix_seconds(hour) div 3600 as h", "forecast_messages as f", "hourly_capacity as c").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    midnight = int((FIRST - dt.datetime(1970, 1, 1)).total_seconds()) // 3600 + 48
    found = {(r.region, r.h - midnight): r.f for r in rows}
    assert len(rows) == len(found) == 48 and {r.c for r in rows if r.region} == {7200}
    assert found["eu", 3] == pytest.approx((1 + 4 / 2) / 1.5) and found["eu", 20] == pytest.approx(5)
    assert found["eu", 0] == pytest.approx((0 + 1 / 2) / 1.5) and found[None, 4] == pytest.approx(1 / 1.5) and found["eu", 10] == 0


def test_a_burst_on_a_quiet_page_is_flagged(spark, history):
    folder = history([(h, "eu", "steady") for h in range(100) for _ in range(6)] + [(50, "eu", "quiet")] * 30 + [(7, "eu", "quiet")])
    rows = messages.anomalous_url_activity(spark, folder).collect()
    assert [(r.url, r.messages, r.reason) for r in rows] == [("quiet", 30, "volume")]


def test_distinct_pages_are_exact_for_small_hours(spark, history):
    folder = history([(h, "eu", f"page {n}") for h in range(20) for n in range(100 - h)] * 2)
    assert sorted(r.approx_urls for r in messages.approx_distinct_urls_per_hour(spark, folder).collect()) == [float(n) for n in range(81, 101)]

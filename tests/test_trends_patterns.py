"""Commuting share, remote-work signal, panel fallback and growth."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalstats.operators import patterns, trends

CLEAN_SCHEMA = (
    "sensor_id string, site string, ts timestamp_ntz, passages double, lat double, lon double, "
    "year int, month date, zone int"
)


def _clean(spark, rows):
    full = [
        (s, "site", ts, float(p), 48.85, 2.35, ts.year, dt.date(ts.year, ts.month, 1), 1)
        for s, ts, p in rows
    ]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_commute_share_half(spark):
    monday = dt.datetime(2021, 3, 1)
    rows = [
        ("1", monday.replace(hour=7), 30),
        ("1", monday.replace(hour=19), 20),
        ("1", monday.replace(hour=10), 50),
        ("1", dt.datetime(2021, 7, 5, 8), 500),
        ("1", dt.datetime(2021, 3, 6, 8), 700),
    ]
    got = patterns.commute_share(_clean(spark, rows)).first().asDict()
    assert got == {
        "year": 2021,
        "morning": 30.0,
        "evening": 20.0,
        "other": 50.0,
        "commute": 50.0,
        "total": 100.0,
        "commute_pct": 50.0,
        "other_pct": 50.0,
    }
    overall = patterns.commute_share_overall(patterns.commute_share(_clean(spark, rows))).collect()
    assert [(r["band"], r["passages"], r["pct"]) for r in overall] == [
        ("morning", 30.0, 30.0),
        ("evening", 20.0, 20.0),
        ("commute", 50.0, 50.0),
        ("other", 50.0, 50.0),
    ]


def test_commute_share_local_clock_moves_the_band(spark):
    rows = [("1", dt.datetime(2021, 3, 1, 6, 30), 10)]
    utc = patterns.commute_share(_clean(spark, rows)).first()
    local = patterns.commute_share(_clean(spark, rows), time_zone="Europe/Paris").first()
    assert (utc["morning"], utc["other"]) == (0.0, 10.0)
    assert (local["morning"], local["other"]) == (10.0, 0.0)


def test_remote_work_ratio_and_trend(spark):
    monday, wednesday = dt.datetime(2021, 3, 1, 8), dt.datetime(2021, 3, 3, 8)
    rows = [
        ("1", monday, 180),
        ("1", wednesday, 300),
        ("1", monday.replace(year=2022, day=7), 160),
        ("1", wednesday.replace(year=2022, day=9), 300),
    ]
    ratios = patterns.remote_work_ratio(_clean(spark, rows))
    by_year = {r["year"]: r for r in ratios.collect()}
    assert by_year[2021]["per_day_ratio"] == pytest.approx(0.9)
    assert by_year[2022]["per_day_ratio"] == pytest.approx(0.8)
    trend = patterns.remote_work_trend(ratios).first()
    assert trend["pct_change"] == pytest.approx(-11.111111, rel=1e-6)
    assert trend["verdict"] == "probable"


def test_remote_work_trend_empty(spark):
    empty = patterns.remote_work_ratio(_clean(spark, []))
    assert patterns.remote_work_trend(empty).count() == 0


def test_panel_falls_back_to_later_period(spark):
    rows = [("A", dt.datetime(y, 5, 5, 12), 1) for y in range(2019, 2025)] + [
        ("B", dt.datetime(2018, 5, 5, 12), 1)
    ]
    panel = trends.panel_with_fallback(_clean(spark, rows)).collect()
    assert [(r["sensor_id"], r["period"]) for r in panel] == [("A", "2019-2024")]


def test_panel_first_period_and_empty(spark):
    rows = [("A", dt.datetime(y, 5, 5, 12), 1) for y in range(2018, 2025)] + [
        ("B", dt.datetime(y, 5, 5, 12), 1) for y in range(2019, 2025)
    ]
    panel = trends.panel_with_fallback(_clean(spark, rows)).collect()
    assert [(r["sensor_id"], r["period"]) for r in panel] == [("A", "2018-2024")]
    none = trends.panel_with_fallback(_clean(spark, [("C", dt.datetime(2020, 1, 1), 1)]))
    assert none.count() == 0
    coverage = trends.panel_coverage(_clean(spark, [("C", dt.datetime(2020, 1, 1), 1)]), none).first()
    assert (coverage["panel_sensors"], coverage["panel_rows"], coverage["period"]) == (0, 0, None)


def test_index_and_growth(spark):
    annual = spark.createDataFrame([(2018, 100.0), (2019, 110.0), (2020, 121.0)], "year int, passages double")
    index = trends.base100_index(annual)
    assert [round(r["index"], 9) for r in index.orderBy("year").collect()] == [100.0, 110.0, 121.0]
    summary = trends.growth_summary(index).first()
    assert summary["final_index"] == pytest.approx(121.0)
    assert summary["total_growth"] == pytest.approx(21.0)
    assert summary["compound_rate"] == pytest.approx(10.0)


def test_growth_single_year_and_zero_base(spark):
    one = trends.base100_index(spark.createDataFrame([(2018, 50.0)], "year int, passages double"))
    assert trends.growth_summary(one).first()["compound_rate"] is None
    zero = trends.base100_index(spark.createDataFrame([(2018, 0.0), (2019, 5.0)], "year int, passages double"))
    assert [r["index"] for r in zero.collect()] == [None, None]


def test_top_zones_share_before_cut(spark):
    rows = [("1", dt.datetime(2021, 1, 1), 10)]
    base = _clean(spark, rows)
    more = base.unionByName(base.withColumn("zone", base["zone"] + 1).withColumn("passages", base["passages"] * 3))
    top = trends.top_zones(more, k=1).collect()
    assert [(r["rank"], r["zone"], r["pct"]) for r in top] == [(1, 2, 75.0)]


def test_hourly_profile_on_both_clocks(spark):
    rows = [
        # New Year's Eve 23:00 UTC is already the next year, a Friday, on the Paris clock.
        ("1", dt.datetime(2020, 12, 31, 23), 10),
        ("2", dt.datetime(2020, 12, 31, 23), 20),
        # After the spring clock change Paris is two hours ahead.
        ("1", dt.datetime(2021, 3, 28, 1), 5),
    ]
    got = {
        (r["clock"], r["year"], r["weekday"], r["hour"]): (r["n_readings"], r["passages"], r["mean_passages"])
        for r in patterns.hourly_profile(_clean(spark, rows)).collect()
    }
    assert got == {
        ("utc", 2020, 3, 23): (2, 30.0, 15.0),
        ("local", 2021, 4, 0): (2, 30.0, 15.0),
        ("utc", 2021, 6, 1): (1, 5.0, 5.0),
        ("local", 2021, 6, 3): (1, 5.0, 5.0),
    }

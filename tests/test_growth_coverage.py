"""Growth by matched counters, hourly coverage, weekday profiles by zone and the log count range."""

from __future__ import annotations

import datetime as dt
import math

from pedalstats.operators import patterns, trends

SCHEMA = "sensor_id string, ts timestamp_ntz, passages double, year int, month date, zone int"


def _clean(spark, rows):
    full = [(s, t, p, t.year, dt.date(t.year, t.month, 1), z) for s, t, p, z in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_growth_splits_into_matched_added_and_removed(spark):
    rows = [
        ("a", dt.datetime(2018, 1, 5), 10.0, 1),
        ("a", dt.datetime(2018, 2, 5), 4.0, 1),  # no February a year later: removed
        ("a", dt.datetime(2019, 1, 9), 15.0, 1),
        ("b", dt.datetime(2019, 1, 9), 6.0, 1),  # new counter: added
        ("b", dt.datetime(2017, 1, 9), 100.0, 1),  # outside the listed years
    ]
    got = [tuple(r) for r in trends.growth_decomposition(_clean(spark, rows), (2018, 2019, 2020)).orderBy("year").collect()]
    assert got == [(2019, 14.0, 21.0, 5.0, 6.0, -4.0, 1.5), (2020, 21.0, 0.0, 0.0, 0.0, -21.0, None)]


def test_growth_without_readings(spark):
    got = trends.growth_decomposition(_clean(spark, []), (2018, 2019)).collect()
    assert [tuple(r) for r in got] == [(2019, 0.0, 0.0, 0.0, 0.0, 0.0, None)]


def test_coverage_counts_hours_once_and_gaps_to_the_ends_of_the_year(spark):
    rows = [
        ("a", dt.datetime(2020, 1, 1, 2), 0.0, 1),
        ("a", dt.datetime(2020, 1, 1, 2, 30), 3.0, 1),
        ("a", dt.datetime(2020, 12, 31, 20), 1.0, 1),
        ("b", dt.datetime(2021, 12, 31, 23), 1.0, 1),
    ]
    got = {r["sensor_id"]: tuple(r)[1:] for r in trends.sensor_hour_coverage(_clean(spark, rows)).collect()}
    assert got["a"] == (2020, 2, 8784, 100 * 2 / 8784, 8780 - 2 - 1)
    assert got["b"] == (2021, 1, 8760, 100 / 8760, 8759)


def test_profile_by_zone_on_both_clocks(spark):
    rows = [("a", dt.datetime(2021, 7, 4, 23, 15), 3.0, 1), ("a", dt.datetime(2021, 7, 5, 8), 9.0, 1), ("b", dt.datetime(2021, 7, 5, 8), 0.0, 2)]
    got = sorted(tuple(r[c] for c in ("clock", "zone", "weekday", "hour", "n_rows", "pct")) for r in patterns.weekday_hour_by_zone(_clean(spark, rows)).collect())
    assert got == [
        ("Europe/Paris", 1, 0, 1, 1, 25.0), ("Europe/Paris", 1, 0, 10, 1, 75.0), ("Europe/Paris", 2, 0, 10, 1, None),
        ("UTC", 1, 0, 8, 1, 75.0), ("UTC", 1, 6, 23, 1, 25.0), ("UTC", 2, 0, 8, 1, None),
    ]

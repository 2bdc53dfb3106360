"""Flattening stored replies, choosing among retries, failures, completeness and the count join."""

from __future__ import annotations

import datetime as dt
import json

from pedalstats.operators import weather

RESPONSE_SCHEMA = (
    "response_id long, site_name string, year int, lat double, lon double, variable string, "
    "status int, body string, fetched_at timestamp"
)


def _reply(times, name, values):
    return json.dumps({"hourly": {"time": times, name: values}})


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_flatten_stops_at_shorter_array_and_skips_unusable(spark):
    t = ["2021-06-01T00:00", "2021-06-01T01:00", "2021-06-01T02:00"]
    fetched = dt.datetime(2025, 1, 1)
    rows = [
        (1, "S", 2021, 1.0, 2.0, "apparent_temperature", 200, _reply(t, "apparent_temperature", [1.5, None]), fetched),
        (2, "S", 2021, 1.0, 2.0, "precipitation", 200, json.dumps({"latitude": 1.0}), fetched),
        (3, "S", 2021, 1.0, 2.0, "cloudcover", 429, _reply(t, "cloudcover", [1, 2, 3]), fetched),
    ]
    got = weather.weather_hourly(_responses(spark, rows)).orderBy("ts").collect()
    assert [(r["variable"], r["ts"], r["value"]) for r in got] == [
        ("apparent_temperature", dt.datetime(2021, 6, 1, 0, 0), 1.5),
        ("apparent_temperature", dt.datetime(2021, 6, 1, 1, 0), None),
    ]


def test_latest_reply_wins_and_cloud_cover_spelling(spark):
    t = ["2023-01-01T00:00"]
    rows = [
        (1, "S", 2023, 1.0, 2.0, "cloudcover", 200, _reply(t, "cloud_cover", [10]), dt.datetime(2025, 1, 1)),
        (2, "S", 2023, 1.0, 2.0, "cloudcover", 200, _reply(t, "cloud_cover", [20]), dt.datetime(2025, 1, 2)),
        (4, "S", 2023, 1.0, 2.0, "cloudcover", 200, _reply(t, "cloud_cover", [40]), dt.datetime(2025, 1, 3)),
        (3, "S", 2023, 1.0, 2.0, "cloudcover", 200, _reply(t, "cloud_cover", [30]), dt.datetime(2025, 1, 3)),
    ]
    got = weather.weather_hourly(_responses(spark, rows)).collect()
    assert [r["value"] for r in got] == [40.0]


def test_failure_reasons(spark):
    t = ["2021-01-01T00:00"]
    rows = [
        (1, "A", 2021, 1.0, 2.0, "precipitation", 429, '{"error":true}', dt.datetime(2025, 1, 1)),
        (2, "A", 2021, 1.0, 2.0, "precipitation", None, None, dt.datetime(2025, 1, 1)),
        (3, "B", 2021, 1.0, 2.0, "precipitation", 200, '{"error":true,"reason":"x"}', dt.datetime(2025, 1, 1)),
        (4, "C", 2021, 1.0, 2.0, "precipitation", 200, _reply(t, "precipitation", [0.1]), dt.datetime(2025, 1, 1)),
        (5, "Z", 2021, 1.0, 2.0, "precipitation", 429, None, dt.datetime(2025, 1, 1)),
    ]
    requests = spark.createDataFrame(
        [(2021, s, "precipitation") for s in ["A", "B", "C", "D"]], "year int, site string, variable string"
    )
    got = sorted(tuple(r) for r in weather.weather_failures(requests, _responses(spark, rows)).collect())
    assert got == [
        (2021, "A", "precipitation", "failed", 2),
        (2021, "B", "precipitation", "no_data", 1),
        (2021, "D", "precipitation", "not_fetched", 0),
    ]


def test_completeness_with_and_without_roster(spark):
    hours = spark.range(0, 366 * 24).selectExpr(
        "'S1' AS site", "2020 AS year", "'precipitation' AS variable",
        "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, CAST(id AS INT)) AS ts", "0.0 AS value",
    )
    plain = weather.hourly_completeness(hours).first()
    assert (plain["n_sites"], plain["actual"], plain["expected"], plain["ok"]) == (1, 8784, 8784, True)
    roster = spark.createDataFrame([(2020, "S1"), (2020, "S2"), (2021, "S1")], "year int, site string")
    got = {(r["variable"], r["year"]): r for r in weather.hourly_completeness(hours, roster, ["precipitation"]).collect()}
    assert (got[("precipitation", 2020)]["actual"], got[("precipitation", 2020)]["expected"]) == (8784, 17568)
    assert got[("precipitation", 2020)]["ok"] is False
    assert (got[("precipitation", 2021)]["actual"], got[("precipitation", 2021)]["ok"]) == (0, False)


def test_join_on_exact_hour_multiplies_repeated_keys(spark):
    eight = dt.datetime(2021, 6, 1, 8, 0)
    readings = spark.createDataFrame(
        [("1", "S", eight, 5.0, 1), ("1", "S", eight.replace(minute=15), 6.0, 1)],
        "sensor_id string, site string, ts timestamp_ntz, passages double, zone int",
    )
    hourly = spark.createDataFrame(
        [
            ("S", "apparent_temperature", eight, 10.0),
            ("S", "apparent_temperature", eight, 11.0),
            ("S", "precipitation", eight, 0.0),
            ("S", "cloudcover", eight, 50.0),
        ],
        "site string, variable string, ts timestamp_ntz, value double",
    )
    got = weather.counts_with_weather(readings, hourly).collect()
    assert sorted((r["ts"], r["temperature"]) for r in got) == [(eight, 10.0), (eight, 11.0)]


def test_monthly_means_keep_null_district(spark):
    rows = spark.createDataFrame(
        [
            ("S", None, 1.0, 2.0, dt.datetime(2021, 1, 1, 0), "precipitation_mm", 1.0),
            ("S", None, 1.0, 2.0, dt.datetime(2021, 1, 1, 1), "precipitation_mm", None),
            ("T", "A", 1.0, 2.0, dt.datetime(2021, 1, 1, 1), "precipitation_mm", 3.0),
        ],
        "site string, zone_label string, lat double, lon double, ts timestamp_ntz, measure_name string, value double",
    )
    got = sorted(
        (r["zone_label"] or "", r["label"], r["mean_value"], r["n_rows"]) for r in weather.monthly_zone_weather(rows).collect()
    )
    assert got == [("", "2021-01", 1.0, 2), ("A", "2021-01", 3.0, 1)]


def test_request_coverage_counts_sites_and_readings(spark):
    readings = spark.createDataFrame(
        [
            ("A", dt.datetime(2021, 1, 1, 0), 3.0),
            ("A", dt.datetime(2021, 1, 1, 1), None),
            ("A", None, 5.0),
            ("B", dt.datetime(2021, 5, 1, 0), 1.0),
            ("A", dt.datetime(2022, 5, 1, 0), 1.0),
        ],
        "site string, ts timestamp_ntz, passages double",
    )
    t = ["2021-01-01T00:00"]
    fetched = dt.datetime(2025, 1, 1)
    responses = _responses(
        spark,
        [
            # A failed try and a later usable one for A in 2021; B only gets an error.
            (1, "A", 2021, 1.0, 2.0, "precipitation", 500, None, fetched),
            (2, "A", 2021, 1.0, 2.0, "precipitation", 200, _reply(t, "precipitation", [0.1]), fetched),
            (3, "B", 2021, 1.0, 2.0, "precipitation", 200, json.dumps({"error": True}), fetched),
            (4, "A", 2022, 1.0, 2.0, "precipitation", 200, _reply(t, "precipitation", [0.0]), fetched),
            (5, "C", 2021, 1.0, 2.0, "precipitation", 200, _reply(t, "precipitation", [0.0]), fetched),
        ],
    )
    got = {
        (r["year"], r["variable"]): (r["n_sites"], r["n_sites_covered"], r["n_readings"], r["n_readings_covered"])
        for r in weather.weather_request_coverage(readings, responses, ["precipitation", "cloudcover"]).collect()
    }
    assert got == {
        (2021, "precipitation"): (2, 1, 3, 2),
        (2021, "cloudcover"): (2, 0, 3, 0),
        (2022, "precipitation"): (1, 1, 1, 1),
        (2022, "cloudcover"): (1, 0, 1, 0),
    }

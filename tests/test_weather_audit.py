"""Exported weather read back and audited, reply windows, and traffic by weather band."""

from __future__ import annotations

import datetime as dt
import json

from pedalstats.operators import weather

# Site names made up to hold everything that a CSV file could spoil.
NAMES = [" outer ", 'a "b"', "back\\slash", 'end\\"', "line\nbreak", "cr\r\nlf", "x,y;z", "", None, "#hash", '"']


def test_export_keeps_names(spark, tmp_path):
    hour = dt.datetime(2021, 1, 1)
    rows = [(n, 2021, "precipitation", 1.5, 2.5, hour, None if i % 2 else 0.1 * i) for i, n in enumerate(NAMES)]
    hourly = spark.createDataFrame(rows, "site string, year int, variable string, lat double, lon double, ts timestamp_ntz, value double")
    exported = weather.weather_export_rows(hourly)
    read = weather.read_weather_export(spark, weather.write_weather_export(exported, str(tmp_path / "csv")))
    assert weather.export_differences(exported, read).collect() == []
    assert read.count() == len(NAMES)
    assert [r["surplus"] for r in weather.export_differences(exported, read.where("site <> 'back\\\\slash'")).collect()] != []


def test_differences_count_copies_and_nulls(spark):
    schema = "site string, zone_label string, lat double, lon double, ts timestamp_ntz, measure_name string, value double"
    t = dt.datetime(2021, 1, 1)
    same = [("A", None, 1.0, 2.0, t + dt.timedelta(hours=h), "m", float(h)) for h in range(3000)]
    one, other, swapped = ("B", None, 1.0, None, t, "m", 1.0), ("B", None, None, 1.0, t, "m", 1.0), ("B", None, 1.0, 0.0, None, "m", -0.0)
    written = spark.createDataFrame([*same, one, one, one, swapped], schema)
    read = spark.createDataFrame([*same[::-1], one, other, (*swapped[:6], 0.0)], schema)
    got = {tuple(r) for r in weather.export_differences(written, read).collect()}
    assert got == {(*one, 2), (*other, -1)}
    assert weather.export_differences(written, written).count() == 0


def test_audit_against_site_list(spark):
    t = dt.datetime(2021, 1, 1)
    listed = spark.createDataFrame([("A ", t), ("A", t), ("B", t), ("C", None)], "site string, ts timestamp_ntz")
    rows = [("A", t, "precipitation_mm", None), ("Z", t, "precipitation_mm", 1.0), ("A", dt.datetime(2022, 1, 1), "cloudcover_pct", 1.0), ("A", None, "cloudcover_pct", 1.0)]
    exported = spark.createDataFrame(rows, "site string, ts timestamp_ntz, measure_name string, value double")
    got = {(r["measure_name"], r["year"]): tuple(r)[2:] for r in weather.audit_export(exported, listed).collect()}
    assert len(got) == 6
    assert got["precipitation_mm", 2021] == (2, 2 * 8760, 2, False, 1, 1, 1)
    assert got["cloudcover_pct", 2021] == (2, 2 * 8760, 0, False, 2, 0, 0)
    assert got["cloudcover_pct", 2022] == (0, 0, 1, False, 0, 1, 0)
    assert got["precipitation_mm", 2022] == (0, 0, 0, True, 0, 0, 0)


def test_reply_windows(spark):
    hours = [(dt.datetime(2021, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(8760)]
    fetched = dt.datetime(2025, 1, 1)

    def reply(number, times, zone="Europe/Paris", status=200):
        body = json.dumps({"timezone": zone, "hourly": {"time": times, "precipitation": [0.0]}})
        return (number, "S", 2021, 1.0, 2.0, "precipitation", status, body, fetched)

    rows = [
        reply(1, hours[::-1] + hours[:3]),
        reply(2, hours, "GMT"),
        reply(3, hours[2:] + ["2022-01-01T00:00", "2021-05-05T10:30", "junk"], None),
        reply(4, ["junk"]),
        reply(5, hours, status=429),
    ]
    responses = spark.createDataFrame(
        rows, "response_id long, site_name string, year int, lat double, lon double, variable string, status int, body string, fetched_at timestamp"
    )
    got = {r["response_id"]: tuple(r)[4:] for r in weather.weather_reply_windows(responses).collect()}
    first, last = dt.datetime(2021, 1, 1), dt.datetime(2021, 12, 31, 23)
    assert got == {
        1: ("Europe/Paris", first, last, 0, 0, True),
        2: ("GMT", first, last, 0, 0, False),
        3: (None, dt.datetime(2021, 1, 1, 2), dt.datetime(2022, 1, 1), 2, 2, False),
        4: ("Europe/Paris", None, None, 8760, 0, False),
    }


def test_weather_bands_compare_with_the_usual_level(spark):
    days = [dt.datetime(2021, 3, d, 8) for d in (1, 2, 6)]  # Monday, Tuesday, Saturday
    rows = [("a", days[0], 30.0, -0.1, 0.0), ("a", days[1], 10.0, 5.0, 0.2), ("a", days[2], 7.0, 5.0, 0.2)]
    joined = spark.createDataFrame(rows, "sensor_id string, ts timestamp_ntz, passages double, temperature double, precipitation double")
    got = sorted(tuple(r) for r in weather.weather_response_bands(joined).collect())
    assert got == [(-5, 0, 1, 30.0, 20.0, 1.5), (5, 1, 2, 17.0, 27.0, 17.0 / 27.0)]

"""Tiny input tables for tests of whole jobs, with results that can be worked out by hand.

All counters, counts and weather are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

COUNTS = (
    "sensor_id string, site_name string, hourly_count string, reading_time string, install_date string, "
    "photo_url string, coordinates string, extra_fields string, source_file string"
)
FILES = "file_name string, header_line string, modified_at timestamp"
REPLIES = (
    "response_id long, site_name string, year int, lat double, lon double, variable string, "
    "status int, body string, fetched_at timestamp"
)
HEADERS = {
    "2018-a.csv": "Counter id;Counter name;Hourly count;Count date and time;Installation date;Photo link;Geographic coordinates",
    "2019-b.csv": '"Counter name","Counter id","Count date and time","Hourly count","Photo link","Geographic coordinates"',
}
SQUARE = "[[[2.40,48.82],[2.44,48.82],[2.44,48.86],[2.40,48.86],[2.40,48.82]]]"
EAST, CENTRE = "48.84,2.42", "48.86,2.34"


def line(sensor, site, count, time, position, file="2018-a.csv", installed=None, extra=None):
    return sensor, site, count, time, installed, None, position, extra, file


def reply(number, site, year, variable, times, values):
    body = json.dumps({"hourly": {"time": times, variable: values}})
    return number, site, year, 48.84 if site == "East" else 48.86, 2.42 if site == "East" else 2.34, variable, 200, body, dt.datetime(2025, 1, 1)


def write(spark, folder, lines, replies):
    """The five input tables in ``folder``; returns the folder as text."""
    tables = {
        "count_rows": (lines, COUNTS),
        "source_files": ([(n, h, dt.datetime(2025, 1, 1)) for n, h in HEADERS.items()], FILES),
        "weather_responses": (replies, REPLIES),
        "zone_centroids": ([(1, 48.86, 2.34), (12, 48.84, 2.42)], "zone int, lat double, lon double"),
        "zone_shapes": ([(1, "12th district", "Polygon", SQUARE)], "feature_id long, district_label string, geometry_type string, coordinates string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def traffic(spark, folder):
    """One counter with a reading in every year, one renamed and short-lived, and unusable lines."""
    late = [line("12", "East", str(10 * (y - 2017)), f"{y}-03-06T08:00:00Z", EAST, "2019-b.csv", "2017-01-01") for y in range(2019, 2025)]
    lines = [
        line("12", "East", "10", "2018-03-06T09:00:00+01:00", EAST, installed="2017-01-01"),
        line("1", "Centre", "5", "2018-03-06T08:00:00Z", CENTRE),
        line("1", "Centre", "-4", "2018-03-06T09:00:00Z", CENTRE),
        line("1", "Centre", "nan", "soon", CENTRE),
        line("1", "Centre", "6", "2018-03-06T10:00:00Z", CENTRE, extra="x"),
        line("9", None, "nan", "2018-01-01T12:00:00Z", None),
        *late,
        line("1", "Totem Centre", "15", "2019-04-01T08:00:00Z", CENTRE, "2019-b.csv"),
    ]
    hours = ["2018-01-01T00:00", "2018-01-01T01:00"]
    replies = [
        reply(1, "East", 2018, "apparent_temperature", hours, [1.0, 3.0]),
        reply(2, "Centre", 2018, "apparent_temperature", hours, [7.0, None]),
        reply(3, "Elsewhere", 2018, "apparent_temperature", hours, [50.0, 50.0]),
    ]
    return write(spark, folder, lines, replies)

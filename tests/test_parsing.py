"""Text typing rules: counts, UTC and local clocks, coordinates, labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pedalstats.functions import parsing


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_counts_as_numbers(spark):
    values = ["12", "3.0", "0", "-1", "nan", "1d", "", "NA", "x", None]
    got = _one_column(spark, values, lambda c: parsing.parse_number(c, allow_exponent=False))
    assert got == [12.0, 3.0, 0.0, -1.0, None, None, None, None, None, None]
    assert [v for v in got if v is not None and v >= 0] == [12.0, 3.0, 0.0]
    assert [v for v in got if v is not None and v > 0] == [12.0, 3.0]


def test_scientific_numbers_when_allowed(spark):
    got = _one_column(spark, ["4.885e+01", "1e3", "e3"], parsing.parse_number)
    assert got == [48.85, 1000.0, None]


def test_utc_clock(spark):
    values = [
        "2021-01-01T00:00:00+01:00",
        "2024-12-21T16:00:00Z",
        "2023-04-18T10:00:00",
        "2021-06-01T08:00:00-02:30",
        "08:00",
        "31/12/2021 08:00",
        "2021-02-30T10:00:00",
        "n/a",
        None,
    ]
    got = _one_column(spark, values, parsing.parse_ts_utc)
    assert got == [
        dt.datetime(2020, 12, 31, 23, 0),
        dt.datetime(2024, 12, 21, 16, 0),
        dt.datetime(2023, 4, 18, 10, 0),
        dt.datetime(2021, 6, 1, 10, 30),
        None,
        None,
        None,
        None,
        None,
    ]


def test_local_clock_and_clock_changes(spark):
    values = [
        "2021-06-01T06:00:00Z",
        "2021-03-28 02:30",
        "2021-10-31 02:30",
        "2021-10-31T02:30:00+01:00",
        "2021-10-31T01:59:00",
        "2021-10-31T03:00:00",
        "2021-01-15T10:00:00",
        "08:00",
    ]
    got = _one_column(spark, values, parsing.parse_ts_local)
    assert got == [
        dt.datetime(2021, 6, 1, 8, 0),
        dt.datetime(2021, 3, 28, 3, 0),
        None,
        dt.datetime(2021, 10, 31, 2, 30),
        dt.datetime(2021, 10, 31, 1, 59),
        dt.datetime(2021, 10, 31, 3, 0),
        dt.datetime(2021, 1, 15, 10, 0),
        None,
    ]


def test_offset_detection(spark):
    values = ["2021-01-01T00:00:00+01:00", "2021-06-01T06:00:00Z", "2021-06-01T06:00:00", "08:00"]
    assert _one_column(spark, values, parsing.has_utc_offset) == [True, True, False, False]


def test_canonical_coordinates(spark):
    values = ["4.885e+01,2.35e+00", "48.85", "x,2.35", "48,85;2,35", "48.846218,2.403975", None]
    got = _one_column(spark, values, parsing.canonical_coordinates)
    assert got == ["48.85,2.35", None, None, None, "48.846218,2.403975", None]


def test_split_coordinates_needs_both_halves(spark):
    df = spark.createDataFrame([("48.85,2.35",), ("48.85,x",), ("4.8e+01,2.3e+00",)], "s string")
    lat, lon = parsing.split_coordinates("s")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(48.85, 2.35), (None, None), (48.0, 2.3)]


def test_plain_decimal_text_has_no_exponent(spark):
    df = spark.createDataFrame([(48.85,), (1e-07,), (48.0,)], "x double")
    got = [r[0] for r in df.select(parsing.plain_decimal_text("x")).collect()]
    assert got == ["48.85", "0.0000001", "48.0"]


def test_first_number_of_a_label(spark):
    got = _one_column(spark, ["3rd district", "Zone 10", "no number", None], parsing.extract_number)
    assert got == [3, 10, None, None]


def test_malformed_offsets_and_line_breaks_are_invalid(spark):
    from pedalstats.functions.parsing import parse_number, parse_ts_utc

    texts = ["2021-05-01T08:00:00+99:99", "2021-05-01T08:00:00+02:00\n", "2021-05-01T08:00:00+02:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(parse_ts_utc("t").cast("string")).collect()]
    assert got == [None, None, "2021-05-01 06:00:00"]
    assert spark.createDataFrame([("12\n",)], "t string").select(parse_number("t")).first()[0] is None


def test_skipped_hour_does_not_depend_on_the_session_zone(spark):
    from pedalstats.functions.parsing import parse_ts_local

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Athens")
        rows = spark.createDataFrame([("2021-03-28T02:15:30",)], "t string")
        assert rows.select(parse_ts_local("t").cast("string")).first()[0] == "2021-03-28 03:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

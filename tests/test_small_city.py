"""Jobs over tiny tables (``small_city.traffic``), each with its worked-out result."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import math
from pathlib import Path

import pytest

import small_city
from pedalstats.plans import jobs
from pedalstats.sources import store

MARCH = {y: dt.date(y, 3, 1) for y in range(2018, 2025)}
APRIL = dt.date(2019, 4, 1)
#: Passages of the counter that reads in every year.
YEARLY = {y: 10.0 * (y - 2017) for y in range(2018, 2025)}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    return small_city.traffic(spark, tmp_path_factory.mktemp("city"))


@pytest.fixture
def run_dir(monkeypatch, tmp_path):
    """Stored outputs of a job go to a folder that the test can read."""
    monkeypatch.setattr(store, "new_run_dir", lambda spark, job: f"{tmp_path}/{job}")
    return tmp_path


def rows(df, *columns):
    """Rows as tuples, in the order of their text."""
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def near(expected):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in expected]


def test_table_shape(spark, city):
    assert rows(jobs.table_shape(spark, city)) == [("2018-a.csv", 6, 9), ("2019-b.csv", 7, 9), (None, 13, 9)]


def test_measure_summary(spark, city):
    assert rows(jobs.measure_summary(spark, city)) == [(10, 296.0, 29.6, 25.0, 70.0, -4.0)]


def test_distinct_counts(spark, city):
    assert rows(jobs.distinct_counts(spark, city)) == [(3, 3)]


def test_rows_per_year(spark, city):
    assert rows(jobs.rows_per_year(spark, city)) == [(2018, 2), (2019, 2), *((y, 1) for y in range(2020, 2025))]


def test_year_coverage(spark, city):
    valid = 100 * 11 / 12
    expected = [(2018, 4, 400 / 11, valid), (2019, 2, 200 / 11, valid), *((y, 1, 100 / 11, valid) for y in range(2020, 2025))]
    assert rows(jobs.year_coverage(spark, city)) == near(expected)


def test_time_span_and_summary(spark, city):
    first, last = dt.datetime(2018, 3, 6, 8), dt.datetime(2024, 3, 6, 8)
    assert rows(jobs.time_span(spark, city)) == [(first, last, 6 * 365 + 2)]
    assert rows(jobs.clean_summary(spark, city)) == [(9, first, last, 2018, 2024, [1, 12], 300.0)]


def test_top_sites(spark, city):
    got = [tuple(r) for r in jobs.top_sites(spark, city).orderBy("rank").collect()]
    assert got == near([(1, "East", 7, 700 / 12), (2, "Centre", 3, 25.0), (3, "Totem Centre", 1, 100 / 12)])


def test_preview_rows(spark, city):
    got = [(r["sensor_id"], r["hourly_count"]) for r in jobs.preview_rows(spark, city).collect()]
    assert got == [("1", "5"), ("1", "-4"), ("1", "nan"), ("12", "10"), ("9", "nan")]


def test_reconciliations(spark, city):
    assert rows(jobs.reconcile_row_counts(spark, city)) == [(12, 12, True)]
    nulls = {r["column_name"]: tuple(r)[1:] for r in jobs.reconcile_null_counts(spark, city).collect()}
    # The second file has no installation dates, whatever its lines hold there.
    expected = {"sensor_id": 0, "site_name": 1, "hourly_count": 0, "reading_time": 0, "install_date": 11, "photo_url": 12, "coordinates": 1, "source_file": 0}
    assert nulls == {c: (n, n, True, True) for c, n in expected.items()}


def test_missing_values(spark, city):
    assert rows(jobs.co_missingness(spark, city)) == [(True, 1)]
    assert rows(jobs.null_delta(spark, city)) == [
        ("coordinates", "coordinates", 0, 0, 0), ("hourly_count", "passages", 0, 1, 1), ("reading_time", "ts", 0, 1, 1),
    ]


def test_cleaned_readings_and_their_funnel(spark, city, run_dir):
    got = rows(jobs.clean_counts(spark, city), "sensor_id", "ts", "passages", "zone")
    assert len(got) == 9 and got[0] == ("1", dt.datetime(2018, 3, 6, 8), 5.0, 1)
    funnel = [(1, "valid_time", 12, 11, 1), (2, "valid_count", 11, 10, 1), (3, "non_negative", 10, 9, 1), (4, "valid_coordinates", 9, 9, 0)]
    assert rows(spark.read.parquet(f"{run_dir}/clean_counts/filter_funnel")) == funnel
    assert rows(jobs.filter_funnel(spark, city)) == funnel


def test_funnel_of_no_lines(spark, tmp_path, run_dir):
    empty = small_city.write(spark, tmp_path / "empty", [], [])
    assert jobs.clean_counts(spark, empty).count() == 0
    assert {r["rows_in"] for r in spark.read.parquet(f"{run_dir}/clean_counts/filter_funnel").collect()} == {0}
    assert jobs.traffic_study(spark, empty).count() == jobs.consolidate_history(spark, empty).count() == 0


def test_distinct_months_in_order(spark, city):
    got = [tuple(r) for r in jobs.distinct_months(spark, city).collect()]
    months = [(MARCH[2018], 2), (MARCH[2019], 1), (APRIL, 1), *((MARCH[y], 1) for y in range(2020, 2025))]
    assert got == [(m, m.strftime("%Y-%m"), n) for m, n in months]


def test_sensor_renames(spark, city):
    assert rows(jobs.sensor_renames(spark, city)) == [("1", "Centre", 2018, 2018, 1, 2), ("1", "Totem Centre", 2019, 2019, 1, 2)]


def test_panel(spark, city):
    assert rows(jobs.constant_panel(spark, city)) == [("12", 7)]
    assert rows(jobs.panel_with_fallback(spark, city)) == [("12", "2018-2024")]
    assert rows(jobs.panel_readings(spark, city), "year", "passages") == list(YEARLY.items())
    assert rows(jobs.panel_coverage(spark, city)) == near([(2, 1, 9, 7, 700 / 9, "2018-2024")])
    assert rows(jobs.panel_annual_totals(spark, city)) == list(YEARLY.items())
    assert rows(jobs.panel_value_range(spark, city)) == [(2018, 2024, 10.0, 70.0)]
    assert rows(jobs.base100_index(spark, city), "year", "index") == near([(y, 10 * p) for y, p in YEARLY.items()])
    assert rows(jobs.growth_summary(spark, city)) == near([(2018, 2024, 7, 700.0, 600.0, 100 * (7 ** (1 / 6) - 1))])


def test_panel_is_chosen_without_gathering_counters(spark, city):
    plan = jobs.panel_with_fallback(spark, city)._jdf.queryExecution().executedPlan().toString()
    # The only single partition holds the first period that any counter fits, after partial aggregation.
    assert "Window" not in plan and plan.count("SinglePartition") == 1


def test_monthly_tables(spark, city):
    zone_12 = [(MARCH[y], 12, p) for y, p in YEARLY.items()]
    zone_1 = [(MARCH[2018], 1, 5.0), (APRIL, 1, 15.0)]
    assert rows(jobs.monthly_zone_totals(spark, city)) == sorted(zone_12 + zone_1, key=repr)
    totals = {**{MARCH[y]: p for y, p in YEARLY.items()}, APRIL: 15.0, MARCH[2018]: 15.0}
    assert dict(rows(jobs.monthly_totals(spark, city), "month", "passages")) == totals
    panel = {m: 0.0 if m == APRIL else YEARLY[m.year] for m in totals}
    assert rows(jobs.panel_vs_all_monthly(spark, city)) == sorted(((m, totals[m], panel[m]) for m in totals), key=repr)
    assert rows(jobs.top_zones(spark, city)) == near([(1, 12, 280.0, 280 / 3), (2, 1, 20.0, 20 / 3)])
    series = [(m, z, 1 if z == 12 else 2, p) for m, z, p in zone_12 + zone_1]
    assert rows(jobs.top_zone_series(spark, city)) == sorted(series, key=repr)


def test_traffic_study(spark, city, run_dir):
    got = {r["year"]: tuple(r)[1:] for r in jobs.traffic_study(spark, city).collect()}
    # 6 March is a Tuesday in 2018, a Friday in 2020 and on a weekend in 2021 and 2022; 1 April 2019 is a Monday.
    assert got[2018] == near([(2, 15.0, 100.0, 0.0, 100.0)])[0]
    assert got[2019] == near([(2, 35.0, 100.0, (15 / 2) / (20 / 3), 200.0)])[0]
    assert got[2020] == near([(1, 30.0, 100.0, None, 300.0)])[0]
    assert got[2021] == near([(1, 40.0, None, None, 400.0)])[0]
    assert len(got) == 7
    stored = {p.name for p in (run_dir / "traffic_study").iterdir()}
    assert {"filter_funnel", "clean_counts", "monthly_totals", "top_zones", "panel", "panel_coverage", "growth_summary", "commute_share", "remote_work_trend"} <= stored


def test_weather_requests(spark, city):
    got = rows(jobs.weather_requests(spark, city))
    assert len(got) == 9 * 3
    assert got[0] == (2018, "Centre", "apparent_temperature", 48.86, 2.34, dt.date(2018, 1, 1), dt.date(2018, 12, 31), "Europe/Paris")


def test_zone_disagreement(spark, city):
    got = rows(jobs.zone_disagreement(spark, city).where("year = 2018"))
    assert got == [(2018, "Centre", 48.86, 2.34, 1, None, None, False), (2018, "East", 48.84, 2.42, 12, "12th district", 12, True)]


def test_weather_export_files(spark, city, run_dir):
    assert jobs.weather_export(spark, city).count() == 6
    files = sorted(Path(f"{run_dir}/weather_export/csv/temperature_apparente").glob("*.csv"))
    parts = [list(csv.reader(f.open())) for f in files]
    assert all(p[0] == ["site", "zone_label", "lat", "lon", "ts", "measure_name", "value"] for p in parts)
    body = [r for p in parts for r in p[1:]]
    assert [(r[0], r[4][:16], r[6]) for r in body] == [
        (site, f"2018-01-01T0{hour}:00", value)
        for site, values in (("Centre", ("7.0", "")), ("East", ("1.0", "3.0")), ("Elsewhere", ("50.0", "50.0")))
        for hour, value in enumerate(values)
    ]
    assert {r[1] for r in body} == {""}


def compressed_series(folder):
    """Site, hour and value of a measure's exported lines, in the order of its gzip files."""
    parts = [list(csv.reader(gzip.open(f, "rt"))) for f in sorted(Path(folder).glob("part-*"))]
    assert all(p[0] == ["site", "zone_label", "lat", "lon", "ts", "measure_name", "value"] for p in parts)
    return [(r[0], r[4][:16], r[6]) for p in parts for r in p[1:]]


def test_audited_export_is_compressed(spark, city, run_dir):
    actual = {(r["measure_name"], r["year"]): r["actual"] for r in jobs.weather_export_audit(spark, city).collect()}
    assert actual["temperature_apparente", 2018] == 6
    assert compressed_series(f"{run_dir}/weather_export_audit/csv/temperature_apparente") == [
        (site, f"2018-01-01T0{hour}:00", value)
        for site, values in (("Centre", ("7.0", "")), ("East", ("1.0", "3.0")), ("Elsewhere", ("50.0", "50.0")))
        for hour, value in enumerate(values)
    ]
    assert spark.read.parquet(f"{run_dir}/weather_export_audit/differences").count() == 0


def test_weather_zone_study(spark, city, run_dir):
    january = dt.date(2018, 1, 1)
    got = rows(jobs.weather_zone_study(spark, city))
    assert got == [
        ("temperature_apparente", "12th district", january, "2018-01", 2.0, 2),
        ("temperature_apparente", None, january, "2018-01", 7.0, 2),
    ]
    stored = f"{run_dir}/weather_zone_study"
    matrix = spark.read.parquet(f"{stored}/month_zone_matrix").first()
    assert [tuple(d) for d in matrix["districts"]] == [(None, 7.0), ("12th district", 2.0)]
    # Sites without any reply are missed too: 2 sites a year counted in 2018 and 2019, one later.
    complete = {(r["variable"], r["year"]): tuple(r)[2:] for r in spark.read.parquet(f"{stored}/hourly_completeness").collect()}
    assert complete["apparent_temperature", 2018] == (2, 4, 2 * 8760, False)
    assert complete["precipitation", 2020] == (1, 0, 8784, False)
    assert spark.read.parquet(f"{stored}/weather_failures").count() == 27 - 2


def test_weather_zone_study_series_are_compressed(spark, city, run_dir):
    jobs.weather_zone_study(spark, city)
    assert compressed_series(f"{run_dir}/weather_zone_study/weather_export/temperature_apparente") == [
        ("Centre", "2018-01-01T00:00", "7.0"), ("Centre", "2018-01-01T01:00", ""),
        ("East", "2018-01-01T00:00", "1.0"), ("East", "2018-01-01T01:00", "3.0"),
    ]


def test_weather_effect_study(spark, tmp_path, run_dir):
    days = ["2021-03-02", "2022-03-02", "2023-03-02", "2024-03-04", "2024-03-05"]
    logs = [1, 3, 2, 5, 4]
    lines = [small_city.line("12", "East", f"{math.exp(y):.12f}", f"{d}T08:00:00Z", small_city.EAST) for d, y in zip(days, logs)]
    # Outside the hours, without a count above zero, or without weather.
    lines += [small_city.line("12", "East", n, t, small_city.EAST) for n, t in (("9", "2021-03-02T23:00:00Z"), ("0", "2021-03-02T08:00:00Z"), ("9", "2021-03-03T08:00:00Z"))]
    values = {"apparent_temperature": dict(zip(days, range(5))), "precipitation": dict.fromkeys(days, 0.5), "cloudcover": dict.fromkeys(days, 90)}
    replies = [
        small_city.reply(10 * y + i, "East", y, v, [f"{d}T08:00" for d in days if d[:4] == str(y)], [x for d, x in of.items() if d[:4] == str(y)])
        for i, (v, of) in enumerate(values.items())
        for y in range(2021, 2025)
    ]
    city = small_city.write(spark, tmp_path / "tables", lines, replies)

    assert rows(jobs.regression_readings(spark, city), "ts", "zone")[0] == (dt.datetime(2021, 3, 2, 8), 12)
    assert jobs.regression_readings(spark, city).count() == 7
    assert rows(jobs.regression_panel(spark, city)) == [("12", 7)]
    away = math.hypot(48.84 - 48.8566, 2.42 - 2.3522)
    assert rows(jobs.sensor_positions(spark, city)) == near([("12", "East", 48.84, 2.42, 12, away, 7)])

    effects = {r["term"]: tuple(r)[1:] for r in jobs.weather_effect_study(spark, city).collect()}
    assert effects["temperature"] == (pytest.approx(0.8), pytest.approx(0.104088, abs=1e-6), "NS", pytest.approx(100 * math.expm1(0.8)))
    assert effects["weekend"] == effects["precipitation"] == effects["cloud_cover"] == (None, None, None, None)  # constant
    stored = f"{run_dir}/weather_effect_study"
    sample = rows(spark.read.parquet(f"{stored}/regression_sample"), "ts", "temperature", "precipitation", "cloud_cover", "hour", "month", "weekend")
    assert sample == [(dt.datetime.fromisoformat(f"{d}T08:00"), float(i), 0.5, 90.0, 8, 3, 0) for i, d in enumerate(days)]
    design = rows(spark.read.parquet(f"{stored}/design_matrix"), "ts", "label", "features", "names")
    assert [x[2] for x in design] == [[float(i), 0.5, 90.0, 0.0] for i in range(5)]
    assert [x[1] for x in design] == pytest.approx(logs)
    assert design[0][3] == ["temperature", "precipitation", "cloud_cover", "weekend"]
    assert rows(spark.read.parquet(f"{stored}/uncovered_zones")) == [(z,) for z in range(13, 21)]

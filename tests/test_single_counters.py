"""Level shifts, weekly groups, filled hours and the network-wide weather effect against plain versions.

All readings are made up for the tests, but for the last one, which hides readings of a data folder.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from pedalstats.operators import cleaning, gaps, profiles, shifts, usual, weather_effect
from pedalstats.sources import store, tables

READINGS = "sensor_id string, local_ts timestamp_ntz, passages double"


def cheapest_cuts(values, penalty):
    """Every way to cut, by cost, number of segments and places of the cuts."""
    n, ways = len(values), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)
            ways.append((round(cost, 7), len(parts), cuts))
    return min(ways)[2]


def test_best_segments_against_all_ways_to_cut():
    draw = np.random.default_rng(5)
    for size in [1, 2, 3, 5, 8, 9, 9, 9, 9, 9]:
        values = draw.integers(0, 4, size).astype(float)  # whole numbers give ties
        found = shifts.best_segments(values, 2.0)
        assert tuple(first for first, _, _ in found[1:]) == cheapest_cuts(values, 2.0)
        assert all(level == pytest.approx(values[a : b + 1].mean()) for a, b, level in found)


def test_level_shift_of_one_counter(spark):
    start = dt.datetime(2021, 1, 4, 8)  # a Monday
    rows = [(s, start + dt.timedelta(weeks=w), 99.0 if s != "c" or w < 6 else 999.0) for s in "abc" for w in range(12) if w != 3]
    rows += [("a", None, 5.0), ("a", start + dt.timedelta(hours=16), 1e6)]  # no local time; at midnight
    found = shifts.counter_level_shifts(spark.createDataFrame(rows, READINGS)).orderBy("sensor_id", "first_week").collect()
    assert [(r["sensor_id"], str(r["first_week"]), str(r["last_week"]), r["n_weeks"]) for r in found] == [
        ("a", "2021-01-04", "2021-03-22", 11), ("b", "2021-01-04", "2021-03-22", 11),
        ("c", "2021-01-04", "2021-02-08", 5), ("c", "2021-02-15", "2021-03-22", 6),
    ]
    assert found[2]["pct_change"] is None and found[3]["pct_change"] == pytest.approx(900)


def test_usual_level_and_holidays(spark):
    def at(day, count):
        return "a", dt.datetime(2024, 5, day, 9), count

    # Wednesday 1 May is compared with the working days up to 22 May, each at 9 o'clock.
    rows = [at(1, 10.0), at(2, 20.0), at(3, 30.0), at(4, 7.0), at(22, 40.0), at(23, 1000.0), at(22, 40.0)]
    levels = usual.usual_levels(spark.createDataFrame(rows, READINGS))
    assert {r["day"].day: r["usual"] for r in levels.collect()} == {1: 35.0, 2: 40.0, 3: 40.0, 22: 25.0, 23: 35.0}
    [first] = usual.holiday_effect(levels).collect()
    assert (str(first["day"]), first["weekday"], first["n_rows"], first["passages"], first["usual"]) == ("2024-05-01", 2, 1, 10.0, 35.0)


def test_groups_are_the_best_possible(spark):
    draw = np.random.default_rng(2)
    points = draw.random((4, 168))[draw.integers(0, 4, 8)] + draw.random((8, 168)) * 0.7
    points[1] = points[0]
    points /= points.sum(axis=1, keepdims=True)
    rows = [(str(i), p.tolist()) for i, p in enumerate(points)] + [("none", None)]
    found = {r["sensor_id"]: r for r in profiles.counter_groups(spark.createDataFrame(rows, "sensor_id string, profile array<double>"), groups=3).collect()}
    assert found["none"]["group_id"] is None and found["0"]["group_id"] == found["1"]["group_id"]

    def cost(groups):
        return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))

    least = min(cost(np.array(g)) for g in itertools.product(range(3), repeat=8))
    got = sum(found[str(i)]["distance"] ** 2 for i in range(8))
    assert got == pytest.approx(cost(np.array([found[str(i)]["group_id"] for i in range(8)])))
    assert got <= 1.05 * least


def test_profile_of_one_counter(spark):
    monday = dt.datetime(2024, 1, 1)
    rows = [("a", monday, 3.0), ("a", monday + dt.timedelta(days=7), 5.0), ("a", monday + dt.timedelta(days=6, hours=23), 12.0), ("b", monday, 0.0)]
    found = {r[0]: r[1] for r in profiles.weekly_profiles(spark.createDataFrame(rows, READINGS)).collect()}
    assert found["b"] is None and found["a"] == [0.25] + [0.0] * 166 + [0.75]
    grouped = profiles.counter_groups(spark.createDataFrame(rows[:0], "sensor_id string, profile array<double>"))
    assert grouped.columns == ["sensor_id", "profile", "group_id", "distance"] and grouped.count() == 0


def plain_regression(rows):
    """All levels as columns, pseudo-inverse, and errors from each counter's summed scores."""
    x = np.array([[r["t"], r["p"], r["c"], r["ts"].weekday() >= 5] for r in rows], dtype=float)
    flags = [[r["s"], r["ts"].year, r["ts"].month, r["ts"].hour] for r in rows]
    columns = [np.array([f[i] == v for f in flags], dtype=float) for i in range(4) for v in sorted({f[i] for f in flags})]
    x, y = np.column_stack([x, *columns]), np.log([r["n"] for r in rows])
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-11, hermitian=True)
    beta = inverse @ x.T @ y
    left = y - x @ beta
    names = sorted({r["s"] for r in rows})
    scores = np.array([(x * left[:, None])[[r["s"] == s for r in rows]].sum(axis=0) for s in names])
    spread = inverse @ scores.T @ scores @ inverse * len(names) / (len(names) - 1)
    return beta[:4], np.sqrt(np.diag(spread)[:4]), 1 - (left**2).sum() / ((y - y.mean()) ** 2).sum()


def test_weather_effect_against_a_column_per_level(spark, tmp_path):
    draw = np.random.default_rng(3)
    rows = []
    for _ in range(900):
        ts = dt.datetime(2021, 1, 1, 7) + dt.timedelta(days=int(draw.integers(0, 1460)), hours=int(draw.integers(0, 16)))
        sensor, t, p = draw.integers(0, 6), 12 + 8 * draw.standard_normal(), draw.exponential()
        level = 3 + 0.5 * sensor + 0.02 * t - 0.1 * p - 0.4 * (ts.weekday() >= 5) + 0.3 * draw.standard_normal()
        rows.append({"s": str(sensor), "ts": ts, "t": t, "p": p, "c": float(draw.integers(0, 100)), "n": math.exp(level)})
    schema = "s string, ts timestamp_ntz, t double, p double, c double, n double"
    sample = spark.createDataFrame([tuple(r.values()) for r in rows], schema).toDF(
        "sensor_id", "local_ts", "temperature", "precipitation", "cloud_cover", "passages"
    )
    products = store.store(weather_effect.sensor_products(sample), str(tmp_path), "all")
    effects, stats = weather_effect.weather_effect(products)
    got = effects.collect()
    beta, error, r2 = plain_regression(rows)
    assert [r["term"] for r in got] == list(weather_effect.TERMS)
    assert [r["coefficient"] for r in got] == pytest.approx(beta)
    assert [r["std_error"] for r in got] == pytest.approx(error)
    assert tuple(stats.first()) == (900, 6, pytest.approx(r2))

    # Rain that follows the clouds can't be told from them; temperature and weekend can.
    twins = sample.withColumn("precipitation", F.col("cloud_cover") * 2 + 1)
    products = store.store(weather_effect.sensor_products(twins), str(tmp_path), "twins")
    assert [r["coefficient"] is None for r in weather_effect.weather_effect(products)[0].collect()] == [False, True, True, False]
    products = store.store(weather_effect.sensor_products(sample.where("sensor_id = '1'")), str(tmp_path), "one")
    one = weather_effect.weather_effect(products)[0].collect()
    assert one[0]["coefficient"] is not None and one[0]["std_error"] is None
    effects, stats = weather_effect.weather_effect(weather_effect.sensor_products(sample.limit(0)))
    assert [r["coefficient"] for r in effects.collect()] == [None] * 4 and stats.first()["n_rows"] == 0


def test_missed_hours_of_a_small_counter(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("a", at, 5.0), ("a", at + dt.timedelta(minutes=30), 7.0), ("a", at + dt.timedelta(hours=3), 0.0)]
    hours = gaps.estimated_hours(spark.createDataFrame(rows, "sensor_id string, ts timestamp_ntz, passages double"))
    assert [(r["ts"].hour, r["count"]) for r in hours.orderBy("ts").collect()] == [(0, 6.0), (1, None), (2, None), (3, 0.0)]
    missed = gaps.filled_hours(hours).collect()
    assert sorted(r["ts"].hour for r in missed) == [1, 2] and all(r["estimate"] >= 0 for r in missed)
    [total] = gaps.filled_totals(hours).collect()
    assert (total["hours_read"], total["hours_missed"], total["counted"]) == (2, 2, 12.0)


def test_each_turn_deals_out_the_hours_once_by_counter_and_once_by_hour(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [(s, at + dt.timedelta(hours=h), float(h % 24)) for s in "abc" for h in range(0, 96, 2)]
    clean = spark.createDataFrame(rows, "sensor_id string, ts timestamp_ntz, passages double")
    moves = []

    def keep(df, name):
        moves.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return store.store(df, str(tmp_path), name)

    hours = keep(gaps.estimated_hours(clean, keep), "hours")
    # The first step also gathers the readings of each hour.
    assert moves == [2, 1, 1, 1, 0]
    assert hours.count() == 3 * 95 and hours.where("estimate is null").count() == 0


def test_hidden_hours_are_estimated_better_than_by_their_weekday_median(spark):
    clean = cleaning.typed_readings(tables.count_rows(spark, f"{data_root()}/sf0.01"))
    hour = F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(0), F.minute("ts"), F.extract(F.lit("SECOND"), F.col("ts")))
    read = clean.groupBy("sensor_id", hour.alias("ts")).agg(F.avg("passages").alias("passages"))
    hidden = F.pmod(F.xxhash64("sensor_id", "ts"), F.lit(10)) == 0
    kept = read.where(~hidden).toPandas()
    estimates = gaps.filled_hours(gaps.estimated_hours(read.where(~hidden))).join(read.where(hidden), ["sensor_id", "ts"]).toPandas()
    for frame in (kept, estimates):
        frame["slot"] = frame.ts.dt.weekday * 24 + frame.ts.dt.hour
    plain = estimates.join(kept.groupby(["sensor_id", "slot"]).passages.median().rename("plain"), on=["sensor_id", "slot"]).plain
    plain = plain.fillna(estimates.sensor_id.map(kept.groupby("sensor_id").passages.median()))
    error, usual_error = (np.abs(np.log1p(x) - np.log1p(estimates.passages)).mean() for x in (estimates.estimate, plain))
    assert len(estimates) > 3000 and error < 0.9 * usual_error

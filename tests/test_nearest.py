"""Nearest zone by quadtree join search against a brute-force scan of every reference point."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame

from conftest import data_root
from pedalstats.operators import cleaning, spatial
from pedalstats.operators.nearest import nearest_zones, with_nearest_zone
from pedalstats.sources import tables, zones


def _brute_force(points, refs):
    out = {}
    for lat, lon in points:
        if lat is None or lon is None:
            continue
        best = min((math.sqrt((lat - clat) ** 2 + (lon - clon) ** 2), zone) for zone, clat, clon in refs)
        out[(lat, lon)] = (best[1], best[0])
    return out


def _reference_table(spark, refs):
    return spark.createDataFrame(refs, "zone int, lat double, lon double")


def _random_case(seed, n_refs, n_points):
    rng = random.Random(seed)
    refs = [(z, 48.8 + rng.random() * 0.2, 2.2 + rng.random() * 0.3) for z in range(1, n_refs + 1)]
    # Clustered reference points leave most cells empty and some crowded.
    refs += [(n_refs + i, 48.85 + rng.random() * 1e-4, 2.35 + rng.random() * 1e-4) for i in range(1, 40)]
    points = [(48.75 + rng.random() * 0.3, 2.15 + rng.random() * 0.4) for _ in range(n_points)]
    points += [
        (0.0, 0.0),  # far outside the reference square
        (-33.9, 151.2),
        (90.0, 180.0),
        (refs[5][1], refs[5][2]),  # exactly on a reference point
        (48.85, 2.35),
    ]
    return refs, points


def test_table_search_matches_brute_force(spark):
    for seed, n_refs, leaf in [(1, 300, 4), (2, 57, 1), (3, 3, 4), (4, 1000, 2)]:
        refs, points = _random_case(seed, n_refs, 400)
        pts = spark.createDataFrame(points + points[:20], "lat double, lon double")
        got = {
            (r["lat"], r["lon"]): (r["zone"], r["distance"])
            for r in nearest_zones(pts, _reference_table(spark, refs), leaf_size=leaf).collect()
        }
        want = _brute_force(points, refs)
        assert got.keys() == want.keys()
        for key, (zone, dist) in want.items():
            assert got[key][0] == zone, (seed, key)
            assert math.isclose(got[key][1], dist, rel_tol=1e-12, abs_tol=1e-15)


def test_table_search_ties_go_to_lower_zone(spark):
    # Two reference points at the same place and a position equidistant from two others.
    refs = [(7, 1.0, 1.0), (3, 1.0, 1.0), (9, 0.0, 2.0), (4, 2.0, 0.0), (5, 5.0, 5.0), (6, -3.0, 4.0)]
    pts = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (2.0, 2.0)], "lat double, lon double")
    got = {(r["lat"], r["lon"]): r["zone"] for r in nearest_zones(pts, _reference_table(spark, refs), 1).collect()}
    assert got == {(1.0, 1.0): 3, (2.0, 2.0): 3}
    pts = spark.createDataFrame([(1.0, 1.0)], "lat double, lon double")
    refs = [(9, 0.0, 2.0), (4, 2.0, 0.0), (8, 10.0, 10.0), (2, -10.0, -10.0), (1, 3.0, 3.0)]
    got = nearest_zones(pts, _reference_table(spark, refs), 1).first()
    assert got["zone"] == 4


def test_table_and_inline_forms_add_the_same_columns(spark):
    refs, points = _random_case(5, 80, 60)
    rows = [(i, lat, lon) for i, (lat, lon) in enumerate(points)] + [(1000, None, 2.3), (1001, None, None)]
    df = spark.createDataFrame(rows, "id int, lat double, lon double")
    inline = with_nearest_zone(df, refs, distance="distance")
    joined = with_nearest_zone(df, _reference_table(spark, refs), distance="distance")
    assert inline.columns == joined.columns == ["id", "lat", "lon", "zone", "distance"]
    assert sorted(inline.collect()) == sorted(joined.collect())


def test_long_centroid_table_gives_the_same_clean_readings(spark, monkeypatch):
    data = f"{data_root()}/sf0.001"
    short = zones.reference_points(tables.zone_centroids(spark, data))
    monkeypatch.setattr(zones, "MAX_CENTROIDS", 5)
    table = zones.reference_points(tables.zone_centroids(spark, data))
    assert isinstance(short, list) and isinstance(table, DataFrame)
    raw = tables.count_rows(spark, data)
    clean = cleaning.clean_counts(raw, short)
    cases = [
        (cleaning.clean_counts, raw),
        (cleaning.regression_readings, raw),
        (spatial.nearest_zone, clean),
    ]
    for build, source in cases:
        inline, joined = build(source, short), build(source, table)
        assert inline.columns == joined.columns
        assert inline.count() == joined.count() > 0
        assert inline.exceptAll(joined).count() == 0

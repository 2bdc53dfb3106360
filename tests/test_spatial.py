"""Nearest centroid, point in shape with holes, borders and parts, zone filling and rosters."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pedalstats.functions.geometry import nearest_centroid
from pedalstats.operators import spatial
from pedalstats.sources.zones import zone_polygons

SQUARE_WITH_HOLE = [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
    [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]],
]
L_SHAPE = [[[0, 0], [4, 0], [4, 2], [2, 2], [2, 4], [0, 4], [0, 0]]]


def _zones(spark, shapes):
    rows = [
        (i, label, kind, json.dumps(coords)) for i, (label, kind, coords) in enumerate(shapes)
    ]
    df = spark.createDataFrame(rows, "feature_id long, district_label string, geometry_type string, coordinates string")
    return zone_polygons(df)


def _labels(spark, zones, points):
    pts = spark.createDataFrame([(float(y), float(x)) for x, y in points], "lat double, lon double")
    got = spatial.zone_within(pts, zones).collect()
    return {(r["lon"], r["lat"]): r["zone_label"] for r in got}


def test_nearest_centroid_ties_go_to_lower_zone(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    best = nearest_centroid("lat", "lon", [(2, 0.0, 1.0), (1, 1.0, 0.0)])
    assert df.select(best["zone"]).first()[0] == 1


def test_hole_border_and_outside(spark):
    zones = _zones(spark, [("1st district", "Polygon", SQUARE_WITH_HOLE)])
    got = _labels(spark, zones, [(3, 3), (1.5, 1.5), (0, 2), (5, 5), (4, 4), (1, 1.5)])
    assert got == {
        (3.0, 3.0): "1st district",
        (1.5, 1.5): None,
        (0.0, 2.0): None,
        (5.0, 5.0): None,
        (4.0, 4.0): None,
        (1.0, 1.5): None,
    }


def test_concave_shape(spark):
    zones = _zones(spark, [("2nd district", "Polygon", L_SHAPE)])
    got = _labels(spark, zones, [(1, 3), (3, 3), (3, 1)])
    assert got == {(1.0, 3.0): "2nd district", (3.0, 3.0): None, (3.0, 1.0): "2nd district"}


def test_multipolygon_detached_part(spark):
    parts = [[[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 6], [5, 5]]]]
    zones = _zones(spark, [("3rd district", "MultiPolygon", parts)])
    row = zones.first()
    assert (row["min_lon"], row["min_lat"], row["max_lon"], row["max_lat"]) == (0.0, 0.0, 6.0, 6.0)
    assert row["zone"] == 3
    got = _labels(spark, zones, [(0.5, 0.5), (5.5, 5.5), (3, 3)])
    assert got == {(0.5, 0.5): "3rd district", (5.5, 5.5): "3rd district", (3.0, 3.0): None}


def test_overlapping_shapes_repeat_the_point(spark):
    a = [[[0, 0], [3, 0], [3, 3], [0, 3], [0, 0]]]
    b = [[[1, 1], [4, 1], [4, 4], [1, 4], [1, 1]]]
    zones = _zones(spark, [("A", "Polygon", a), ("B", "Polygon", b)])
    pts = spark.createDataFrame([(2.0, 2.0)], "lat double, lon double")
    assert sorted(r["zone_label"] for r in spatial.zone_within(pts, zones).collect()) == ["A", "B"]


def test_fill_keeps_labels_and_takes_smallest(spark):
    a = [[[0, 0], [3, 0], [3, 3], [0, 3], [0, 0]]]
    b = [[[1, 1], [4, 1], [4, 4], [1, 4], [1, 1]]]
    zones = _zones(spark, [("A", "Polygon", a), ("B", "Polygon", b)])
    rows = spark.createDataFrame(
        [("s1", "B", 0.5, 0.5, 1.0), ("s2", None, 2.0, 2.0, 2.0), ("s3", None, 9.0, 9.0, 3.0), ("s2", None, 2.0, 2.0, 4.0)],
        "site string, zone_label string, lat double, lon double, value double",
    )
    got = sorted((r["site"], r["zone_label"], r["value"]) for r in spatial.fill_missing_zone(rows, zones).collect())
    assert got == [("s1", "B", 1.0), ("s2", "A", 2.0), ("s2", "A", 4.0), ("s3", None, 3.0)]
    # A separate position table (with extra and repeated positions) gives the same fill.
    positions = spark.createDataFrame(
        [(2.0, 2.0), (9.0, 9.0), (2.0, 2.0), (0.5, 0.5), (3.5, 3.5), (None, 1.0)], "lat double, lon double"
    )
    filled = spatial.fill_missing_zone(rows, zones, positions=positions).collect()
    assert sorted((r["site"], r["zone_label"], r["value"]) for r in filled) == got


def test_sites_per_year_first_row_nulls_last(spark):
    import datetime as dt

    t1 = dt.datetime(2021, 1, 1, 0, 0)
    t2 = dt.datetime(2021, 1, 1, 1, 0)
    rows = spark.createDataFrame(
        [
            ("S", t1, None, None, None),
            ("S", t1, "1.0,2.0", 1.0, 2.0),
            ("S", t2, "0.5,0.5", 0.5, 0.5),
            ("T", None, "1.0,1.0", 1.0, 1.0),
        ],
        "site string, ts timestamp_ntz, coordinates string, lat double, lon double",
    )
    got = [tuple(r) for r in spatial.sites_per_year(rows).collect()]
    assert got == [(2021, "S", "1.0,2.0", 1.0, 2.0)]


def test_roster_lists_and_order(spark):
    rows = spark.createDataFrame(
        [
            (2021, "b", "1.5,2.5", 1.5, 2.5, "Zone 10"),
            (2021, "a", None, None, None, "Zone 10"),
            (2021, "c", "3.0,4.0", 3.0, 4.0, None),
            (2021, "d", "5.0,6.0", 5.0, 6.0, "Zone 2"),
        ],
        "year int, site string, coordinates string, lat double, lon double, zone_label string",
    )
    got = spatial.zone_roster(rows).collect()
    assert [r["zone_label"] for r in got] == ["Zone 2", "Zone 10", None]
    ten = got[1]
    assert (ten["zone"], ten["n_sites"], ten["sites"], ten["coordinates"], ten["latitudes"]) == (
        10,
        2,
        "a; b",
        "1.5,2.5",
        "1.5",
    )


def test_farthest_sensor_ties_and_uncovered(spark):
    positions = spark.createDataFrame(
        [("2", "x", 0.0, 0.0, 12, 1.0), ("1", "y", 0.0, 0.0, 12, 1.0), ("3", "z", 0.0, 0.0, 13, 0.5)],
        "sensor_id string, site string, lat double, lon double, zone int, distance double",
    )
    selected = spatial.farthest_sensor_per_zone(positions)
    assert sorted((r["zone"], r["sensor_id"]) for r in selected.collect()) == [(12, "1"), (13, "3")]
    assert [r["zone"] for r in spatial.uncovered_zones(selected).collect()] == list(range(14, 21))
    summary = spatial.selection_summary(selected).first()
    assert (summary["n_selected"], summary["zones"], summary["max_distance"]) == (2, [12, 13], 1.0)

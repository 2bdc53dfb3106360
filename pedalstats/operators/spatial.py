"""Assigning positions to districts: nearest centroid and containing shape.

Shape tests never run per reading. Readings are first reduced to their
distinct positions (a few per counter), those positions are matched to the
shapes whose grid cells they fall in (an equi-join, not a cross product),
and only the candidate pairs get the exact even-odd point-in-shape test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.functions.geometry import CITY_CENTRE, planar_distance, point_strictly_in_shape
from pedalstats.functions.parsing import extract_number, plain_decimal_text
from pedalstats.operators.cleaning import CLEAN_COUNTS_SQL, NEAREST_CENTROID_SQL, REGRESSION_READINGS_SQL
from pedalstats.operators.nearest import Centroids, nearest_zones, with_nearest_zone
from pedalstats.sources.sizing import broadcast_if_small

OUTER_ZONES = tuple(range(12, 21))
# Grid cells are a fraction of the largest shape's extent, so every shape
# covers at most (CELLS_PER_EXTENT + 1)^2 cells whatever its size in degrees.
CELLS_PER_EXTENT = 4


def nearest_zone(clean: DataFrame, centroids: Centroids) -> DataFrame:
    """Each distinct (lat, lon) with its nearest centroid zone and the distance to it."""
    return nearest_zones(clean, centroids)


def _zone_cells(zones: DataFrame, cell: float) -> DataFrame:
    """One row per shape and grid cell overlapping its bounding box."""
    def span(lo: str, hi: str) -> F.Column:
        return F.explode(F.sequence(F.floor(F.col(lo) / cell), F.floor(F.col(hi) / cell)))

    return (
        zones.select("zone_label", "rings", "min_lon", "min_lat", "max_lon", "max_lat", span("min_lon", "max_lon").alias("_cx"))
        .select("*", span("min_lat", "max_lat").alias("_cy"))
    )


def grid_cell_size(zones: DataFrame) -> float:
    """Cell side in degrees: the largest bounding-box side of the shapes over CELLS_PER_EXTENT."""
    extent = zones.agg(
        F.max(F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat")))
    ).first()[0]
    if extent is None or extent <= 0:
        return 1.0
    return float(extent) / CELLS_PER_EXTENT


def containing_shapes(points: DataFrame, zones: DataFrame, cell: float | None = None) -> DataFrame:
    """(lat, lon, zone_label) for every shape strictly containing a point of ``points``.

    ``points`` holds distinct non-null (lat, lon); points in no shape are absent.
    """
    cell = cell if cell is not None else grid_cell_size(zones)
    cells = broadcast_if_small(_zone_cells(zones, cell))
    keyed = points.select(
        "lat", "lon", F.floor(F.col("lon") / cell).alias("_cx"), F.floor(F.col("lat") / cell).alias("_cy")
    )
    candidates = keyed.join(cells, ["_cx", "_cy"])
    in_box = (
        (F.col("lon") >= F.col("min_lon"))
        & (F.col("lon") <= F.col("max_lon"))
        & (F.col("lat") >= F.col("min_lat"))
        & (F.col("lat") <= F.col("max_lat"))
    )
    return candidates.where(in_box).where(point_strictly_in_shape("rings", "lon", "lat")).select(
        "lat", "lon", "zone_label"
    )


def _distinct_points(df: DataFrame) -> DataFrame:
    return df.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()


def label_by_shapes(df: DataFrame, zones: DataFrame, cell: float | None = None) -> DataFrame:
    """``df`` with ``zone_label``: one row per shape strictly containing its (lat, lon).

    A row in no shape (or with a NULL coordinate) keeps one row with a NULL
    label; a row inside two overlapping shapes gives two rows. The rows meet
    the shapes of their grid cell by a broadcast left join, and the labels
    are gathered per input row and spread back out. ``df`` must hold no
    repeated rows; when it comes out of a grouping, the gathering reuses that
    grouping's partitioning, so the input is computed and shuffled once.
    """
    cell = cell if cell is not None else grid_cell_size(zones)
    cells = broadcast_if_small(_zone_cells(zones, cell))
    columns = df.columns
    keyed = df.select(
        "*", F.floor(F.col("lon") / cell).alias("_cx"), F.floor(F.col("lat") / cell).alias("_cy")
    )
    in_box = (
        (F.col("lon") >= F.col("min_lon"))
        & (F.col("lon") <= F.col("max_lon"))
        & (F.col("lat") >= F.col("min_lat"))
        & (F.col("lat") <= F.col("max_lat"))
    )
    inside = F.coalesce(F.when(in_box, point_strictly_in_shape("rings", "lon", "lat")), F.lit(False))
    labels = (
        keyed.join(cells, ["_cx", "_cy"], "left")
        .groupBy(*columns)
        .agg(F.collect_list(F.when(inside, F.col("zone_label"))).alias("_labels"))
    )
    return labels.select(*columns, F.explode_outer("_labels").alias("zone_label"))


def zone_within(site_readings: DataFrame, zones: DataFrame, cell: float | None = None) -> DataFrame:
    """Each distinct position with the shape strictly containing it (NULL if none).

    A position inside two overlapping shapes gives two rows. One pass over
    the readings: the distinct positions are labelled in place.
    """
    return label_by_shapes(_distinct_points(site_readings), zones, cell)


def sites_per_year(site_readings: DataFrame, zones: DataFrame | None = None, cell: float | None = None) -> DataFrame:
    """One row per (local year, site name) with the site's first position and district label.

    The first row is the smallest (ts, lat, lon) with NULLs last, found by a
    min-of-struct aggregation that combines map-side, so a site holding a
    large share of all rows never lands whole in one task. District labels
    are added to that one-row-per-site table in place (``label_by_shapes``).
    """
    first = (
        site_readings.where(F.col("ts").isNotNull())
        .groupBy(F.year("ts").cast("int").alias("year"), "site")
        .agg(
            F.min(
                F.struct(
                    F.col("ts"),
                    F.col("lat").isNull(),
                    F.col("lat"),
                    F.col("lon").isNull(),
                    F.col("lon"),
                    F.col("coordinates").isNull(),
                    F.col("coordinates"),
                )
            ).alias("_first")
        )
        .select("year", "site", "_first.coordinates", "_first.lat", "_first.lon")
    )
    if zones is None:
        return first
    return label_by_shapes(first, zones, cell).select("year", "site", "coordinates", "lat", "lon", "zone_label")


def zone_roster(sites: DataFrame) -> DataFrame:
    """Per year and district (NULL included): sites and positions joined into text lists.

    The lists are in site-name order, with NULLs skipped. A district's sites are gathered once.
    """
    site = F.struct(
        "site", "coordinates", plain_decimal_text("lat").alias("latitude"), plain_decimal_text("lon").alias("longitude")
    )
    gathered = sites.groupBy("year", "zone_label").agg(F.sort_array(F.collect_list(site)).alias("_sites"))
    grouped = gathered.select(
        "year",
        "zone_label",
        F.size("_sites").alias("n_sites"),
        F.array_join("_sites.site", "; ").alias("sites"),
        F.array_join("_sites.coordinates", "; ").alias("coordinates"),
        F.array_join("_sites.latitude", "; ").alias("latitudes"),
        F.array_join("_sites.longitude", "; ").alias("longitudes"),
    )
    with_zone = grouped.withColumn("zone", extract_number("zone_label"))
    return with_zone.orderBy("year", F.asc_nulls_last("zone"), F.asc_nulls_last("zone_label")).select(
        F.col("year").cast("int"),
        "zone_label",
        "zone",
        F.col("n_sites").cast("bigint"),
        "sites",
        "coordinates",
        "latitudes",
        "longitudes",
    )


def fill_missing_zone(
    rows: DataFrame, zones: DataFrame, cell: float | None = None, positions: DataFrame | None = None
) -> DataFrame:
    """Rows without a district label get the smallest label of a shape containing them.

    Only the distinct positions of unlabelled rows are tested; the small
    position-to-label table is then joined back. Row count is kept.
    ``positions`` may name a small table holding every position of the
    unlabelled rows (such as the replies hourly rows were flattened from);
    the shape tests then run on it instead of on a second pass over ``rows``.
    """
    source = positions if positions is not None else rows.where(F.col("zone_label").isNull())
    points = _distinct_points(source)
    fills = (
        containing_shapes(points, zones, cell)
        .groupBy("lat", "lon")
        .agg(F.min("zone_label").alias("_fill"))
    )
    joined = rows.join(fills, ["lat", "lon"], "left")
    return joined.select(
        *[
            F.coalesce(F.col("zone_label"), F.col("_fill")).alias("zone_label") if c == "zone_label" else F.col(c)
            for c in rows.columns
        ]
    )


def sensor_positions(
    readings: DataFrame,
    panel: DataFrame,
    centroids: Centroids,
    centre: tuple[float, float] = CITY_CENTRE,
) -> DataFrame:
    """Mean position (6 decimals) per panel counter and site name, nearest zone, distance to centre."""
    panel_rows = readings.join(panel.select("sensor_id"), "sensor_id", "left_semi")
    means = panel_rows.groupBy("sensor_id", "site").agg(
        F.round(F.avg("lat"), 6).alias("lat"),
        F.round(F.avg("lon"), 6).alias("lon"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return with_nearest_zone(means, centroids).select(
        "sensor_id",
        "site",
        "lat",
        "lon",
        "zone",
        planar_distance("lat", "lon", centre[0], centre[1]).alias("distance"),
        F.col("n_rows").cast("bigint"),
    )


def farthest_sensor_per_zone(positions: DataFrame, zones: Sequence[int] = OUTER_ZONES) -> DataFrame:
    """Per listed zone, the position farthest from the centre; ties to the smallest sensor, then site."""
    best = F.min(
        F.struct(
            (-F.col("distance")).alias("_neg"),
            F.col("sensor_id"),
            F.col("site"),
            F.col("lat"),
            F.col("lon"),
            F.col("distance"),
        )
    )
    return (
        positions.where(F.col("zone").isin(*zones))
        .groupBy("zone")
        .agg(best.alias("_b"))
        .select("zone", "_b.sensor_id", "_b.site", "_b.lat", "_b.lon", "_b.distance")
    )


def selection_summary(selected: DataFrame) -> DataFrame:
    """Number, zones and distance statistics of the selected counters."""
    return selected.agg(
        F.count(F.lit(1)).alias("n_selected"),
        F.sort_array(F.collect_list("zone")).alias("zones"),
        F.avg("distance").alias("mean_distance"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )


def uncovered_zones(selected: DataFrame, zones: Sequence[int] = OUTER_ZONES) -> DataFrame:
    """Listed zones without a selected counter, ascending."""
    wanted = selected.sparkSession.createDataFrame([(int(z),) for z in zones], "zone int")
    return wanted.join(selected.select("zone"), "zone", "left_anti").orderBy("zone")


def zone_disagreement(sites: DataFrame, centroids: Centroids) -> DataFrame:
    """Nearest-centroid zone against the zone number of the containing shape, per site and year."""
    located = with_nearest_zone(sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), centroids)
    label_zone = extract_number("zone_label")
    return located.select(
        "year",
        "site",
        "lat",
        "lon",
        "zone",
        "zone_label",
        label_zone.alias("label_zone"),
    ).withColumn("agree", F.coalesce(F.col("zone") == F.col("label_zone"), F.lit(False)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables.

NEAREST_ZONE_SQL = (
    "WITH points AS (" + CLEAN_COUNTS_SQL + ")\n"
    + "SELECT lat, lon, CAST(zone AS INTEGER) AS zone, distance FROM (" + NEAREST_CENTROID_SQL + ")"
)

# Regression readings of the 2021-2024 panel, as relation ``panel_rows``.
_PANEL_ROWS_CTE = (
    "WITH readings AS (" + REGRESSION_READINGS_SQL + """)
, panel AS (SELECT sensor_id FROM readings GROUP BY sensor_id HAVING count(DISTINCT year) = 4)
, panel_rows AS (SELECT * FROM readings WHERE sensor_id IN (SELECT sensor_id FROM panel))
"""
)

SENSOR_POSITIONS_SQL = _PANEL_ROWS_CTE + """
, means AS (
  SELECT sensor_id, site, round(avg(lat), 6) AS lat, round(avg(lon), 6) AS lon, count(*) AS n_rows
  FROM panel_rows GROUP BY sensor_id, site
)
, points AS (SELECT lat, lon FROM means)
, zoned AS (""" + NEAREST_CENTROID_SQL + """)
SELECT m.sensor_id, m.site, m.lat, m.lon, CAST(z.zone AS INTEGER) AS zone,
  sqrt((m.lat - 48.8566) * (m.lat - 48.8566) + (m.lon - 2.3522) * (m.lon - 2.3522)) AS distance, m.n_rows
FROM means m JOIN zoned z ON m.lat = z.lat AND m.lon = z.lon
"""

FARTHEST_SENSOR_PER_ZONE_SQL = "WITH positions AS (" + SENSOR_POSITIONS_SQL + """)
SELECT zone, sensor_id, site, lat, lon, distance FROM positions
WHERE zone BETWEEN 12 AND 20
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY distance DESC, sensor_id, site) = 1
"""

SELECTION_SUMMARY_SQL = "WITH selected AS (" + FARTHEST_SENSOR_PER_ZONE_SQL + """)
SELECT count(*) AS n_selected, list_sort(list(zone)) AS zones, avg(distance) AS mean_distance,
  min(distance) AS min_distance, max(distance) AS max_distance
FROM selected
"""

UNCOVERED_ZONES_SQL = "WITH selected AS (" + FARTHEST_SENSOR_PER_ZONE_SQL + """)
SELECT CAST(z AS INTEGER) AS zone FROM range(12, 21) t(z) WHERE z NOT IN (SELECT zone FROM selected)
"""

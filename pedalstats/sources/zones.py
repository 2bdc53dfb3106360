"""District reference points and shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.functions.parsing import extract_number
from pedalstats.operators.nearest import Centroids

# Centroid tables are short lists of districts; the nearest-centroid search is
# inlined into one expression, which stays compact up to this many points.
# Longer tables are searched with joins (``operators.nearest``).
MAX_CENTROIDS = 2_000

POLYGON_SCHEMA = "array<array<array<double>>>"
MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"


def reference_points(zone_centroids: DataFrame) -> Centroids:
    """The centroid list when it is short enough to inline, else the centroid table itself."""
    valid = zone_centroids.select("zone", "lat", "lon").where(
        F.col("zone").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    rows = valid.limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        return valid
    return sorted((int(r["zone"]), float(r["lat"]), float(r["lon"])) for r in rows)


def zone_polygons(zone_shapes: DataFrame) -> DataFrame:
    """District shapes as labelled ring lists with bounding boxes.

    ``rings`` holds every ring as [lon, lat] pairs in file order; for a
    MultiPolygon the rings of all parts follow each other in part order. With
    the even-odd rule over all rings, holes and detached parts need no flags.
    """
    polygon = F.from_json(F.col("coordinates"), POLYGON_SCHEMA)
    multipolygon = F.flatten(F.from_json(F.col("coordinates"), MULTIPOLYGON_SCHEMA))
    rings = F.when(F.col("geometry_type") == "MultiPolygon", multipolygon).otherwise(polygon)
    shapes = zone_shapes.select(
        F.col("district_label").alias("zone_label"),
        extract_number("district_label").alias("zone"),
        rings.alias("rings"),
    )
    vertices = F.flatten("rings")
    return shapes.select(
        "zone_label",
        "zone",
        "rings",
        F.array_min(F.transform(vertices, lambda p: p[0])).alias("min_lon"),
        F.array_min(F.transform(vertices, lambda p: p[1])).alias("min_lat"),
        F.array_max(F.transform(vertices, lambda p: p[0])).alias("max_lon"),
        F.array_max(F.transform(vertices, lambda p: p[1])).alias("max_lat"),
    )

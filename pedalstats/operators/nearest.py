"""Nearest zone reference point of each position, for any number of reference points.

A city's district list is short, and then the search is one inlined
expression per row (``functions.geometry.nearest_centroid``): no join, no
shuffle. A reference table too long to inline is searched with joins over a
quadtree of grid cells laid over the reference points' bounding square:

* every round replaces each candidate cell of a position by its non-empty
  children (an equi-join with the occupied cells of the next level);
* a child is dropped when its smallest possible distance to the position
  exceeds the largest distance to another candidate cell, which surely holds
  a reference point (so the dropped cell cannot hold the nearest one);
* the cells left at the finest level are compared point by point, and the
  smallest (distance, zone) wins, so ties go to the lower zone exactly as in
  the inlined form.

The search is exact and never pairs a position with every reference point;
positions are reduced to their distinct values first, so a counter that
holds a third of all readings is searched once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Union

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstats.functions.geometry import nearest_centroid, planar_distance

# Either the (zone, lat, lon) list of a short reference table or the table itself.
Centroids = Union[Sequence[tuple[int, float, float]], DataFrame]

# Average number of reference points per finest quadtree cell.
LEAF_SIZE = 4


def _located(points: DataFrame) -> DataFrame:
    return points.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def nearest_zones(points: DataFrame, centroids: Centroids, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """(lat, lon, zone, distance) for each distinct non-NULL position of ``points``."""
    distinct = _located(points).distinct()
    if not isinstance(centroids, DataFrame):
        best = nearest_centroid("lat", "lon", centroids)
        return distinct.select("lat", "lon", best["zone"].alias("zone"), best["distance"].alias("distance"))
    return _quadtree_nearest(distinct, centroids, leaf_size)


def with_nearest_zone(
    df: DataFrame, centroids: Centroids, zone: str = "zone", distance: str | None = None
) -> DataFrame:
    """``df`` with its (lat, lon) nearest zone added (and the distance when named).

    Positions with a NULL coordinate get NULL. For a reference table the
    matches of the distinct positions are joined back on (lat, lon); adaptive
    execution broadcasts them when their measured size is small and otherwise
    shuffles both sides (splitting skewed positions).
    """
    if not isinstance(centroids, DataFrame):
        best = nearest_centroid("lat", "lon", centroids)
        out = df.withColumn(zone, best["zone"])
        return out.withColumn(distance, best["distance"]) if distance else out
    matched = nearest_zones(df, centroids).select(
        F.col("lat").alias("_nz_lat"),
        F.col("lon").alias("_nz_lon"),
        F.col("zone").alias("_nz_zone"),
        F.col("distance").alias("_nz_distance"),
    )
    joined = df.join(
        matched, (df["lat"] == matched["_nz_lat"]) & (df["lon"] == matched["_nz_lon"]), "left"
    )
    added = [F.col("_nz_zone").alias(zone)]
    if distance:
        added.append(F.col("_nz_distance").alias(distance))
    kept = [F.col(c) for c in df.columns if c not in {zone, distance}]
    return joined.select(*kept, *added)


def _quadtree_nearest(points: DataFrame, centroids: DataFrame, leaf_size: int) -> DataFrame:
    """Exact nearest reference point of each distinct (lat, lon) of ``points`` by quadtree search."""
    refs = centroids.select(
        F.col("zone").cast("int").alias("zone"),
        F.col("lat").cast("double").alias("_clat"),
        F.col("lon").cast("double").alias("_clon"),
    ).where(F.col("zone").isNotNull() & F.col("_clat").isNotNull() & F.col("_clon").isNotNull())
    box = refs.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_clat").alias("lat0"),
        F.max("_clat").alias("lat1"),
        F.min("_clon").alias("lon0"),
        F.max("_clon").alias("lon1"),
    ).first()
    if not box["n"]:
        raise ValueError("at least one centroid is needed")
    lat0, lon0 = box["lat0"], box["lon0"]
    side = max(box["lat1"] - lat0, box["lon1"] - lon0) or 1.0
    depth = max(0, math.ceil(math.log(max(box["n"] / leaf_size, 1.0), 4)))
    cells = 2**depth
    # Cell edges and point cells are computed separately; widen every bound by
    # far more than their rounding error so that no pruning step is too strict.
    pad = 1e-9 * (side + max(abs(box["lat0"]), abs(box["lat1"]), abs(box["lon0"]), abs(box["lon1"])))

    def finest_cell(c: str, origin: float) -> F.Column:
        index = F.floor((F.col(c) - F.lit(origin)) / F.lit(side / cells))
        return F.least(F.greatest(index, F.lit(0)), F.lit(cells - 1)).cast("long")

    leaves = refs.select("zone", "_clat", "_clon", finest_cell("_clat", lat0).alias("_ix"), finest_cell("_clon", lon0).alias("_iy"))
    candidates = points.select("lat", "lon", F.lit(0).cast("long").alias("_ix"), F.lit(0).cast("long").alias("_iy"))
    per_position = Window.partitionBy("lat", "lon")
    for level in range(1, depth + 1):
        shift = depth - level
        occupied = leaves.select(
            F.shiftright("_ix", shift).alias("_ix"), F.shiftright("_iy", shift).alias("_iy")
        ).distinct()
        children = candidates.select(
            "lat",
            "lon",
            F.explode(
                F.array(
                    *[
                        F.struct((F.col("_ix") * 2 + a).alias("_ix"), (F.col("_iy") * 2 + b).alias("_iy"))
                        for a in (0, 1)
                        for b in (0, 1)
                    ]
                )
            ).alias("_child"),
        ).select("lat", "lon", "_child._ix", "_child._iy")
        kept = children.join(occupied, ["_ix", "_iy"])
        size = side / 2**level
        lat_lo = F.lit(lat0) + F.col("_ix") * F.lit(size)
        lon_lo = F.lit(lon0) + F.col("_iy") * F.lit(size)
        lat_hi, lon_hi = lat_lo + F.lit(size), lon_lo + F.lit(size)
        gap_lat = F.greatest(lat_lo - F.col("lat"), F.col("lat") - lat_hi, F.lit(0.0))
        gap_lon = F.greatest(lon_lo - F.col("lon"), F.col("lon") - lon_hi, F.lit(0.0))
        reach_lat = F.greatest(F.abs(F.col("lat") - lat_lo), F.abs(F.col("lat") - lat_hi))
        reach_lon = F.greatest(F.abs(F.col("lon") - lon_lo), F.abs(F.col("lon") - lon_hi))
        nearest_edge = F.sqrt(gap_lat * gap_lat + gap_lon * gap_lon) - F.lit(pad)
        farthest_corner = F.sqrt(reach_lat * reach_lat + reach_lon * reach_lon) + F.lit(pad)
        candidates = (
            kept.select("lat", "lon", "_ix", "_iy", nearest_edge.alias("_low"), farthest_corner.alias("_high"))
            .withColumn("_bound", F.min("_high").over(per_position))
            .where(F.col("_low") <= F.col("_bound"))
            .select("lat", "lon", "_ix", "_iy")
        )
    pairs = candidates.join(leaves, ["_ix", "_iy"])
    distance = planar_distance(F.col("lat"), F.col("lon"), F.col("_clat"), F.col("_clon"))
    best = pairs.groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("distance"), F.col("zone"))).alias("_b"))
    return best.select("lat", "lon", F.col("_b.zone").alias("zone"), F.col("_b.distance").alias("distance"))

"""Planar geometry on raw degrees as Column expressions.

Distances are Euclidean on (lat, lon) in degrees, the rule the zone
assignment is defined by; no projection is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# City centre used for distances (latitude, longitude).
CITY_CENTRE = (48.8566, 2.3522)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planar_distance(lat: Column | str, lon: Column | str, lat0, lon0) -> Column:
    """sqrt((lat - lat0)^2 + (lon - lon0)^2) in degrees."""
    lat, lon = _col(lat), _col(lon)
    lat0 = lat0 if isinstance(lat0, Column) else F.lit(float(lat0))
    lon0 = lon0 if isinstance(lon0, Column) else F.lit(float(lon0))
    dlat = lat - lat0
    dlon = lon - lon0
    return F.sqrt(dlat * dlat + dlon * dlon)


def nearest_centroid(
    lat: Column | str, lon: Column | str, centroids: Sequence[tuple[int, float, float]]
) -> Column:
    """Struct (distance, zone) of the nearest centroid; ties go to the lower zone.

    ``centroids`` is a short list of (zone, lat, lon). The distances form one
    array in zone order; ``array_min`` gives the smallest and
    ``array_position`` its first (lowest-zone) index, so each distance is
    computed once per row, inside code generation, with no join and no
    shuffle. Both fields are NULL when lat or lon is NULL.
    """
    if not centroids:
        raise ValueError("at least one centroid is needed")
    lat, lon = _col(lat), _col(lon)
    ordered = sorted(centroids)
    distances = F.array(*[planar_distance(lat, lon, clat, clon) for _, clat, clon in ordered])
    best = F.array_min(distances)
    zones = F.array(*[F.lit(int(z)) for z, _, _ in ordered])
    position = F.array_position(distances, best)
    return F.struct(best.alias("distance"), F.get(zones, position.cast("int") - 1).alias("zone"))


# Even-odd ray crossing over all rings of one shape, for a point (px, py) =
# (lon, lat). Rings are arrays of [lon, lat] pairs; the edge after the last
# vertex closes the ring, so open and closed rings both work.
_CROSSINGS_SQL = """
aggregate({rings}, 0, (acc, ring) -> acc + aggregate(
  sequence(0, size(ring) - 1), 0, (a, i) -> a + IF(
    (ring[i][1] > {py}) <> (ring[pmod(i + 1, size(ring))][1] > {py})
    AND {px} < (ring[pmod(i + 1, size(ring))][0] - ring[i][0]) * ({py} - ring[i][1])
               / (ring[pmod(i + 1, size(ring))][1] - ring[i][1]) + ring[i][0],
    1, 0)))
"""

# True when the point lies on an edge or vertex of any ring.
_ON_EDGE_SQL = """
exists({rings}, ring -> exists(sequence(0, size(ring) - 1), i ->
  (ring[pmod(i + 1, size(ring))][0] - ring[i][0]) * ({py} - ring[i][1])
    - (ring[pmod(i + 1, size(ring))][1] - ring[i][1]) * ({px} - ring[i][0]) = 0
  AND {px} BETWEEN least(ring[i][0], ring[pmod(i + 1, size(ring))][0])
               AND greatest(ring[i][0], ring[pmod(i + 1, size(ring))][0])
  AND {py} BETWEEN least(ring[i][1], ring[pmod(i + 1, size(ring))][1])
               AND greatest(ring[i][1], ring[pmod(i + 1, size(ring))][1])))
"""


def point_strictly_in_shape(rings: str, lon: str, lat: str) -> Column:
    """True when (lon, lat) crosses an odd number of rings and lies on no edge.

    Holes are rings too, so a point in a hole is outside; points on a border or
    vertex are outside. Arguments are column names (SQL identifiers).
    """
    crossings = _CROSSINGS_SQL.format(rings=rings, px=lon, py=lat)
    on_edge = _ON_EDGE_SQL.format(rings=rings, px=lon, py=lat)
    return F.expr(f"(pmod({crossings}, 2) = 1) AND NOT ({on_edge})")

"""Weather of each reading's hour from the nearest place that has it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.operators.cleaning import LOCAL_READINGS_SQL, NEAREST_CENTROID_SQL
from pedalstats.operators.weather import JOINED_NAMES, WEATHER_HOURLY_SQL

# Weather values in one call of the search, which sets how many hours a call takes.
CALL_VALUES = 500_000
# Distances held at once within a call.
BLOCK = 4_000_000
# Stations looked up for each place; hours in which none of them has a value are compared with all.
NEIGHBOURS = 8
# Places or stations that are compared as one block.
BLOCK_POINTS = 64
# Pairs of place and hour settled at once.
PAIRS = 250_000


def _nearest_hour(ts: str) -> F.Column:
    """Number of the full hour nearest to ``ts``; half past goes to the earlier one."""
    past = F.minute(ts) * 60 + F.extract(F.lit("SECOND"), F.col(ts))
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts) + (past > 1800).cast("long")


def nearest_values(
    places: np.ndarray, stations: np.ndarray, site_rank: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each place (lat, lon), the value and distance of the nearest station with a value (not NaN).

    Ties go to the lower site rank, then to the smaller value.
    """
    has = ~np.isnan(values)
    stations, site_rank, values = stations[has], site_rank[has], values[has]
    found, distance = np.full(len(places), np.nan), np.full(len(places), np.nan)
    step = max(1, BLOCK // max(1, len(stations)))
    for low in range(0, len(places) if len(stations) else 0, step):
        part = places[low : low + step]
        away = np.sqrt((part[:, :1] - stations[:, 0]) ** 2 + (part[:, 1:] - stations[:, 1]) ** 2)
        least = away.min(axis=1)
        tied = away == least[:, None]
        rank = np.where(tied, site_rank, np.inf)
        tied &= rank == rank.min(axis=1)[:, None]
        found[low : low + step] = np.where(tied, values, np.inf).min(axis=1)
        distance[low : low + step] = least
    return found, distance


def _blocks(points: np.ndarray, size: int = BLOCK_POINTS) -> list[np.ndarray]:
    """Row numbers of ``points`` in blocks of neighbours, by halving the longer side."""
    done, left = [], [np.arange(len(points))]
    while left:
        rows = left.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        part = points[rows]
        rows = rows[np.argsort(part[:, np.ptp(part, axis=0).argmax()], kind="stable")]
        left += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


def nearest_stations(places: np.ndarray, stations: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and distances of the ``k`` stations nearest to each place, nearest first.

    Places and stations are compared in blocks; a block of stations too far away for every place
    of a block is left out, so the work follows the number of places and not that of pairs.
    """
    k = min(k, len(stations))
    near, away = np.zeros((len(places), k), dtype=int), np.zeros((len(places), k))
    blocks = _blocks(stations)
    low, high = (np.array([f(stations[b], axis=0) for b in blocks]) for f in (np.min, np.max))
    sizes = np.array([len(b) for b in blocks])

    def distances(of: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt((of[:, :1] - to[:, 0]) ** 2 + (of[:, 1:] - to[:, 1]) ** 2)

    for rows in _blocks(places):
        part = places[rows]
        gap = np.maximum(np.maximum(low - part.max(axis=0), part.min(axis=0) - high), 0)
        least = np.sqrt((gap**2).sum(axis=1))
        order = np.argsort(least, kind="stable")
        first = order[: np.searchsorted(np.cumsum(sizes[order]), k) + 1]
        reach = np.partition(distances(part, stations[np.concatenate([blocks[i] for i in first])]), k - 1, axis=1)[:, k - 1].max()
        # Wider than any rounding error of the gaps.
        among = np.concatenate([blocks[i] for i in np.flatnonzero(least <= reach * (1 + 1e-9) + 1e-12)])
        found = distances(part, stations[among])
        closest = np.argpartition(found, k - 1, axis=1)[:, :k]
        found = np.take_along_axis(found, closest, axis=1)
        by_distance = np.argsort(found, axis=1, kind="stable")
        near[rows] = among[np.take_along_axis(closest, by_distance, axis=1)]
        away[rows] = np.take_along_axis(found, by_distance, axis=1)
    return near, away


def values_by_hour(
    places: np.ndarray, stations: np.ndarray, site_rank: np.ndarray, values: np.ndarray, place: np.ndarray, hour: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``nearest_values`` for pairs of a row of ``places`` and a column of ``values`` (station by hour).

    The stations next to a place are looked up once for all hours. Pairs that these do not settle are
    compared with every station.
    """
    found, distance = np.full(len(place), np.nan), np.full(len(place), np.nan)
    ever = ~np.isnan(values).all(axis=1)
    stations, site_rank, values = stations[ever], site_rank[ever], values[ever]
    open_pairs = np.flatnonzero(~np.isnan(values).all(axis=0)[hour]) if len(stations) else np.array([], dtype=int)
    if not len(open_pairs):
        return found, distance
    near, away = nearest_stations(places, stations)
    rest = []
    for pairs in np.array_split(open_pairs, len(open_pairs) // PAIRS + 1):
        of, far = near[place[pairs]], away[place[pairs]]
        value = values[of, hour[pairs][:, None]]
        has = ~np.isnan(value)
        least = np.where(has, far, np.inf).min(axis=1)
        tied = has & (far == least[:, None])
        rank = np.where(tied, site_rank[of], np.inf)
        tied &= rank == rank.min(axis=1)[:, None]
        # A station just as far as the last one looked up may have been left out.
        sure = has.any(axis=1) & ((least < far[:, -1]) | (near.shape[1] == len(stations)))
        found[pairs[sure]] = np.where(tied, value, np.inf).min(axis=1)[sure]
        distance[pairs[sure]] = least[sure]
        rest.append(pairs[~sure])
    rest = np.concatenate(rest)
    rest = rest[np.argsort(hour[rest], kind="stable")]
    for pairs in np.split(rest, np.flatnonzero(np.diff(hour[rest])) + 1) if len(rest) else []:
        found[pairs], distance[pairs] = nearest_values(places[place[pairs]], stations, site_rank, values[:, hour[pairs[0]]])
    return found, distance


def _search(readings: pa.Table, weather: pa.Table) -> pa.Table:
    """The readings of some hours with the weather of these hours."""
    columns = {name: np.full(len(readings), np.nan) for name in JOINED_NAMES.values()}
    farthest = np.full(len(readings), np.nan)
    if len(readings) and len(weather):
        places, place = np.unique(np.stack([readings["lat"].to_numpy(), readings["lon"].to_numpy()], axis=1), axis=0, return_inverse=True)
        sites = pc.fill_null(weather["site"], "").combine_chunks().dictionary_encode()
        names = [x.encode() for x in sites.dictionary.to_pylist()]
        rank = np.argsort(np.argsort(np.array(names, dtype=object)))[sites.indices.to_numpy()]
        at = np.stack([rank, weather["w_lat"].to_numpy(), weather["w_lon"].to_numpy()], axis=1)
        stations, station = np.unique(at, axis=0, return_inverse=True)
        hours, column = np.unique(weather["w_hour"].to_numpy(), return_inverse=True)
        asked = pc.fill_null(readings["hour"], -(2**62)).to_numpy()
        hour = np.minimum(np.searchsorted(hours, asked), len(hours) - 1)
        rows = np.flatnonzero(hours[hour] == asked)
        pairs, back = np.unique(place.ravel()[rows] * len(hours) + hour[rows], return_inverse=True)
        for name, of_readings in columns.items():
            values = np.full((len(stations), len(hours)), np.nan)
            # A null and an empty site name count as one; the smaller value stays.
            np.fmin.at(values, (station.ravel(), column), weather[name].to_numpy())
            value, distance = values_by_hour(places, stations[:, 1:], stations[:, 0], values, pairs // len(hours), pairs % len(hours))
            of_readings[rows] = value[back]
            farthest[rows] = np.fmax(farthest[rows], distance[back])
    kept = readings.drop_columns(["call", "hour", "lat", "lon"])
    for name, column in (columns | {"distance": farthest}).items():
        kept = kept.append_column(name, pa.array(column, from_pandas=True))
    return kept


def with_nearest_weather(readings: DataFrame, hourly: DataFrame, call_values: int = CALL_VALUES) -> DataFrame:
    """Every reading with temperature, rain and cloud cover of its local hour, and the largest ``distance`` used.

    Each measure comes from the nearest position, in degrees, with a value for exactly that hour. It is
    NULL only if the reading has no local time or nobody has a value. ``readings`` needs ``lat``, ``lon``
    and ``local_ts``. ``hourly`` is read twice and should be a stored table.

    Readings and weather meet by hour, so a task call holds the weather of a few hours, fewer the more
    sites there are.
    """
    whole_hours = hourly.where(F.col("value").isNotNull() & (F.minute("ts") == 0) & (F.extract(F.lit("SECOND"), F.col("ts")) == 0))
    # One row per site, position and hour; a repeated hour keeps its smallest value.
    weather = whole_hours.groupBy("site", F.col("lat").alias("w_lat"), F.col("lon").alias("w_lon"), _nearest_hour("ts").alias("w_hour")).agg(
        *[F.min(F.when(F.col("variable") == v, F.col("value"))).alias(name) for v, name in JOINED_NAMES.items()]
    )
    size = whole_hours.agg(F.count("*").alias("n"), F.count_distinct(F.to_date("ts")).alias("days")).first()
    per_call = max(1, min(24 * 7, int(24 * call_values * size["days"] / max(1, size["n"]))))
    # Readings without a local time meet no weather; they are spread over calls of their own.
    apart = -1 - F.pmod(F.xxhash64("sensor_id", "ts"), F.lit(1024))
    asked = readings.withColumn("hour", _nearest_hour("local_ts")).withColumn("call", F.coalesce(F.floor(F.col("hour") / per_call), apart))
    kept = [f for f in readings.schema.fields if f.name not in ("lat", "lon")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{c} double" for c in (*JOINED_NAMES.values(), "distance")])
    weather = weather.withColumn("call", F.floor(F.col("w_hour") / per_call))
    return asked.groupBy("call").cogroup(weather.groupBy("call")).applyInArrow(_search, schema)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of the same result over the input tables: every reading against every value of its hour.

COUNTS_WITH_NEAREST_WEATHER_SQL = f"""
WITH points AS (SELECT row_number() OVER () AS id, * FROM ({LOCAL_READINGS_SQL})),
zoned AS ({NEAREST_CENTROID_SQL}),
hourly AS ({WEATHER_HOURLY_SQL}),
pairs AS (
  SELECT id, variable, value, h.site AS site, sqrt((p.lat - h.lat) * (p.lat - h.lat) + (p.lon - h.lon) * (p.lon - h.lon)) AS away
  FROM points p JOIN hourly h ON h.value IS NOT NULL
    AND h.ts = date_trunc('hour', p.local_ts) + CASE WHEN p.local_ts - date_trunc('hour', p.local_ts) > INTERVAL 30 MINUTE THEN INTERVAL 1 HOUR ELSE INTERVAL 0 HOUR END
), nearest AS (
  SELECT id, variable, first(value ORDER BY away, site, value) AS value, min(away) AS away FROM pairs GROUP BY id, variable
), measures AS (
  SELECT id, max(value) FILTER (WHERE variable = 'apparent_temperature') AS temperature, max(value) FILTER (WHERE variable = 'precipitation') AS precipitation,
    max(value) FILTER (WHERE variable = 'cloudcover') AS cloud_cover, max(away) AS distance
  FROM nearest GROUP BY id
)
SELECT p.sensor_id, p.site, p.ts, p.local_ts, p.passages, CAST(z.zone AS INTEGER) AS zone, m.temperature, m.precipitation, m.cloud_cover, m.distance
FROM points p JOIN zoned z ON p.lat = z.lat AND p.lon = z.lon LEFT JOIN measures m ON m.id = p.id
"""

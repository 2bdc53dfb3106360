"""Weeks in which a counter's level jumps against the rest of the network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Two cuttings whose costs differ by less than this count as equally good.
_TIE = 1e-9

_SEGMENTS = "array<struct<first: int, last: int, level: double>>"


def best_segments(values: np.ndarray, penalty: float) -> list[tuple[int, int, float]]:
    """First and last place and mean of the consecutive segments with the least total cost.

    The cost is the squared differences from each segment's mean plus ``penalty`` per segment. Ties
    go to fewer segments, then to earlier cuts. The best cutting from each place on is found from
    the last place backwards.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    cost, count, end = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n, dtype=int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total * total / (ends - start) + penalty + cost[ends]
        ties = ends[costs <= costs.min() + _TIE]
        end[start] = ties[np.argmin(count[ties])]
        cost[start], count[start] = costs[end[start] - start - 1], count[end[start]] + 1
    found, at = [], 0
    while at < n:
        found.append((at, int(end[at]) - 1, float(values[at : end[at]].mean())))
        at = int(end[at])
    return found


def weekly_levels(readings: DataFrame, hours: tuple[int, int] = (7, 22)) -> DataFrame:
    """Per counter and week: ``d``, how far the counter's level is from the network's.

    The level is the logarithm of the median count in daytime ``hours``, less its median over the
    counter's weeks; the median of all counters read that week is taken off.
    """
    week = F.trunc(F.to_date("local_ts"), "week").alias("week")
    weekly = (
        readings.where(F.hour("local_ts").between(*hours))
        .groupBy("sensor_id", week)
        .agg(F.log1p(F.median("passages")).alias("level"))
    )
    own = weekly.withColumn("a", F.col("level") - F.median("level").over(Window.partitionBy("sensor_id")))
    return own.select("sensor_id", "week", (F.col("a") - F.median("a").over(Window.partitionBy("week"))).alias("d"))


def counter_level_shifts(readings: DataFrame, penalty: float = 2.0) -> DataFrame:
    """One row per stretch of weeks at one level, with the change from the stretch before.

    Needs ``sensor_id``, ``local_ts`` and ``passages``; readings without local time are left out. A
    counter's weeks are one row here, so a task call holds no more than the weeks of a few counters.
    """

    @F.pandas_udf(_SEGMENTS)
    def cut(levels: pd.Series) -> pd.Series:
        return levels.map(lambda d: [dict(zip(("first", "last", "level"), s)) for s in best_segments(np.asarray(d, dtype=float), penalty)])

    lines = (
        weekly_levels(readings)
        .groupBy("sensor_id")
        .agg(F.sort_array(F.collect_list(F.struct("week", "d"))).alias("weeks"))
        .select("sensor_id", F.col("weeks.week").alias("week"), cut(F.col("weeks.d")).alias("segments"))
    )
    return lines.select("*", F.posexplode("segments").alias("at", "s")).select(
        "sensor_id",
        F.get("week", F.col("s.first")).alias("first_week"),
        F.get("week", F.col("s.last")).alias("last_week"),
        (F.col("s.last") - F.col("s.first") + 1).cast("long").alias("n_weeks"),
        F.col("s.level").alias("level"),
        F.when(F.col("at") > 0, 100 * F.expm1(F.col("s.level") - F.get("segments", F.col("at") - 1)["level"])).alias("pct_change"),
    )

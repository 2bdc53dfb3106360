"""Passages expected in the hours that a counter missed."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What an hour's level is made of, on the scale of ln(1 + passages): the counter's habit by hour of day
# and kind of day, its level in the month, and what all counters have in common in that very hour.
# Each number pulls an effect that rests on few readings towards 0, as if so many more had none.
HABIT, SEASON, COMMON = 1, 5, 1
# Each effect is estimated from what the others leave over, so often in turn.
TURNS = 2
LEVELS_SCHEMA = "sensor_id string, hour long, count double, passages double, season double, own double"


def _hours_since_1970(ts: str) -> F.Column:
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def _effect(rest: np.ndarray, group: np.ndarray, pull: float) -> np.ndarray:
    """For each hour the median of its group's ``rest`` (NaN if missed), pulled towards 0."""
    read = np.flatnonzero(~np.isnan(rest))
    read = read[np.lexsort((rest[read], group[read]))]
    groups, start, n = np.unique(group[read], return_index=True, return_counts=True)
    median = (rest[read[start + (n - 1) // 2]] + rest[read[start + n // 2]]) / 2
    effect = np.zeros(group.max() + 1)
    effect[groups] = median * n / (n + pull)
    return effect[group]


def _own_levels(fill: bool) -> Callable[[pa.Table], pa.Table]:
    """Habit and season of one counter's hours, which come with the last turn's season and common effect.

    With ``fill`` the hours missed between the first and the last one are added.
    """

    def levels(read: pa.Table) -> pa.Table:
        at = read["hour"].to_numpy()
        hour = np.arange(at.min(), at.max() + 1) if fill else at
        place = at - hour[0] if fill else np.arange(len(at))

        def spread(name: str) -> np.ndarray:
            column = np.full(len(hour), np.nan)
            column[place] = read[name].to_numpy()
            return column

        count, common = spread("count"), spread("common")
        day = hour // 24
        month = day.astype("datetime64[D]").astype("datetime64[M]").astype(int)
        level = np.log1p(count)
        habit = _effect(level - (spread("season") + common), ((day + 3) % 7 >= 5) * 24 + hour % 24, HABIT)
        season = _effect(level - (habit + common), month - month.min(), SEASON)
        columns = [hour, *(pa.array(c, from_pandas=True) for c in (count, spread("passages"))), season, habit + season]
        names = ["hour", "count", "passages", "season", "own"]
        sensor = pa.repeat(read["sensor_id"][0], len(hour))
        return pa.table([sensor, *columns], names=["sensor_id", *names])

    return levels


def _common_effect(hours: DataFrame) -> DataFrame:
    """What all counters have in common in each hour, beyond their own levels."""
    # Dealt out by hour first, so two numbers a reading move and no lists of them.
    rest = hours.where(F.col("count").isNotNull()).select("hour", (F.log1p("count") - F.col("own")).alias("rest"))
    n = F.count("rest")
    return rest.repartition("hour").groupBy("hour").agg((F.median("rest") * n / (n + COMMON)).alias("common"))


def estimated_hours(clean: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Every hour from a counter's first to its last reading: ``count`` (NULL if missed) and ``estimate``.

    ``count`` is the mean of the readings in the hour, ``passages`` their sum. The estimate is learned
    by medians, so glitches do not carry over, and is never negative. ``keep`` may store a table under
    a name, as each step's result is read twice.
    """
    hours = clean.groupBy("sensor_id", _hours_since_1970("ts").alias("hour")).agg(
        F.avg("passages").alias("count"), F.sum("passages").alias("passages")
    ).withColumns({"season": F.lit(0.0), "common": F.lit(0.0)})
    for turn in range(1, TURNS + 1):
        own = hours.groupBy("sensor_id").applyInArrow(_own_levels(fill=turn == TURNS), LEVELS_SCHEMA)
        own = keep(own, f"own_levels_{turn}")
        hours = own.join(keep(_common_effect(own), f"common_effect_{turn}"), "hour", "left")
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return hours.select(
        "sensor_id",
        (start + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("ts"),
        "count",
        "passages",
        F.greatest(F.expm1(F.col("own") + F.coalesce("common", F.lit(0.0))), F.lit(0.0)).alias("estimate"),
    )


def filled_hours(hours: DataFrame) -> DataFrame:
    """The missed hours of ``estimated_hours``."""
    return hours.where(F.col("count").isNull()).select("sensor_id", "ts", "estimate")


def filled_totals(hours: DataFrame) -> DataFrame:
    """Per counter and year: hours read and missed, passages counted and estimated for the missed hours."""
    missed = F.col("count").isNull()
    return hours.groupBy("sensor_id", F.year("ts").alias("year")).agg(
        F.count("count").alias("hours_read"),
        F.count_if(missed).alias("hours_missed"),
        F.coalesce(F.sum("passages"), F.lit(0.0)).alias("counted"),
        F.coalesce(F.sum(F.when(missed, F.col("estimate"))), F.lit(0.0)).alias("estimated"),
    )

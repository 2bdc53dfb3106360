"""Counters grouped by the shape of their week."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.functions.calendar import weekday

# Counters whose profiles choose the starting groups; all counters then take part in the grouping.
START_COUNTERS = 1000
# Random starts tried on them.
STARTS = 50


def weekly_profiles(readings: DataFrame) -> DataFrame:
    """Per counter, its median passages in the 168 hours of the week as shares of their sum.

    Monday's first hour comes first. An hour without readings is 0; the profile is NULL if all are.
    """
    slot = weekday("local_ts") * 24 + F.hour("local_ts")
    medians = (
        readings.where(F.col("local_ts").isNotNull())
        .groupBy("sensor_id", slot.alias("slot"))
        .agg(F.median("passages").alias("m"))
        .groupBy("sensor_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "m"))).alias("by_slot"), F.sum("m").alias("total"))
    )
    share = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda i: F.coalesce(F.try_element_at("by_slot", i), F.lit(0.0)) / F.col("total"))
    return medians.select("sensor_id", F.when(F.col("total") > 0, share).alias("profile"))


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre (the first of equals) and the distance to it."""
    distances = np.stack([np.sqrt(((points - c) ** 2).sum(axis=1)) for c in centres])
    return distances.argmin(axis=0), distances.min(axis=0)


def _settled(points: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Move each centre to the mean of its points until nothing changes; returns the squared distances too."""
    while True:
        group, distance = _nearest(points, centres)
        moved = np.stack([points[group == g].mean(axis=0) if (group == g).any() else points[distance.argmax()] for g in range(len(centres))])
        if np.allclose(moved, centres, rtol=0, atol=1e-13):
            return float((distance**2).sum()), moved
        centres = moved


def best_start(points: np.ndarray, groups: int, starts: int = STARTS) -> np.ndarray:
    """Centres with the least squared distances among several random starts.

    Each start picks its centres one by one, a point with a chance that follows its squared
    distance to the centres it already has.
    """
    groups = min(groups, len(np.unique(points, axis=0)))
    draw, found = np.random.default_rng(0), []
    for _ in range(starts):
        centres = points[draw.integers(len(points))][None]
        while len(centres) < groups:
            far = _nearest(points, centres)[1] ** 2
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        found.append(_settled(points, centres))
    return min(found, key=lambda x: x[0])[1]


def counter_groups(profiles: DataFrame, groups: int = 4) -> DataFrame:
    """Each counter's profile, its group from 1 to ``groups`` and its distance to the group's mean.

    ``profiles`` is read once per pass and should be a stored table. The best of many starts on up to
    ``START_COUNTERS`` counters is then refined over all of them until no group changes. With fewer
    different profiles than groups, each has its own. Counters without profile have no group.
    """
    known = profiles.where(F.col("profile").isNotNull())
    start = known.orderBy(F.xxhash64("sensor_id"), "sensor_id").limit(START_COUNTERS).select("profile").collect()
    if not start:
        return profiles.select("*", F.lit(None).cast("int").alias("group_id"), F.lit(None).cast("double").alias("distance"))
    centres = best_start(np.array([r[0] for r in start]), groups)

    def placed(centres: np.ndarray) -> DataFrame:
        @F.pandas_udf("group_id int, distance double")
        def nearest(profile: pd.Series) -> pd.DataFrame:
            group, distance = _nearest(np.stack(profile.to_list()), centres) if len(profile) else ([], [])
            return pd.DataFrame({"group_id": np.asarray(group, dtype="int32") + 1, "distance": distance})

        return known.withColumn("p", nearest("profile"))

    while True:
        found = placed(centres)
        means = found.select("p.group_id", F.posexplode("profile").alias("slot", "share")).groupBy("group_id", "slot").agg(F.avg("share").alias("share"))
        moved = np.full_like(centres, np.nan)
        for r in means.collect():
            moved[r["group_id"] - 1, r["slot"]] = r["share"]
        for g in np.flatnonzero(np.isnan(moved[:, 0])):  # an empty group starts again at the counter that fits worst
            moved[g] = found.orderBy(F.desc("p.distance")).select("profile").first()[0]
        if np.allclose(moved, centres, rtol=0, atol=1e-13):
            break
        centres = moved
    groupless = profiles.where(F.col("profile").isNull()).select("*", F.lit(None).cast("int").alias("group_id"), F.lit(None).cast("double").alias("distance"))
    return found.select("sensor_id", "profile", "p.group_id", "p.distance").unionByName(groupless)

"""Each counter's usual level by hour of day, and the days that depart from it.

The usual level of a reading is the median of the same counter's readings in the same hour of day
on other dates close by that are likewise weekend or not. It follows the seasons, and one strange
day does not move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstats.functions.calendar import is_public_holiday, weekday
from pedalstats.operators.cleaning import LOCAL_READINGS_SQL

# Median of the numbers ``v``, each counted ``n`` times, of an array of such pairs; ``total`` sums the ``n``.
_WEIGHTED_MEDIAN = """aggregate(sort_array({pairs}), named_struct('seen', 0L, 'low', 0D, 'high', 0D),
  (a, x) -> named_struct('seen', a.seen + x.n, 'low', if(a.seen <= ({total} - 1) div 2, x.v, a.low),
                         'high', if(a.seen <= {total} div 2, x.v, a.high)),
  a -> (a.low + a.high) / 2)"""


def usual_levels(readings: DataFrame, days: int = 21) -> DataFrame:
    """Per counter, local date and hour: readings, passages and the ``usual`` level of one reading.

    The level looks at dates at most ``days`` away. Hours without any reading to compare with are
    left out, as are readings without a local time. Repeated readings count each time.
    """
    hour = ["sensor_id", "day", "hour"]
    # Equal counts are merged first, so a date's list is short however often its lines repeat.
    per_hour = (
        readings.where(F.col("local_ts").isNotNull())
        .groupBy("sensor_id", F.to_date("local_ts").alias("day"), F.hour("local_ts").alias("hour"), "passages")
        .agg(F.count("*").alias("n"))
        .groupBy(*hour)
        .agg(
            F.collect_list(F.struct(F.col("passages").alias("v"), "n")).alias("values"),
            F.sum("n").alias("n_rows"),
            F.sum(F.col("passages") * F.col("n")).alias("passages"),
        )
    )
    alike = Window.partitionBy("sensor_id", "hour", weekday("day") >= 5).orderBy(F.unix_date("day"))
    sides = [alike.rangeBetween(-days, -1), alike.rangeBetween(1, days)]
    compared = per_hour.select(
        *hour, "n_rows", "passages",
        F.flatten(F.concat(*[F.collect_list("values").over(w) for w in sides])).alias("others"),
        sum(F.coalesce(F.sum("n_rows").over(w), F.lit(0)) for w in sides).alias("n_others"),
    )
    usual = F.expr(_WEIGHTED_MEDIAN.format(pairs="others", total="n_others"))
    return compared.where("n_others > 0").select(*hour, "n_rows", "passages", usual.alias("usual"))


def unusual_days(levels: DataFrame, times: float = 6.0) -> DataFrame:
    """Counter days further from the usual level than ``times`` the counter's median departure.

    ``network_deviation`` is the median departure of all counters on that date.
    """
    per_day = levels.groupBy("sensor_id", "day").agg(
        F.sum("passages").alias("passages"), F.sum(F.col("usual") * F.col("n_rows")).alias("usual")
    )
    deviation = F.ln((1 + F.col("passages")) / (1 + F.col("usual")))
    own = F.median(F.abs("deviation")).over(Window.partitionBy("sensor_id"))
    network = F.median("deviation").over(Window.partitionBy("day"))
    return (
        per_day.withColumn("deviation", deviation)
        .withColumns({"_own": own, "network_deviation": network})
        .where(F.abs("deviation") > times * F.col("_own"))
        .drop("_own")
    )


def holiday_effect(levels: DataFrame) -> DataFrame:
    """Passages on each public holiday against the usual level of its readings."""
    return (
        levels.where(is_public_holiday("day"))
        .groupBy("day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("passages").alias("passages"),
            F.sum(F.col("usual") * F.col("n_rows")).alias("usual"),
        )
        .select(
            "day", weekday("day").alias("weekday"), "n_rows", "passages", "usual",
            F.when(F.col("usual") != 0, 100 * (F.col("passages") / F.col("usual") - 1)).alias("pct_change"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables.

USUAL_LEVELS_SQL = f"""
WITH r AS (
  SELECT sensor_id, CAST(local_ts AS DATE) AS day, hour(local_ts) AS hour, isodow(local_ts) >= 6 AS weekend, passages
  FROM ({LOCAL_READINGS_SQL}) WHERE local_ts IS NOT NULL
), hours AS (
  SELECT sensor_id, day, hour, weekend, count(*) AS n_rows, sum(passages) AS passages FROM r GROUP BY ALL
)
SELECT h.sensor_id, h.day, h.hour, any_value(h.n_rows) AS n_rows, any_value(h.passages) AS passages, median(r.passages) AS usual
FROM hours h JOIN r ON r.sensor_id = h.sensor_id AND r.hour = h.hour AND r.weekend = h.weekend
  AND r.day <> h.day AND abs(r.day - h.day) <= 21
GROUP BY h.sensor_id, h.day, h.hour
"""

UNUSUAL_DAYS_SQL = f"""
WITH days AS (
  SELECT sensor_id, day, sum(passages) AS passages, sum(usual * n_rows) AS usual, ln((1 + sum(passages)) / (1 + sum(usual * n_rows))) AS deviation
  FROM ({USUAL_LEVELS_SQL}) GROUP BY sensor_id, day
)
SELECT sensor_id, day, passages, usual, deviation, network_deviation
FROM (SELECT *, median(abs(deviation)) OVER (PARTITION BY sensor_id) AS own, median(deviation) OVER (PARTITION BY day) AS network_deviation FROM days)
WHERE abs(deviation) > 6 * own
"""

# Easter Sundays are listed; the tables hold the years 2018 to 2024.
HOLIDAY_EFFECT_SQL = f"""
WITH easter AS (
  SELECT unnest([DATE '2017-04-16', DATE '2018-04-01', DATE '2019-04-21', DATE '2020-04-12', DATE '2021-04-04',
    DATE '2022-04-17', DATE '2023-04-09', DATE '2024-03-31', DATE '2025-04-20']) AS sunday
)
SELECT day, CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(sum(n_rows) AS BIGINT) AS n_rows, sum(passages) AS passages,
  sum(usual * n_rows) AS usual, CASE WHEN sum(usual * n_rows) <> 0 THEN 100 * (sum(passages) / sum(usual * n_rows) - 1) END AS pct_change
FROM ({USUAL_LEVELS_SQL})
WHERE strftime(day, '%m-%d') IN ('01-01', '05-01', '05-08', '07-14', '08-15', '11-01', '11-11', '12-25')
  OR day IN (SELECT sunday + CAST(d AS INTEGER) FROM easter, (SELECT unnest([1, 39, 50]) AS d))
GROUP BY day
"""

"""Weekly and daily traffic patterns: commuting share and the remote-work signal.

Each report is one grouping by year with conditional sums, so the counts are
combined map-side before a shuffle of a few rows per partition; a hot site or
year cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstats.functions.calendar import (
    PEAK_HOURS,
    day_type,
    is_workday_outside_summer,
    time_band,
    weekday,
)
from pedalstats.functions.parsing import to_local_wall_time
from pedalstats.operators.cleaning import CLEAN_COUNTS_SQL

COMMUTE_COLUMNS = [
    "year",
    "morning",
    "evening",
    "other",
    "commute",
    "total",
    "commute_pct",
    "other_pct",
]
BANDS = ["morning", "evening", "commute", "other"]


def _band_sum(band: str) -> F.Column:
    return F.coalesce(
        F.sum(F.when(F.col("_band") == band, F.col("passages"))), F.lit(0.0)
    ).alias(band)


def commute_share(clean: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Per year: morning (7-9), evening (17-19) and other passages on weekdays outside summer.

    With ``time_zone`` the calendar parts come from that zone's wall time
    instead of UTC.
    """
    ts = F.col("ts") if time_zone is None else to_local_wall_time("ts", time_zone)
    rows = clean.select(F.col("passages"), ts.alias("_t")).where(is_workday_outside_summer("_t"))
    per_year = rows.select(
        F.year("_t").alias("year"), time_band("_t").alias("_band"), "passages"
    ).groupBy("year").agg(_band_sum("morning"), _band_sum("evening"), _band_sum("other"))
    commute = F.col("morning") + F.col("evening")
    total = commute + F.col("other")
    return per_year.select(
        F.col("year").cast("int"),
        "morning",
        "evening",
        "other",
        commute.alias("commute"),
        total.alias("total"),
        F.when(total != 0, F.lit(100.0) * commute / total).alias("commute_pct"),
        F.when(total != 0, F.lit(100.0) * F.col("other") / total).alias("other_pct"),
    )


def commute_share_overall(yearly: DataFrame) -> DataFrame:
    """All-years passages and share of each band: morning, evening, commute, other."""
    sums = yearly.agg(
        *[F.sum(b).alias(b) for b in BANDS], F.sum("total").alias("total")
    )
    stacked = sums.selectExpr(
        "stack(4, 1, 'morning', morning, 2, 'evening', evening, "
        "3, 'commute', commute, 4, 'other', other) AS (_order, band, passages)",
        "total",
    )
    return stacked.where(F.col("passages").isNotNull()).orderBy("_order").select(
        "band",
        F.col("passages").cast("double"),
        F.when(F.col("total") != 0, F.lit(100.0) * F.col("passages") / F.col("total")).alias("pct"),
    )


def remote_work_ratio(clean: DataFrame) -> DataFrame:
    """Per year: peak-hour passages on Mondays and Fridays against Tuesday to Thursday.

    The per-day figures divide by fixed 2 and 3 days, not by days observed.
    """
    rows = clean.where(is_workday_outside_summer("ts") & F.hour("ts").isin(*PEAK_HOURS))
    per_year = rows.select(
        F.year("ts").alias("year"), day_type("ts").alias("_day"), "passages"
    ).groupBy("year").agg(
        F.coalesce(F.sum(F.when(F.col("_day") == "edge", F.col("passages"))), F.lit(0.0)).alias(
            "edge"
        ),
        F.coalesce(F.sum(F.when(F.col("_day") == "mid", F.col("passages"))), F.lit(0.0)).alias("mid"),
    )
    edge_per_day = F.col("edge") / F.lit(2.0)
    mid_per_day = F.col("mid") / F.lit(3.0)
    return per_year.select(
        F.col("year").cast("int"),
        "edge",
        "mid",
        F.when(F.col("mid") != 0, F.col("edge") / F.col("mid")).alias("edge_mid_ratio"),
        edge_per_day.alias("edge_per_day"),
        mid_per_day.alias("mid_per_day"),
        F.when(mid_per_day != 0, edge_per_day / mid_per_day).alias("per_day_ratio"),
    )


def remote_work_trend(ratios: DataFrame) -> DataFrame:
    """Change of the per-day ratio from the first to the last year, with a verdict."""
    ends = ratios.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("per_day_ratio", "year").alias("first_ratio"),
        F.max_by("per_day_ratio", "year").alias("last_ratio"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    pct = F.when(
        F.col("first_ratio").isNotNull()
        & F.col("last_ratio").isNotNull()
        & (F.col("first_ratio") != 0),
        F.lit(100.0) * (F.col("last_ratio") / F.col("first_ratio") - F.lit(1.0)),
    )
    verdict = (
        F.when(F.col("pct_change").isNull(), F.lit(None).cast("string"))
        .when(F.col("pct_change") < -5, F.lit("probable"))
        .when(F.col("pct_change") < 0, F.lit("possible"))
        .otherwise(F.lit("none"))
    )
    return (
        ends.select(
            F.col("first_year").cast("int"),
            F.col("last_year").cast("int"),
            "first_ratio",
            "last_ratio",
            pct.alias("pct_change"),
        )
        .withColumn("verdict", verdict)
    )


def hourly_profile(clean: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """Per clock, year, weekday (Monday = 0) and hour: readings, passages and mean passages.

    The weekly pattern behind the commuting and remote-work figures, on the
    UTC clock ('utc') and on the wall clock of ``time_zone`` ('local'); the
    year is taken on the same clock. Each reading is emitted once per clock
    and the grouping combines map-side, so at most 2 x 7 x 24 groups per year
    leave each task.
    """
    clocks = F.array(
        F.struct(F.lit("utc").alias("clock"), F.col("ts").alias("_t")),
        F.struct(F.lit("local").alias("clock"), to_local_wall_time("ts", time_zone).alias("_t")),
    )
    rows = clean.select("passages", F.inline(clocks))
    return rows.groupBy(
        "clock",
        F.year("_t").alias("year"),
        weekday("_t").alias("weekday"),
        F.hour("_t").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("passages").alias("passages"),
        F.avg("passages").alias("mean_passages"),
    )


def weekday_hour_by_zone(clean: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """Per clock, year, zone, weekday (Monday = 0) and hour: readings, passages, mean and share.

    Every reading counts once on the UTC clock and once on that of ``time_zone``. Shares are of the
    passages of the same clock, year and zone; their window sees at most 168 rows each.
    """
    clocks = F.array(
        F.struct(F.lit("UTC").alias("clock"), F.col("ts").alias("_t")),
        F.struct(F.lit(time_zone).alias("clock"), to_local_wall_time("ts", time_zone).alias("_t")),
    )
    cells = (
        clean.select("passages", "zone", F.inline(clocks))
        .groupBy("clock", F.year("_t").alias("year"), "zone", weekday("_t").alias("weekday"), F.hour("_t").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("passages").alias("passages"))
    )
    whole = F.sum("passages").over(Window.partitionBy("clock", "year", "zone"))
    return cells.withColumns(
        {
            "mean_passages": F.col("passages") / F.col("n_rows"),
            "pct": F.when(whole != 0, F.lit(100.0) * F.col("passages") / whole),
        }
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables.


def _commute_sql(local_clock: bool) -> str:
    t = "timezone('Europe/Paris', ts AT TIME ZONE 'UTC')" if local_clock else "ts"
    return "WITH clean_counts AS (" + CLEAN_COUNTS_SQL + f""")
, kept AS (
  SELECT {t} AS t, passages FROM clean_counts
), per_year AS (
  SELECT CAST(year(t) AS INTEGER) AS year,
    coalesce(sum(passages) FILTER (WHERE hour(t) IN (7, 8, 9)), 0.0) AS morning,
    coalesce(sum(passages) FILTER (WHERE hour(t) IN (17, 18, 19)), 0.0) AS evening,
    coalesce(sum(passages) FILTER (WHERE hour(t) NOT IN (7, 8, 9, 17, 18, 19)), 0.0) AS other
  FROM kept WHERE isodow(t) <= 5 AND month(t) NOT IN (7, 8)
  GROUP BY year(t)
)
SELECT year, morning, evening, other, morning + evening AS commute, morning + evening + other AS total,
  CASE WHEN morning + evening + other <> 0
       THEN CAST(100 AS DOUBLE) * (morning + evening) / (morning + evening + other) END AS commute_pct,
  CASE WHEN morning + evening + other <> 0
       THEN CAST(100 AS DOUBLE) * other / (morning + evening + other) END AS other_pct
FROM per_year
"""


COMMUTE_SHARE_SQL = _commute_sql(local_clock=False)
COMMUTE_SHARE_LOCAL_CLOCK_SQL = _commute_sql(local_clock=True)

COMMUTE_SHARE_OVERALL_SQL = "WITH yearly AS (" + COMMUTE_SHARE_SQL + """)
, sums AS (SELECT sum(morning) AS morning, sum(evening) AS evening, sum(commute) AS commute,
                  sum(other) AS other, sum(total) AS total FROM yearly HAVING count(*) > 0)
SELECT 'morning' AS band, morning AS passages, CASE WHEN total <> 0 THEN CAST(100 AS DOUBLE) * morning / total END AS pct FROM sums
UNION ALL SELECT 'evening', evening, CASE WHEN total <> 0 THEN CAST(100 AS DOUBLE) * evening / total END FROM sums
UNION ALL SELECT 'commute', commute, CASE WHEN total <> 0 THEN CAST(100 AS DOUBLE) * commute / total END FROM sums
UNION ALL SELECT 'other', other, CASE WHEN total <> 0 THEN CAST(100 AS DOUBLE) * other / total END FROM sums
"""

REMOTE_WORK_RATIO_SQL = "WITH clean_counts AS (" + CLEAN_COUNTS_SQL + """)
, per_year AS (
  SELECT CAST(year(ts) AS INTEGER) AS year,
    coalesce(sum(passages) FILTER (WHERE isodow(ts) IN (1, 5)), 0.0) AS edge,
    coalesce(sum(passages) FILTER (WHERE isodow(ts) IN (2, 3, 4)), 0.0) AS mid
  FROM clean_counts
  WHERE isodow(ts) <= 5 AND month(ts) NOT IN (7, 8) AND hour(ts) IN (7, 8, 9, 17, 18, 19)
  GROUP BY year(ts)
)
SELECT year, edge, mid, CASE WHEN mid <> 0 THEN edge / mid END AS edge_mid_ratio,
  edge / 2.0 AS edge_per_day, mid / 3.0 AS mid_per_day,
  CASE WHEN mid / 3.0 <> 0 THEN (edge / 2.0) / (mid / 3.0) END AS per_day_ratio
FROM per_year
"""

REMOTE_WORK_TREND_SQL = "WITH ratios AS (" + REMOTE_WORK_RATIO_SQL + """)
, ends AS (
  SELECT min(year) AS first_year, max(year) AS last_year, arg_min(per_day_ratio, year) AS first_ratio,
    arg_max(per_day_ratio, year) AS last_ratio
  FROM ratios HAVING count(*) > 0
), changed AS (
  SELECT *, CASE WHEN first_ratio IS NOT NULL AND last_ratio IS NOT NULL AND first_ratio <> 0
                 THEN CAST(100 AS DOUBLE) * (last_ratio / first_ratio - 1) END AS pct_change
  FROM ends
)
SELECT first_year, last_year, first_ratio, last_ratio, pct_change,
  CASE WHEN pct_change IS NULL THEN NULL WHEN pct_change < -5 THEN 'probable'
       WHEN pct_change < 0 THEN 'possible' ELSE 'none' END AS verdict
FROM changed
"""

WEEKDAY_HOUR_BY_ZONE_SQL = "WITH clean_counts AS (" + CLEAN_COUNTS_SQL + """)
, clocked AS (
  SELECT 'UTC' AS clock, zone, ts AS t, passages FROM clean_counts
  UNION ALL
  SELECT 'Europe/Paris', zone, timezone('Europe/Paris', ts AT TIME ZONE 'UTC'), passages FROM clean_counts
), cells AS (
  SELECT clock, CAST(year(t) AS INTEGER) AS year, zone, CAST(isodow(t) - 1 AS INTEGER) AS weekday,
    CAST(hour(t) AS INTEGER) AS hour, count(*) AS n_rows, sum(passages) AS passages
  FROM clocked GROUP BY ALL
)
SELECT *, passages / n_rows AS mean_passages,
  CASE WHEN sum(passages) OVER w <> 0 THEN CAST(100 AS DOUBLE) * passages / sum(passages) OVER w END AS pct
FROM cells WINDOW w AS (PARTITION BY clock, year, zone)
"""

HOURLY_PROFILE_SQL = "WITH clean_counts AS (" + CLEAN_COUNTS_SQL + """)
, clocked AS (
  SELECT 'utc' AS clock, ts AS t, passages FROM clean_counts
  UNION ALL
  SELECT 'local', timezone('Europe/Paris', ts AT TIME ZONE 'UTC'), passages FROM clean_counts
)
SELECT clock, CAST(year(t) AS INTEGER) AS year, CAST(isodow(t) - 1 AS INTEGER) AS weekday,
  CAST(hour(t) AS INTEGER) AS hour, count(*) AS n_readings, sum(passages) AS passages,
  avg(passages) AS mean_passages
FROM clocked
GROUP BY ALL
"""

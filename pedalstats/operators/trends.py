"""Traffic trends: monthly and zone totals, the constant counter panel and its growth.

Sums run as partial (map-side) aggregations. Windows only ever see tables
already aggregated to one row per year or per zone, never readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstats.functions.calendar import days_in_year, month_label
from pedalstats.operators.cleaning import CLEAN_COUNTS_SQL

DEFAULT_PANEL_YEARS = tuple(range(2018, 2025))
# Candidate panel periods, tried in order until one has counters.
PANEL_CANDIDATES = (
    (tuple(range(2018, 2025)), "2018-2024"),
    (tuple(range(2019, 2025)), "2019-2024"),
)


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Passages per calendar month (first day); months without readings are absent."""
    return clean.groupBy("month").agg(F.sum("passages").alias("passages")).select(
        "month", month_label("month").alias("label"), "passages"
    )


def monthly_zone_totals(clean: DataFrame) -> DataFrame:
    """Passages per month and nearest-centroid zone."""
    return clean.groupBy("month", "zone").agg(F.sum("passages").alias("passages"))


def top_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the most passages, ranked, with their share of all passages.

    The share is taken before the cut; ties go to the lower zone.
    """
    per_zone = clean.groupBy("zone").agg(F.sum("passages").alias("passages"))
    everything = Window.partitionBy()
    shares = per_zone.withColumn(
        "pct", F.lit(100.0) * F.col("passages") / F.sum("passages").over(everything)
    )
    order = Window.orderBy(F.desc("passages"), F.asc("zone"))
    return (
        shares.orderBy(F.desc("passages"), F.asc("zone"))
        .limit(k)
        .select(F.row_number().over(order).cast("int").alias("rank"), "zone", "passages", "pct")
    )


def top_zone_series(monthly_zones: DataFrame, top: DataFrame) -> DataFrame:
    """Monthly passages of the top zones, keyed by month, with each zone's rank.

    The key is matched null-safely: a plain equality would add a not-NULL
    filter under the monthly aggregation on one side only, and the two sides
    could then no longer share one aggregation of the readings.
    """
    ranks = F.broadcast(top.select(F.col("zone").alias("_top_zone"), "rank"))
    return monthly_zones.join(ranks, monthly_zones["zone"].eqNullSafe(ranks["_top_zone"])).select(
        "month", "zone", "rank", "passages"
    )


def constant_panel(clean: DataFrame, years: Sequence[int] = DEFAULT_PANEL_YEARS) -> DataFrame:
    """Counters with at least one reading in every listed year (relational division)."""
    years = list(years)
    return (
        clean.where(F.col("year").isin(*years))
        .groupBy("sensor_id")
        .agg(F.count_distinct("year").alias("_years"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("_years") == len(years))
        .select("sensor_id", "n_rows")
    )


def panel_with_fallback(clean: DataFrame, candidates=PANEL_CANDIDATES) -> DataFrame:
    """The constant panel of the first candidate period that has counters, with its label.

    One partial aggregation gives each counter's set of years (at most one
    row per counter) and so the periods it fits; the first period that any
    counter fits is a single row, joined back. No rows if all are empty.
    """
    all_years = sorted({y for years, _ in candidates for y in years})
    per_sensor = (
        clean.where(F.col("year").isin(*all_years))
        .groupBy("sensor_id")
        .agg(F.collect_set("year").alias("_years"))
    )
    fits = F.array_compact(
        F.array(
            *(
                F.when(F.size(F.array_except(F.array(*map(F.lit, years)), F.col("_years"))) == 0, F.lit(i))
                for i, (years, _) in enumerate(candidates)
            )
        )
    )
    members = per_sensor.select("sensor_id", F.explode(fits).alias("_candidate"))
    first = members.agg(F.min("_candidate").alias("_candidate"))
    labels = F.array(*(F.lit(label) for _, label in candidates))
    return members.join(F.broadcast(first), "_candidate").select(
        "sensor_id", F.element_at(labels, F.col("_candidate") + 1).alias("period")
    )


def panel_readings(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """Readings of the panel counters, all years kept (semi-join on sensor_id)."""
    return clean.join(panel.select("sensor_id"), "sensor_id", "left_semi")


def _flag_panel(clean: DataFrame, panel: DataFrame) -> DataFrame:
    marks = panel.select("sensor_id", F.lit(True).alias("_in_panel"), F.col("period").alias("_period"))
    return clean.join(marks, "sensor_id", "left")


def panel_coverage(clean: DataFrame, panel: DataFrame, rows: str | None = None) -> DataFrame:
    """Counters and readings overall and in the panel, as one row.

    The readings are aggregated once; the panel size and label come from the
    panel table; the two one-row aggregates are combined by a union. With
    ``rows``, each input row stands for that many readings (a table of
    per-counter totals such as ``sensor_month_totals``).
    """
    flagged = _flag_panel(clean, panel)
    in_panel = F.coalesce(F.col("_in_panel"), F.lit(False))
    weight = F.lit(1) if rows is None else F.col(rows)
    totals = flagged.agg(
        F.count_distinct("sensor_id").alias("all_sensors"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("all_rows"),
        F.coalesce(F.sum(F.when(in_panel, weight)), F.lit(0)).alias("panel_rows"),
        F.lit(None).cast("bigint").alias("panel_sensors"),
        F.lit(None).cast("string").alias("period"),
    )
    panel_stats = panel.agg(
        F.lit(None).cast("bigint").alias("all_sensors"),
        F.lit(None).cast("bigint").alias("all_rows"),
        F.lit(None).cast("bigint").alias("panel_rows"),
        F.count(F.lit(1)).alias("panel_sensors"),
        F.max("period").alias("period"),
    )
    row = totals.unionByName(panel_stats).agg(
        *[F.max(c).alias(c) for c in ["all_sensors", "panel_sensors", "all_rows", "panel_rows", "period"]]
    )
    return row.select(
        F.col("all_sensors").cast("bigint"),
        F.col("panel_sensors").cast("bigint"),
        F.col("all_rows").cast("bigint"),
        F.col("panel_rows").cast("bigint"),
        F.when(F.col("all_rows") != 0, F.lit(100.0) * F.col("panel_rows") / F.col("all_rows")).alias(
            "panel_row_pct"
        ),
        "period",
    )


def panel_vs_all_monthly(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """Monthly passages of all counters beside those of the panel counters."""
    flagged = _flag_panel(clean, panel)
    return flagged.groupBy("month").agg(
        F.sum("passages").alias("all_passages"),
        F.coalesce(
            F.sum(F.when(F.col("_in_panel"), F.col("passages"))), F.lit(0.0)
        ).alias("panel_passages"),
    )


def sensor_month_totals(clean: DataFrame) -> DataFrame:
    """Readings and passages per counter, year and month (combined map-side).

    The panel and the sums over its readings only need these columns, and
    the table grows with counters times months, not with readings.
    """
    return clean.groupBy("sensor_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("passages").alias("passages")
    )


def annual_totals(readings: DataFrame) -> DataFrame:
    """Passages per year."""
    return readings.groupBy("year").agg(F.sum("passages").alias("passages")).select(
        F.col("year").cast("int"), "passages"
    )


def base100_index(annual: DataFrame) -> DataFrame:
    """Index with the earliest year at 100 and growth over it; NULL on a zero base.

    The window runs over the per-year totals, a table of one row per year.
    """
    by_year = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first("passages").over(by_year)
    index = F.when(base != 0, F.lit(100.0) * F.col("passages") / base)
    return annual.select("year", "passages", index.alias("index")).withColumn(
        "growth", F.col("index") - F.lit(100.0)
    )


def growth_summary(indexed: DataFrame) -> DataFrame:
    """Final index, total growth and compound yearly rate (counting rows, not elapsed years)."""
    ends = indexed.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.max_by("index", "year").alias("final_index"),
        F.min_by("passages", "year").alias("_first"),
        F.max_by("passages", "year").alias("_last"),
    ).where(F.col("n_years") > 0)
    rate = F.when(
        (F.col("n_years") > 1) & (F.col("_first") != 0),
        F.lit(100.0)
        * (F.pow(F.col("_last") / F.col("_first"), F.lit(1.0) / (F.col("n_years") - 1)) - F.lit(1.0)),
    )
    return ends.select(
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        F.col("n_years").cast("bigint"),
        "final_index",
        (F.col("final_index") - F.lit(100.0)).alias("total_growth"),
        rate.alias("compound_rate"),
    )


def growth_decomposition(clean: DataFrame, years: Sequence[int] = DEFAULT_PANEL_YEARS) -> DataFrame:
    """Each year's change in passages, split into matched counters and counters added or removed.

    A counter's calendar month is matched when it has readings in both years. Every listed year but
    the first has a row. Each monthly total counts once as its own year's and once as the next
    year's past, so one grouping pairs the years without a self-join.
    """
    years = sorted(years)
    next_year = F.element_at(F.create_map(*(F.lit(y) for pair in zip(years, years[1:]) for y in pair)), F.col("year"))
    monthly = clean.where(F.col("year").isin(*years)).groupBy("sensor_id", "year", F.month("month").alias("month"))
    roles = F.array(
        F.struct(F.col("year").cast("int").alias("_year"), F.col("_sum").alias("now")),
        F.struct(next_year.cast("int").alias("_year"), F.lit(None).cast("double").alias("now")),
    )
    paired = (
        monthly.agg(F.sum("passages").alias("_sum"))
        .select("sensor_id", "month", "_sum", F.inline(roles))
        .groupBy("sensor_id", "month", "_year")
        .agg(F.max("now").alias("now"), F.max(F.when(F.col("now").isNull(), F.col("_sum"))).alias("before"))
    )
    both = F.col("now").isNotNull() & F.col("before").isNotNull()

    def total(value, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    sums = paired.groupBy("_year").agg(
        total(F.col("before")).alias("previous_passages"),
        total(F.col("now")).alias("passages"),
        total(F.col("now"), both).alias("_now"),
        total(F.col("before"), both).alias("_before"),
        total(F.col("now"), F.col("before").isNull()).alias("added"),
        (-total(F.col("before"), F.col("now").isNull())).alias("removed"),
    )
    listed = clean.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, years[1:]))).alias("year"))
    joined = listed.join(sums, F.col("year") == F.col("_year"), "left").fillna(0.0)
    return joined.select(
        "year",
        "previous_passages",
        "passages",
        (F.col("_now") - F.col("_before")).alias("matched_change"),
        "added",
        (F.col("removed") + F.lit(0.0)).alias("removed"),
        F.when(F.col("_before") != 0, F.col("_now") / F.col("_before")).alias("matched_ratio"),
    )


def sensor_hour_coverage(clean: DataFrame) -> DataFrame:
    """Per counter and year: distinct hours read, their share of the year and the longest gap.

    A counter's hours of one year are at most 8,784 numbers, whatever the readings repeat, so the
    gaps are found within one row.
    """
    hour_of_year = (F.dayofyear("ts") - 1) * 24 + F.hour("ts")
    per_year = clean.groupBy("sensor_id", F.year("ts").alias("year")).agg(
        F.sort_array(F.collect_set(hour_of_year)).alias("_hours")
    )
    hours = (days_in_year("year") * 24).cast("int")
    marks = per_year.select(
        "sensor_id",
        "year",
        F.size("_hours").cast("bigint").alias("hours_read"),
        hours.alias("hours_in_year"),
        F.concat(F.array(F.lit(-1)), "_hours").alias("_from"),
        F.concat("_hours", F.array(hours)).alias("_to"),
    )
    gaps = F.zip_with("_from", "_to", lambda a, b: b - a - 1)
    return marks.select(
        "sensor_id",
        "year",
        "hours_read",
        "hours_in_year",
        (F.lit(100.0) * F.col("hours_read") / F.col("hours_in_year")).alias("pct"),
        F.array_max(gaps).cast("bigint").alias("longest_gap"),
    )


def panel_value_range(readings: DataFrame) -> DataFrame:
    """Year range and passage range of the readings; all NULL when there are none."""
    return readings.agg(
        F.min("year").cast("int").alias("min_year"),
        F.max("year").cast("int").alias("max_year"),
        F.min("passages").alias("min_passages"),
        F.max("passages").alias("max_passages"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables.

_CLEAN = "WITH clean_counts AS (" + CLEAN_COUNTS_SQL + ")\n"

GROWTH_DECOMPOSITION_SQL = _CLEAN + """
, totals AS (
  SELECT sensor_id, year, month(month) AS m, sum(passages) AS p FROM clean_counts
  WHERE year BETWEEN 2018 AND 2024 GROUP BY ALL
), paired AS (
  SELECT coalesce(n.year, b.year + 1) AS year, n.p AS now, b.p AS before
  FROM totals n FULL JOIN totals b
    ON n.sensor_id IS NOT DISTINCT FROM b.sensor_id AND n.m = b.m AND n.year = b.year + 1
)
SELECT CAST(y.year AS INTEGER) AS year, coalesce(sum(before), 0.0) AS previous_passages,
  coalesce(sum(now), 0.0) AS passages,
  coalesce(sum(now - before), 0.0) AS matched_change,
  coalesce(sum(now) FILTER (WHERE before IS NULL), 0.0) AS added,
  0.0 - coalesce(sum(before) FILTER (WHERE now IS NULL), 0.0) AS removed,
  CASE WHEN sum(before) FILTER (WHERE now IS NOT NULL) <> 0
       THEN sum(now) FILTER (WHERE before IS NOT NULL) / sum(before) FILTER (WHERE now IS NOT NULL) END AS matched_ratio
FROM range(2019, 2025) y(year) LEFT JOIN paired ON paired.year = y.year
GROUP BY y.year
"""

SENSOR_HOUR_COVERAGE_SQL = _CLEAN + """
, hours AS (SELECT DISTINCT sensor_id, year(ts) AS y, date_trunc('hour', ts) AS h FROM clean_counts)
, gaps AS (
  SELECT sensor_id, y, date_diff('hour', coalesce(lag(h) OVER w, make_timestamp(y, 1, 1, 0, 0, 0) - INTERVAL 1 HOUR), h) - 1 AS before,
    date_diff('hour', h, make_timestamp(y + 1, 1, 1, 0, 0, 0)) - 1 AS after, lead(h) OVER w IS NULL AS is_last
  FROM hours WINDOW w AS (PARTITION BY sensor_id, y ORDER BY h)
)
SELECT sensor_id, CAST(y AS INTEGER) AS year, count(*) AS hours_read,
  CAST(24 * dayofyear(make_date(y, 12, 31)) AS INTEGER) AS hours_in_year,
  CAST(100 AS DOUBLE) * count(*) / (24 * dayofyear(make_date(y, 12, 31))) AS pct,
  greatest(max(before), max(after) FILTER (WHERE is_last)) AS longest_gap
FROM gaps GROUP BY sensor_id, y
"""

# Panel of the first non-empty candidate period, as a relation named ``panel``.
_PANEL_CTE = """
, c1 AS (SELECT sensor_id FROM clean_counts WHERE year BETWEEN 2018 AND 2024
         GROUP BY sensor_id HAVING count(DISTINCT year) = 7),
c2 AS (SELECT sensor_id FROM clean_counts WHERE year BETWEEN 2019 AND 2024
       GROUP BY sensor_id HAVING count(DISTINCT year) = 6),
panel AS (
  SELECT sensor_id, '2018-2024' AS period FROM c1
  UNION ALL
  SELECT sensor_id, '2019-2024' AS period FROM c2 WHERE NOT EXISTS (SELECT 1 FROM c1)
)
"""
_PANEL_ANNUAL_CTE = _PANEL_CTE + """
, annual AS (
  SELECT year, sum(passages) AS passages FROM clean_counts
  WHERE sensor_id IN (SELECT sensor_id FROM panel) GROUP BY year
)
, indexed AS (
  SELECT year, passages,
    CASE WHEN first_value(passages) OVER w <> 0
         THEN CAST(100 AS DOUBLE) * passages / first_value(passages) OVER w END AS index
  FROM annual
  WINDOW w AS (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
"""

MONTHLY_TOTALS_SQL = _CLEAN + """
SELECT month, strftime(month, '%Y-%m') AS label, sum(passages) AS passages FROM clean_counts GROUP BY month
"""

MONTHLY_ZONE_TOTALS_SQL = _CLEAN + """
SELECT month, zone, sum(passages) AS passages FROM clean_counts GROUP BY month, zone
"""

_TOP_ZONES_CTE = """
, per_zone AS (SELECT zone, sum(passages) AS passages FROM clean_counts GROUP BY zone),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY passages DESC, zone) AS INTEGER) AS rank, zone, passages,
    CAST(100 AS DOUBLE) * passages / sum(passages) OVER () AS pct
  FROM per_zone QUALIFY rank <= 10
)
"""

TOP_ZONES_SQL = _CLEAN + _TOP_ZONES_CTE + "SELECT rank, zone, passages, pct FROM top"

TOP_ZONE_SERIES_SQL = _CLEAN + _TOP_ZONES_CTE + """
SELECT m.month, m.zone, t.rank, sum(m.passages) AS passages
FROM clean_counts m JOIN top t ON m.zone = t.zone
GROUP BY m.month, m.zone, t.rank
"""

CONSTANT_PANEL_SQL = _CLEAN + """
SELECT sensor_id, count(*) AS n_rows FROM clean_counts WHERE year BETWEEN 2018 AND 2024
GROUP BY sensor_id HAVING count(DISTINCT year) = 7
"""

PANEL_WITH_FALLBACK_SQL = _CLEAN + _PANEL_CTE + "SELECT sensor_id, period FROM panel"

PANEL_READINGS_SQL = _CLEAN + _PANEL_CTE + """
SELECT * FROM clean_counts WHERE sensor_id IN (SELECT sensor_id FROM panel)
"""

PANEL_COVERAGE_SQL = _CLEAN + _PANEL_CTE + """
SELECT count(DISTINCT c.sensor_id) AS all_sensors,
  (SELECT count(*) FROM panel) AS panel_sensors,
  count(*) AS all_rows,
  count(*) FILTER (WHERE c.sensor_id IN (SELECT sensor_id FROM panel)) AS panel_rows,
  CASE WHEN count(*) <> 0 THEN CAST(100 AS DOUBLE)
       * count(*) FILTER (WHERE c.sensor_id IN (SELECT sensor_id FROM panel)) / count(*) END AS panel_row_pct,
  (SELECT max(period) FROM panel) AS period
FROM clean_counts c
"""

PANEL_VS_ALL_MONTHLY_SQL = _CLEAN + _PANEL_CTE + """
SELECT month, sum(passages) AS all_passages,
  coalesce(sum(passages) FILTER (WHERE sensor_id IN (SELECT sensor_id FROM panel)), 0.0) AS panel_passages
FROM clean_counts GROUP BY month
"""

PANEL_ANNUAL_TOTALS_SQL = _CLEAN + _PANEL_ANNUAL_CTE + "SELECT year, passages FROM annual"

BASE100_INDEX_SQL = _CLEAN + _PANEL_ANNUAL_CTE + """
SELECT year, passages, index, index - 100 AS growth FROM indexed
"""

GROWTH_SUMMARY_SQL = _CLEAN + _PANEL_ANNUAL_CTE + """
SELECT min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
  arg_max(index, year) AS final_index, arg_max(index, year) - 100 AS total_growth,
  CASE WHEN count(*) > 1 AND arg_min(passages, year) <> 0
       THEN 100 * (pow(arg_max(passages, year) / arg_min(passages, year), 1.0 / (count(*) - 1)) - 1) END
    AS compound_rate
FROM indexed HAVING count(*) > 0
"""

PANEL_VALUE_RANGE_SQL = _CLEAN + _PANEL_CTE + """
SELECT min(year) AS min_year, max(year) AS max_year, min(passages) AS min_passages,
  max(passages) AS max_passages
FROM clean_counts WHERE sensor_id IN (SELECT sensor_id FROM panel)
"""

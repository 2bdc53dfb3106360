"""Data-quality audits of the raw history and the cleaned readings.

Each audit returns a table instead of printing. Counts are exact: a full
pass with partial aggregation is cheap, so nothing is estimated from a
sample unless the report is a sample by definition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstats.functions.calendar import month_label
from pedalstats.functions.parsing import NUMBER_PATTERN
from pedalstats.functions.parsing import (
    canonical_coordinates,
    has_utc_offset,
    parse_number,
    parse_ts_local,
    parse_ts_utc,
    split_coordinates,
)
from pedalstats.operators.cleaning import (
    CLEAN_COUNTS_SQL,
    TYPED_COUNT_ROWS_SQL,
    is_clean_reading,
    parse_and_keep,
    without_overlong,
)
from pedalstats.sources.history import CONSOLIDATE_HISTORY_SQL, HEADER_COLUMNS, HISTORY_COLUMNS


def _stack_columns(counts: DataFrame, columns: list[str], value_names: list[str]) -> str:
    """A ``stack`` expression turning per-column aggregates into one row per column."""
    parts = []
    for c in columns:
        parts.append(f"'{c}'")
        parts.extend(f"`{c}__{v}`" for v in value_names)
    return f"stack({len(columns)}, {', '.join(parts)}) AS (column_name, {', '.join(value_names)})"


def table_shape(count_rows: DataFrame) -> DataFrame:
    """Rows per source file plus one overall row (source_file NULL); all rows counted."""
    n_columns = len(count_rows.columns)
    return (
        count_rows.rollup("source_file")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.grouping("source_file").alias("_total"))
        .where((F.col("_total") == 1) | F.col("source_file").isNotNull())
        .select("source_file", F.col("n_rows").cast("bigint"), F.lit(n_columns).cast("int").alias("n_columns"))
    )


def _magnitude_range(value: F.Column) -> F.Column:
    """Number of the range that holds ``value``; ranges are in value order, under 11,000 in all.

    Ranges are one wide up to 4,096 on either side of zero and double in width beyond.
    """
    size = F.abs(value)
    beyond = F.when(size < 1e300, F.floor(F.log2(size))).otherwise(F.lit(1200))
    return F.when(size < 4096, F.floor(value)).when(value > 0, beyond + 4096).otherwise(-beyond - 4096).cast("long")


def _count_ranges(values: DataFrame, number: F.Column) -> list:
    """Count, sum, least and greatest value per range, in order of the ranges' numbers."""
    counted = values.groupBy(number.alias("number")).agg(
        F.count("v").alias("n"), F.sum("v").alias("total"), F.min("v").alias("low"), F.max("v").alias("high")
    )
    return sorted(counted.collect(), key=lambda r: r["number"])


def _value_at(values: DataFrame, ranges: list, place: int, parts: int = 4096) -> float:
    """The value at ``place`` (from 0) in ascending order, given the counts of ranges that cover all values.

    Only the values of the range that holds the place are looked at again, in equal parts, until
    one part holds a single value.
    """
    while True:
        for r in ranges:
            if place < r["n"]:
                break
            place -= r["n"]
        low, high = r["low"], r["high"]
        if low == high or place == 0:
            return low
        if place == r["n"] - 1:
            return high
        part = F.floor((F.col("v") - F.lit(low)) / F.lit(high - low) * parts)
        ranges = _count_ranges(values.where(F.col("v").between(low, high)), part)


def measure_summary(history: DataFrame) -> DataFrame:
    """Sum, mean, exact median, max and min of the counts read as numbers (junk ignored).

    The median is found by counting: one pass counts the values per range, and only the range that
    holds the middle is read again. No task holds all values.
    """
    value = parse_number("hourly_count", allow_exponent=True)
    values = history.select(F.explode(F.array(value)).alias("v")).where(F.col("v").isNotNull())
    ranges = _count_ranges(values, _magnitude_range(F.col("v")))
    n = sum(r["n"] for r in ranges)
    row = (0, 0.0, None, None, None, None)
    if n:
        total = math.fsum(r["total"] for r in ranges)
        lower = _value_at(values, ranges, (n - 1) // 2)
        upper = lower if n % 2 else _value_at(values, ranges, n // 2)
        row = (n, total, total / n, (lower + upper) / 2, ranges[-1]["high"], ranges[0]["low"])
    schema = "n_values long, total double, mean double, median double, max double, min double"
    return history.sparkSession.createDataFrame([row], schema)


def distinct_counts(history: DataFrame) -> DataFrame:
    """Exact numbers of distinct counters and distinct site names (compared exactly)."""
    return history.agg(
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.count_distinct("site_name").alias("n_sites"),
    )


def rows_per_year(clean: DataFrame) -> DataFrame:
    """Readings per year; years without readings are absent."""
    return clean.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))


def year_coverage(history: DataFrame) -> DataFrame:
    """Rows per UTC year of the reading times, share of valid times, share of valid rows."""
    years = history.select(F.year(parse_ts_utc("reading_time")).alias("year"))
    per_year = years.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
    all_rows = F.sum("n_rows").over(Window.partitionBy())
    valid_rows = F.sum(F.when(F.col("year").isNotNull(), F.col("n_rows"))).over(Window.partitionBy())
    return (
        per_year.select(
            "year",
            "n_rows",
            (F.lit(100.0) * F.col("n_rows") / valid_rows).alias("pct"),
            (F.lit(100.0) * valid_rows / all_rows).alias("valid_pct"),
        )
        .where(F.col("year").isNotNull())
        .select(F.col("year").cast("int"), F.col("n_rows").cast("bigint"), "pct", "valid_pct")
    )


def _uniform_key(df: DataFrame, seed: int, place: list[str] | None) -> F.Column:
    """A number in [0, 1) from the row's place in the table, its content and the seed; copies differ."""
    own = [] if place else [F.monotonically_increasing_id()]
    mantissa = F.xxhash64(F.lit(seed), *own, *[F.col(c) for c in df.columns]).bitwiseAND(F.lit((1 << 53) - 1))
    return mantissa.cast("double") / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, n: int = 10_000, seed: int = 42, place: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, repeatable for a seed.

    ``place`` names columns that tell copies of a row apart (``tables.with_row_place``): the draw then
    depends on the table alone, not on cores or partitions. Without it, the same partitions give the same rows.

    Every row gets a uniform key of its own, so copies of a line are drawn one by one. A Bernoulli
    cut just above n / rows keeps a little more than n candidates in a
    distributed pass; only those candidates are ordered to take exactly n.
    """
    total = df.count()
    if total <= n:
        return df
    keyed = df.withColumn("_key", _uniform_key(df, seed, place))
    # Margin of several standard deviations so one pass almost always suffices.
    fraction = min(1.0, (n + 8.0 * math.sqrt(n) + 100.0) / total)
    while True:
        candidates = keyed.where(F.col("_key") < fraction)
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 2.0)
    return candidates.orderBy("_key", *df.columns).limit(n).drop("_key")


def time_span(clean: DataFrame) -> DataFrame:
    """Earliest and latest reading time and the whole 24-hour periods between them."""
    return clean.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).select(
        "first_ts",
        "last_ts",
        F.timestamp_diff("DAY", F.col("first_ts"), F.col("last_ts")).cast("bigint").alias("days"),
    )


def clean_summary(clean: DataFrame) -> DataFrame:
    """Size, period, year range, zones and total passages of the cleaned readings."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("year").cast("int").alias("min_year"),
        F.max("year").cast("int").alias("max_year"),
        F.sort_array(F.collect_set("zone")).alias("zones"),
        F.sum("passages").alias("total_passages"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: real nulls and values, as counts and percentages, in one pass."""
    columns = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"{c}__n_non_null") for c in columns],
    )
    stacked = counts.selectExpr("_rows", _stack_columns(counts, columns, ["n_non_null"]))
    n_null = F.col("_rows") - F.col("n_non_null")
    pct_null = F.when(F.col("_rows") > 0, F.lit(100.0) * n_null / F.col("_rows"))
    return stacked.select(
        "column_name",
        n_null.cast("bigint").alias("n_null"),
        F.col("n_non_null").cast("bigint"),
        pct_null.alias("pct_null"),
        (F.lit(100.0) - pct_null).alias("pct_non_null"),
    )


def top_sites(history: DataFrame, k: int = 10) -> DataFrame:
    """The k site names with the most rows, ranked, with their share of all rows.

    Rows without a name count in the total only.
    """
    total = history.count()
    per_site = history.where(F.col("site_name").isNotNull()).groupBy("site_name").agg(F.count(F.lit(1)).alias("n_rows"))
    shares = per_site.withColumn("pct", F.lit(100.0) * F.col("n_rows") / F.lit(total))
    order = Window.orderBy(F.desc("n_rows"), F.asc("site_name"))
    return (
        shares.orderBy(F.desc("n_rows"), F.asc("site_name"))
        .limit(k)
        .select(
            F.row_number().over(order).cast("int").alias("rank"),
            "site_name",
            F.col("n_rows").cast("bigint"),
            "pct",
        )
    )


def preview_rows(history: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by source file, sensor, reading time, then the other columns."""
    first = ["source_file", "sensor_id", "reading_time"]
    order = first + [c for c in history.columns if c not in first]
    return history.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def reconcile_row_counts(count_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Sum of the kept rows of each file against the rows of the stacked history."""
    parts = (
        count_rows.where(F.col("extra_fields").isNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint"))
        .scalar()
    )
    whole = history.agg(F.count(F.lit(1)).alias("whole_rows"))
    return whole.select(
        parts.alias("parts_rows"),
        F.col("whole_rows").cast("bigint"),
        (parts == F.col("whole_rows")).alias("equal"),
    )


def reconcile_null_counts(count_rows: DataFrame, layouts: DataFrame, history: DataFrame) -> DataFrame:
    """Per column, nulls summed over the files against nulls of the stacked history.

    A column missing from a file's header counts every line of that file as null.
    """
    columns = list(HEADER_COLUMNS.values()) + ["source_file"]
    presence = layouts.select(
        F.col("file_name").alias("_file"),
        *[F.array_contains("columns", h).alias(f"_has_{c}") for h, c in HEADER_COLUMNS.items()],
    )
    kept = count_rows.where(F.col("extra_fields").isNull())
    joined = kept.join(presence, kept["source_file"] == presence["_file"], "left")

    def part_null(c: str) -> F.Column:
        if c == "source_file":
            return F.col(c).isNull()
        present = F.coalesce(F.col(f"_has_{c}"), F.lit(True))
        return ~present | F.col(c).isNull()

    parts = joined.agg(*[F.count_if(part_null(c)).alias(f"{c}__parts_nulls") for c in columns])
    whole = history.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__whole_nulls") for c in columns]
    )
    parts_rows = parts.selectExpr(_stack_columns(parts, columns, ["parts_nulls"]))
    whole_rows = whole.selectExpr(_stack_columns(whole, columns, ["whole_nulls"]))
    compared = parts_rows.join(whole_rows, "column_name").withColumn(
        "equal", F.col("parts_nulls") == F.col("whole_nulls")
    )
    all_equal = F.bool_and("equal").over(Window.partitionBy())
    return compared.select(
        "column_name",
        F.col("parts_nulls").cast("bigint"),
        F.col("whole_nulls").cast("bigint"),
        "equal",
        all_equal.alias("all_equal"),
    )


def co_missingness(history: DataFrame) -> DataFrame:
    """Among rows without a site name, how many also lack coordinates."""
    return (
        history.where(F.col("site_name").isNull())
        .groupBy(F.col("coordinates").isNull().alias("coordinates_null"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def null_delta(history: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """Nulls of the raw columns against the typed columns of the site-readings cleaning."""
    named = history.where(F.col("site_name").isNotNull())
    counts = named.agg(
        F.count_if(F.col("reading_time").isNull()).alias("t_before"),
        F.count_if(parse_ts_local("reading_time", time_zone).isNull()).alias("t_after"),
        F.count_if(F.col("hourly_count").isNull()).alias("p_before"),
        F.count_if(parse_number("hourly_count", allow_exponent=False).isNull()).alias("p_after"),
        F.count_if(F.col("coordinates").isNull()).alias("c_before"),
        F.count_if(canonical_coordinates("coordinates").isNull()).alias("c_after"),
    )
    stacked = counts.selectExpr(
        "stack(3, 'reading_time', 'ts', t_before, t_after, "
        "'hourly_count', 'passages', p_before, p_after, "
        "'coordinates', 'coordinates', c_before, c_after) "
        "AS (raw_column, clean_column, nulls_before, nulls_after)"
    )
    return stacked.select(
        "raw_column",
        "clean_column",
        F.col("nulls_before").cast("bigint"),
        F.col("nulls_after").cast("bigint"),
        (F.col("nulls_after") - F.col("nulls_before")).cast("bigint").alias("added"),
    )


def distinct_months(clean: DataFrame) -> DataFrame:
    """Months holding readings, with label and number of readings."""
    return clean.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "month", month_label("month").alias("label"), "n_rows"
    ).orderBy("month")


def canonical_coordinates_report(count_rows: DataFrame) -> DataFrame:
    """Each distinct raw coordinate text with its plain-decimal rewrite, or invalid."""
    raw = count_rows.select(F.col("coordinates").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    lat, lon = split_coordinates("raw")
    return raw.select(
        "raw",
        canonical_coordinates("raw").alias("canonical"),
        lat.alias("lat"),
        lon.alias("lon"),
    ).withColumn("valid", F.col("canonical").isNotNull())


def reading_time_parse(count_rows: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """Each distinct raw reading time parsed on the UTC clock and on the local clock."""
    raw = count_rows.select(F.col("reading_time").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select(
        "raw",
        has_utc_offset("raw").alias("has_offset"),
        parse_ts_utc("raw").alias("utc_ts"),
        parse_ts_local("raw", time_zone).alias("local_ts"),
    )


def repeated_readings(count_rows: DataFrame) -> DataFrame:
    """(sensor, UTC time) keys that the cleaned readings hold more than once.

    Each key comes with its number of copies, the smallest and largest count
    among them (equal when the copies agree) and the sorted names of the
    files they come from. Repeated keys make totals count an hour twice, so
    this is the audit behind the decision to keep or drop them. The grouping
    combines map-side; a key's file list is bounded by the number of files.
    """
    kept = parse_and_keep(without_overlong(count_rows), is_clean_reading)
    per_key = kept.groupBy("sensor_id", F.col("_ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("_passages").alias("min_passages"),
        F.max("_passages").alias("max_passages"),
        F.sort_array(F.collect_set("source_file")).alias("source_files"),
    )
    return per_key.where(F.col("n_copies") > 1)


def sensor_renames(clean: DataFrame) -> DataFrame:
    """Counters read under more than one site name, one row per counter and name.

    Each name comes with its first and last (UTC) year and its number of
    readings, and every row with the counter's number of names. Weather and
    district lists are keyed by site name and year, so a renamed counter
    reads as two sites there; this report ties the names back together.
    Readings are reduced per (counter, name) map-side before the shuffle.
    """
    per_name = (
        clean.where(F.col("site").isNotNull())
        .groupBy("sensor_id", "site")
        .agg(
            F.min("year").cast("int").alias("first_year"),
            F.max("year").cast("int").alias("last_year"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    n_names = F.count(F.lit(1)).over(Window.partitionBy("sensor_id")).cast("int")
    return per_name.withColumn("n_names", n_names).where(F.col("n_names") > 1)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables.

_HISTORY = "WITH history AS (" + CONSOLIDATE_HISTORY_SQL + ")\n"
_CLEAN = "WITH clean_counts AS (" + CLEAN_COUNTS_SQL + ")\n"
_TYPED = "WITH typed AS (" + TYPED_COUNT_ROWS_SQL + ")\n"

TABLE_SHAPE_SQL = """
SELECT source_file, count(*) AS n_rows, CAST(9 AS INTEGER) AS n_columns FROM count_rows GROUP BY source_file
UNION ALL
SELECT NULL, count(*), CAST(9 AS INTEGER) FROM count_rows
"""

MEASURE_SUMMARY_SQL = _HISTORY + f"""
, v AS (
  SELECT CASE WHEN regexp_full_match(hourly_count, '{NUMBER_PATTERN}') THEN try_cast(hourly_count AS DOUBLE) END AS v
  FROM history
)
SELECT count(v) AS n_values, coalesce(sum(v), 0.0) AS total, avg(v) AS mean, median(v) AS median,
  max(v) AS max, min(v) AS min
FROM v WHERE v IS NOT NULL
"""

DISTINCT_COUNTS_SQL = _HISTORY + """
SELECT count(DISTINCT sensor_id) AS n_sensors, count(DISTINCT site_name) AS n_sites FROM history
"""

ROWS_PER_YEAR_SQL = _CLEAN + "SELECT year, count(*) AS n_rows FROM clean_counts GROUP BY year"

YEAR_COVERAGE_SQL = _TYPED + """
, t AS (SELECT year(_ts) AS year FROM typed WHERE extra_fields IS NULL),
tot AS (SELECT count(*) AS all_rows, count(year) AS valid FROM t)
SELECT CAST(year AS INTEGER) AS year, count(*) AS n_rows,
  CAST(100 AS DOUBLE) * count(*) / any_value(valid) AS pct,
  CAST(100 AS DOUBLE) * any_value(valid) / any_value(all_rows) AS valid_pct
FROM t, tot WHERE year IS NOT NULL GROUP BY year
"""

TIME_SPAN_SQL = _CLEAN + """
SELECT min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT) AS days
FROM clean_counts
"""

CLEAN_SUMMARY_SQL = _CLEAN + """
SELECT count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(year) AS min_year,
  max(year) AS max_year, list_sort(list_distinct(list(zone))) AS zones, sum(passages) AS total_passages
FROM clean_counts
"""

NULL_PROFILE_SQL = _HISTORY + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, count({c}) AS n_non_null,
  CASE WHEN count(*) > 0 THEN CAST(100 AS DOUBLE) * (count(*) - count({c})) / count(*) END AS pct_null,
  CASE WHEN count(*) > 0 THEN 100 - CAST(100 AS DOUBLE) * (count(*) - count({c})) / count(*) END AS pct_non_null
FROM history"""
    for c in HISTORY_COLUMNS
)

TOP_SITES_SQL = _HISTORY + """
, per_site AS (SELECT site_name, count(*) AS n FROM history WHERE site_name IS NOT NULL GROUP BY site_name),
total AS (SELECT count(*) AS t FROM history)
SELECT CAST(row_number() OVER (ORDER BY n DESC, site_name) AS INTEGER) AS rank, site_name, n AS n_rows,
  CAST(100 AS DOUBLE) * n / t AS pct
FROM per_site, total
QUALIFY rank <= 10
"""

PREVIEW_ROWS_SQL = _HISTORY + """
SELECT * FROM history
ORDER BY source_file NULLS LAST, sensor_id NULLS LAST, reading_time NULLS LAST, site_name NULLS LAST,
  hourly_count NULLS LAST, install_date NULLS LAST, photo_url NULLS LAST, coordinates NULLS LAST,
  file_year NULLS LAST
LIMIT 5
"""

RECONCILE_ROW_COUNTS_SQL = _HISTORY + """
, parts AS (SELECT count(*) AS parts_rows FROM count_rows WHERE extra_fields IS NULL),
whole AS (SELECT count(*) AS whole_rows FROM history)
SELECT parts_rows, whole_rows, parts_rows = whole_rows AS equal FROM parts, whole
"""

CO_MISSINGNESS_SQL = _HISTORY + """
SELECT coordinates IS NULL AS coordinates_null, count(*) AS n_rows
FROM history WHERE site_name IS NULL GROUP BY coordinates IS NULL
"""

DISTINCT_MONTHS_SQL = _CLEAN + """
SELECT month, strftime(month, '%Y-%m') AS label, count(*) AS n_rows FROM clean_counts GROUP BY month
"""

REPEATED_READINGS_SQL = f"""
WITH typed AS ({TYPED_COUNT_ROWS_SQL})
SELECT sensor_id, _ts AS ts, count(*) AS n_copies, min(_passages) AS min_passages,
  max(_passages) AS max_passages, list_sort(list(DISTINCT source_file)) AS source_files
FROM typed
WHERE extra_fields IS NULL AND _ts IS NOT NULL AND _passages >= 0 AND _lat IS NOT NULL AND _lon IS NOT NULL
GROUP BY sensor_id, _ts
HAVING count(*) > 1
"""

SENSOR_RENAMES_SQL = _CLEAN + """
, per_name AS (
  SELECT sensor_id, site, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
    count(*) AS n_rows
  FROM clean_counts WHERE site IS NOT NULL GROUP BY sensor_id, site
)
SELECT * FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY sensor_id) AS INTEGER) AS n_names FROM per_name
) WHERE n_names > 1
"""

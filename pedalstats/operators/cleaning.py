"""Typing and cleaning the raw count lines.

All work here is row-local (parsing, filters, nearest-centroid zone), so
Spark runs it as one narrow stage fused with the Parquet scan: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pedalstats.functions.calendar import month_start
from pedalstats.functions.parsing import COORDINATE_PAIR_PATTERN as _PAIR
from pedalstats.functions.parsing import ISO_DATETIME_PATTERN as _ISO
from pedalstats.functions.parsing import NUMBER_PATTERN as _NUM
from pedalstats.functions.parsing import PLAIN_DECIMAL_PATTERN as _PLAIN
from pedalstats.functions.parsing import (
    canonical_pair,
    has_utc_offset,
    local_wall_time_rules,
    parse_number,
    parse_ts_local,
    parse_ts_utc,
    split_coordinates,
    to_local_wall_time,
)
from pedalstats.operators.nearest import Centroids, with_nearest_zone

CLEAN_COLUMNS = ["sensor_id", "site", "ts", "passages", "lat", "lon", "year", "month", "zone"]
SITE_READING_COLUMNS = ["site", "ts", "passages", "coordinates", "lat", "lon"]

# Cleaning rules in the order they are applied; a line dropped by clean_counts
# is reported under the first rule it fails.
FUNNEL_STEPS = ["valid_time", "valid_count", "non_negative", "valid_coordinates"]
QUARANTINE_COLUMNS = [
    "sensor_id",
    "site_name",
    "hourly_count",
    "reading_time",
    "coordinates",
    "extra_fields",
    "source_file",
]


def without_overlong(raw: DataFrame) -> DataFrame:
    """Drop over-long lines when the input still carries ``extra_fields``."""
    if "extra_fields" in raw.columns:
        return raw.where(F.col("extra_fields").isNull())
    return raw


def _typed_struct() -> F.Column:
    """The text fields parsed once: _ts (UTC wall time), _passages, _lat, _lon."""
    lat, lon = split_coordinates("coordinates")
    return F.struct(
        parse_ts_utc("reading_time").alias("_ts"),
        parse_number("hourly_count", allow_exponent=False).alias("_passages"),
        lat.alias("_lat"),
        lon.alias("_lon"),
    )


def typed_fields(raw: DataFrame) -> DataFrame:
    """Adds _ts (UTC wall time), _passages, _lat and _lon parsed from the text fields."""
    return raw.select("*", _typed_struct().alias("_t")).select(
        *raw.columns, "_t._ts", "_t._passages", "_t._lat", "_t._lon"
    )


def parse_and_keep(raw: DataFrame, keep, funnel: Observation | None = None) -> DataFrame:
    """Raw columns plus the parsed fields, for the lines where ``keep(parsed)`` holds.

    With ``funnel``, the first action on the result also counts the lines that pass each cleaning
    rule (``observed_funnel``), so a report costs no second parse.

    Parsing is a generator step (one parsed row per line) and the filter on
    its output stays above it, so every regex runs once per line inside
    generated code. A plain filter on a parsing projection would be pushed
    below it and evaluate every regex twice; a filter inside a lambda over
    the parsed struct would leave code generation.
    """
    parsed = raw.select(*raw.columns, F.inline(F.array(_typed_struct())))
    if funnel is not None:
        parsed = parsed.observe(funnel, *_passing_counts())
    fields = F.struct(*[F.col(c) for c in ("_ts", "_passages", "_lat", "_lon")])
    return parsed.where(keep(fields))


def rule_flags() -> dict[str, F.Column]:
    """Each cleaning rule as a boolean over the typed fields (never NULL)."""
    return {
        "valid_time": F.col("_ts").isNotNull(),
        "valid_count": F.col("_passages").isNotNull(),
        "non_negative": F.coalesce(F.col("_passages") >= 0, F.lit(False)),
        "valid_coordinates": F.col("_lat").isNotNull() & F.col("_lon").isNotNull(),
    }


def with_zone(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Adds ``zone``: the nearest centroid of (lat, lon)."""
    return with_nearest_zone(df, centroids)


def is_clean_reading(t: F.Column) -> F.Column:
    """The cleaning rules over a parsed struct: valid time, a count >= 0 and a valid position."""
    return t["_ts"].isNotNull() & (t["_passages"] >= 0) & t["_lat"].isNotNull() & t["_lon"].isNotNull()


def typed_readings(raw: DataFrame, funnel: Observation | None = None) -> DataFrame:
    """Typed UTC readings with position, year and month; see ``parse_and_keep`` for ``funnel``.

    Keeps lines with a valid time, a number >= 0 and valid coordinates.
    Repeated lines stay repeated (no dedupe).
    """
    return parse_and_keep(without_overlong(raw), is_clean_reading, funnel).select(
        F.col("sensor_id"),
        F.col("site_name").alias("site"),
        F.col("_ts").alias("ts"),
        F.col("_passages").alias("passages"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.year("_ts").alias("year"),
        month_start("_ts").alias("month"),
    )


def clean_counts(raw: DataFrame, centroids: Centroids, funnel: Observation | None = None) -> DataFrame:
    """``typed_readings`` with the zone of the nearest centroid."""
    return with_zone(typed_readings(raw, funnel), centroids).select(*CLEAN_COLUMNS)


def local_readings(raw: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """The readings of ``typed_readings`` with ``local_ts``, the line's time on the city's clock.

    ``local_ts`` is NULL for text without offset in the hour that the autumn clock change repeats.
    """
    # Text without offset parses to its own wall time, so both clocks follow from one parse.
    local = F.when(has_utc_offset("reading_time"), to_local_wall_time("_ts", time_zone)).otherwise(
        local_wall_time_rules(F.col("_ts"), time_zone)
    )
    # The local time is a generator output, so a filter on it does not convert it again.
    return parse_and_keep(without_overlong(raw), is_clean_reading).select(
        "sensor_id",
        F.col("site_name").alias("site"),
        F.col("_ts").alias("ts"),
        F.explode(F.array(local)).alias("local_ts"),
        F.col("_passages").alias("passages"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
    )


def _passing_counts() -> list[F.Column]:
    """Counts of all lines and of those that pass each successive rule, over the typed fields."""
    flags = rule_flags()
    cumulative = [F.count(F.lit(1)).alias("all_rows")]
    passed = F.lit(True)
    for step in FUNNEL_STEPS:
        passed = passed & flags[step]
        cumulative.append(F.count_if(passed).alias(step))
    return cumulative


def filter_funnel(raw: DataFrame) -> DataFrame:
    """Rows in, kept and removed by each successive cleaning rule, in one pass."""
    return _funnel_steps(typed_fields(without_overlong(raw)).agg(*_passing_counts()))


def observed_funnel(spark: SparkSession, funnel: Observation) -> DataFrame:
    """``filter_funnel`` from the counts that an action on the cleaned readings collected."""
    counted = funnel.get
    names = ["all_rows", *FUNNEL_STEPS]
    return _funnel_steps(
        spark.createDataFrame([tuple(counted.get(n, 0) for n in names)], ", ".join(f"{n} bigint" for n in names))
    )


def _funnel_steps(counts: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{i + 1}, '{step}', {prev}, {step}"
        for i, (step, prev) in enumerate(zip(FUNNEL_STEPS, ["all_rows"] + FUNNEL_STEPS[:-1]))
    )
    steps = counts.selectExpr(
        f"stack({len(FUNNEL_STEPS)}, {stack_args}) AS (step, step_name, rows_in, rows_kept)"
    )
    return steps.select(
        F.col("step").cast("int"),
        "step_name",
        F.col("rows_in").cast("bigint"),
        F.col("rows_kept").cast("bigint"),
        (F.col("rows_in") - F.col("rows_kept")).cast("bigint").alias("rows_removed"),
    )


def bad_reading_quarantine(count_rows: DataFrame) -> DataFrame:
    """Every line clean_counts drops, with the first rule it fails."""
    lat, lon = split_coordinates("coordinates")
    passages = parse_number("hourly_count", allow_exponent=False)
    reason = (
        F.when(F.col("extra_fields").isNotNull(), F.lit("overlong"))
        .when(parse_ts_utc("reading_time").isNull(), F.lit("bad_time"))
        .when(passages.isNull(), F.lit("bad_count"))
        .when(passages < 0, F.lit("negative_count"))
        .when(lat.isNull() | lon.isNull(), F.lit("bad_coordinates"))
    )
    # The reason is a generator output, so the filter on it stays above the
    # parsing and each line is parsed once, inside generated code.
    flagged = count_rows.select(*QUARANTINE_COLUMNS, F.explode(F.array(reason)).alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def clean_site_readings(raw: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """Named readings in city local time with canonical coordinates.

    Lines without a site name go; NULL times and counts stay. Counts are
    plain decimals (negatives kept); coordinates are rewritten as plain
    decimals, NULL when either half is not a number.
    """
    named = without_overlong(raw).where(F.col("site_name").isNotNull())
    lat, lon = split_coordinates("coordinates")
    parsed = named.select(
        F.col("site_name").alias("site"),
        parse_ts_local("reading_time", time_zone).alias("ts"),
        parse_number("hourly_count", allow_exponent=False).alias("passages"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
    return parsed.select(
        "site", "ts", "passages", canonical_pair("lat", "lon").alias("coordinates"), "lat", "lon"
    )


def regression_readings(
    raw: DataFrame,
    centroids: Centroids,
    years: Sequence[int] = (2021, 2022, 2023, 2024),
    hours: Sequence[int] = tuple(range(7, 23)),
) -> DataFrame:
    """Typed readings of the regression years and hours; zero and negative counts stay.

    Lines missing any of sensor, site, time, count or position are dropped.
    """
    named = without_overlong(raw).where(F.col("sensor_id").isNotNull() & F.col("site_name").isNotNull())
    kept = parse_and_keep(
        named,
        lambda t: F.year(t["_ts"]).isin(*years)
        & F.hour(t["_ts"]).isin(*hours)
        & t["_passages"].isNotNull()
        & t["_lat"].isNotNull()
        & t["_lon"].isNotNull(),
    ).select(
        F.col("sensor_id"),
        F.col("site_name").alias("site"),
        F.col("_ts").alias("ts"),
        F.col("_passages").alias("passages"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.year("_ts").alias("year"),
    )
    return with_zone(kept, centroids).select(
        "sensor_id", "site", "ts", "passages", "lat", "lon", "year", "zone"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables registered as
# views under their names; tests compare the Spark jobs with them.

# count_rows typed with the cleaning rules: _ts (UTC wall time), _passages, _lat, _lon.
TYPED_COUNT_ROWS_SQL = f"""
SELECT *,
  regexp_extract(reading_time, '{_ISO}', 2) AS _zone,
  CASE WHEN regexp_full_match(reading_time, '{_ISO}')
       THEN try_cast(regexp_extract(reading_time, '{_ISO}', 1) AS TIMESTAMP) END AS _wall,
  CASE WHEN length(_zone) = 6
       THEN (CASE WHEN left(_zone, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(_zone, 2, 2) AS INTEGER) * 60 + CAST(substr(_zone, 5, 2) AS INTEGER))
       ELSE 0 END AS _offset,
  _wall - to_minutes(_offset) AS _ts,
  CASE WHEN regexp_full_match(hourly_count, '{_PLAIN}') THEN try_cast(hourly_count AS DOUBLE) END AS _passages,
  CASE WHEN regexp_full_match(coordinates, '{_PAIR}') THEN trim(regexp_extract(coordinates, '{_PAIR}', 1)) END AS _lat_text,
  CASE WHEN regexp_full_match(coordinates, '{_PAIR}') THEN trim(regexp_extract(coordinates, '{_PAIR}', 2)) END AS _lon_text,
  CASE WHEN regexp_full_match(_lat_text, '{_NUM}') THEN try_cast(_lat_text AS DOUBLE) END AS _lat_num,
  CASE WHEN regexp_full_match(_lon_text, '{_NUM}') THEN try_cast(_lon_text AS DOUBLE) END AS _lon_num,
  CASE WHEN _lat_num IS NOT NULL AND _lon_num IS NOT NULL THEN _lat_num END AS _lat,
  CASE WHEN _lat_num IS NOT NULL AND _lon_num IS NOT NULL THEN _lon_num END AS _lon
FROM count_rows
"""

# Nearest centroid of each distinct (lat, lon) of a relation named ``points``.
NEAREST_CENTROID_SQL = """
SELECT p.lat, p.lon,
  first(c.zone ORDER BY sqrt((p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon)), c.zone) AS zone,
  min(sqrt((p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon))) AS distance
FROM (SELECT DISTINCT lat, lon FROM points WHERE lat IS NOT NULL AND lon IS NOT NULL) p, zone_centroids c
GROUP BY p.lat, p.lon
"""

CLEAN_COUNTS_SQL = f"""
WITH typed AS ({TYPED_COUNT_ROWS_SQL}),
points AS (
  SELECT sensor_id, site_name AS site, _ts AS ts, _passages AS passages, _lat AS lat, _lon AS lon
  FROM typed
  WHERE extra_fields IS NULL AND _ts IS NOT NULL AND _passages >= 0 AND _lat IS NOT NULL AND _lon IS NOT NULL
),
zoned AS ({NEAREST_CENTROID_SQL})
SELECT points.sensor_id, points.site, points.ts, points.passages, points.lat, points.lon,
  CAST(year(points.ts) AS INTEGER) AS year, CAST(date_trunc('month', points.ts) AS DATE) AS month,
  CAST(zoned.zone AS INTEGER) AS zone
FROM points JOIN zoned ON points.lat = zoned.lat AND points.lon = zoned.lon
"""

# The same readings with the line's time on the clock of Europe/Paris.
LOCAL_READINGS_SQL = f"""
SELECT sensor_id, site_name AS site, _ts AS ts, _passages AS passages, _lat AS lat, _lon AS lon,
  (_ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Paris' AS _converted,
  _wall AT TIME ZONE 'Europe/Paris' AS _instant,
  CASE WHEN _zone <> '' THEN _converted
       WHEN (_instant + INTERVAL 1 HOUR) AT TIME ZONE 'Europe/Paris' = _wall
         OR (_instant - INTERVAL 1 HOUR) AT TIME ZONE 'Europe/Paris' = _wall THEN NULL
       WHEN _instant AT TIME ZONE 'Europe/Paris' <> _wall THEN date_trunc('hour', _wall) + INTERVAL 1 HOUR
       ELSE _wall END AS local_ts
FROM ({TYPED_COUNT_ROWS_SQL})
WHERE extra_fields IS NULL AND _ts IS NOT NULL AND _passages >= 0 AND _lat IS NOT NULL AND _lon IS NOT NULL
"""

FILTER_FUNNEL_SQL = f"""
WITH typed AS ({TYPED_COUNT_ROWS_SQL}),
flags AS (
  SELECT _ts IS NOT NULL AS a, _passages IS NOT NULL AS b, coalesce(_passages >= 0, false) AS c,
         _lat IS NOT NULL AND _lon IS NOT NULL AS d
  FROM typed WHERE extra_fields IS NULL
),
counts AS (
  SELECT count(*) AS n0, count(*) FILTER (WHERE a) AS n1, count(*) FILTER (WHERE a AND b) AS n2,
         count(*) FILTER (WHERE a AND b AND c) AS n3, count(*) FILTER (WHERE a AND b AND c AND d) AS n4
  FROM flags
)
SELECT 1 AS step, 'valid_time' AS step_name, n0 AS rows_in, n1 AS rows_kept, n0 - n1 AS rows_removed FROM counts
UNION ALL SELECT 2, 'valid_count', n1, n2, n1 - n2 FROM counts
UNION ALL SELECT 3, 'non_negative', n2, n3, n2 - n3 FROM counts
UNION ALL SELECT 4, 'valid_coordinates', n3, n4, n3 - n4 FROM counts
"""

BAD_READING_QUARANTINE_SQL = f"""
WITH typed AS ({TYPED_COUNT_ROWS_SQL})
SELECT sensor_id, site_name, hourly_count, reading_time, coordinates, extra_fields, source_file,
  CASE WHEN extra_fields IS NOT NULL THEN 'overlong'
       WHEN _ts IS NULL THEN 'bad_time'
       WHEN _passages IS NULL THEN 'bad_count'
       WHEN _passages < 0 THEN 'negative_count'
       ELSE 'bad_coordinates' END AS reason
FROM typed
WHERE NOT (extra_fields IS NULL AND _ts IS NOT NULL AND coalesce(_passages >= 0, false)
           AND _lat IS NOT NULL AND _lon IS NOT NULL)
"""

REGRESSION_READINGS_SQL = f"""
WITH typed AS ({TYPED_COUNT_ROWS_SQL}),
points AS (
  SELECT sensor_id, site_name AS site, _ts AS ts, _passages AS passages, _lat AS lat, _lon AS lon
  FROM typed
  WHERE extra_fields IS NULL AND year(_ts) BETWEEN 2021 AND 2024 AND hour(_ts) BETWEEN 7 AND 22
    AND sensor_id IS NOT NULL AND site_name IS NOT NULL AND _passages IS NOT NULL
    AND _lat IS NOT NULL AND _lon IS NOT NULL
),
zoned AS ({NEAREST_CENTROID_SQL})
SELECT points.sensor_id, points.site, points.ts, points.passages, points.lat, points.lon,
  CAST(year(points.ts) AS INTEGER) AS year, CAST(zoned.zone AS INTEGER) AS zone
FROM points JOIN zoned ON points.lat = zoned.lat AND points.lon = zoned.lon
"""

"""Hourly weather: request table, flattening stored replies, audits and joins to counts.

A stored reply holds one site-year of one measure as parallel JSON arrays.
Replies are parsed with ``from_json`` and exploded on the executors. Where a
request was answered more than once, the reply to use is chosen by ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstats.functions.calendar import days_in_year, month_label, month_start, weekend_flag
from pedalstats.operators.cleaning import CLEAN_COUNTS_SQL

# Measures requested from the historical-weather service.
VARIABLES = ("apparent_temperature", "precipitation", "cloudcover")
# Column name of each measure in the exported files.
MEASURE_NAMES = {
    "apparent_temperature": "temperature_apparente",
    "precipitation": "precipitation_mm",
    "cloudcover": "cloudcover_pct",
}
# Name of each measure in the count-weather join.
JOINED_NAMES = {
    "apparent_temperature": "temperature",
    "precipitation": "precipitation",
    "cloudcover": "cloud_cover",
}
# Other spellings a reply may use for a measure's value array.
VALUE_ALIASES = {"cloudcover": ("cloud_cover",)}

REPLY_SCHEMA = (
    "hourly struct<time: array<string>, apparent_temperature: array<double>, "
    "precipitation: array<double>, cloudcover: array<double>, cloud_cover: array<double>>"
)
HOURLY_COLUMNS = ["site", "year", "variable", "lat", "lon", "ts", "value"]
EXPORT_COLUMNS = ["site", "zone_label", "lat", "lon", "ts", "measure_name", "value"]


def weather_requests(
    sites: DataFrame, variables: Sequence[str] = VARIABLES, time_zone: str = "Europe/Paris"
) -> DataFrame:
    """One request per (year, site) with a position and per measure, covering the local year."""
    located = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.select(
        F.col("year").cast("int"),
        "site",
        F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"),
        "lat",
        "lon",
        F.make_date("year", F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date("year", F.lit(12), F.lit(31)).alias("end_date"),
        F.lit(time_zone).alias("time_zone"),
    )


def _parsed_replies(responses: DataFrame, *more: Column) -> DataFrame:
    """Replies with their time and value arrays, a usability flag and the columns ``more``."""
    hourly = F.from_json(F.col("body"), REPLY_SCHEMA)["hourly"]
    values = None
    for variable in VARIABLES:
        arrays = [hourly[variable]] + [hourly[a] for a in VALUE_ALIASES.get(variable, ())]
        picked = arrays[0] if len(arrays) == 1 else F.coalesce(*arrays)
        values = (values if values is not None else F).when(F.col("variable") == variable, picked)
    parsed = responses.select(
        "response_id",
        F.col("site_name").alias("site"),
        "year",
        "variable",
        "lat",
        "lon",
        "status",
        "fetched_at",
        hourly["time"].alias("_time"),
        values.alias("_values"),
        *more,
    )
    usable = (
        (F.col("status") == 200) & F.col("_time").isNotNull() & F.col("_values").isNotNull()
    )
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def superseded_replies(answered: DataFrame) -> DataFrame:
    """Ids of replies that another one to the same (site, year, measure) replaces.

    The latest usable reply stays, then the one with the highest id. Only requests answered more
    than once are looked at, so few bodies are parsed here.
    """
    request = ["site_name", "year", "variable"]
    repeated = answered.groupBy(*request).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*request)
    best_first = Window.partitionBy("site", "year", "variable").orderBy(
        F.desc("usable"), F.desc("fetched_at"), F.desc("response_id")
    )
    parsed = _parsed_replies(answered.join(repeated, request, "left_semi"))
    return parsed.withColumn("_rank", F.rank().over(best_first)).where("_rank > 1").select("response_id")


def weather_hourly(responses: DataFrame) -> DataFrame:
    """One row per site, measure and local hour from the chosen reply of each request.

    Time and value arrays are paired up to the shorter one; JSON null stays NULL.
    """
    answered = responses.where("status = 200")
    parsed = _parsed_replies(answered.join(superseded_replies(answered), "response_id", "left_anti"))
    n = F.least(F.size("_time"), F.size("_values"))
    zipped = F.arrays_zip(
        F.slice("_time", 1, n).alias("t"), F.slice("_values", 1, n).alias("v")
    )
    exploded = parsed.select(
        "site", F.col("year").cast("int").alias("year"), "variable", "lat", "lon", F.explode(zipped).alias("_p")
    )
    return exploded.select(
        "site",
        "year",
        "variable",
        "lat",
        "lon",
        F.col("_p.t").try_cast("timestamp_ntz").alias("ts"),
        F.col("_p.v").alias("value"),
    )


def weather_failures(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests without a usable reply: 'not_fetched', 'failed' (no 200) or 'no_data'."""
    per_request = (
        _parsed_replies(responses)
        .groupBy("year", "site", "variable")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.bool_or(F.coalesce(F.col("status") == 200, F.lit(False))).alias("_any_ok"),
            F.bool_or("usable").alias("_any_usable"),
        )
    )
    joined = requests.select("year", "site", "variable").join(
        per_request, ["year", "site", "variable"], "left"
    )
    reason = (
        F.when(F.col("attempts").isNull(), F.lit("not_fetched"))
        .when(~F.col("_any_ok"), F.lit("failed"))
        .when(~F.col("_any_usable"), F.lit("no_data"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            F.col("year").cast("int"),
            "site",
            "variable",
            "reason",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        )
    )


def matching_requests(hourly: DataFrame, requests: DataFrame) -> DataFrame:
    """Hourly rows of replies that answer a request on exact (year, site, measure)."""
    return hourly.join(requests.select("year", "site", "variable"), ["year", "site", "variable"], "left_semi")


def weather_export_rows(hourly: DataFrame) -> DataFrame:
    """Hourly rows in the exported layout: measure column name and an empty district label."""
    measure = None
    for variable, name in MEASURE_NAMES.items():
        measure = (measure if measure is not None else F).when(F.col("variable") == variable, F.lit(name))
    return hourly.select(
        "site",
        F.lit(None).cast("string").alias("zone_label"),
        "lat",
        "lon",
        "ts",
        measure.alias("measure_name"),
        "value",
        "year",
    )


# Names keep outer spaces, quotes, backslashes and line breaks in the files.
EXPORT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EXPORT_SCHEMA = (
    "site string, zone_label string, lat double, lon double, ts timestamp_ntz, measure_name string, value double"
)
# Groups by which two sides are compared before single rows are.
DIFFERENCE_GROUPS = 1024


def write_weather_export(export_rows: DataFrame, out_dir: str, compression: str = "none") -> list[str]:
    """One headered CSV output per measure, ordered by year, site and ts (year not written).

    The global order comes from a range-partitioned sort, so part files are
    written in order and no single task holds a whole measure. Names and dates
    repeat on every line: as ``gzip``, files take about a twentieth of the plain text.
    """
    paths = []
    for name in MEASURE_NAMES.values():
        path = f"{out_dir.rstrip('/')}/{name}"
        (
            export_rows.where(F.col("measure_name") == name)
            .orderBy("year", "site", "ts")
            .drop("year")
            .write.mode("errorifexists")
            .options(**EXPORT_CSV, compression=compression)
            .csv(path)
        )
        paths.append(path)
    return paths


def read_weather_export(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The rows of exported measures, typed."""
    # Only fields without quotes are NULL: the mark that stands for them occurs in no value, "" is an empty name.
    return spark.read.schema(EXPORT_SCHEMA).options(**EXPORT_CSV, multiLine=True, nullValue="\0").csv(list(paths))


def export_differences(written: DataFrame, read: DataFrame) -> DataFrame:
    """Rows that one side holds more often than the other; ``surplus`` is positive for rows not read back.

    Rows are dealt into ``DIFFERENCE_GROUPS`` by their hash, and each group is summed up on both sides.
    Only rows of groups whose sums differ are then compared one by one, so equal sides move next to nothing.
    """
    both = written.select(*EXPORT_COLUMNS, F.lit(1).alias("_n")).unionByName(
        read.select(*EXPORT_COLUMNS, F.lit(-1).alias("_n"))
    )
    # The hash passes over NULLs, so it also takes in which columns are NULL.
    row_hash = F.xxhash64(*EXPORT_COLUMNS, *(F.col(c).isNull() for c in EXPORT_COLUMNS))
    group = F.pmod(row_hash, F.lit(DIFFERENCE_GROUPS)).alias("_group")
    # Summed in halves, which cannot overflow.
    halves = F.shiftright(row_hash, 32), row_hash.bitwiseAND(F.lit(0xFFFFFFFF))
    sums = both.groupBy(group).agg(*(F.sum(F.col("_n") * x).alias(f"_h{i}") for i, x in enumerate(halves)), F.sum("_n").alias("_rows"))
    unequal = sums.where("_rows <> 0 or _h0 <> 0 or _h1 <> 0").select("_group")
    suspects = both.withColumn("_group", group).join(F.broadcast(unequal), "_group", "left_semi")
    return suspects.groupBy(*EXPORT_COLUMNS).agg(F.sum("_n").alias("surplus")).where("surplus <> 0")


def audit_export(exported: DataFrame, site_readings: DataFrame) -> DataFrame:
    """Exported rows per measure and year against the sites that counted in that year.

    Sites are compared without outer spaces. Every year of either input has a row for each measure.
    Sites and rows meet in one grouping, so no year's site list is gathered anywhere.
    """
    measures = list(MEASURE_NAMES.values())
    no_row = F.lit(None).cast("string"), F.lit(None).cast("double")
    listed = site_readings.select("site", "ts", no_row[0].alias("measure_name"), no_row[1].alias("value"))
    rows = exported.select("site", "ts", "measure_name", "value").where(F.col("measure_name").isNotNull())
    is_measure = [F.col("measure_name") == m for m in measures]
    per_site = (
        rows.unionByName(listed)
        .where(F.col("ts").isNotNull())
        .groupBy(F.year("ts").alias("year"), F.trim("site").alias("site"))
        .agg(
            F.bool_or(F.col("measure_name").isNull()).alias("listed"),
            *(F.count_if(m).alias(f"rows_{i}") for i, m in enumerate(is_measure)),
            *(F.count_if(m & F.col("value").isNull()).alias(f"nulls_{i}") for i, m in enumerate(is_measure)),
        )
    )
    unlisted = ~F.col("listed") & F.col("site").isNotNull()
    per_year = per_site.groupBy("year").agg(
        F.count_if("listed").alias("n_sites"),
        *(
            F.struct(
                F.lit(m).alias("measure_name"),
                F.sum(f"rows_{i}").alias("actual"),
                F.count_if(F.col("listed") & (F.col(f"rows_{i}") == 0)).alias("missing_sites"),
                F.count_if(unlisted & (F.col(f"rows_{i}") > 0)).alias("unlisted_sites"),
                F.sum(f"nulls_{i}").alias("null_values"),
            ).alias(f"_m{i}")
            for i, m in enumerate(measures)
        ),
    )
    expected = (F.col("n_sites") * 24 * days_in_year("year")).cast("bigint")
    return per_year.select(
        "year", "n_sites", expected.alias("expected"), F.inline(F.array(*(f"_m{i}" for i in range(len(measures)))))
    ).select(
        "measure_name", "year", "n_sites", "expected", "actual", (F.col("actual") == F.col("expected")).alias("ok"),
        "missing_sites", "unlisted_sites", "null_values",
    )


def weather_reply_windows(responses: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """Whether each usable reply covers its requested year hour by hour on the clock of ``time_zone``."""
    times = F.array_compact(F.array_distinct(F.transform("_time", lambda t: t.try_cast("timestamp_ntz"))))
    replies = _parsed_replies(responses, F.get_json_object("body", "$.timezone").alias("time_zone")).where("usable")
    read = replies.select("response_id", "site", F.col("year").cast("int"), "variable", "time_zone", times.alias("_times"))

    def is_wanted(t):
        return (F.year(t) == F.col("year")) & (F.minute(t) == 0) & (F.extract(F.lit("SECOND"), t) == 0)

    wanted = F.size(F.filter("_times", is_wanted))
    counted = read.select(
        "response_id", "site", "year", "variable", "time_zone",
        F.array_min("_times").alias("first_ts"), F.array_max("_times").alias("last_ts"),
        (days_in_year("year") * 24 - wanted).cast("bigint").alias("missing_hours"),
        (F.size("_times") - wanted).cast("bigint").alias("foreign_hours"),
    )
    fits = (F.col("time_zone") == time_zone) & (F.col("missing_hours") == 0) & (F.col("foreign_hours") == 0)
    return counted.withColumn("fits", F.coalesce(fits, F.lit(False)))


def hourly_completeness(
    hourly: DataFrame, roster: DataFrame | None = None, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Per measure and year: sites, rows, expected rows (sites x 24 x days) and whether they agree.

    With a roster of (year, site), its site count is used and roster years
    without rows appear with 0 rows for each of ``variables``.
    """
    per_year = hourly.groupBy("variable", "year").agg(
        F.count(F.lit(1)).alias("actual"), F.count_distinct("site").alias("n_sites")
    )
    if roster is not None:
        grid = roster.groupBy("year").agg(F.count_distinct("site").alias("n_sites")).select(
            F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"), "year", "n_sites"
        )
        per_year = grid.join(per_year.drop("n_sites"), ["variable", "year"], "left").withColumn(
            "actual", F.coalesce(F.col("actual"), F.lit(0))
        )
    expected = F.col("n_sites") * 24 * days_in_year("year")
    return per_year.select(
        "variable",
        F.col("year").cast("int"),
        F.col("n_sites").cast("bigint"),
        F.col("actual").cast("bigint"),
        expected.cast("bigint").alias("expected"),
        (F.col("actual") == expected).alias("ok"),
    )


def monthly_zone_weather(filled: DataFrame) -> DataFrame:
    """Mean of non-null hourly values per measure, district (NULL included) and local month."""
    return (
        filled.groupBy("measure_name", "zone_label", month_start("ts").alias("month"))
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            "measure_name",
            "zone_label",
            "month",
            month_label("month").alias("label"),
            "mean_value",
            F.col("n_rows").cast("bigint"),
        )
    )


def measure_series(hourly: DataFrame, variable: str) -> DataFrame:
    """(site, ts, value) of one measure with non-null values, named for the count join."""
    return hourly.where((F.col("variable") == variable) & F.col("value").isNotNull()).select(
        "site", "ts", F.col("value").alias(JOINED_NAMES[variable])
    )


def with_weather(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Readings joined to all three measures on exact site and hour (inner joins).

    Every join is keyed on (site, ts), so the three weather series and the
    readings are each shuffled once and the joins chain on one partitioning.
    A repeated weather key multiplies the reading, as an equi-join does.
    """
    joined = readings
    for variable in VARIABLES:
        joined = joined.join(measure_series(hourly, variable), ["site", "ts"], "inner")
    return joined


def counts_with_weather(clean: DataFrame, hourly: DataFrame) -> DataFrame:
    """Clean readings with temperature, rain and cloud cover of their site and hour."""
    readings = clean.select("sensor_id", "site", "ts", "passages", "zone")
    return with_weather(readings, hourly).select(
        "sensor_id", "site", "ts", "passages", "zone", "temperature", "precipitation", "cloud_cover"
    )


def weather_response_bands(joined: DataFrame) -> DataFrame:
    """Passages against the usual level by temperature band (5 degrees) and rain band (1 mm).

    The usual level of a row is the mean passages of its counter, year, month, hour and kind of day
    (weekend or not). Rows are summed per level and band first, so the window that takes the means
    sees a few rows per level.
    """
    level = ["sensor_id", "_year", "_month", "_hour", "_weekend"]
    cells = (
        joined.select(
            "sensor_id", "passages",
            F.year("ts").alias("_year"), F.month("ts").alias("_month"), F.hour("ts").alias("_hour"),
            weekend_flag("ts").alias("_weekend"),
            (F.floor(F.col("temperature") / 5) * 5).cast("int").alias("temperature_from"),
            F.ceil("precipitation").cast("int").alias("rain_mm"),
        )
        .groupBy(*level, "temperature_from", "rain_mm")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("passages").alias("p"))
    )
    same = Window.partitionBy(*level)
    usual = F.col("n") * F.sum("p").over(same) / F.sum("n").over(same)
    return (
        cells.withColumn("u", usual)
        .groupBy("temperature_from", "rain_mm")
        .agg(F.sum("n").alias("n_rows"), F.sum("p").alias("passages"), F.sum("u").alias("usual"))
        .withColumn("relative_level", F.when(F.col("usual") != 0, F.col("passages") / F.col("usual")))
    )


def weather_request_coverage(
    site_readings: DataFrame, responses: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Per local year and measure: sites and readings, and the share a usable stored reply covers.

    Every (local year, site) with timed readings asks one reply per measure;
    it is covered when a stored reply for that site, year and measure is
    usable (status 200 with time and value arrays). Sites without a position
    cannot be asked and count as uncovered. The readings are reduced to one
    row per (year, site) map-side before any join, so the joins and the final
    grouping run over sites, not readings.
    """
    per_site = (
        site_readings.where(F.col("ts").isNotNull())
        .groupBy(F.year("ts").cast("int").alias("year"), "site")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    asked = per_site.select("*", F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"))
    usable = (
        _parsed_replies(responses)
        .where("usable")
        .select(F.col("year").cast("int").alias("year"), "site", "variable")
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    covered = F.coalesce(F.col("_covered"), F.lit(False))
    per_measure = (
        asked.join(usable, ["year", "site", "variable"], "left")
        .groupBy("year", "variable")
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.count_if(covered).alias("n_sites_covered"),
            F.sum("n_readings").alias("n_readings"),
            F.coalesce(F.sum(F.when(covered, F.col("n_readings"))), F.lit(0)).alias("n_readings_covered"),
        )
    )
    return per_measure.select(
        "year",
        "variable",
        "n_sites",
        "n_sites_covered",
        (F.lit(100.0) * F.col("n_sites_covered") / F.col("n_sites")).alias("pct_sites_covered"),
        "n_readings",
        "n_readings_covered",
        (F.lit(100.0) * F.col("n_readings_covered") / F.col("n_readings")).alias("pct_readings_covered"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables.

WEATHER_HOURLY_SQL = """
WITH parsed AS (
  SELECT response_id, site_name AS site, year, variable, lat, lon, status, fetched_at,
    CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t,
    CASE WHEN json_valid(body) THEN try_cast(CASE variable
      WHEN 'apparent_temperature' THEN json_extract(body, '$.hourly.apparent_temperature')
      WHEN 'precipitation' THEN json_extract(body, '$.hourly.precipitation')
      WHEN 'cloudcover' THEN coalesce(json_extract(body, '$.hourly.cloudcover'), json_extract(body, '$.hourly.cloud_cover'))
      END AS DOUBLE[]) END AS v
  FROM weather_responses
), chosen AS (
  SELECT * FROM parsed WHERE status = 200 AND t IS NOT NULL AND v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site, year, variable ORDER BY fetched_at DESC, response_id DESC) = 1
), positions AS (
  SELECT *, unnest(range(1, least(len(t), len(v)) + 1)) AS i FROM chosen
)
SELECT site, CAST(year AS INTEGER) AS year, variable, lat, lon, try_cast(t[i] AS TIMESTAMP) AS ts, v[i] AS value
FROM positions
"""

HOURLY_COMPLETENESS_SQL = "WITH hourly AS (" + WEATHER_HOURLY_SQL + """)
SELECT variable, year, count(DISTINCT site) AS n_sites, count(*) AS actual,
  count(DISTINCT site) * 24 * dayofyear(make_date(year, 12, 31)) AS expected,
  count(*) = count(DISTINCT site) * 24 * dayofyear(make_date(year, 12, 31)) AS ok
FROM hourly GROUP BY variable, year
"""

COUNTS_WITH_WEATHER_SQL = (
    "WITH clean_counts AS (" + CLEAN_COUNTS_SQL + "), hourly AS (" + WEATHER_HOURLY_SQL + """)
SELECT c.sensor_id, c.site, c.ts, c.passages, c.zone, t.value AS temperature, p.value AS precipitation,
  k.value AS cloud_cover
FROM clean_counts c
JOIN hourly t ON t.variable = 'apparent_temperature' AND t.value IS NOT NULL AND t.site = c.site AND t.ts = c.ts
JOIN hourly p ON p.variable = 'precipitation' AND p.value IS NOT NULL AND p.site = c.site AND p.ts = c.ts
JOIN hourly k ON k.variable = 'cloudcover' AND k.value IS NOT NULL AND k.site = c.site AND k.ts = c.ts
"""
)

WEATHER_RESPONSE_BANDS_SQL = "WITH joined AS (" + COUNTS_WITH_WEATHER_SQL + """), levels AS (
  SELECT *, avg(passages) OVER (PARTITION BY sensor_id, year(ts), month(ts), hour(ts), isodow(ts) >= 6) AS u FROM joined
)
SELECT CAST(floor(temperature / 5) * 5 AS INTEGER) AS temperature_from, CAST(ceil(precipitation) AS INTEGER) AS rain_mm,
  count(*) AS n_rows, sum(passages) AS passages, sum(u) AS usual, CASE WHEN sum(u) <> 0 THEN sum(passages) / sum(u) END AS relative_level
FROM levels GROUP BY 1, 2
"""

WEATHER_EXPORT_SQL = "WITH hourly AS (" + WEATHER_HOURLY_SQL + """)
SELECT site, CAST(NULL AS VARCHAR) AS zone_label, lat, lon, ts,
  CASE variable WHEN 'apparent_temperature' THEN 'temperature_apparente'
                WHEN 'precipitation' THEN 'precipitation_mm'
                WHEN 'cloudcover' THEN 'cloudcover_pct' END AS measure_name, value
FROM hourly
"""

"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every job reads the Parquet tables of ``data_dir`` and returns a DataFrame;
jobs whose work includes storing results write them under the session's
shared ``spark.checkpoint.dir`` and return the stored table read back.
The three studies chain the operators end to end as a data team would run
them: traffic trends, weather by district, and the weather-effect regression.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pedalstats.operators import (
    cleaning, gaps, nearest_weather, patterns, profiles, quality, regression, shifts, spatial, trends, usual, weather, weather_effect,
)
from pedalstats.sources import history as hist
from pedalstats.sources import store, tables
from pedalstats.sources import zones as districts
from pedalstats.sources.sizing import broadcast_if_small
from pedalstats.streaming import current

log = logging.getLogger(__name__)

TIME_ZONE = "Europe/Paris"


# ---------------------------------------------------------------- shared inputs


def _centroids(spark: SparkSession, data_dir: str):
    return districts.reference_points(tables.zone_centroids(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.consolidate_history(tables.count_rows(spark, data_dir), tables.source_files(spark, data_dir))


def _sampled_history(spark: SparkSession, data_dir: str, n: int, seed: int = 42) -> DataFrame:
    """A sample of the history; it is drawn from the lines, before they are spread over the cores."""
    lines = hist.kept_rows(tables.with_row_place(tables.read_table(spark, data_dir, tables.COUNT_ROWS)))
    return hist.consolidate_history(
        quality.sample_rows(lines, n, seed, place=["_file", "_row"]), tables.source_files(spark, data_dir)
    )


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_counts(tables.count_rows(spark, data_dir), _centroids(spark, data_dir))


def _panel(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    return trends.panel_with_fallback(clean if clean is not None else _clean(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return districts.zone_polygons(tables.zone_shapes(spark, data_dir))


def _site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_site_readings(tables.count_rows(spark, data_dir), TIME_ZONE)


def _sites(spark: SparkSession, data_dir: str, with_labels: bool = True) -> DataFrame:
    zones = _zones(spark, data_dir) if with_labels else None
    return spatial.sites_per_year(_site_readings(spark, data_dir), zones)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_requests(_sites(spark, data_dir, with_labels=False), time_zone=TIME_ZONE)


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_hourly(tables.weather_responses(spark, data_dir))


def _stored_hourly(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The flattened hours written once, for jobs that read them for each measure."""
    return store.store(_hourly(spark, data_dir), run, "weather_hourly")


def _hourly_of(spark: SparkSession, data_dir: str, readings: DataFrame, selected: DataFrame, run: str) -> DataFrame:
    """The stored hours of all sites under which the selected counters were read; other replies are not parsed."""
    chosen = readings.join(selected.select("sensor_id"), "sensor_id", "left_semi")
    sites = store.store(chosen.select(F.col("site").alias("site_name")).distinct(), run, "selected_sites")
    replies = tables.weather_responses(spark, data_dir).join(broadcast_if_small(sites), "site_name", "left_semi")
    return store.store(weather.weather_hourly(replies), run, "weather_hourly")


def _regression_readings(spark: SparkSession, data_dir: str, centroids=None) -> DataFrame:
    centroids = centroids if centroids is not None else _centroids(spark, data_dir)
    return cleaning.regression_readings(tables.count_rows(spark, data_dir), centroids)


def _selected(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = _centroids(spark, data_dir)
    readings = _regression_readings(spark, data_dir, centroids)
    panel = regression.regression_panel(readings)
    return spatial.farthest_sensor_per_zone(spatial.sensor_positions(readings, panel, centroids))


def _regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample; readings and weather hours are stored first, as each is read three times."""
    run, centroids = store.new_run_dir(spark, "regression_sample"), _centroids(spark, data_dir)
    readings = store.store(_regression_readings(spark, data_dir, centroids), run, "regression_readings")
    panel = regression.regression_panel(readings)
    positions = spatial.sensor_positions(readings, panel, centroids)
    selected = store.store(spatial.farthest_sensor_per_zone(positions), run, "selected_counters")
    return regression.regression_sample(readings, selected, _hourly_of(spark, data_dir, readings, selected, run))


def _fitted(spark: SparkSession, data_dir: str):
    design = _design_matrix_stored(spark, data_dir)
    return design, regression.fit_ols(design)


def _design_matrix_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample and design matrix written once per call, so levels, fit and residuals reuse them."""
    run = store.new_run_dir(spark, "design_matrix")
    sample = store.store(_regression_sample(spark, data_dir), run, "regression_sample")
    return store.store(regression.design_matrix(sample), run, "design_matrix")


# ---------------------------------------------------------------- sources


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separator and trimmed column list of each yearly file."""
    return hist.header_layouts(tables.source_files(spark, data_dir))


def overlong_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with more fields than their header, kept for review."""
    return hist.overlong_rows(tables.count_rows(spark, data_dir))


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored all-text history and its per-file report: reused when complete, else built."""
    path = hist.history_path(spark, data_dir)
    history = hist.load_or_build_history(spark, data_dir, path)
    store.load_or_build(spark, f"{path}-report", lambda: hist.history_report(history))
    log.info("rows and years of each history file: %s-report", path)
    return history


# ---------------------------------------------------------------- cleaning


def _store_clean(raw: DataFrame, centroids, run: str) -> DataFrame:
    """Store the cleaned readings by year, and the filter funnel that the same pass counted."""
    funnel = Observation("filter_funnel")
    stored = store.store(cleaning.clean_counts(raw, centroids, funnel), run, "clean_counts", ["year"])
    store.store(cleaning.observed_funnel(raw.sparkSession, funnel), run, "filter_funnel")
    return stored.select(*cleaning.CLEAN_COLUMNS)


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed UTC readings, stored partitioned by year, with the filter funnel stored beside them."""
    run = store.new_run_dir(spark, "clean_counts")
    stored = _store_clean(tables.count_rows(spark, data_dir), _centroids(spark, data_dir), run)
    for row in spark.read.parquet(f"{run}/filter_funnel").orderBy("step").collect():
        log.info("filter %s: %d in, %d removed", row["step_name"], row["rows_in"], row["rows_removed"])
    return stored


def clean_site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named readings in city local time with canonical coordinates."""
    return _site_readings(spark, data_dir)


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per counter and time, from count lines read as a stream.

    The stored readings belong to ``data_dir``: a later run goes on after the files already added.
    """
    run = f"{store.shared_work_dir(spark)}/current/{store.fingerprint(data_dir.rstrip('/'))}"
    # A stream takes a folder or a pattern; the braces make a pattern of a table that is a single file.
    lines = tables.table_path(data_dir, f"{{{tables.COUNT_ROWS}}}")
    current.add_new_lines(spark, lines, f"{run}/readings", f"{run}/progress").awaitTermination()
    return current.current_readings(spark, f"{run}/readings", tables.source_files(spark, data_dir))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed by each cleaning rule."""
    return cleaning.filter_funnel(tables.count_rows(spark, data_dir))


def bad_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped by the cleaning with the first rule they fail, written as a table."""
    run = store.new_run_dir(spark, "bad_reading_quarantine")
    return store.store(cleaning.bad_reading_quarantine(tables.count_rows(spark, data_dir)), run, "quarantine")


def regression_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of 2021-2024, hours 7-22 UTC."""
    return _regression_readings(spark, data_dir)


# ---------------------------------------------------------------- quality


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shape(tables.count_rows(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_summary(_history(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_counts(_history(spark, data_dir))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_per_year(_clean(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.year_coverage(_history(spark, data_dir))


def year_coverage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.year_coverage(_sampled_history(spark, data_dir, n=100_000))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.time_span(_clean(spark, data_dir))


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_summary(_clean(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_history(spark, data_dir))


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_sites(_history(spark, data_dir), k=10)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sampled_history(spark, data_dir, n=10_000)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(_history(spark, data_dir), n=5)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_row_counts(tables.count_rows(spark, data_dir), _history(spark, data_dir))


def reconcile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    layouts = hist.header_layouts(tables.source_files(spark, data_dir))
    return quality.reconcile_null_counts(tables.count_rows(spark, data_dir), layouts, _history(spark, data_dir))


def co_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.co_missingness(_history(spark, data_dir))


def null_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_delta(_history(spark, data_dir), TIME_ZONE)


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_months(_clean(spark, data_dir))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sensor, time) keys read more than once, with copies, count range and source files."""
    return quality.repeated_readings(tables.count_rows(spark, data_dir))


def sensor_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters read under more than one site name, with each name's years and readings."""
    return quality.sensor_renames(_clean(spark, data_dir))


def canonical_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.canonical_coordinates_report(tables.count_rows(spark, data_dir))


def reading_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_time_parse(tables.count_rows(spark, data_dir), TIME_ZONE)


# ---------------------------------------------------------------- trends


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_totals(_clean(spark, data_dir))


def monthly_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_zone_totals(_clean(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_zones(_clean(spark, data_dir), k=10)


def top_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    # Zone totals are sums of the monthly zone totals, so both come from one
    # aggregation of the readings (its shuffle output is reused).
    monthly = trends.monthly_zone_totals(_clean(spark, data_dir))
    return trends.top_zone_series(monthly, trends.top_zones(monthly, k=10))


def constant_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.constant_panel(_clean(spark, data_dir))


def panel_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir)


def panel_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return trends.panel_readings(clean, _panel(spark, data_dir, clean))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _sensor_month_totals(spark, data_dir)
    return trends.panel_coverage(totals, _panel(spark, data_dir, totals), rows="n_rows")


def _sensor_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter, year and month totals, stored once.

    The panel is an aggregate of the readings and the totals are sums over
    the same readings; reading the small stored table twice replaces a second
    parse of every line.
    """
    run = store.new_run_dir(spark, "sensor_month_totals")
    return store.store(trends.sensor_month_totals(_clean(spark, data_dir)), run, "sensor_month_totals")


def panel_vs_all_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _sensor_month_totals(spark, data_dir)
    return trends.panel_vs_all_monthly(totals, _panel(spark, data_dir, totals))


def panel_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _sensor_month_totals(spark, data_dir)
    return trends.annual_totals(trends.panel_readings(totals, _panel(spark, data_dir, totals)))


def base100_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.base100_index(panel_annual_totals(spark, data_dir))


def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_summary(base100_index(spark, data_dir))


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's change in passages: growth at the same counters, counters added and removed."""
    return trends.growth_decomposition(_clean(spark, data_dir))


def sensor_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours read, their share and the longest gap per counter and year."""
    return trends.sensor_hour_coverage(_clean(spark, data_dir))


def panel_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.panel_value_range(panel_readings(spark, data_dir))


# ---------------------------------------------------------------- patterns


def commute_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.commute_share(_clean(spark, data_dir))


def commute_share_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.commute_share_overall(patterns.commute_share(_clean(spark, data_dir)))


def commute_share_local_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.commute_share(_clean(spark, data_dir), time_zone=TIME_ZONE)


def remote_work_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.remote_work_ratio(_clean(spark, data_dir))


def remote_work_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.remote_work_trend(patterns.remote_work_ratio(_clean(spark, data_dir)))


def weekday_hour_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by weekday and hour in each zone, on the UTC and the city's local clock."""
    return patterns.weekday_hour_by_zone(_clean(spark, data_dir), TIME_ZONE)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by hour traffic per year, on the UTC and the city's local clock."""
    return patterns.hourly_profile(_clean(spark, data_dir), TIME_ZONE)


# ---------------------------------------------------------------- single counters


def _local_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.local_readings(tables.count_rows(spark, data_dir), TIME_ZONE)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a counter's traffic was far from usual, beside the whole network's departure."""
    return usual.unusual_days(usual.usual_levels(_local_readings(spark, data_dir)))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic on each public holiday against the usual level of the same hours."""
    return usual.holiday_effect(usual.usual_levels(_local_readings(spark, data_dir)))


def counter_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of weeks at one level per counter, with the jump between them."""
    return shifts.counter_level_shifts(_local_readings(spark, data_dir))


def counter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters in four groups by the shape of their week."""
    run = store.new_run_dir(spark, "counter_groups")
    return profiles.counter_groups(store.store(profiles.weekly_profiles(_local_readings(spark, data_dir)), run, "profiles"))


def filled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for the hours that counters missed; totals with and without them are stored."""
    run = store.new_run_dir(spark, "filled_hours")
    clean = cleaning.typed_readings(tables.count_rows(spark, data_dir))
    estimated = gaps.estimated_hours(clean, keep=lambda df, name: store.store(df, run, name))
    hours = store.store(estimated, run, "hours")
    store.store(gaps.filled_totals(hours), run, "totals")
    return gaps.filled_hours(hours)


# ---------------------------------------------------------------- spatial


def zone_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """District shapes as labelled ring lists with bounding boxes."""
    return _zones(spark, data_dir)


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_zone(_clean(spark, data_dir), _centroids(spark, data_dir))


def zone_within(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_within(_site_readings(spark, data_dir), _zones(spark, data_dir))


def sites_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sites(spark, data_dir)


def zone_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_roster(_sites(spark, data_dir))


def zone_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_disagreement(_sites(spark, data_dir), _centroids(spark, data_dir))


def sensor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = _centroids(spark, data_dir)
    readings = _regression_readings(spark, data_dir, centroids)
    return spatial.sensor_positions(readings, regression.regression_panel(readings), centroids)


def farthest_sensor_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir)


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.selection_summary(_selected(spark, data_dir))


def uncovered_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.uncovered_zones(_selected(spark, data_dir))


# ---------------------------------------------------------------- weather


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(spark, data_dir)


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hourly(spark, data_dir)


def weather_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_failures(_requests(spark, data_dir), tables.weather_responses(spark, data_dir))


def weather_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local year and measure, the sites and readings a usable stored weather reply covers."""
    return weather.weather_request_coverage(_site_readings(spark, data_dir), tables.weather_responses(spark, data_dir))


def weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened measures written as one ordered, headered CSV output per measure."""
    run = store.new_run_dir(spark, "weather_export")
    hourly = store.store(_hourly(spark, data_dir), run, "weather_hourly")
    rows = weather.weather_export_rows(hourly)
    weather.write_weather_export(rows, f"{run}/csv")
    return rows.select(*weather.EXPORT_COLUMNS)


def weather_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported weather files read back and checked against the sites that counted.

    Stores the rows that differ between what was written and what was read.
    """
    run = store.new_run_dir(spark, "weather_export_audit")
    rows = weather.weather_export_rows(_stored_hourly(spark, data_dir, run))
    exported = weather.read_weather_export(spark, weather.write_weather_export(rows, f"{run}/csv", "gzip"))
    differences = store.store(weather.export_differences(rows, exported), run, "differences")
    log.info("weather export: %d rows differ between files and source", differences.count())
    return weather.audit_export(exported, _site_readings(spark, data_dir))


def weather_reply_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each usable weather reply covers its requested year in city local time."""
    return weather.weather_reply_windows(tables.weather_responses(spark, data_dir), TIME_ZONE)


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.hourly_completeness(_hourly(spark, data_dir))


def fill_missing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = weather.weather_export_rows(_hourly(spark, data_dir)).select(*weather.EXPORT_COLUMNS)
    # Every hourly row carries the position of the reply it comes from.
    replies = tables.weather_responses(spark, data_dir).select("lat", "lon")
    return spatial.fill_missing_zone(rows, _zones(spark, data_dir), positions=replies)


def monthly_zone_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.monthly_zone_weather(fill_missing_zone(spark, data_dir))


def counts_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    run = store.new_run_dir(spark, "counts_with_weather")
    return weather.counts_with_weather(_clean(spark, data_dir), _stored_hourly(spark, data_dir, run))


def counts_with_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with the weather of its local hour from the nearest place that has it."""
    run = store.new_run_dir(spark, "counts_with_nearest_weather")
    readings = cleaning.with_zone(_local_readings(spark, data_dir), _centroids(spark, data_dir))
    return nearest_weather.with_nearest_weather(readings, _stored_hourly(spark, data_dir, run)).select(
        "sensor_id", "site", "ts", "local_ts", "passages", "zone", *weather.JOINED_NAMES.values(), "distance"
    )


def weather_response_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic relative to its usual level by temperature and rain band."""
    return weather.weather_response_bands(counts_with_weather(spark, data_dir))


# ---------------------------------------------------------------- regression


def regression_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.regression_panel(_regression_readings(spark, data_dir))


def regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regression_sample(spark, data_dir)


def log_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of the counts and of their logarithms in the regression sample."""
    return regression.log_count_range(_regression_sample(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log counts with weather and calendar indicators; the sample is stored first."""
    run = store.new_run_dir(spark, "design_matrix")
    sample = store.store(_regression_sample(spark, data_dir), run, "regression_sample")
    return regression.design_matrix(sample)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _fitted(spark, data_dir)
    return regression.ols_fit_table(spark, fit)


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _fitted(spark, data_dir)
    return regression.ols_fit_stats(spark, fit)


def ols_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent effects of the weather terms; effects and fit statistics are stored."""
    _, fit = _fitted(spark, data_dir)
    run = store.new_run_dir(spark, "ols_effects")
    store.store(regression.ols_fit_stats(spark, fit), run, "fit_stats")
    return store.store(regression.ols_effects(regression.ols_fit_table(spark, fit)), run, "effects")


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    design, fit = _fitted(spark, data_dir)
    return regression.ols_residuals(design, fit)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    design, fit = _fitted(spark, data_dir)
    return regression.residual_histogram(regression.ols_residuals(design, fit), bins=100)


def weather_effect_all_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of weather over all counters, each with its own level; the fit statistics are stored."""
    run = store.new_run_dir(spark, "weather_effect_all_counters")
    products = store.store(weather_effect.sensor_products(counts_with_nearest_weather(spark, data_dir)), run, "sensor_products")
    effects, stats = weather_effect.weather_effect(products)
    store.store(stats, run, "fit_stats")
    return effects


# ---------------------------------------------------------------- studies


def traffic_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly files to per-year readings, passages, commuting share, remote-work ratio and panel index.

    Stores the history (reused on restart), the cleaned readings, the filter
    funnel, monthly totals, top zones, the panel with coverage and growth,
    the commuting shares and the remote-work trend.
    """
    run = store.new_run_dir(spark, "traffic_study")
    history = hist.load_or_build_history(spark, data_dir)
    clean = _store_clean(history, _centroids(spark, data_dir), run)
    store.store(trends.monthly_totals(clean), run, "monthly_totals")
    store.store(trends.top_zones(clean), run, "top_zones")
    panel = store.store(trends.panel_with_fallback(clean), run, "panel")
    store.store(trends.panel_coverage(clean, panel), run, "panel_coverage")
    index = store.store(
        trends.base100_index(trends.annual_totals(trends.panel_readings(clean, panel))), run, "base100_index"
    )
    store.store(trends.growth_summary(index), run, "growth_summary")
    commute = store.store(patterns.commute_share(clean), run, "commute_share")
    ratios = store.store(patterns.remote_work_ratio(clean), run, "remote_work_ratio")
    store.store(patterns.remote_work_trend(ratios), run, "remote_work_trend")
    per_year = clean.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("passages").alias("passages")
    )
    return (
        per_year.join(commute.select("year", "commute_pct"), "year", "left")
        .join(ratios.select("year", "per_day_ratio"), "year", "left")
        .join(index.select("year", F.col("index").alias("panel_index")), "year", "left")
        .select(
            F.col("year").cast("int"),
            F.col("n_rows").cast("bigint"),
            "passages",
            "commute_pct",
            "per_day_ratio",
            "panel_index",
        )
    )


def weather_zone_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site lists to requests, flattened replies, district labels and monthly means per district.

    Stores the per-year site lists, the request table, the failures, one
    ordered series per measure (as gzip), the completeness audit and the
    month by district matrix.
    """
    run = store.new_run_dir(spark, "weather_zone_study")
    history = hist.load_or_build_history(spark, data_dir)
    zones = _zones(spark, data_dir)
    site_readings = cleaning.clean_site_readings(history, TIME_ZONE)
    sites = store.store(spatial.sites_per_year(site_readings, zones), run, "sites_per_year")
    # Overlapping shapes repeat a site row; a request is asked once.
    requests = store.store(
        weather.weather_requests(sites, time_zone=TIME_ZONE).dropDuplicates(["year", "site", "variable"]),
        run,
        "weather_requests",
    )
    responses = tables.weather_responses(spark, data_dir)
    failures = store.store(weather.weather_failures(requests, responses), run, "weather_failures")
    for row in failures.groupBy("reason").count().collect():
        log.warning("weather requests without hourly rows, %s: %d", row["reason"], row["count"])
    hourly = store.store(
        weather.matching_requests(weather.weather_hourly(responses), requests), run, "weather_hourly"
    )
    export = weather.weather_export_rows(hourly)
    weather.write_weather_export(export, f"{run}/weather_export", "gzip")
    store.store(weather.hourly_completeness(hourly, roster=sites), run, "hourly_completeness")
    filled = spatial.fill_missing_zone(export.select(*weather.EXPORT_COLUMNS), zones)
    monthly = store.store(weather.monthly_zone_weather(filled), run, "monthly_zone_weather")
    # One row per measure and month; sites outside all districts are the entry without a label.
    matrix = monthly.groupBy("measure_name", "month", "label").agg(
        F.sort_array(F.collect_list(F.struct("zone_label", "mean_value"))).alias("districts")
    )
    store.store(matrix, run, "month_zone_matrix")
    return monthly


def weather_effect_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-zone panel counters, their weather sample, the least-squares fit and percent effects.

    Stores the selected counters and uncovered zones, the regression sample,
    the fit statistics, the residuals and their histogram.
    """
    run = store.new_run_dir(spark, "weather_effect_study")
    history = hist.load_or_build_history(spark, data_dir)
    centroids = _centroids(spark, data_dir)
    readings = store.store(cleaning.regression_readings(history, centroids), run, "regression_readings")
    panel = regression.regression_panel(readings)
    positions = spatial.sensor_positions(readings, panel, centroids)
    selected = store.store(spatial.farthest_sensor_per_zone(positions), run, "selected_counters")
    store.store(spatial.selection_summary(selected), run, "selection_summary")
    store.store(spatial.uncovered_zones(selected), run, "uncovered_zones")
    hourly = _hourly_of(spark, data_dir, readings, selected, run)
    sample = store.store(regression.regression_sample(readings, selected, hourly), run, "regression_sample")
    design = store.store(regression.design_matrix(sample), run, "design_matrix")
    fit = regression.fit_ols(design)
    fit_table = store.store(regression.ols_fit_table(spark, fit), run, "ols_fit")
    store.store(regression.ols_fit_stats(spark, fit), run, "fit_stats")
    residuals = store.store(regression.ols_residuals(design, fit), run, "residuals")
    store.store(regression.residual_histogram(residuals), run, "residual_histogram")
    return store.store(regression.ols_effects(fit_table), run, "effects")

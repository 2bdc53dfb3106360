"""DuckDB SQL stating what the jobs return, keyed by job name.

Each statement runs over the input tables registered as views under their
names. Jobs whose result has no exact SQL statement (spatial shape tests,
samples, the least-squares fit, stored-output jobs) have no entry; they are
checked by the unit tests instead.
"""

from pedalstats.operators import cleaning, nearest_weather, patterns, quality, spatial, trends, usual, weather
from pedalstats.sources import history
from pedalstats.streaming import current

REFERENCE_SQL: dict[str, str] = {
    "header_layouts": history.HEADER_LAYOUTS_SQL,
    "overlong_rows": history.OVERLONG_ROWS_SQL,
    "consolidate_history": history.CONSOLIDATE_HISTORY_SQL,
    "clean_counts": cleaning.CLEAN_COUNTS_SQL,
    "filter_funnel": cleaning.FILTER_FUNNEL_SQL,
    "bad_reading_quarantine": cleaning.BAD_READING_QUARANTINE_SQL,
    "current_readings": current.CURRENT_READINGS_SQL,
    "regression_readings": cleaning.REGRESSION_READINGS_SQL,
    "table_shape": quality.TABLE_SHAPE_SQL,
    "measure_summary": quality.MEASURE_SUMMARY_SQL,
    "distinct_counts": quality.DISTINCT_COUNTS_SQL,
    "rows_per_year": quality.ROWS_PER_YEAR_SQL,
    "year_coverage": quality.YEAR_COVERAGE_SQL,
    "time_span": quality.TIME_SPAN_SQL,
    "clean_summary": quality.CLEAN_SUMMARY_SQL,
    "null_profile": quality.NULL_PROFILE_SQL,
    "top_sites": quality.TOP_SITES_SQL,
    "preview_rows": quality.PREVIEW_ROWS_SQL,
    "reconcile_row_counts": quality.RECONCILE_ROW_COUNTS_SQL,
    "co_missingness": quality.CO_MISSINGNESS_SQL,
    "distinct_months": quality.DISTINCT_MONTHS_SQL,
    "monthly_totals": trends.MONTHLY_TOTALS_SQL,
    "monthly_zone_totals": trends.MONTHLY_ZONE_TOTALS_SQL,
    "top_zones": trends.TOP_ZONES_SQL,
    "top_zone_series": trends.TOP_ZONE_SERIES_SQL,
    "constant_panel": trends.CONSTANT_PANEL_SQL,
    "panel_with_fallback": trends.PANEL_WITH_FALLBACK_SQL,
    "panel_readings": trends.PANEL_READINGS_SQL,
    "panel_coverage": trends.PANEL_COVERAGE_SQL,
    "panel_vs_all_monthly": trends.PANEL_VS_ALL_MONTHLY_SQL,
    "panel_annual_totals": trends.PANEL_ANNUAL_TOTALS_SQL,
    "base100_index": trends.BASE100_INDEX_SQL,
    "growth_summary": trends.GROWTH_SUMMARY_SQL,
    "growth_decomposition": trends.GROWTH_DECOMPOSITION_SQL,
    "sensor_hour_coverage": trends.SENSOR_HOUR_COVERAGE_SQL,
    "panel_value_range": trends.PANEL_VALUE_RANGE_SQL,
    "commute_share": patterns.COMMUTE_SHARE_SQL,
    "commute_share_overall": patterns.COMMUTE_SHARE_OVERALL_SQL,
    "commute_share_local_clock": patterns.COMMUTE_SHARE_LOCAL_CLOCK_SQL,
    "remote_work_ratio": patterns.REMOTE_WORK_RATIO_SQL,
    "remote_work_trend": patterns.REMOTE_WORK_TREND_SQL,
    "weekday_hour_by_zone": patterns.WEEKDAY_HOUR_BY_ZONE_SQL,
    "hourly_profile": patterns.HOURLY_PROFILE_SQL,
    "repeated_readings": quality.REPEATED_READINGS_SQL,
    "sensor_renames": quality.SENSOR_RENAMES_SQL,
    "unusual_days": usual.UNUSUAL_DAYS_SQL,
    "holiday_effect": usual.HOLIDAY_EFFECT_SQL,
    "counts_with_nearest_weather": nearest_weather.COUNTS_WITH_NEAREST_WEATHER_SQL,
    "nearest_zone": spatial.NEAREST_ZONE_SQL,
    "sensor_positions": spatial.SENSOR_POSITIONS_SQL,
    "farthest_sensor_per_zone": spatial.FARTHEST_SENSOR_PER_ZONE_SQL,
    "selection_summary": spatial.SELECTION_SUMMARY_SQL,
    "uncovered_zones": spatial.UNCOVERED_ZONES_SQL,
    "weather_hourly": weather.WEATHER_HOURLY_SQL,
    "hourly_completeness": weather.HOURLY_COMPLETENESS_SQL,
    "counts_with_weather": weather.COUNTS_WITH_WEATHER_SQL,
    "weather_response_bands": weather.WEATHER_RESPONSE_BANDS_SQL,
    "weather_export": weather.WEATHER_EXPORT_SQL,
}

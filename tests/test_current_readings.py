"""Current readings do not depend on how and when lines arrive."""

from __future__ import annotations

import datetime as dt

import small_city
from pedalstats.plans import jobs
from pedalstats.streaming import current
from pedalstats.streaming.current import add_new_lines, current_readings
from pedalstats.streaming.incremental import COUNT_ROWS_SCHEMA


def _line(sensor, site, count, hour, file):
    return (sensor, site, count, f"2021-01-01T{hour:02d}:00:00Z", None, None, "48.8,2.3", None, file)


def test_latest_file_wins_after_restart_and_repeats(spark, tmp_path):
    incoming, table, progress = (str(tmp_path / x) for x in ("incoming", "table", "progress"))
    late = [_line("1", "A", "5", 0, "new.csv"), _line("1", None, "5", 0, "new.csv"), _line("1", "Z", "4", 0, "new.csv")]
    early = [_line("1", "A", "99", 0, "old.csv"), _line("1", "A", "7", 1, "old.csv"), _line("1", "A", "8", 1, "unlisted.csv")]
    dropped = [_line("2", "B", "-1", 0, "new.csv"), _line("2", "B", "nan", 0, "new.csv")]
    for lines in (late + dropped, early, late):  # each delivery meets a new start of the query
        spark.createDataFrame(lines, COUNT_ROWS_SCHEMA).write.mode("append").parquet(incoming)
        add_new_lines(spark, incoming, table, progress).awaitTermination()
    files = spark.createDataFrame(
        [("old.csv", dt.datetime(2021, 1, 2)), ("new.csv", dt.datetime(2022, 1, 2))], "file_name string, modified_at timestamp"
    )
    got = sorted(tuple(r) for r in current_readings(spark, table, files).collect())
    assert got == [
        ("1", dt.datetime(2021, 1, 1, 0), "A", 5.0, "new.csv"),
        ("1", dt.datetime(2021, 1, 1, 1), "A", 7.0, "old.csv"),
    ]


def test_job_goes_on_after_the_files_it_has_added(spark, tmp_path, monkeypatch):
    """Made-up lines arrive in a second file; the second run reads that file alone."""
    city = small_city.write(spark, tmp_path, [_line("1", "A", "5", 0, "2018-a.csv")], [])
    assert jobs.current_readings(spark, city).count() == 1
    seen, best = [], current.best_per_file
    monkeypatch.setattr(current, "best_per_file", lambda lines: seen.append(lines.count()) or best(lines))
    more = [_line("1", "A", "5", 1, "2018-a.csv"), _line("2", "B", "7", 0, "2018-a.csv")]
    spark.createDataFrame(more, COUNT_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{city}/count_rows.parquet")
    assert jobs.current_readings(spark, city).count() == 3 and seen == [2]


def test_lines_are_dealt_out_before_the_best_is_picked(spark, capsys):
    current.best_per_file(spark.createDataFrame([], COUNT_ROWS_SCHEMA)).explain()
    plan = capsys.readouterr().out  # the scan comes last
    assert "Aggregate" in plan and plan.rindex("Exchange") > plan.rindex("Aggregate")

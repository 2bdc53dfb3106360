"""Header layouts, consolidation by name, stored-history reuse, audits and exact samples."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from conftest import data_root
from pedalstats.operators import cleaning, quality
from pedalstats.plans import jobs
from pedalstats.sources import history, store, tables
from pedalstats.sources.zones import reference_points

COUNT_SCHEMA = (
    "sensor_id string, site_name string, hourly_count string, reading_time string, install_date string, "
    "photo_url string, coordinates string, extra_fields string, source_file string"
)
FILES_SCHEMA = "file_name string, header_line string, modified_at timestamp"


def _files(spark):
    return spark.createDataFrame(
        [
            ("2020_counts_000.csv", " Counter id ;Counter name;Hourly count;Count date and time;Installation date;Photo link;Geographic coordinates", dt.datetime(2021, 1, 1)),
            ("2023-counts_000.csv", '"Counter id","Counter name","Count date and time","Hourly count","Geographic coordinates","Photo link"', dt.datetime(2024, 1, 1)),
        ],
        FILES_SCHEMA,
    )


def _rows(spark):
    return spark.createDataFrame(
        [
            ("1", "A", "12", "2020-05-01T08:00:00+02:00", "2019-01-01", "u", "48.85,2.35", None, "2020_counts_000.csv"),
            ("1", "A", "12", "2020-05-01T08:00:00+02:00", "2019-01-01", "u", "48.85,2.35", None, "2020_counts_000.csv"),
            ("1", "A", "nan", "2023-05-01T08:00:00", "2019-01-01", "u", "4.885e+01,2.35e+00", None, "2023-counts_000.csv"),
            ("2", None, "3", "2023-05-01T09:00:00", None, None, None, None, "2023-counts_000.csv"),
            ("3", "B", "4", "2023-05-01T09:00:00", None, None, "48.8,2.3", "extra;text", "2023-counts_000.csv"),
        ],
        COUNT_SCHEMA,
    )


def test_header_layouts(spark):
    got = {r["file_name"]: r for r in history.header_layouts(_files(spark)).collect()}
    semi, comma = got["2020_counts_000.csv"], got["2023-counts_000.csv"]
    assert (semi["delimiter"], semi["n_columns"], semi["columns"][0], semi["has_install_date"]) == (";", 7, "Counter id", True)
    assert (comma["delimiter"], comma["n_columns"], comma["columns"][2], comma["has_install_date"]) == (
        ",",
        6,
        "Count date and time",
        False,
    )


def test_consolidate_aligns_by_name_and_drops_overlong(spark):
    rows = _rows(spark)
    hist = history.consolidate_history(rows, _files(spark)).collect()
    assert len(hist) == 4
    by_file = {}
    for r in hist:
        by_file.setdefault(r["source_file"], []).append(r)
    assert all(r["install_date"] is None for r in by_file["2023-counts_000.csv"])
    assert all(r["install_date"] == "2019-01-01" for r in by_file["2020_counts_000.csv"])
    assert {r["file_year"] for r in hist} == {2020, 2023}
    assert any(r["hourly_count"] == "nan" for r in hist)
    overlong = history.overlong_rows(rows).collect()
    assert [r["extra_fields"] for r in overlong] == ["extra;text"]


def test_quarantine_and_clean_cover_every_row(spark):
    rows = _rows(spark)
    centroids = [(1, 48.85, 2.35), (2, 48.80, 2.30)]
    clean = cleaning.clean_counts(rows, centroids).collect()
    bad = cleaning.bad_reading_quarantine(rows).collect()
    assert len(clean) + len(bad) == rows.count()
    assert sorted(r["reason"] for r in bad) == ["bad_coordinates", "bad_count", "overlong"]
    assert [(r["ts"], r["passages"], r["zone"]) for r in clean] == [(dt.datetime(2020, 5, 1, 6, 0), 12.0, 1)] * 2
    funnel = [(r["step_name"], r["rows_in"], r["rows_kept"]) for r in cleaning.filter_funnel(rows).orderBy("step").collect()]
    assert funnel == [
        ("valid_time", 4, 4),
        ("valid_count", 4, 3),
        ("non_negative", 3, 3),
        ("valid_coordinates", 3, 2),
    ]


def test_site_readings_keep_null_counts(spark):
    got = cleaning.clean_site_readings(_rows(spark)).collect()
    assert len(got) == 3
    assert sorted((r["coordinates"], repr(r["passages"])) for r in got) == [
        ("48.85,2.35", "12.0"),
        ("48.85,2.35", "12.0"),
        ("48.85,2.35", "None"),
    ]


def test_null_profile_counts_only_real_nulls(spark):
    hist = history.consolidate_history(_rows(spark), _files(spark))
    got = {r["column_name"]: r for r in quality.null_profile(hist).collect()}
    assert len(got) == 9
    assert (got["site_name"]["n_null"], got["hourly_count"]["n_null"]) == (1, 0)
    assert got["install_date"]["pct_null"] == 50.0


def test_sample_is_exact_repeatable_and_from_input(spark):
    df = spark.range(0, 5000).selectExpr("CAST(id % 700 AS STRING) AS k", "id")
    first = quality.sample_rows(df, n=321, seed=3).collect()
    again = quality.sample_rows(df, n=321, seed=3).collect()
    assert len(first) == 321
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len({r["id"] for r in first}) == 321
    assert quality.sample_rows(df, n=9000, seed=3).count() == 5000


def test_year_coverage_sample_is_close(spark):
    data_dir = f"{data_root()}/sf0.01"
    hist = jobs._history(spark, data_dir)
    exact = {r["year"]: r for r in quality.year_coverage(hist).collect()}
    sampled = {r["year"]: r for r in quality.year_coverage(quality.sample_rows(hist, n=5000, seed=1)).collect()}
    for year, row in exact.items():
        if row["pct"] >= 1.0:
            assert abs(sampled[year]["pct"] - row["pct"]) <= 1.5


def test_stored_history_is_reused(spark):
    data_dir = f"{data_root()}/sf0.001"
    first = history.load_or_build_history(spark, data_dir)
    files = set(first.inputFiles())
    second = history.load_or_build_history(spark, data_dir)
    assert set(second.inputFiles()) == files
    assert second.count() == tables.count_rows(spark, data_dir).where(F.col("extra_fields").isNull()).count()


def test_store_never_overwrites(spark):
    path = f"{store.shared_work_dir(spark)}/tests/{uuid.uuid4().hex}"
    df = spark.range(3)
    store.write_parquet(df, path)
    assert store.is_complete(spark, path)
    rebuilt = store.load_or_build(spark, path, lambda: spark.range(10))
    assert rebuilt.count() == 3


def test_centroids_are_read_in_zone_order(spark):
    got = reference_points(tables.zone_centroids(spark, f"{data_root()}/sf0.001"))
    assert [z for z, _, _ in got] == list(range(1, 21))


def test_repeated_readings_group_copies_across_files(spark):
    rows = spark.createDataFrame(
        [
            ("1", "A", "12", "2020-05-01T08:00:00+02:00", None, None, "48.85,2.35", None, "2020_counts_000.csv"),
            # The same hour written in UTC in a later file, with another count.
            ("1", "A", "15", "2020-05-01T06:00:00Z", None, None, "48.85,2.35", None, "2021_counts_000.csv"),
            ("1", "A", "12", "2020-05-01T06:00:00", None, None, "48.85,2.35", None, "2020_counts_000.csv"),
            # Copies that fail a cleaning rule or are over-long do not count.
            ("1", "A", "-1", "2020-05-01T06:00:00", None, None, "48.85,2.35", None, "2020_counts_000.csv"),
            ("1", "A", "12", "2020-05-01T06:00:00", None, None, "48.85,2.35", "x;y", "2020_counts_000.csv"),
            ("1", "A", "7", None, None, None, "48.85,2.35", None, "2020_counts_000.csv"),
            ("1", "A", "7", None, None, None, "48.85,2.35", None, "2020_counts_000.csv"),
            ("2", "B", "3", "2020-05-01T06:00:00", None, None, "48.8,2.3", None, "2020_counts_000.csv"),
            ("2", "B", "3", "2020-05-01T07:00:00", None, None, "48.8,2.3", None, "2020_counts_000.csv"),
        ],
        COUNT_SCHEMA,
    )
    got = [r.asDict() for r in quality.repeated_readings(rows).collect()]
    assert got == [
        {
            "sensor_id": "1",
            "ts": dt.datetime(2020, 5, 1, 6, 0),
            "n_copies": 3,
            "min_passages": 12.0,
            "max_passages": 15.0,
            "source_files": ["2020_counts_000.csv", "2021_counts_000.csv"],
        }
    ]


def test_interrupted_write_is_rebuilt_once_then_reused(spark, tmp_path):
    from pedalstats.sources.store import load_or_build

    path, builds = str(tmp_path / "table"), []
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_bytes(b"half")  # made up: what a stopped write leaves

    def build():
        builds.append(1)
        return spark.range(3)

    assert [load_or_build(spark, path, build).count() for _ in range(3)] == [3, 3, 3]
    assert len(builds) == 1


def test_sample_draws_copies_one_by_one(spark):
    from pedalstats.operators.quality import sample_rows

    rows = spark.range(12_000).selectExpr("if(id % 2 = 0, 'copy', cast(id as string)) as line")
    drawn = sample_rows(rows, 1_000).groupBy((F.col("line") == "copy").alias("copy")).count().collect()
    counts = {r["copy"]: r["count"] for r in drawn}
    assert sum(counts.values()) == 1_000 and 400 < counts[True] < 600


def test_sample_does_not_depend_on_partitions(spark, tmp_path):
    """The same table, read as one and as many partitions, gives the same sample; copies count one by one."""
    from pedalstats.sources import tables

    rows = spark.range(20_000).select((F.col("id") % 500).cast("string").alias("line"))
    rows.coalesce(1).write.option("parquet.block.size", 4096).option("parquet.page.size", 1024).parquet(str(tmp_path / "t"))
    drawn = []
    for size in ("128m", "2k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        scan = tables.with_row_place(spark.read.parquet(str(tmp_path / "t")))
        drawn.append((scan.rdd.getNumPartitions(), sorted(tuple(r) for r in quality.sample_rows(scan, 700, 5, ["_file", "_row"]).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert drawn[0][0] < drawn[1][0] and drawn[0][1] == drawn[1][1] and len(drawn[0][1]) == 700


def test_exact_median(spark):
    """Medians of made-up numbers over many magnitudes equal those of a sorted list."""
    import random
    import statistics

    draw = random.Random(4)
    for size in (1, 2, 7, 500, 501):
        values = [draw.choice([draw.uniform(-5, 5), draw.uniform(0, 1e7), float(draw.randrange(9000)), -1e200 * draw.random()]) for _ in range(size)]
        lines = spark.createDataFrame([(repr(v),) for v in [*values, "x"]], "hourly_count string")
        got = quality.measure_summary(lines).first()
        assert (got["n_values"], got["median"], got["max"], got["min"]) == (size, statistics.median(values), max(values), min(values))
    assert tuple(quality.measure_summary(lines.limit(0)).first()) == (0, 0.0, None, None, None, None)

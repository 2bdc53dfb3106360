"""The incremental cleaning gives the batch result and only processes new files."""

from __future__ import annotations

from conftest import data_root, normalized
from pedalstats.operators.cleaning import clean_counts
from pedalstats.sources import tables
from pedalstats.sources.zones import reference_points
from pedalstats.streaming.incremental import clean_new_lines, cleaned_readings


def test_incremental_matches_batch(spark, tmp_path):
    data_dir = f"{data_root()}/sf0.001"
    raw = spark.read.parquet(tables.table_path(data_dir, "count_rows"))
    centroids = reference_points(tables.zone_centroids(spark, data_dir))
    incoming, out, checkpoint = (str(tmp_path / d) for d in ("incoming", "out", "checkpoint"))
    early = raw.where("source_file < '2021'")
    late = raw.where("source_file >= '2021'")
    early.write.parquet(incoming)
    clean_new_lines(spark, incoming, out, checkpoint).awaitTermination()
    first = spark.read.parquet(out).count()
    assert first == clean_counts(early, centroids).count()

    late.write.mode("append").parquet(incoming)
    clean_new_lines(spark, incoming, out, checkpoint).awaitTermination()
    expected = normalized(clean_counts(raw, centroids).collect())
    assert normalized(cleaned_readings(spark, out, centroids).collect()) == expected
    # A reference table too long to inline: the same points, and thousands far away.
    far = spark.range(1, 2501).selectExpr("int(100 + id) as zone", "10.0 + id / 1000 as lat", "10.0 as lon")
    table = tables.zone_centroids(spark, data_dir).select("zone", "lat", "lon").unionByName(far)
    points = reference_points(table)
    assert not isinstance(points, list)
    assert normalized(cleaned_readings(spark, out, points).collect()) == expected

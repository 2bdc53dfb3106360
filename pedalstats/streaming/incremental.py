"""Incremental cleaning of count lines that arrive as new Parquet files.

Yearly files are re-sent and extended over time. Instead of re-cleaning the
whole history, a Structured Streaming query picks up only the files it has
not seen (its checkpoint records them), applies the same row-local cleaning
as the batch job and appends the typed readings to a year-partitioned table.
The cleaning is stateless, so no watermark or state store is needed; the
query survives restarts and lost executors through its checkpoint.

Zones are not stored: ``cleaned_readings`` adds them on reading, from any number
of reference points, so new district borders need no second run of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pedalstats.operators.cleaning import CLEAN_COLUMNS, typed_readings, with_zone
from pedalstats.operators.nearest import Centroids

COUNT_ROWS_SCHEMA = (
    "sensor_id string, site_name string, hourly_count string, reading_time string, "
    "install_date string, photo_url string, coordinates string, extra_fields string, source_file string"
)


def clean_new_lines(
    spark: SparkSession,
    incoming_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int = 1000,
) -> StreamingQuery:
    """Start a query that cleans every new count file of ``incoming_dir`` into ``out_dir``.

    The query processes all files available now, in batches of at most
    ``max_files_per_batch`` files, and stops; run it again to pick up files
    that arrived since. Call ``awaitTermination()`` on the result to wait.
    """
    lines = (
        spark.readStream.schema(COUNT_ROWS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(incoming_dir)
    )
    return (
        typed_readings(lines)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("year")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )


def cleaned_readings(spark: SparkSession, out_dir: str, centroids: Centroids) -> DataFrame:
    """The readings that ``clean_new_lines`` stored so far, with the zone of the nearest centroid."""
    return with_zone(spark.read.parquet(out_dir), centroids).select(*CLEAN_COLUMNS)

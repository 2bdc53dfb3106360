"""One current reading per counter and time while yearly files arrive, overlap and are sent again.

Each arriving batch adds its best line per counter, time and file to a stored table. Picking the best
again over the whole table gives the same result in any order of arrival, and a batch that is added
twice after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalstats.operators.cleaning import TYPED_COUNT_ROWS_SQL, is_clean_reading, parse_and_keep, without_overlong
from pedalstats.sources.store import unsorted_partitions
from pedalstats.streaming.incremental import COUNT_ROWS_SCHEMA

STORED_SCHEMA = "sensor_id string, ts timestamp_ntz, source_file string, best struct<passages: double, site: string>, year int"


def best_per_file(lines: DataFrame) -> DataFrame:
    """The largest count per counter, time and file (then the greatest site) among usable lines.

    A best line is found by sorting, so lines are dealt out by counter and time first: whole input
    splits would be sorted otherwise.
    """
    kept = parse_and_keep(without_overlong(lines), is_clean_reading).repartition("sensor_id", "_ts")
    best = F.max(F.struct(F.col("_passages").alias("passages"), F.col("site_name").alias("site")))
    return (
        kept.groupBy("sensor_id", F.col("_ts").alias("ts"), "source_file")
        .agg(best.alias("best"))
        .withColumn("year", F.year("ts"))
    )


def add_new_lines(
    spark: SparkSession, incoming: str, table_dir: str, checkpoint_dir: str, max_files_per_batch: int = 1000
) -> StreamingQuery:
    """Start a query that adds all new count files of ``incoming`` to the table and stops.

    Run it again with the same folders to go on after a stop or with files that arrived since.
    """

    def add(batch: DataFrame, _: int) -> None:
        with unsorted_partitions(batch.sparkSession):
            best_per_file(batch).write.mode("append").partitionBy("year").parquet(table_dir)

    lines = spark.readStream.schema(COUNT_ROWS_SCHEMA).option("maxFilesPerTrigger", max_files_per_batch).parquet(incoming)
    return (
        lines.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_readings(spark: SparkSession, table_dir: str, source_files: DataFrame) -> DataFrame:
    """The reading in force per counter and time: from the file written last, then of the greater name.

    A file that ``source_files`` lacks counts as the oldest.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(table_dir)
    written = source_files.groupBy(F.col("file_name").alias("source_file")).agg(F.max("modified_at").alias("modified_at"))
    last = F.max(F.struct("modified_at", "source_file", "best")).alias("last")
    return (
        stored.join(written, "source_file", "left")
        .repartition("sensor_id", "ts")
        .groupBy("sensor_id", "ts")
        .agg(last)
        .select("sensor_id", "ts", "last.best.site", "last.best.passages", "last.source_file")
    )


# DuckDB statement of the same result over the input tables.
CURRENT_READINGS_SQL = f"""
WITH typed AS ({TYPED_COUNT_ROWS_SQL})
SELECT sensor_id, _ts AS ts, site_name AS site, _passages AS passages, source_file
FROM typed LEFT JOIN (SELECT file_name, max(modified_at) AS modified_at FROM source_files GROUP BY 1) f ON file_name = source_file
WHERE extra_fields IS NULL AND _ts IS NOT NULL AND _passages >= 0 AND _lat IS NOT NULL AND _lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, _ts
  ORDER BY modified_at DESC NULLS LAST, source_file DESC, _passages DESC, site_name DESC NULLS LAST) = 1
"""

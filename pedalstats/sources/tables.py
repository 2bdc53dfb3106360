"""Reading the input tables.

Every input is a Parquet table named after its content inside one data folder.
Reads are lazy: filters and column choices of later steps reach the Parquet
scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNT_ROWS = "count_rows"
SOURCE_FILES = "source_files"
WEATHER_RESPONSES = "weather_responses"
ZONE_CENTROIDS = "zone_centroids"
ZONE_SHAPES = "zone_shapes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that is a single partition over the cores.

    Row-local parsing (regexes, JSON) of one small file would run in one task.
    At most one scan partition's bytes move; any larger input passes unchanged.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``, as the files split it."""
    return spark.read.parquet(table_path(data_dir, name))


def with_row_place(scan: DataFrame) -> DataFrame:
    """Adds ``_file`` and ``_row``: the file's name and the row's number in it, however the scan is split."""
    return scan.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw count lines, spread over the cores: every line is parsed by regexes."""
    return spread_scan(read_table(spark, data_dir, COUNT_ROWS))


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_FILES)


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather replies, spread over the cores: every JSON body is parsed."""
    return spread_scan(read_table(spark, data_dir, WEATHER_RESPONSES))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_CENTROIDS)


def zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_SHAPES)

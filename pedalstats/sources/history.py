"""Consolidating the yearly count files into one all-text history table.

The yearly files drift: the separator changes, header names carry stray
spaces and quotes, columns are reordered and the installation-date column
disappears from 2021. Lines are already split into named fields
(``count_rows``); each file's header (``source_files``) tells which fields the
file really has, so columns line up by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstats.functions.parsing import file_year, parse_ts_utc
from pedalstats.sources import store, tables
from pedalstats.sources.sizing import broadcast_if_small

# Header names of the yearly files and the column each one fills.
HEADER_COLUMNS = {
    "Counter id": "sensor_id",
    "Counter name": "site_name",
    "Hourly count": "hourly_count",
    "Count date and time": "reading_time",
    "Installation date": "install_date",
    "Photo link": "photo_url",
    "Geographic coordinates": "coordinates",
}
INSTALL_DATE_HEADER = "Installation date"

HISTORY_COLUMNS = [
    "sensor_id",
    "site_name",
    "hourly_count",
    "reading_time",
    "install_date",
    "photo_url",
    "coordinates",
    "source_file",
    "file_year",
]

# Fields of an over-long line kept for review.
OVERLONG_COLUMNS = [
    "source_file",
    "sensor_id",
    "site_name",
    "hourly_count",
    "reading_time",
    "coordinates",
    "extra_fields",
]


def header_layouts(source_files: DataFrame) -> DataFrame:
    """Separator and trimmed column list of each yearly file, from its header line.

    The separator is ';' when splitting on it gives at least 5 fields, else ','.
    Names lose surrounding white space and double quotes; case and inner spaces stay.
    """
    header = F.col("header_line")
    semicolon_fields = F.size(F.split(header, ";"))
    delimiter = F.when(semicolon_fields >= 5, F.lit(";")).otherwise(F.lit(","))
    raw_fields = F.when(delimiter == ";", F.split(header, ";")).otherwise(F.split(header, ","))
    columns = F.transform(raw_fields, lambda x: F.regexp_replace(x, r'^[\s"]+|[\s"]+$', ""))
    return source_files.select(
        F.col("file_name"),
        delimiter.alias("delimiter"),
        F.size(columns).cast("int").alias("n_columns"),
        columns.alias("columns"),
        F.array_contains(columns, INSTALL_DATE_HEADER).alias("has_install_date"),
    )


def overlong_rows(count_rows: DataFrame) -> DataFrame:
    """Lines with more fields than their file's header, each as often as it occurs."""
    return count_rows.where(F.col("extra_fields").isNotNull()).select(*OVERLONG_COLUMNS)


def kept_rows(count_rows: DataFrame) -> DataFrame:
    """Lines that fit their file's header (over-long lines removed)."""
    return count_rows.where(F.col("extra_fields").isNull())


def consolidate_history(count_rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """All kept lines of all yearly files as one all-text table aligned by column name.

    A column absent from a file's header is NULL for every line of that file.
    Values keep their text exactly ('nan' stays text, NULL stays NULL).
    """
    layouts = header_layouts(source_files)
    presence = layouts.select(
        F.col("file_name").alias("_file"),
        *[
            F.array_contains("columns", name).alias(f"_has_{column}")
            for name, column in HEADER_COLUMNS.items()
        ],
    )
    rows = kept_rows(count_rows)
    joined = rows.join(
        broadcast_if_small(presence), rows["source_file"] == presence["_file"], "left"
    )
    return joined.select(
        *[
            F.when(F.coalesce(F.col(f"_has_{column}"), F.lit(True)), F.col(column)).alias(column)
            for column in HEADER_COLUMNS.values()
        ],
        F.col("source_file"),
        file_year("source_file").alias("file_year"),
    )


def history_report(history: DataFrame) -> DataFrame:
    """Rows per source file and the UTC years its reading times parse to."""
    year = F.year(parse_ts_utc("reading_time"))
    return history.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set(year)).alias("years"),
    )


def history_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identity of a batch of yearly files: their folder, names and write times, and the files of their lines."""
    names = tables.source_files(spark, data_dir).select(F.xxhash64("file_name", "modified_at").alias("h"))
    lines = spark.read.format("binaryFile").load(tables.table_path(data_dir, tables.COUNT_ROWS))
    files = lines.select(F.xxhash64("path", "modificationTime", "length").alias("h"))
    state = [df.agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first() for df in (names, files)]
    return store.fingerprint(data_dir.rstrip("/"), [tuple(map(str, row)) for row in state])


def history_path(spark: SparkSession, data_dir: str) -> str:
    """Where the history of ``data_dir`` in its present state is stored."""
    return f"{store.shared_work_dir(spark)}/history/{history_fingerprint(spark, data_dir)}"


def load_or_build_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The stored history of ``data_dir``: reused when completely written, else built.

    Stored as Parquet partitioned by file year, so later year filters prune files. ``path`` saves
    asking for ``history_path`` twice.
    """
    path = path or history_path(spark, data_dir)

    def build() -> DataFrame:
        return consolidate_history(
            tables.count_rows(spark, data_dir), tables.source_files(spark, data_dir)
        )

    schema = ", ".join(f"{c} {'int' if c == 'file_year' else 'string'}" for c in HISTORY_COLUMNS)
    stored = store.load_or_build(spark, path, build, partition_by=["file_year"], schema=schema)
    return stored.select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables.

HEADER_LAYOUTS_SQL = """
SELECT file_name, delimiter, CAST(len(columns) AS INTEGER) AS n_columns, columns,
  list_contains(columns, 'Installation date') AS has_install_date
FROM (
  SELECT file_name,
    CASE WHEN len(string_split(header_line, ';')) >= 5 THEN ';' ELSE ',' END AS delimiter,
    list_transform(string_split(header_line, delimiter),
                   lambda x: regexp_replace(x, '^[\\s"]+|[\\s"]+$', '', 'g')) AS columns
  FROM source_files
)
"""

OVERLONG_ROWS_SQL = """
SELECT source_file, sensor_id, site_name, hourly_count, reading_time, coordinates, extra_fields
FROM count_rows WHERE extra_fields IS NOT NULL
"""

CONSOLIDATE_HISTORY_SQL = (
    "WITH layouts AS (" + HEADER_LAYOUTS_SQL + ")\nSELECT "
    + ",\n  ".join(
        f"CASE WHEN coalesce(list_contains(l.columns, '{name}'), true) THEN r.{column} END AS {column}"
        for name, column in HEADER_COLUMNS.items()
    )
    + """,
  r.source_file, try_cast(regexp_extract(r.source_file, '^(\\d{4})', 1) AS INTEGER) AS file_year
FROM count_rows r LEFT JOIN layouts l ON r.source_file = l.file_name
WHERE r.extra_fields IS NULL
"""
)

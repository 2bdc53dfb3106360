"""Loading the yearly CSV count files, whatever their separator, column order and header spelling.

One text scan finds each file's header and whether quoted values run over line ends. Files of one
layout are then read together. Only files with such values are read record by record; all others
can be split over tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstats.sources import store
from pedalstats.sources.history import HEADER_COLUMNS, header_layouts

log = logging.getLogger(__name__)

COLUMNS = [*HEADER_COLUMNS.values(), "source_file"]


def file_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Separator and column list of every file in ``folder``, and whether its values span lines."""
    lines = spark.read.text(folder).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("_place"),
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy("file_name").agg(
        F.ltrim(F.min_by("value", "_place"), F.lit("﻿")).alias("header_line"),
        F.bool_or(quotes % 2 == 1).alias("spans_lines"),
    )
    return header_layouts(files).join(files.select("file_name", "spans_lines"), "file_name")


def _read_layout(spark: SparkSession, paths: list[str], delimiter: str, headers: list[str], spans_lines: bool) -> DataFrame:
    names = []
    for i, header in enumerate(headers):
        name = HEADER_COLUMNS.get(header)
        names.append(name if name and name not in names else f"other_{i}")
    schema = ", ".join(f"{name} string" for name in names)
    options = {"sep": delimiter, "escape": '"', "columnNameOfCorruptRecord": "misfit"}
    read = (
        spark.read.schema(f"{schema}, misfit string")
        .options(**options, header=True, multiLine=spans_lines, columnPruning=False)
        .csv(paths)
    )
    # A misfit line has more or fewer fields than the header; only a surplus field makes it over-long.
    surplus = F.from_csv("misfit", f"{schema}, surplus string", options)["surplus"]
    values = [F.nullif(F.col(c), F.lit("")) if c in names else F.lit(None).cast("string") for c in HEADER_COLUMNS.values()]
    return read.select(
        *(v.alias(c) for v, c in zip(values, HEADER_COLUMNS.values())),
        F.col("_metadata.file_name").alias("source_file"),
        F.when(F.col("misfit").isNotNull(), surplus.isNotNull()).otherwise(F.lit(False)).alias("overlong"),
    )


def count_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the CSV files in ``folder`` as text columns, with ``overlong`` for surplus fields.

    Columns align by trimmed header name; a column that a header lacks is NULL, and so is an empty
    field. All other values keep their text. A short line lacks its last columns.
    """
    layouts = file_layouts(spark, folder).groupBy("delimiter", "columns", "spans_lines")
    # The driver lists the files of every read anyway; their names are all that it gets here.
    groups = layouts.agg(F.sort_array(F.collect_list("file_name")).alias("files")).collect()
    lines = spark.createDataFrame([], ", ".join(f"{c} string" for c in COLUMNS) + ", overlong boolean")
    for g in groups:
        paths = [f"{folder.rstrip('/')}/{name}" for name in g["files"]]
        lines = lines.unionByName(_read_layout(spark, paths, g["delimiter"], g["columns"], g["spans_lines"]))
    return lines


def import_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all CSV files in ``folder``, stored as Parquet without over-long lines.

    Loaded and skipped lines per file are stored beside it as ``report``.
    """
    run = store.new_run_dir(spark, "import_count_files")
    lines = store.store(count_file_lines(spark, folder), run, "lines", ["overlong"])
    per_file = lines.groupBy("source_file").agg(
        F.count_if(~F.col("overlong")).alias("loaded"), F.count_if("overlong").alias("skipped")
    )
    total = store.store(per_file, run, "report").agg(F.count("*"), F.sum("loaded"), F.sum("skipped")).first()
    log.info("count files: %s files, %s lines loaded, %s skipped; report in %s", *total, run)
    return lines.where(~F.col("overlong")).select(*COLUMNS)

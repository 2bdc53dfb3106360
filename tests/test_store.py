"""How stored tables are written."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from pedalstats.sources import store

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_tables_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    write, during = DataFrameWriter.parquet, []

    def watched(self, *args, **kwargs):
        during.append(int(spark.conf.get(SETTING, "0")))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(SETTING, None)
    rows = [(i, i % 30 if i % 7 else None) for i in range(300)]  # more years than open files, and null
    stored = store.store(spark.createDataFrame(rows, "n int, year int"), str(tmp_path), "table", ["year"])
    assert during == [store.OPEN_FILES] and spark.conf.get(SETTING, None) == before
    assert sorted((r["n"], r["year"]) for r in stored.collect()) == rows

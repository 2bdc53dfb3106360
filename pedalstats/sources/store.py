"""Stored tables: where jobs write their outputs and how a complete one is reused.

Outputs go under the shared folder named by the session's
``spark.checkpoint.dir`` (the folder every executor can reach), never under a
machine-local temporary folder. A table counts as complete only once Spark's
commit has written its ``_SUCCESS`` marker; a half-written attempt is never
read and never deleted, a new attempt goes next to it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "pedalstats"
# Files that a task of a partitioned write keeps open at once.
OPEN_FILES = 20


def shared_work_dir(spark: SparkSession) -> str:
    """``<spark.checkpoint.dir>/pedalstats``; fails if the session names no shared folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors "
            "so that stored tables and checkpoints survive the loss of an executor"
        )
    return f"{folder.rstrip('/')}/{WORK_SUBDIR}"


def fingerprint(*parts: object) -> str:
    """Short stable digest of the values that identify an input."""
    digest = hashlib.sha1("\x1f".join(repr(p) for p in parts).encode("utf-8")).hexdigest()
    return digest[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write was committed."""
    return _exists(spark, f"{path.rstrip('/')}/_SUCCESS")


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within it, a partitioned write keeps a file open for each partition value instead of sorting its rows.

    A sort holds all rows of a task, many times their size in the files. Beyond ``OPEN_FILES`` values
    in a task, Spark sorts the remaining rows as usual.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    compression: str = "snappy",
) -> str:
    """Write ``df`` as a new Parquet table at ``path`` (never overwriting) and return the path."""
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        with unsorted_partitions(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return path


def load_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
    compression: str = "snappy",
    schema: str | None = None,
) -> DataFrame:
    """Read the complete table at ``path``, or build, write and read it.

    A partitioned table needs its ``schema`` to be read when it has no rows.

    A folder left by an interrupted write is kept as it is. The next build goes to
    the next numbered folder beside it, where later runs look for it too.
    """
    target, attempt = path, 1
    while not is_complete(spark, target) and _exists(spark, target):
        attempt += 1
        target = f"{path.rstrip('/')}-{attempt}"
    if not is_complete(spark, target):
        write_parquet(build(), target, partition_by, compression)
    return (spark.read.schema(schema) if schema else spark.read).parquet(target)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the stored outputs of one run of ``job``."""
    return f"{shared_work_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, run_dir: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of a run and return it read back (lineage cut).

    Its schema is known, so no file is read for it, and a partitioned table without rows, which has
    no files, can be read too.
    """
    path = f"{run_dir}/{name}"
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)

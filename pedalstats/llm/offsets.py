"""Exclusive running totals over groups of any size, without one task per group.

Rows are dealt by a hash of their keys into buckets. Each bucket sums its own rows in key
order, and the buckets' sums, a small table, give every bucket its start. The result depends
only on the rows, not on how files or partitions hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
#: Rows of a bucket, where rows carry whole texts and the buckets follow their number.
BUCKET_ROWS = 20_000


def with_offsets(df: DataFrame, value: str, keys: list[str], group: list[str] | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Add ``offset`` (sum of ``value`` over the rows before this one), ``total`` (over the group),
    ``bucket`` and ``place``; the group, ``bucket`` and ``place`` together name one row.

    ``group`` columns must not be null. Rows equal in all ``keys`` take their places in any order.
    """
    group = group or []
    dealt = df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    ordered = Window.partitionBy(*group, "bucket").orderBy(*keys)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumns(
        {
            "place": F.row_number().over(ordered),
            "in_bucket": F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long"),
        }
    )
    sums = dealt.groupBy(*group, "bucket").agg(F.sum(value).cast("long").alias("bucket_sum"))
    whole = Window.partitionBy(*group)
    starts = sums.select(
        *group,
        "bucket",
        (F.sum("bucket_sum").over(whole.orderBy("bucket")) - F.col("bucket_sum")).alias("start"),
        F.sum("bucket_sum").over(whole).alias("total"),
    )
    joined = placed.join(starts if group else F.broadcast(starts), [*group, "bucket"])
    return joined.withColumn("offset", F.col("start") + F.col("in_bucket")).drop("start", "in_bucket")

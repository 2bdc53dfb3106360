"""Size checks before a table is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every executor by explicit choice, in bytes of its rows as JSON text.
BROADCAST_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for a dimension measured to hold at most ``limit`` bytes.

    Beyond the limit the table is returned unchanged and the join shuffles;
    adaptive execution may still broadcast it from measured sizes.
    """
    size = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size")).agg(F.sum("size")).first()[0]
    return F.broadcast(df) if (size or 0) <= limit else df

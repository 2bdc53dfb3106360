"""A keyed pseudorandom permutation of 0 .. size-1 as a column expression.

A balanced Feistel network mixes the two digits of an index written in base ``side``. The digits
span slightly more than ``size`` values; an index that lands beyond ``size`` walks on along its
cycle until it is back in range. Fewer than ``side`` values lie beyond, so the walk's length is
bounded, and only about one index in ``side`` walks at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 3


def permute(index: Column, size: Column, key: Column) -> Column:
    """The place of ``index`` under the permutation that ``size`` and ``key`` name; all are longs."""
    side = F.ceil(F.sqrt(size.cast("double")))
    rows = F.ceil(size / side)

    def mix(value: Column) -> Column:
        low, high = F.pmod(value, side), F.floor(value / side)
        for step in range(ROUNDS):
            low = F.pmod(low + F.pmod(F.xxhash64(high, key, F.lit(2 * step)), side), side)
            high = F.pmod(high + F.pmod(F.xxhash64(low, key, F.lit(2 * step + 1)), rows), rows)
        return (high * side + low).cast("long")

    def walk(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(mix(value))

    first = mix(index)
    beyond = F.sequence(F.lit(1).cast("long"), F.greatest(side * rows - size, F.lit(1)).cast("long"))
    return F.when(first < size, first).otherwise(F.aggregate(beyond, first, walk))

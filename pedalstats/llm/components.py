"""Connected components: inside one task on arrays, and over a table of links of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.sources.store import new_run_dir, store


def link(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[i]`` and ``right[i]``; ``root`` holds each node's smallest known member."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (longs ``a``, ``b``).

    Rounds of two steps turn every component into a star around its smallest node: each node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour. Each round is stored, so
    a lost executor repeats one round at most. The links are few rows each and never leave the
    executors.
    """
    folder = new_run_dir(links.sparkSession, "components")
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, "links")
    seen, turn = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, turn = tuple(state), turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = store(stars, folder, f"round-{turn}")

"""Effect of weather on traffic over all counters, each with a level of its own.

Least squares with a level per counter, year, month and hour of day. The counters' levels, which may
be very many, are never solved for: within each counter the means are taken off instead. One pass sums
products per counter and calendar cell; all later steps read one small matrix per counter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.functions.calendar import weekend_flag
from pedalstats.functions.stats import t_two_sided

TERMS = ("temperature", "precipitation", "cloud_cover", "weekend")
MEASURES = TERMS[:3]
YEARS, HOURS = (2021, 2022, 2023, 2024), tuple(range(7, 23))
EFFECT_SCHEMA = "term string, coefficient double, std_error double, p_value double, pct_effect double"
STATS_SCHEMA = "n_rows long, n_sensors long, r2 double"

# A regressor counts as a combination of others if less than this share of it is its own.
_OWN_SHARE = 1e-9


def sensor_products(sample: DataFrame, years: Sequence[int] = YEARS, hours: Sequence[int] = HOURS) -> DataFrame:
    """Per counter: rows, sum and squares of the logarithm, and cross-products within the counter.

    ``products`` holds them row by row for the terms, the years, the months, the hours and the logarithm.
    ``squares`` holds each one's sum of squares before the counter's means were taken off.
    """
    x = [F.col(m) for m in MEASURES] + [F.ln("passages")]
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    local = F.col("local_ts")
    cells = (
        sample.where((F.col("passages") > 0) & F.year(local).isin(*years) & F.hour(local).isin(*hours))
        .dropna(subset=list(MEASURES))
        .groupBy("sensor_id", F.year(local).alias("year"), F.month(local).alias("month"), F.hour(local).alias("hour"), weekend_flag(local).alias("weekend"))
        .agg(F.count("*").alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(4)], *[F.sum(x[i] * x[j]).alias(f"p{i}{j}") for i, j in pairs])
    )

    def within(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        n, sums = rows["n"].to_numpy(float), rows[[f"s{i}" for i in range(4)]].to_numpy(float)
        levels = [rows["weekend"].to_numpy()[:, None] == 1] + [
            rows[c].to_numpy()[:, None] == np.array(known) for c, known in (("year", years), ("month", range(1, 13)), ("hour", hours))
        ]
        flags = np.hstack(levels).astype(float)
        size = flags.shape[1] + 4
        own, other = [0, 1, 2, size - 1], np.arange(3, size - 1)
        products, total = np.zeros((size, size)), np.zeros(size)
        products[np.ix_(other, other)] = flags.T @ (flags * n[:, None])
        products[np.ix_(other, own)] = flags.T @ sums
        products[np.ix_(own, other)] = sums.T @ flags
        for i, j in pairs:
            products[own[i], own[j]] = products[own[j], own[i]] = rows[f"p{i}{j}"].sum()
        total[own], total[other] = sums.sum(axis=0), flags.T @ n
        centred = products - np.outer(total, total) / n.sum()
        out = (key[0], int(n.sum()), total[-1], products[-1, -1], centred.ravel().tolist(), np.diag(products).tolist())
        return pd.DataFrame([out], columns=["sensor_id", "n", "y", "yy", "products", "squares"])

    return cells.groupBy("sensor_id").applyInPandas(within, "sensor_id string, n long, y double, yy double, products array<double>, squares array<double>")


def _summed(products: DataFrame, column: str) -> np.ndarray:
    rows = products.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return np.array([r["x"] for r in rows])


def weather_effect(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The effects of the four terms and the fit statistics, from the stored ``sensor_products``.

    Standard errors allow for any dependence among the rows of a counter. A term that other regressors
    can stand for has NULLs; with a single counter there are no errors.
    """
    spark = products.sparkSession
    whole = products.agg(F.count("*").alias("sensors"), F.sum("n").alias("n"), F.sum("y").alias("y"), F.sum("yy").alias("yy")).first()
    if not whole["sensors"]:
        return spark.createDataFrame([(t, None, None, None, None) for t in TERMS], EFFECT_SCHEMA), spark.createDataFrame([(0, 0, None)], STATS_SCHEMA)
    squares = _summed(products, "squares")
    size = len(squares)
    centred = _summed(products, "products").reshape(size, size)
    a, b = centred[:-1, :-1], centred[:-1, -1]
    # All regressors on one scale; those that never vary within a counter go.
    varies = np.diag(a) > _OWN_SHARE * squares[:-1]
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, np.diag(a), 1)), 0)
    values, vectors = np.linalg.eigh(a * np.outer(scale, scale))
    used = vectors[:, values > _OWN_SHARE * max(values.max(), 1e-300)]
    inverse = (used / values[values > _OWN_SHARE * max(values.max(), 1e-300)]) @ used.T * np.outer(scale, scale)
    clear = [bool(varies[i] and abs(1 - (used[i] ** 2).sum()) < 1e-6) for i in range(len(TERMS))]
    beta = inverse @ b

    @F.pandas_udf("array<double>")
    def influence(matrix: pd.Series) -> pd.Series:
        def of(x) -> np.ndarray:
            own = np.asarray(x).reshape(size, size)
            return inverse[: len(TERMS)] @ (own[:-1, -1] - own[:-1, :-1] @ beta)

        return matrix.map(of)

    sensors, per_sensor = whole["sensors"], products.select(influence("products").alias("u"))
    spread = per_sensor.agg(*[F.sum(F.get("u", F.lit(i)) ** 2) for i in range(len(TERMS))]).first()
    rows = []
    for i, term in enumerate(TERMS):
        if not clear[i]:
            rows.append((term, None, None, None, None))
            continue
        error = math.sqrt(sensors / (sensors - 1) * spread[i]) if sensors > 1 else None
        t = None if error is None else beta[i] / error if error else math.inf
        p = None if t is None else t_two_sided(abs(float(t)), sensors - 1)
        rows.append((term, float(beta[i]), error, p, 100 * math.expm1(beta[i])))
    left = centred[-1, -1] - beta @ b
    around = whole["yy"] - whole["y"] ** 2 / whole["n"]
    stats = [(whole["n"], sensors, float(1 - left / around) if around > 0 else None)]
    return spark.createDataFrame(rows, EFFECT_SCHEMA), spark.createDataFrame(stats, STATS_SCHEMA)

"""A test of whether values are normally distributed, from their skewness and kurtosis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_VALUES = 8
EQUAL = 1e-9  # relative difference up to which values count as equal


def skewness_score(skewness: Column, n: Column) -> Column:
    """Standard normal score of the skewness of ``n`` normal values (D'Agostino)."""
    spread = F.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    kurtosis = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (kurtosis - 1)) - 1
    return F.asinh(skewness / spread * F.sqrt((w2 - 1) / 2)) / F.sqrt(F.log(w2) / 2)


def kurtosis_score(excess: Column, n: Column) -> Column:
    """Standard normal score of the excess kurtosis of ``n`` normal values (Anscombe and Glynn)."""
    spread = F.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)))
    x = (excess + 6 / (n + 1)) / spread
    skewness = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / skewness * (2 / skewness + F.sqrt(1 + 4 / (skewness * skewness)))
    return (1 - 2 / (9 * a) - F.cbrt((1 - 2 / a) / (1 + x * F.sqrt(2 / (a - 4))))) / F.sqrt(2 / (9 * a))


def normality(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``n``, ``statistic`` and ``p_value`` of the omnibus test for each group of ``keys``.

    A small ``p_value`` speaks against a normal distribution.  Groups with
    fewer than 8 values, or with equal ones only, have no result.
    """
    moments = values.groupBy(*keys).agg(
        F.count(value).cast("int").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"), F.skewness(value).alias("skew"), F.kurtosis(value).alias("excess")
    )
    varied = F.col("high") - F.col("low") > EQUAL * F.greatest(F.abs("low"), F.abs("high"))
    n = F.when((F.col("n") >= LEAST_VALUES) & varied, F.col("n").cast("double"))
    scores = skewness_score(F.col("skew"), n), kurtosis_score(F.col("excess"), n)
    tested = moments.withColumn("statistic", sum(score * score for score in scores))
    return tested.select(*keys, "n", "statistic", F.exp(-F.col("statistic") / 2).alias("p_value"))

"""Pooled-variance two-sample t-test of left against right slice variances.

For each pair and axis the samples are the tested slice variances of the
left and the right series.  With counts ``nL``, ``nR``, means ``mL``, ``mR``
and sample variances ``vL``, ``vR`` (a one-value side adds nothing):

    df = nL + nR - 2
    s2 = ((nL - 1) vL + (nR - 1) vR) / df
    t  = (mL - mR) / sqrt(s2 (1/nL + 1/nR))

and ``p`` is the two-sided Student-t probability of ``t``.  Counts, means
and variances are Spark aggregates; only the p-value, one number per pair
and axis, goes through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridewise.functions.student_t import two_sided_p
from stridewise.operators.samples import AXES

TEST_COLUMNS = [
    "left_recording",
    "right_recording",
    "n_left",
    "n_right",
    "t_stat",
    "df",
    "p_value",
    "status",
]


@F.pandas_udf(T.DoubleType())
def t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student-t probability; NaN where ``t`` or ``df`` is missing."""
    nan = float("nan")
    return pd.Series(two_sided_p(t.to_numpy(dtype="float64", na_value=nan), df.to_numpy(dtype="float64", na_value=nan)))


def series_summary(series: DataFrame, tested: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per filtered series: count, mean and sample variance of its tested slice variances.

    ``series`` lists the filtered series (``scope``, ``recording``, ``axis``);
    a series without tested slices gets ``n = 0``.
    """
    key = [*scope, "recording", "axis"]
    stats = tested.groupBy(*key).agg(
        F.count("variance").cast("int").alias("n"),
        F.avg("variance").alias("mean"),
        F.var_samp("variance").alias("var"),
    )
    return (
        series.select(*key)
        .join(stats, key, "left")
        .select(*key, F.coalesce("n", F.lit(0)).alias("n"), "mean", "var")
    )


def pair_ttest(pairs: DataFrame, summary: DataFrame, scope: Sequence[str], by: str = "pair_no") -> DataFrame:
    """One row per pair and axis with the test result and a status.

    ``status``: ``unpaired`` when a side has no recording; ``too_short`` when a
    side's series of that axis was too short to filter; ``insufficient`` when a
    side has no tested slice, ``df < 1``, or all variances are equal on both
    sides; else ``ok``.  ``t_stat`` and ``p_value`` are set only when ``ok``;
    zero pooled variance with different means gives ``p = 0`` and no ``t``.
    """
    tests = pairs.withColumn("axis", F.explode(F.array(*[F.lit(a) for a in AXES])))

    def side(prefix: str) -> DataFrame:
        return summary.select(
            *scope,
            F.col("recording").alias(f"{prefix}_recording"),
            "axis",
            F.col("n").alias(f"n_{prefix}"),
            F.col("mean").alias(f"m_{prefix}"),
            F.col("var").alias(f"v_{prefix}"),
            F.lit(True).alias(f"has_{prefix}"),
        )

    joined = tests.join(side("left"), [*scope, "left_recording", "axis"], "left").join(
        side("right"), [*scope, "right_recording", "axis"], "left"
    )
    n_l, n_r = F.col("n_left"), F.col("n_right")
    paired = F.col("left_recording").isNotNull() & F.col("right_recording").isNotNull()
    present = F.col("has_left").isNotNull() & F.col("has_right").isNotNull()
    dof = F.when(paired, F.coalesce(n_l, F.lit(0)) + F.coalesce(n_r, F.lit(0)) - 2)
    pooled = F.try_divide(
        (n_l - 1) * F.coalesce("v_left", F.lit(0.0)) + (n_r - 1) * F.coalesce("v_right", F.lit(0.0)),
        F.col("df"),
    )
    status = (
        F.when(~paired, F.lit("unpaired"))
        .when(~present, F.lit("too_short"))
        .when(
            (n_l == 0) | (n_r == 0) | (F.col("df") < 1) | ((F.col("s2") == 0) & (F.col("m_left") == F.col("m_right"))),
            F.lit("insufficient"),
        )
        .otherwise(F.lit("ok"))
    )
    spread = F.sqrt(F.col("s2") * (F.try_divide(F.lit(1.0), n_l) + F.try_divide(F.lit(1.0), n_r)))
    t_raw = F.when(F.col("s2") > 0, F.try_divide(F.col("m_left") - F.col("m_right"), spread))
    ok = F.col("status") == "ok"
    return (
        joined.withColumn("n_left", F.when(F.col("left_recording").isNotNull(), F.coalesce(n_l, F.lit(0))))
        .withColumn("n_right", F.when(F.col("right_recording").isNotNull(), F.coalesce(n_r, F.lit(0))))
        .withColumn("df", dof.cast("int"))
        .withColumn("s2", pooled)
        .withColumn("status", status)
        .withColumn("t_raw", t_raw)
        .withColumn("p_raw", t_pvalue(F.col("t_raw"), F.col("df").cast("double")))
        .select(
            *scope,
            "cohort",
            by,
            "axis",
            "left_recording",
            "right_recording",
            "n_left",
            "n_right",
            F.when(ok, F.col("t_raw")).alias("t_stat"),
            "df",
            F.when(ok, F.when(F.col("s2") > 0, F.col("p_raw")).otherwise(F.lit(0.0))).alias("p_value"),
            "status",
        )
    )

"""Slicing filtered series into 20-sample pieces and measuring their variance.

The analysis looks at the variance of every 20 consecutive filtered values
(two seconds at 10 Hz).  Only the leading slices are analysed: with ``N`` the
longest filtered series of the same axis in the scope (a folder), a series
keeps slices ``0 .. N div 100``.  A slice of one value has no variance; the
last usable slice of each series is then left out of the test.

Variances are aggregated per slice first, over all slices, while the data is
still clustered by recording; only the 20-times smaller slice table meets the
per-scope frame length.  That keeps the join with the frame length (and any
skew of one large folder) off the sample-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_SIZE = 20  # values per slice
FRAME_PER_SLICE = 100  # one leading slice per 100 values of the longest series, plus one
FRAME_COPIES = 16  # parts of a scope that meet its frame length in separate tasks


def slice_stats(filtered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count and sample variance of every slice of every series (all slices).

    ``keys`` identify a series together with ``axis``; ``n_values`` is carried.
    """
    return (
        filtered.withColumn("slice_id", F.floor(F.col("pos") / SLICE_SIZE).cast("int"))
        .groupBy(*keys, "axis", "slice_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n"),
            F.var_samp("value").alias("variance"),
            F.max("n_values").alias("n_values"),
        )
    )


def frame_length(series: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``n_frame``: the longest filtered series per scope and axis.

    Every filtered series counts, with or without a side or cohort.  Filtering
    keeps lengths, so the trimmed series give the same number.
    """
    return series.groupBy(*scope, "axis").agg(F.max("n_values").cast("int").alias("n_frame"))


def last_usable_slice(n_values) -> F.Column:
    """The last slice with at least two values of a series of ``n_values``."""
    return F.floor((n_values - 2) / SLICE_SIZE).cast("int")


def leading_slices(slices: DataFrame, frame: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keeps slices ``slice_id <= n_frame div 100`` and marks the last one the test may use.

    ``last_slice`` is the largest kept slice id with a defined variance.  The
    recordings of a scope are dealt to ``FRAME_COPIES`` parts, each of which
    joins its own copy of the frame length, so a large scope isn't one task.
    The slices are dealt out before the join: left to itself, Spark may
    broadcast the frame lengths and read all slices in one task, or leave
    every task with some slices of every series.  Scopes with a floating-point
    column are left to the join, which would shuffle them a second time.
    """
    part = F.pmod(F.xxhash64("recording"), F.lit(FRAME_COPIES)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(FRAME_COPIES - 1))).alias("_part")
    limit = F.floor(F.col("n_frame") / FRAME_PER_SLICE).cast("int")
    keys = [*scope, "axis", "_part"]
    dealt = slices.withColumn("_part", part)
    if not {"float", "double"} & {kind for _, kind in dealt.select(*keys).dtypes}:
        dealt = dealt.repartition(*keys)
    return (
        dealt.join(frame.select("*", copies), keys)
        .drop("_part")
        .where(F.col("slice_id") <= limit)
        .withColumn("last_slice", F.least(last_usable_slice(F.col("n_values")), limit))
    )


def all_slices(slices: DataFrame) -> DataFrame:
    """Keeps every slice of every series, as for whole-series coverage."""
    return slices.withColumn("last_slice", last_usable_slice(F.col("n_values")))


def tested_slices(sliced: DataFrame) -> DataFrame:
    """Drops undefined variances and then the last remaining slice of each series.

    Positions are contiguous from 0, so the defined variances are exactly the
    slices up to ``last_slice``, and dropping the largest remaining one leaves
    the slices below it.
    """
    return sliced.where(F.col("variance").isNotNull() & (F.col("slice_id") < F.col("last_slice")))

"""Labelling recordings by cohort and side, and pairing left with right.

Within a scope (a folder) and cohort, the i-th left recording is paired with
the i-th right recording, both ranked by key in binary (code point) order.
A missing trial therefore shifts every later pair.  Pairing by trial number
is offered as the alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.operators.ranking import running_sums
from stridewise.sources.catalog import COHORTS

# Recordings of one side that a task may sort.
RANKED_IN_ONE_TASK = 1_000_000


def cohorts_of(recordings: DataFrame) -> DataFrame:
    """One row per recording and cohort label its key contains (none, one or both)."""
    labels = F.array(*[F.when(F.col("recording").contains(c), F.lit(c)) for c in COHORTS])
    return recordings.withColumn("cohort", F.explode(F.filter(labels, lambda c: c.isNotNull())))


def candidates(recordings: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Recordings that take part in pairing, with their cohort.

    ``recordings`` has ``scope``, ``recording``, ``side`` and ``kind``; study
    recordings get a row per cohort in their key, user recordings the cohort
    ``all``.  Recordings without a side are left out.
    """
    with_side = recordings.where(F.col("side").isNotNull())
    study = cohorts_of(with_side.where(F.col("kind") == "study"))
    user = with_side.where(F.col("kind") == "user").withColumn("cohort", F.lit("all"))
    cols = [*scope, "cohort", "side", "recording"]
    return study.select(*cols).unionByName(user.select(*cols))


def pair_by_position(cands: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``pair_no`` i joins the i-th left with the i-th right key of a scope and cohort."""
    ranked = running_sums(cands, [*scope, "cohort", "side"], "recording", {"pair_no": F.lit(1)}, RANKED_IN_ONE_TASK)
    return _join_sides(ranked.withColumn("pair_no", F.col("pair_no").cast("int")), scope, "pair_no")


def trial_number(recording: F.Column) -> F.Column:
    """The integer value of the last run of ASCII digits in a key; null without digits."""
    digits = F.regexp_extract(recording, r"([0-9]+)[^0-9]*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def pair_by_trial(cands: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Pairs left and right keys with the same trial number; the smallest key wins a tie."""
    keyed = cands.withColumn("trial", trial_number(F.col("recording"))).where(F.col("trial").isNotNull())
    first = keyed.groupBy(*scope, "cohort", "side", "trial").agg(F.min("recording").alias("recording"))
    return _join_sides(first, scope, "trial")


def _join_sides(ranked: DataFrame, scope: Sequence[str], by: str) -> DataFrame:
    key = [*scope, "cohort", by]
    left = ranked.where(F.col("side") == "L").select(*key, F.col("recording").alias("left_recording"))
    right = ranked.where(F.col("side") == "R").select(*key, F.col("recording").alias("right_recording"))
    both = F.col("left_recording").isNotNull() & F.col("right_recording").isNotNull()
    return left.join(right, key, "full_outer").withColumn(
        "status", F.when(both, F.lit("paired")).otherwise(F.lit("unpaired"))
    )

"""Control of the share of false alarms among many tests, by a step-up procedure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.session import stored


def adjust(tests: DataFrame, family: str) -> DataFrame:
    """``tests`` with ``adjusted_p``: the share of false alarms if all tests up to this ``p_value`` raise one.

    Each value of ``family`` is adjusted by itself.  Its distinct p-values are
    split into ranges, which are ranked apart and then lifted by the totals
    of the ranges around them, so no task sorts a whole family.  ``tests`` is
    read twice.
    """
    counts = tests.groupBy(family, "p_value").agg(F.count("*").alias("n"))
    # Stored, as a repeated run could draw the limits of the ranges elsewhere.
    ranged = stored(counts.repartitionByRange(family, "p_value").withColumn("range", F.spark_partition_id()), "p-values")
    ranges = Window.partitionBy(family)
    before = ranges.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    later = ranges.orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    inside = Window.partitionBy(family, "range").orderBy("p_value")

    totals = ranged.groupBy(family, "range").agg(F.sum("n").alias("own"))
    totals = totals.select(family, "range", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"), F.sum("own").over(ranges).alias("all"))
    upto = F.col("before") + F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    raised = ranged.join(totals, [family, "range"]).withColumn("raised", F.col("p_value") * (F.col("all") / upto))
    least = raised.groupBy(family, "range").agg(F.min("raised").alias("least"))
    least = least.select(family, "range", F.min("least").over(later).alias("least_later"))
    onwards = F.min("raised").over(inside.rowsBetween(0, Window.unboundedFollowing))
    adjusted = raised.join(least, [family, "range"]).select(family, "p_value", F.least(onwards, "least_later").alias("adjusted_p"))
    return tests.join(adjusted, [family, "p_value"])

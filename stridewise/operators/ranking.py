"""Running sums over ordered groups of any size.

A window over a whole group sorts it in one task, which suits groups up to
some size.  The rows of larger ones are split into ranges of the order first;
each range is summed by itself and then lifted by the totals of the ranges
before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.session import stored

EQUAL = 1e-9  # difference up to which compared values count as equal


def running_sums(rows: DataFrame, group: Sequence[str], order: str, sums: Mapping[str, Column], in_one_task: int = 0) -> DataFrame:
    """``rows`` with each of ``sums`` added up from the group's first row to this one.

    ``order`` is unique within a group, and neither it nor ``group`` is null.
    Groups are left whole if none has more than ``in_one_task`` rows; ``rows``
    is then read twice.  Ranges are stored, as a repeated run could draw their
    limits elsewhere.
    """
    if in_one_task and (rows.groupBy(*group).count().agg(F.max("count")).first()[0] or 0) <= in_one_task:
        upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return rows.select("*", *[F.sum(value).over(upto).alias(name) for name, value in sums.items()])
    ranged = rows.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group, "_range").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    starts = totals.select(*group, "_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    upto = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.select("*", *[F.sum(value).over(upto).alias(name) for name, value in sums.items()])
    lifted = {name: F.col(name) + F.col(f"_{name}") for name in sums}
    return within.join(starts, [*group, "_range"]).withColumns(lifted).select(*rows.columns, *sums)


def shares_below(points: DataFrame, queries: DataFrame, group: Sequence[str], in_one_task: int = 0) -> DataFrame:
    """``queries`` with ``share``: how much of their group's ``points`` has a smaller ``value``, equal ones counting half.

    Both tables have the columns ``group`` and ``value``, without nulls.
    Queries of a group without points are left out.  Points and queries are
    sorted together, so they never meet in pairs.
    """
    value = F.col("value")
    places = F.array(*[F.struct((value + side * EQUAL).alias("at"), F.lit(side).alias("side")) for side in (-1, 1)])
    asked = queries.select(*group, F.explode(places).alias("place"), F.lit(0).alias("n"), F.struct(*queries.columns).alias("query"))
    counted = points.select(*group, F.struct(value.alias("at"), F.lit(0).alias("side")).alias("place"), F.lit(1).alias("n"))
    upto = running_sums(asked.unionByName(counted, allowMissingColumns=True), group, "place", {"before": F.col("n")}, in_one_task)
    before = upto.where("query is not null").groupBy(*group, "query").agg(F.avg("before").alias("before"))
    totals = points.groupBy(*group).agg(F.count("*").alias("all"))
    return before.join(totals, list(group)).select("query.*", (F.col("before") / F.col("all")).alias("share"))

"""Recordings of any sample rate brought to a common time grid.

Between two neighbouring lines of a file lie the ticks of the grid that those
two lines can answer for.  Each axis takes its own nearest valid cells before
and after, so one unreadable cell doesn't cost the other axes anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_HZ = 10
SLOWEST_HZ, FASTEST_HZ = 1, 1000
# Times this many seconds apart count as equal.
SAME_TIME = 1e-9


def resample(lines: DataFrame, rate: Column) -> DataFrame:
    """``file_id``, ``tick`` and the axes at ``tick / 10`` seconds, on straight lines between valid cells.

    ``lines`` has the distinct lines of files: ``file_id``, ``line_no``, the
    axes ``x``, ``y`` and ``z`` and what ``rate`` needs, the file's samples per
    second.  Line n lies at (n - 1) / rate seconds.  Ticks reach from a file's
    first line to its last.  A value is null where an axis has no valid cell on
    one side.  Files with a rate outside 1 to 1000 are left out.
    """
    ordered = Window.partitionBy("file_id").orderBy("line_no")
    later = Window.partitionBy("file_id").orderBy(F.desc("line_no")).rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    slack = SAME_TIME * GRID_HZ
    timed = lines.withColumn("_rate", rate).where(F.col("_rate").between(SLOWEST_HZ, FASTEST_HZ)).withColumn("at", (F.col("line_no") - 1) * GRID_HZ / F.col("_rate"))
    cells = {axis: F.when(F.col(axis).isNotNull(), F.struct("at", F.col(axis).alias("value"))) for axis in "xyz"}
    near = timed.select(
        "file_id",
        F.ceil(F.col("at") - slack).alias("first"),
        F.coalesce(F.ceil(F.lead("at").over(ordered) - slack) - 1, F.floor(F.col("at") + slack)).alias("last"),
        *[F.last(cell, ignorenulls=True).over(upto).alias(f"{axis}_before") for axis, cell in cells.items()],
        *[F.last(cell, ignorenulls=True).over(later).alias(f"{axis}_after") for axis, cell in cells.items()],
    )
    ticks = near.where("first <= last").withColumn("tick", F.explode(F.sequence("first", "last")))

    def value(axis: str) -> Column:
        before, after = F.col(f"{axis}_before"), F.col(f"{axis}_after")
        gone = (F.col("tick") - before["at"]) / (after["at"] - before["at"])
        between = before["value"] + (after["value"] - before["value"]) * gone
        return F.when(F.abs(F.col("tick") - before["at"]) <= slack, before["value"]).otherwise(between).alias(axis)

    return ticks.select("file_id", "tick", *map(value, "xyz"))

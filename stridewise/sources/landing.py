"""Typed reads of landed recording lines.

Every recording is a headerless CSV file of four fields: a wall-clock text
that is never parsed and three accelerations.  The schema is fixed and
positional; nothing is inferred.  Unreadable cells and ``NaN`` become null,
and a header line becomes a row whose three axes are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def as_double(cell: Column) -> Column:
    """A float cell widened to double, with ``NaN`` turned into null."""
    return F.when(~F.isnan(cell), cell.cast("double"))


def read_recordings(accel_rows: DataFrame) -> DataFrame:
    """Every landed line with its file identity and the three axes as doubles.

    One row per input row: repeats are kept and nothing is filtered.
    """
    return accel_rows.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("folder").cast("string").alias("folder"),
        F.col("file_name").cast("string").alias("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("time").cast("string").alias("time"),
        as_double(F.col("x_axis")).alias("x"),
        as_double(F.col("y_axis")).alias("y"),
        as_double(F.col("z_axis")).alias("z"),
    )

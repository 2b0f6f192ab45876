"""From landed lines to per-axis series ready for filtering.

The heavy table is shuffled once, on ``(folder, recording)``.  Every later
step here (dropping repeated deliveries, numbering, head trim, axis split,
gap closing, tail trim) needs only rows of one recording, so Spark reuses
that partitioning and adds no exchange; the low-pass filter groups on a
superset of the same keys.  One recording is one uploaded file (rarely a few
files with the same key), so no group grows with the data set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.functions.butterworth import PAD
from stridewise.sources.landing import as_double

HEAD_TRIM = 80  # samples dropped at the start of a recording (8 s at 10 Hz)
TAIL_TRIM = 80  # values dropped at the end of each axis series
AXES = ("X", "Y", "Z")
LINES_PER_TASK = 250_000  # lines that one task numbers, trims and filters, about
SAMPLE_COLUMNS = ["folder", "recording", "side", "sample_no", "line_no", "time", "x", "y", "z"]


def current_lines(accel_rows: DataFrame, current: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct landed lines of current uploads, with their recording identity.

    ``current`` maps ``file_id`` to ``folder``, ``recording`` and ``side`` (and
    any extra ``keys``, such as a recording version).  Lines of other uploads
    and of unknown file ids drop out in the join.  Rows repeated by a double
    delivery are identical, so one copy per ``(file_id, line_no)`` is kept.
    """
    lines = accel_rows.select(
        "file_id",
        "line_no",
        "time",
        as_double(F.col("x_axis")).alias("x"),
        as_double(F.col("y_axis")).alias("y"),
        as_double(F.col("z_axis")).alias("z"),
    )
    tags = current.select("file_id", "folder", "recording", "side", *keys)
    rec = ["folder", "recording", *keys]
    return by_recording(lines.join(tags, "file_id"), rec).dropDuplicates([*rec, "file_id", "line_no"])


def by_recording(lines: DataFrame, rec: Sequence[str]) -> DataFrame:
    """``lines`` shuffled so that each recording is in one task, which gets about ``LINES_PER_TASK`` at most.

    Left to itself, Spark merges partitions by their compressed size, and these
    lines take many times as much memory once they are sorted.  The lines are
    counted for this, which reads only their ``file_id``.
    """
    tasks = lines.count() // LINES_PER_TASK
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(*rec)
    return lines.repartition(tasks, *rec)


def number_samples(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``sample_no`` from 1 in file order (``file_id``, then ``line_no``) per recording."""
    order = Window.partitionBy("folder", "recording", *keys).orderBy("file_id", "line_no")
    return lines.withColumn("sample_no", F.row_number().over(order))


def samples_table(accel_rows: DataFrame, current: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The typed samples of current recordings, numbered in file order."""
    numbered = number_samples(current_lines(accel_rows, current, keys), keys)
    return numbered.select(
        "folder", "recording", *keys, "side", "sample_no", "file_id", "line_no", "time", "x", "y", "z"
    )


def trim_head(samples: DataFrame, n: int = HEAD_TRIM) -> DataFrame:
    """Drops the first ``n`` samples; header and empty lines count among them."""
    return samples.where(F.col("sample_no") > n)


def split_axes(samples: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per sample and axis, nulls kept; a series is (folder, recording, axis).

    ``inline`` of a three-element array keeps the rows in the stage of the scan,
    so the split adds no exchange.
    """
    cells = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a.lower()).alias("value")) for a in AXES])
    return samples.select("folder", "recording", *keys, "side", "sample_no", F.inline(cells))


def drop_missing(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Drops null values and numbers the rest ``pos`` from 0, per series.

    Also adds ``m``, the number of values the series keeps.
    """
    kept = series.where(F.col("value").isNotNull())
    order = Window.partitionBy("folder", "recording", *keys, "axis").orderBy("sample_no")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return kept.select(
        "*",
        (F.row_number().over(order) - 1).alias("pos"),
        F.count(F.lit(1)).over(whole).cast("int").alias("m"),
    )


def filterable(m: Column, n: int = TAIL_TRIM) -> Column:
    """Whether a series of ``m`` values is long enough to trim and then filter."""
    return m - n > PAD


def trim_tail(series: DataFrame, n: int = TAIL_TRIM) -> DataFrame:
    """Keeps ``pos < m - n`` and drops series too short to filter.

    Adds ``n_values``, the length of the trimmed series.
    """
    return series.where(filterable(F.col("m"), n) & (F.col("pos") < F.col("m") - n)).withColumn(
        "n_values", (F.col("m") - n).cast("int")
    )


def prepared_series(samples: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Head trim, axis split, gap closing and tail trim in one pass."""
    return trim_tail(drop_missing(split_axes(trim_head(samples), keys), keys))


def recording_counts(samples: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per recording: samples, empty samples and the kept value count of each axis."""
    rec = ["folder", "recording", *keys]

    def kept(c: str) -> Column:
        return F.count(F.when(F.col("sample_no") > HEAD_TRIM, F.col(c))).cast("int")

    empty = F.col("x").isNull() & F.col("y").isNull() & F.col("z").isNull()
    return samples.groupBy(*rec).agg(
        F.first("side").alias("side"),
        F.count(F.lit(1)).cast("int").alias("n_samples"),
        F.count(F.when(empty, F.lit(1))).cast("int").alias("n_empty"),
        kept("x").alias("m_x"),
        kept("y").alias("m_y"),
        kept("z").alias("m_z"),
    )


def series_lengths(counts: DataFrame) -> DataFrame:
    """One row per series long enough to filter, with its trimmed length, from :func:`recording_counts`."""
    kept = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(f"m_{a.lower()}").alias("m")) for a in AXES])
    series = counts.select("folder", "recording", "side", F.inline(kept)).where(filterable(F.col("m")))
    return series.select("folder", "recording", "axis", "side", (F.col("m") - TAIL_TRIM).cast("int").alias("n_values"))

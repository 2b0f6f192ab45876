"""Ingest jobs: landed lines to the typed, numbered samples of current recordings.

Each function takes a Spark session and the folder of landing tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.operators import resampling
from stridewise.operators import samples as ops
from stridewise.plans.gait import GaitData
from stridewise.sources import catalog, landing, tables

SERIES_COLUMNS = ["folder", "recording", "axis", "pos", "sample_no", "value"]


def read_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with the fixed four-field schema; NaN and bad cells are null."""
    return landing.read_recordings(tables.accel_rows(spark, root))


def recording_key(spark: SparkSession, root: str) -> DataFrame:
    """The current upload of every file name with its recording key, side and cohort flags."""
    return catalog.recording_key(tables.recording_files(spark, root))


def number_samples(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every current recording numbered from 1 in file order."""
    return GaitData(spark, root).samples.select("folder", "recording", "sample_no", "file_id", "line_no")


def ingest_recordings(spark: SparkSession, root: str) -> DataFrame:
    """The typed samples table of current recordings (see :func:`write_samples`)."""
    return GaitData(spark, root).samples.select(*ops.SAMPLE_COLUMNS)


def resample_to_10hz(spark: SparkSession, root: str) -> DataFrame:
    """Every current upload at 10 samples per second, whatever rate it was recorded at."""
    files = tables.recording_files(spark, root)
    rates = files.select("file_id", F.coalesce("sample_rate_hz", F.lit(10.0)).alias("rate"))
    uploads = catalog.latest_per_name(files).select("file_id", "folder", "file_name")
    lines = landing.read_recordings(tables.accel_rows(spark, root)).select("file_id", "line_no", "x", "y", "z")
    lines = lines.join(uploads.join(rates, "file_id").select("file_id", "rate"), "file_id").dropDuplicates(["file_id", "line_no"])
    return resampling.resample(lines, F.col("rate")).join(uploads, "file_id").select("file_id", "folder", "file_name", "tick", "x", "y", "z")


def write_samples(samples_df: DataFrame, path: str) -> None:
    """Writes a samples table partitioned by folder, replacing an earlier output.

    Only the folders present in ``samples_df`` are replaced (dynamic partition
    overwrite), so a job over some folders leaves the others in place.
    """
    (
        samples_df.select(*ops.SAMPLE_COLUMNS)
        .repartition("folder", "recording")
        .sortWithinPartitions("folder", "recording", "sample_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("folder")
        .parquet(path)
    )


def trim_head(spark: SparkSession, root: str) -> DataFrame:
    """Samples after the first 80 of every recording."""
    return ops.trim_head(GaitData(spark, root).samples).select(*ops.SAMPLE_COLUMNS)


def split_axes(spark: SparkSession, root: str) -> DataFrame:
    """Head-trimmed samples as one row per axis, nulls kept."""
    return ops.split_axes(ops.trim_head(GaitData(spark, root).samples)).select(
        "folder", "recording", "axis", "sample_no", "value"
    )


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Axis series without missing values, renumbered from 0."""
    data = GaitData(spark, root)
    return ops.drop_missing(ops.split_axes(ops.trim_head(data.samples))).select(
        "folder", "recording", "axis", "pos", "sample_no", "value"
    )


def trim_tail(spark: SparkSession, root: str) -> DataFrame:
    """Axis series without their last 80 values; series too short to filter are gone."""
    return GaitData(spark, root).prepared.select(*SERIES_COLUMNS)


def lowpass(spark: SparkSession, root: str) -> DataFrame:
    """Every trimmed axis series after the zero-phase low-pass filter."""
    return GaitData(spark, root).filtered.select("folder", "recording", "axis", "pos", "value")


def recording_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per current recording: the counts that decide whether it can be analysed, and a status."""
    counts = GaitData(spark, root).counts
    status = (
        F.when(F.col("n_samples") <= ops.HEAD_TRIM, F.lit("vanished"))
        .when(
            ~ops.filterable(F.col("m_x")) | ~ops.filterable(F.col("m_y")) | ~ops.filterable(F.col("m_z")),
            F.lit("too_short"),
        )
        .otherwise(F.lit("ok"))
    )
    return counts.select(
        "folder", "recording", "side", "n_samples", "n_empty", "m_x", "m_y", "m_z", status.alias("status")
    )


# Reference SQL of the ingest queries over the landing tables.
READ_RECORDINGS_SQL = """
SELECT file_id, folder, file_name, line_no, time,
       CASE WHEN isnan(x_axis) THEN NULL ELSE CAST(x_axis AS DOUBLE) END AS x,
       CASE WHEN isnan(y_axis) THEN NULL ELSE CAST(y_axis AS DOUBLE) END AS y,
       CASE WHEN isnan(z_axis) THEN NULL ELSE CAST(z_axis AS DOUBLE) END AS z
FROM accel_rows
"""

RECORDING_KEY_SQL = catalog.CURRENT_UPLOADS_SQL

NUMBERED_SAMPLES_SQL = f"""
WITH cur AS ({catalog.CURRENT_UPLOADS_SQL}),
lines AS (
  SELECT file_id, line_no, any_value(time) AS time,
         any_value(x_axis) AS x_axis, any_value(y_axis) AS y_axis, any_value(z_axis) AS z_axis
  FROM accel_rows GROUP BY file_id, line_no
)
SELECT c.folder, c.recording, c.side,
       CAST(row_number() OVER (PARTITION BY c.folder, c.recording ORDER BY l.file_id, l.line_no) AS INTEGER) AS sample_no,
       l.file_id, l.line_no, l.time,
       CASE WHEN isnan(l.x_axis) THEN NULL ELSE CAST(l.x_axis AS DOUBLE) END AS x,
       CASE WHEN isnan(l.y_axis) THEN NULL ELSE CAST(l.y_axis AS DOUBLE) END AS y,
       CASE WHEN isnan(l.z_axis) THEN NULL ELSE CAST(l.z_axis AS DOUBLE) END AS z
FROM lines l JOIN cur c USING (file_id)
"""

NUMBER_SAMPLES_SQL = f"SELECT folder, recording, sample_no, file_id, line_no FROM ({NUMBERED_SAMPLES_SQL})"

INGEST_RECORDINGS_SQL = (
    f"SELECT folder, recording, side, sample_no, line_no, time, x, y, z FROM ({NUMBERED_SAMPLES_SQL})"
)

TRIM_HEAD_SQL = f"{INGEST_RECORDINGS_SQL} WHERE sample_no > 80"

RECORDING_INVENTORY_SQL = f"""
SELECT folder, recording, any_value(side) AS side,
       CAST(count(*) AS INTEGER) AS n_samples,
       CAST(count(*) FILTER (WHERE x IS NULL AND y IS NULL AND z IS NULL) AS INTEGER) AS n_empty,
       CAST(count(x) FILTER (WHERE sample_no > 80) AS INTEGER) AS m_x,
       CAST(count(y) FILTER (WHERE sample_no > 80) AS INTEGER) AS m_y,
       CAST(count(z) FILTER (WHERE sample_no > 80) AS INTEGER) AS m_z,
       CASE WHEN count(*) <= 80 THEN 'vanished'
            WHEN least(count(x) FILTER (WHERE sample_no > 80), count(y) FILTER (WHERE sample_no > 80),
                       count(z) FILTER (WHERE sample_no > 80)) <= 92 THEN 'too_short'
            ELSE 'ok' END AS status
FROM ({NUMBERED_SAMPLES_SQL})
GROUP BY folder, recording
"""

"""The upload catalog: which upload of a file name is current, and its labels.

A file name can be uploaded into a folder more than once; the upload with the
latest ``uploaded_at`` (ties to the larger ``file_id``) is current and its
lines are the recording.  Names are compared byte for byte.

The recording key is the file name without its last extension, kept exactly
as uploaded.  Its first character gives the side (``L`` or ``R``, case
sensitive) and the words ``normal`` / ``injury`` anywhere in it give the
cohorts of a study recording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COHORTS = ("normal", "injury")


def stem(file_name: Column) -> Column:
    """The name up to its last ``.``; the whole name when it has none."""
    ext = F.substring_index(file_name, ".", -1)
    cut = F.substring(file_name, F.lit(1), F.length(file_name) - F.length(ext) - F.lit(1))
    return F.when(F.instr(file_name, ".") > 0, cut).otherwise(file_name)


def side_of(recording: Column) -> Column:
    return F.when(recording.startswith("L"), F.lit("L")).when(recording.startswith("R"), F.lit("R"))


def latest_per_name(uploads: DataFrame) -> DataFrame:
    """The current upload per ``(folder, file_name)`` with the number of uploads of that name.

    An aggregation rather than a window: partial aggregates combine before the
    shuffle, so a name uploaded many times costs one row per task.
    """
    best = F.max(F.struct(F.col("uploaded_at"), F.col("file_id"))).alias("best")
    return (
        uploads.groupBy("folder", "file_name")
        .agg(best, F.count(F.lit(1)).cast("int").alias("n_uploads"))
        .select(
            "folder",
            "file_name",
            F.col("best.file_id").alias("file_id"),
            F.col("best.uploaded_at").alias("uploaded_at"),
            "n_uploads",
        )
    )


def label(current: DataFrame) -> DataFrame:
    """Adds ``recording``, ``side``, ``in_normal`` and ``in_injury`` to uploads."""
    rec = F.col("recording")
    return current.withColumn("recording", stem(F.col("file_name"))).select(
        "*",
        side_of(rec).alias("side"),
        rec.contains("normal").alias("in_normal"),
        rec.contains("injury").alias("in_injury"),
    )


def recording_key(recording_files: DataFrame) -> DataFrame:
    """One row per current upload with its recording key, side and cohort flags."""
    return label(latest_per_name(recording_files)).select(
        "folder", "file_name", "file_id", "uploaded_at", "recording", "side", "in_normal", "in_injury"
    )


# The current upload per file name with its labels, as SQL over the upload catalog.
CURRENT_UPLOADS_SQL = """
SELECT folder, file_name, file_id, uploaded_at, recording,
       CASE WHEN starts_with(recording, 'L') THEN 'L' WHEN starts_with(recording, 'R') THEN 'R' END AS side,
       contains(recording, 'normal') AS in_normal,
       contains(recording, 'injury') AS in_injury
FROM (
  SELECT folder, file_name, file_id, uploaded_at,
         CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '(?s)^(.*)\\.[^.]*$', 1)
              ELSE file_name END AS recording,
         row_number() OVER (PARTITION BY folder, file_name ORDER BY uploaded_at DESC, file_id DESC) AS rn
  FROM recording_files
) WHERE rn = 1
"""

"""The landing tables of the gait-symmetry service, read from Parquet.

``root`` is a folder holding one ``<name>.parquet`` per table:

* ``accel_rows``: one row per landed CSV line of an uploaded recording;
* ``recording_files``: one row per upload of a file;
* ``datasets``: one row per folder (a study or one user);
* ``report_requests``: one row per request for a user's report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = [
    "file_id",
    "folder",
    "file_name",
    "line_no",
    "time",
    "x_axis",
    "y_axis",
    "z_axis",
    "received_at",
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def accel_rows(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "accel_rows")


def recording_files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "recording_files")


def datasets(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "datasets")


def report_requests(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "report_requests")


def folders_of_kind(datasets_df: DataFrame, kind: str) -> DataFrame:
    """Folders whose ``kind`` is exactly ``kind`` (``study`` or ``user``); one row per folder."""
    return datasets_df.where(F.col("kind") == F.lit(kind)).select("folder").distinct()

"""Refresh jobs recompute only the recordings whose lines have landed."""

import os

import pytest
from pyspark.sql import functions as F

from stridewise.plans import detector, ingest
from stridewise.sources import tables
from stridewise.streaming import landing
from tests import gait_fixture as fx


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Tables, and a landing folder whose second file holds the last lines of one recording."""
    root = str(tmp_path_factory.mktemp("tables"))
    fx.write_tables(spark, root, *fx.build_tables())
    rows = tables.accel_rows(spark, root).select(*landing.LANDING_SCHEMA.names)
    users = tables.folders_of_kind(tables.datasets(spark, root), "user")
    file_id = rows.join(users, "folder", "left_semi").agg(F.min("file_id")).first()[0]
    late = (F.col("file_id") == file_id) & (F.col("line_no") > 200)
    for part in (rows.where(~late), rows.where(late)):
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    return root


def refreshed(spark, root, work, job):
    work, table = str(work), os.path.join(work, "table")
    job(spark, f"{root}/landing", tables.recording_files(spark, root), tables.datasets(spark, root), work, table, os.path.join(work, "checkpoint")).awaitTermination()
    return work, landing.read_table(spark, table)


def test_series_of_other_recordings_stay(spark, landed, tmp_path):
    work, found = refreshed(spark, landed, tmp_path, landing.refresh_recordings)
    assert spark.read.parquet(f"{work}/table/keys/batch=1").count() == 1
    expected = ingest.lowpass(spark, landed).withColumnRenamed("value", "whole")
    both = found.join(expected, ["folder", "recording", "axis", "pos"], "full")
    assert both.where("value is null or whole is null or abs(value - whole) > 1e-9").isEmpty()


def test_verdicts_come_from_kept_summaries(spark, landed, tmp_path):
    work, found = refreshed(spark, landed, tmp_path, landing.refresh_detector)
    assert spark.read.parquet(f"{work}/summaries/keys/batch=1").count() == 1
    columns = ["folder", "verdict", "conclusive", "finding_x", "finding_y", "finding_z", "n_lines"]
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, detector.detect_symmetry(spark, landed).select(columns).collect()))

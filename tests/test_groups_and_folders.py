"""Large groups, plain CSV folders as input, and judgements of labelled pairs."""

import csv
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stridewise import jobs
from stridewise.operators.ranking import running_sums
from stridewise.plans import analytics, detector, ingest, quality, study
from stridewise.plans.gait import GaitData
from stridewise.sources import sinks
from tests import gait_fixture as fx


@pytest.fixture(scope="module")
def tables():
    return fx.build_tables()


@pytest.fixture(scope="module")
def root(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    fx.write_tables(spark, path, *tables)
    return path


def test_running_sums_split_a_large_group(spark):
    numbers = random.Random(3)
    rows = [("large", k, numbers.randrange(5)) for k in range(5000)] + [("small", 1, 2), ("small", 0, 1)]
    expected, total = {}, {}
    for group, place, value in sorted(rows):
        total[group] = total.get(group, 0) + value
        expected[group, place] = total[group]
    numbers.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        summed = running_sums(spark.createDataFrame(rows, "g string, place int, v int"), ["g"], "place", {"upto": F.col("v")})
        assert summed.columns == ["g", "place", "v", "upto"]
        assert {(r.g, r.place): r.upto for r in summed.collect()} == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_lengths_without_the_filter_equal_filtered_lengths(spark, root):
    data = GaitData(spark, root)
    columns = ["folder", "recording", "axis", "side", "n_values"]
    assert sorted(map(str, data.lengths.select(columns).collect())) == sorted(map(str, data.series.select(columns).collect()))
    plan = study.frame_length(spark, root)._jdf.queryExecution().toString()
    assert "InArrow" not in plan and "InPandas" not in plan


def _write_csv_folders(tables, kind, path):
    """Current uploads of the fixture's folders of one kind as headerless CSV files."""
    lines, files, folders = tables
    wanted = set(folders[folders.kind == kind].folder)
    current = files.sort_values(["uploaded_at", "file_id"]).drop_duplicates(["folder", "file_name"], keep="last")
    for upload in current[current.folder.isin(wanted)].itertuples():
        own = lines[lines.file_id == upload.file_id].drop_duplicates("line_no").sort_values("line_no")
        if len(own):
            os.makedirs(path / upload.folder, exist_ok=True)
            with open(path / upload.folder / upload.file_name, "w", newline="") as handle:
                cells = [[t, *("" if pd.isna(v) else str(np.float32(v)) for v in axes)] for t, *axes in own[["time", "x_axis", "y_axis", "z_axis"]].itertuples(index=False)]
                csv.writer(handle).writerows(cells)


def test_study_runs_from_csv_files_to_pvalue_files(spark, root, tables, tmp_path):
    _write_csv_folders(tables, "study", tmp_path / "in")
    jobs.run_cohort_study(spark, str(tmp_path / "in"), str(tmp_path / "out"), csv=True)
    expected = study.pvalue_table(spark, root).where("folder = 'study_s'").orderBy("pair_no").toPandas()[sinks.PVALUE_COLUMNS]
    actual = pd.concat(pd.read_csv(f) for f in (tmp_path / "out" / "folder=study_s").glob("*.csv"))
    np.testing.assert_allclose(actual.to_numpy(float), expected.to_numpy(float), rtol=1e-9)


def test_detector_runs_from_csv_files_to_reports(spark, root, tables, tmp_path):
    _write_csv_folders(tables, "user", tmp_path / "in")
    jobs.run_detector(spark, str(tmp_path / "in"), str(tmp_path / "out"), csv=True)
    written = {r.folder: r for r in spark.read.parquet(str(tmp_path / "out" / "verdicts")).collect()}
    expected = {r.folder: r for r in detector.detect_symmetry(spark, root).collect()}
    assert written
    for folder, row in written.items():
        assert row.verdict == expected[folder].verdict and row.finding_x == expected[folder].finding_x
        with open(sinks.report_file(str(tmp_path / "out" / "reports"), folder), encoding="utf-8") as handle:
            assert row.verdict in handle.read()


def test_update_and_quality_jobs_keep_their_tables(spark, root, tmp_path):
    for _ in range(2):
        jobs.run_update(spark, root, str(tmp_path / "kept"))
        jobs.run_quality(spark, root, str(tmp_path / "quality"))
    tables = {
        "samples": (jobs.incremental(spark, str(tmp_path / "kept")).current(), ingest.ingest_recordings(spark, root)),
        "uploads": (spark.read.parquet(str(tmp_path / "quality" / "current_uploads")), quality.upload_upsert(spark, root)),
        "quarantine": (spark.read.parquet(str(tmp_path / "quality" / "quarantine")), quality.quarantine_rows(spark, root)),
    }
    for name, (stored, expected) in tables.items():
        stored = stored.select(expected.columns)
        assert expected.count() == stored.count() > 0, name
        assert stored.exceptAll(expected).isEmpty(), name


def test_reports_stay_below_the_output_folder(spark, tmp_path):
    reports = spark.createDataFrame([("../../up", "a"), ("50%/x", "b")], "folder string, report string")
    sinks.write_report_files(reports, str(tmp_path / "out"))
    assert sorted(os.listdir(tmp_path)) == ["out"]
    assert sorted(os.listdir(tmp_path / "out")) == ["folder=..%2F..%2Fup", "folder=50%25%2Fx"]


def test_verdicts_on_labelled_pairs(spark):
    passing, failing = {"X": 0.06, "Y": 0.02, "Z": 0.001}, {"X": 0.05, "Y": 0.02, "Z": 0.001}
    pairs = [("a", "injury", 1, failing, "ok"), ("a", "injury", 2, passing, "ok"), ("a", "normal", 1, passing, "ok")]
    pairs += [("a", "normal", 2, failing | {"Z": None}, "insufficient"), ("a", "normal", 3, dict.fromkeys("XYZ"), "unpaired"), ("b", "normal", 1, failing, "ok")]
    rows = [(folder, cohort, no, axis, p, status) for folder, cohort, no, values, status in pairs for axis, p in values.items()]
    tests = spark.createDataFrame(rows, "folder string, cohort string, pair_no int, axis string, p_value double, status string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in study.validate_verdicts(tests).collect()}
    assert found == {("folder", "a"): (1, 1, 1, 0, 1, 0.5, 1.0), ("folder", "b"): (0, 0, 0, 1, 0, None, 0.0), ("all", ""): (1, 1, 1, 1, 1, 0.5, 0.5)}
    assert [tuple(r) for r in study.validate_verdicts(tests.limit(0)).collect()] == [("all", "", 0, 0, 0, 0, 0, None, None)]


def test_classifier_is_judged_on_unseen_pairs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = analytics.cohort_classifier(spark, root).toPandas()
    pairs = study.pair_recordings(spark, root).where("status = 'paired'").toPandas()
    split = rows.set_index(["folder", "recording"])["split"].to_dict()
    both = [(split.get((p.folder, p.left_recording)), split.get((p.folder, p.right_recording))) for p in pairs.itertuples()]
    assert all(left == right for left, right in both if left and right)
    held_out = rows[rows.split == "test"]
    assert (held_out.predicted == held_out.cohort).mean() > held_out.cohort.value_counts(normalize=True).max()

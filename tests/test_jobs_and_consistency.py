"""Writers, incremental ingest and agreements between related queries."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from stridewise import jobs
from stridewise.plans import analytics, detector, history, ingest, study
from stridewise.sources import sinks
from stridewise.streaming.incremental import IncrementalIngest, run_increments, upload_watermarks
from tests import gait_fixture as fx


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    fx.write_tables(spark, path, *fx.build_tables())
    return path


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_pvalue_files_have_header_pair_order_and_empty_nulls(spark, root, tmp_path):
    out = str(tmp_path / "pvalues")
    jobs.run_cohort_study(spark, root, out)
    table = study.pvalue_table(spark, root).where(F.col("folder") == "study_s").orderBy("pair_no").collect()
    files = [f for f in os.listdir(os.path.join(out, "folder=study_s")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, "folder=study_s", files[0]), newline="") as handle:
        lines = list(csv.reader(handle))
    assert lines[0] == sinks.PVALUE_COLUMNS
    assert len(lines) == len(table) + 1
    for row, line in zip(table, lines[1:]):
        for col, cell in zip(sinks.PVALUE_COLUMNS, line):
            if row[col] is None:
                assert cell == ""
            else:
                assert float(cell) == pytest.approx(row[col], rel=1e-12)
    # A re-run replaces the earlier file.
    jobs.run_cohort_study(spark, root, out)
    assert len([f for f in os.listdir(os.path.join(out, "folder=study_s")) if f.endswith(".csv")]) == 1


def test_report_files_hold_exactly_the_report(spark, root, tmp_path):
    out = str(tmp_path / "detector")
    jobs.run_detector(spark, root, out)
    jobs.run_detector(spark, root, out)
    reports = detector.report_documents(spark, root).collect()
    assert reports
    for row in reports:
        with open(sinks.report_file(os.path.join(out, "reports"), row["folder"]), encoding="utf-8") as handle:
            text = handle.read()
        assert text == row["report"]
        assert not text.endswith("\n")
        assert row["n_lines"] == len(text.split("\n")) and row["n_lines"] in (4, 9)
    verdicts = spark.read.parquet(os.path.join(out, "verdicts"))
    assert verdicts.count() == detector.detect_symmetry(spark, root).count()


def test_report_lines_carry_verdict_and_findings(spark, root):
    lines = detector.report_lines(spark, root).toPandas()
    wide = detector.detect_symmetry(spark, root).toPandas().set_index("folder")
    for folder, group in lines.groupby("folder"):
        group = group.sort_values("line_no")
        verdict = wide.loc[folder, "verdict"]
        assert verdict in group[group.code == "result"].text.iloc[0]
        if verdict == "Asymmetry":
            assert list(group.code) == ["title", "result", "notice", "axis_x", "axis_y", "axis_z", "causes", "advice", "closing"]
            for axis in "xyz":
                finding = wide.loc[folder, f"finding_{axis}"]
                text = group[group.code == f"axis_{axis}"].text.iloc[0]
                assert finding in text
                assert all(other not in text for other in ("symmetric", "left", "right") if other != finding)
        else:
            assert list(group.code) == ["title", "result", "reassurance", "closing"]


def test_incremental_ingest_equals_whole_ingest_across_restarts(spark, root, tmp_path):
    accel = spark.read.parquet(f"{root}/accel_rows.parquet")
    files = spark.read.parquet(f"{root}/recording_files.parquet")
    out, state = str(tmp_path / "samples"), str(tmp_path / "state")
    marks = upload_watermarks(files, 4)
    # A first job stops after two increments; a new one picks up from the committed state.
    first = IncrementalIngest(spark, out, state)
    for upto in marks[:2]:
        first.run(accel, files, upto)
    resumed = IncrementalIngest(spark, out, state)
    assert not resumed.run(accel, files, marks[0])
    result = run_increments(resumed, accel, files, marks)
    assert _rows(result) == _rows(ingest.ingest_recordings(spark, root))


def test_last_history_entry_equals_the_detector(spark, root):
    hist = history.symmetry_history(spark, root).toPandas()
    last = hist.sort_values("upload_rank").groupby("folder").tail(1).set_index("folder")
    now = detector.detect_symmetry(spark, root).toPandas().set_index("folder")
    for folder, row in last.iterrows():
        for col in ("verdict", "conclusive", "finding_x", "finding_y", "finding_z"):
            assert row[col] == now.loc[folder, col], (folder, col)


def test_requests_before_any_upload_have_no_data(spark, root, tmp_path):
    import pandas as pd

    requests = pd.DataFrame(
        [(1, 1, fx.T0.replace(year=2025)), (2, 1, fx.T0.replace(year=2027)), (3, 6, fx.T0), (4, 99, fx.T0)],
        columns=["request_id", "dataset_id", "requested_at"],
    )
    requests["channel"] = "app"
    spark.createDataFrame(requests).write.mode("overwrite").parquet(f"{root}/report_requests.parquet")
    answers = {r["request_id"]: r for r in history.report_requests_as_of(spark, root).collect()}
    assert answers[1]["status"] == "no_data" and answers[1]["verdict"] == "Asymmetry" and not answers[1]["conclusive"]
    assert answers[2]["status"] == "ok"
    now = detector.detect_symmetry(spark, root).where(F.col("folder") == "user_a").first()
    assert answers[2]["verdict"] == now["verdict"] and answers[2]["finding_x"] == now["finding_x"]
    assert answers[3]["status"] == "not_user" and answers[3]["verdict"] is None
    assert answers[4]["status"] == "unknown_dataset"


def test_cutoff_sweep_at_default_cutoffs_equals_summary(spark, root):
    sweep = analytics.cutoff_sweep(spark, root)
    summary = study.cohort_pvalue_summary(spark, root)
    for axis, cutoff in (("Y", 0.7), ("Z", 0.9)):
        got = _rows(sweep.where((F.col("axis") == axis) & (F.col("cutoff") == cutoff)), ["folder", "cohort", "n_tested", "n_significant"])
        want = _rows(summary.where(F.col("axis") == axis), ["folder", "cohort", "n_tested", "n_significant"])
        assert got == want


def test_incremental_ingest_takes_uploads_after_a_full_run(spark, data_dir):
    from datetime import datetime

    from pyspark.sql import functions as F

    from stridewise.session import scratch_path
    from stridewise.sources import tables
    from stridewise.streaming.incremental import IncrementalIngest

    root = f"{data_dir}/sf0.001"
    lines, files = tables.accel_rows(spark, root), tables.recording_files(spark, root)
    early = datetime(2026, 6, 1)
    base = scratch_path(spark, "later-uploads")
    table = IncrementalIngest(spark, f"{base}/samples", f"{base}/state")
    assert table.run(lines.where(F.col("received_at") <= F.lit(early)), files.where(F.col("uploaded_at") <= F.lit(early)), None)
    before = table.current().count()
    assert table.run(lines, files, None)
    whole = IncrementalIngest(spark, f"{base}/samples-at-once", f"{base}/state-at-once")
    whole.run(lines, files, None)
    assert before < table.current().count()
    assert table.current().exceptAll(whole.current()).isEmpty() and whole.current().exceptAll(table.current()).isEmpty()
    assert not table.run(lines, files, None)

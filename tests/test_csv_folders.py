"""Folders of CSV files as input: names, empty folders and odd lines."""

import os

import pytest

from stridewise import jobs
from stridewise.sources import csv_folders, sinks

NAMES = ["L_a+b.csv", "_hidden.csv", ".dot.csv", "R 50%.CSV", "R_é %41.csv", "empty.csv"]


@pytest.fixture
def recordings(tmp_path):
    """Made-up recordings under names that file sources often skip or change."""
    for folder in ("user+one", "_user two", "nothing"):
        os.makedirs(tmp_path / "in" / folder / "inner")
    for folder in ("user+one", "_user two"):
        for name in NAMES:
            text = "" if name == "empty.csv" else 'time,x,y,z\n,,,\n\n"1,5",1.1,abc,NaN\r\n00:01,2,3\n00:02,4,5,6,7'
            (tmp_path / "in" / folder / name).write_text(text, newline="")
    (tmp_path / "in" / "stray.csv").write_text("1,2,3,4\n")
    return str(tmp_path / "in")


def test_every_file_and_line_counts_under_its_own_name(spark, recordings, monkeypatch):
    monkeypatch.setattr(csv_folders, "LINES_AT_ONCE", 4)
    lines, uploads, folders = csv_folders.csv_tables(spark, recordings, "user")
    assert {r.folder for r in folders.collect()} == {"user+one", "_user two", "nothing"}
    assert {(r.folder, r.file_name) for r in uploads.collect()} == {(folder, name) for folder in ("user+one", "_user two") for name in NAMES}
    rows = sorted((r for r in lines.collect() if (r.folder, r.file_name) == ("user+one", "_hidden.csv")), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5, 6] and lines.count() == 6 * 10
    assert [r.time for r in rows] == ["time", "", "", "1,5", "00:01", "00:02"]
    assert [r.x_axis for r in rows] == [None, None, None, pytest.approx(1.1), 2, 4]
    assert [r.y_axis for r in rows] == [None, None, None, None, 3, 5]


def test_later_runs_replace_output_and_empty_folders_get_theirs(spark, recordings, tmp_path):
    out = str(tmp_path / "out")
    verdicts = jobs.run_detector(spark, recordings, out, csv=True).collect()
    assert {(r.folder, r.verdict, r.conclusive) for r in verdicts} == {(f, "Asymmetry", False) for f in ("user+one", "_user two", "nothing")}
    assert all(os.path.exists(sinks.report_file(os.path.join(out, "reports"), r.folder)) for r in verdicts)
    stale = tmp_path / "study" / "folder=nothing" / "p-values.csv"
    os.makedirs(stale.parent)
    stale.write_text("from an earlier run")
    assert jobs.run_cohort_study(spark, recordings, str(tmp_path / "study"), csv=True).count() == 0
    assert stale.read_text() == ",".join(sinks.PVALUE_COLUMNS) + "\n"


def test_files_with_one_key_join_in_the_order_of_their_names(spark, tmp_path):
    from stridewise.plans.gait import GaitData

    os.makedirs(tmp_path / "user")
    for name, value in (("L_1.txt", 3), ("L_1.CSV", 1), ("L_1.csv", 2)):
        (tmp_path / "user" / name).write_text(f",{value},0,0\n" * 2)
    rows = GaitData.from_csv(spark, str(tmp_path), "user").samples.orderBy("sample_no").collect()
    assert [(r.recording, r.sample_no, r.x) for r in rows] == [("L_1", i + 1, x) for i, x in enumerate([1, 1, 2, 2, 3, 3])]

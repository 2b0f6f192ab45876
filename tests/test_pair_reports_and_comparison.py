"""Reports of single pairs, comparison with the study and the test of normality against direct evaluations."""

import math

import numpy as np
import pytest

from stridewise.operators.normality import normality
from stridewise.operators.ranking import shares_below
from stridewise.plans import detector, study
from tests import gait_fixture as fx


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    fx.write_tables(spark, folder, *fx.build_tables())
    return folder


@pytest.fixture(scope="module")
def direct():
    return fx.pair_tests(*fx.build_tables())


def test_pair_reports(spark, root, direct):
    tests, slices = direct
    tests = tests[(tests.cohort == "all") & (tests.status != "unpaired")]
    reports = {}
    for row in detector.pair_report_lines(spark, root).collect():
        reports.setdefault((row.folder, row.pair_no), []).append(row)
    p_values = {(r.folder, r.pair_no, r.axis): None if r.p_value is None or math.isnan(r.p_value) else r.p_value for r in tests.itertuples()}
    assert reports.keys() == {key[:2] for key in p_values}
    for (folder, pair_no), lines in reports.items():
        own = {axis: p_values[folder, pair_no, axis] for axis in "XYZ"}
        symmetric = all(p is not None and p > fx.VERDICT_ALPHA[axis] for axis, p in own.items())
        drives = any(
            p is None or not any(q is None or q > fx.VERDICT_ALPHA[axis] for key, q in p_values.items() if (key[0], key[2]) == (folder, axis))
            for axis, p in own.items()
        )
        assert sorted(line.line_no for line in lines) == list(range(1, 5 if symmetric else 10))
        assert {(line.verdict, line.drives_verdict) for line in lines} == {("Symmetry" if symmetric else "Asymmetry", drives)}
        for line in lines:
            if not line.code.startswith("axis_"):
                assert line.finding is None
                continue
            axis = line.code[-1].upper()
            left, right = (sum(s[2] or 0 for s in slices.get((folder, recording, axis), [])) for recording in (line.left_recording, line.right_recording))
            passed = own[axis] is not None and own[axis] > fx.FINDING_ALPHA[axis]
            assert line.finding == ("symmetric" if passed else "left" if left > right else "right") and line.finding in line.text


def test_people_are_ranked_among_study_pairs(spark, root, direct):
    tests, slices = direct
    own = {}
    for r in tests[tests.status == "ok"].itertuples():
        left, right = (np.mean(fx.tested_values(slices[r.folder, recording, r.axis])) for recording in (r.left_recording, r.right_recording))
        own.setdefault((r.folder if r.cohort == "all" else r.cohort, r.axis), []).append(abs(left - right) / (left + right))
    found = study.compare_with_study(spark, root).collect()
    people = ["user_a", "user_b", "user_c", "user_d", "user_empty", "user_f"]
    assert sorted((r.folder, r.axis) for r in found) == [(folder, axis) for folder in people for axis in "XYZ"]
    for r in found:
        pairs = own.get((r.folder, r.axis), [])
        assert r.n_pairs == len(pairs)
        if not pairs:
            assert (r.imbalance, r.above_normal, r.above_injury) == (None, None, None)
            continue
        assert r.imbalance == pytest.approx(np.mean(pairs), abs=1e-9)
        for cohort in ("normal", "injury"):
            assert r[f"above_{cohort}"] == pytest.approx(np.mean([x < np.mean(pairs) for x in own[cohort, r.axis]]))


@pytest.mark.parametrize("in_one_task", [0, 1000])
def test_equal_values_count_half(spark, in_one_task):
    draw = np.random.default_rng(4)
    points = {"a": [*draw.integers(0, 20, 200) / 10.0, 0.5 + 5e-10], "b": [1.0]}
    queries = {"a": [*np.arange(-1, 22) / 10.0, 0.33], "b": [1.0, 2.0], "c": [1.0]}
    tables = [spark.createDataFrame([(g, float(v)) for g, own in t.items() for v in own], "kind string, value double") for t in (points, queries)]
    found = {(r.kind, r.value): r.share for r in shares_below(*tables, ["kind"], in_one_task).collect()}
    assert len(found) == len(queries["a"]) + len(queries["b"])
    for (kind, value), share in found.items():
        own = np.array(points[kind])
        equal = np.abs(own - value) <= 1e-9
        assert share == pytest.approx(((own < value) & ~equal).mean() + equal.mean() / 2)


def test_normality_has_its_known_values(spark):
    squares = [float(i * i) for i in range(1, 11)]
    groups = {"squares": squares, "scaled": [v * 1e-6 for v in reversed(squares)], "few": squares[:7], "equal": [0.1] * 9, "even": [float(i) for i in range(9)]}
    table = spark.createDataFrame([(name, v) for name, own in groups.items() for v in own], "name string, v double")
    found = {r.name: r for r in normality(table, ["name"], "v").collect()}
    for name in ("squares", "scaled"):
        assert found[name][1:] == (10, pytest.approx(1.239040886, abs=1e-8), pytest.approx(0.538202475, abs=1e-8))
    assert found["few"][1:] == (7, None, None) and found["equal"][1:] == (9, None, None)
    assert 0 < found["even"].p_value <= 1


def test_normality_covers_series_with_a_side(spark, root, direct):
    found = {tuple(r[:3]): r.n for r in study.variance_normality(spark, root).collect()}
    values = {key: len(fx.tested_values(rows)) for key, rows in direct[1].items() if fx.side_of(key[1])}
    assert found == {key: n for key, n in values.items() if n}

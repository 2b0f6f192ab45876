"""The Spark jobs against a direct pandas evaluation of small, awkward tables."""

import math

import pandas as pd
import pytest

from stridewise.plans import detector, ingest, study
from tests import gait_fixture as fx


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    accel, catalog, datasets = fx.build_tables()
    fx.write_tables(spark, root, accel, catalog, datasets)
    return root, accel, catalog, datasets


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, str) or isinstance(b, str) or isinstance(a, bool):
        return a == b
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)


def _compare(actual: pd.DataFrame, expected: pd.DataFrame, key):
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    for col in expected.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x = None if (x is pd.NA) else x
            assert _close(x, y), (col, a.loc[i, key].tolist(), x, y)


def test_pair_tests_match_direct_evaluation(spark, tables):
    root, accel, catalog, datasets = tables
    expected, _ = fx.pair_tests(accel, catalog, datasets)
    actual = study.pair_ttest(spark, root).toPandas()
    _compare(actual, expected, ["folder", "cohort", "pair_no", "axis"])
    statuses = set(actual.status)
    assert {"ok", "unpaired", "too_short", "insufficient"} <= statuses


def test_full_coverage_matches_direct_evaluation(spark, tables):
    root, accel, catalog, datasets = tables
    expected, _ = fx.pair_tests(accel, catalog, datasets, full=True)
    actual = study.slices_full_coverage(spark, root).toPandas()
    _compare(actual, expected, ["folder", "cohort", "pair_no", "axis"])


def test_detector_matches_direct_evaluation(spark, tables):
    root, accel, catalog, datasets = tables
    expected = fx.detect(accel, catalog, datasets)
    actual = detector.detect_symmetry(spark, root).toPandas()
    _compare(actual.drop(columns=["n_lines"]), expected, ["folder"])
    by_folder = actual.set_index("folder")
    assert by_folder.loc["user_b", "verdict"] == "Asymmetry"
    assert by_folder.loc["user_b", "finding_x"] == "left"
    assert by_folder.loc["user_c", "verdict"] == "Symmetry"
    assert not by_folder.loc["user_d", "conclusive"]
    assert not by_folder.loc["user_empty", "conclusive"]
    assert "user_e" not in by_folder.index


def test_lowpass_matches_recursive_filter(spark, tables):
    root, accel, catalog, _ = tables
    series = fx.filtered_series(fx.recordings(accel, catalog))
    rows = ingest.lowpass(spark, root).toPandas()
    assert len(rows) == sum(len(v) for v in series.values())
    for (folder, rec, axis), values in series.items():
        got = rows[(rows.folder == folder) & (rows.recording == rec) & (rows.axis == axis)].sort_values("pos")
        assert got.pos.tolist() == list(range(len(values)))
        for x, y in zip(got.value, values):
            assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)


def test_chunked_filter_equals_whole_series(spark, tables):
    from stridewise.operators import filtering
    from stridewise.plans.gait import GaitData

    root = tables[0]
    data = GaitData(spark, root)
    whole = data.filtered.select("folder", "recording", "axis", "pos", "value")
    small = filtering.lowpass(data.prepared, chunk_size=64).select("folder", "recording", "axis", "pos", "value")
    joined = whole.join(small.withColumnRenamed("value", "chunked"), ["folder", "recording", "axis", "pos"], "full_outer")
    worst = joined.selectExpr("max(abs(value - chunked)) AS d", "count_if(value IS NULL OR chunked IS NULL) AS missing").first()
    assert worst["missing"] == 0
    assert worst["d"] < 1e-12


def test_pvalue_table_keeps_uneven_cohorts(spark, tables):
    root = tables[0]
    table = study.pvalue_table(spark, root).toPandas().set_index("pair_no")
    assert sorted(table.index) == [1, 2, 3]
    # Two normal pairs (keys 001, 002 with the double-cohort key sorting after them) and one injury pair.
    assert table.loc[1, "injury_X"] is not None
    assert pd.isna(table.loc[3, "injury_X"])


def test_recording_inventory_statuses(spark, tables):
    root = tables[0]
    inv = ingest.recording_inventory(spark, root).toPandas().set_index(["folder", "recording"])
    assert inv.loc[("user_d", "R_sensor_01"), "status"] == "vanished"
    assert inv.loc[("user_d", "L_sensor_02"), "status"] == "too_short"
    assert inv.loc[("user_a", "R_sensor_01"), "n_empty"] == 1
    assert inv.loc[("user_a", "R_sensor_02"), "n_samples"] == 610
    assert ("user_a", "L_sensor_09") not in inv.index

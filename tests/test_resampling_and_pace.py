"""Resampling, pace, the contrast of cohorts and ranking against direct evaluations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridewise.functions.student_t import two_sided_p
from stridewise.operators import pairing
from stridewise.operators.pace import strongest_frequency
from stridewise.operators.ranking import running_sums
from stridewise.operators.resampling import resample
from stridewise.plans import ingest, study
from tests import gait_fixture as fx


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root, made = str(tmp_path_factory.mktemp("tables")), fx.build_tables()
    fx.write_tables(spark, root, *made)
    return root, *made


def direct_ticks(lines, rate):
    """Every tick from the first to the last line, with each axis between its nearest valid cells."""
    at = {n: (n - 1) / rate for n, *_ in lines}
    found = {}
    for tick in range(math.ceil(10 * min(at.values()) - 1e-8), math.floor(10 * max(at.values()) + 1e-8) + 1):
        values = []
        for axis in (1, 2, 3):
            valid = sorted((at[row[0]], row[axis]) for row in lines if row[axis] is not None)
            before = [p for p in valid if p[0] <= tick / 10 + 1e-9][-1:]
            after = [p for p in valid if p[0] >= tick / 10 - 1e-9][:1]
            if not before or not after:
                values.append(None)
            elif after[0][0] - before[0][0] < 1e-9:
                values.append(before[0][1])
            else:
                (t0, v0), (t1, v1) = before[0], after[0]
                values.append(v0 + (v1 - v0) * (tick / 10 - t0) / (t1 - t0))
        found[tick] = values
    return found


@pytest.mark.parametrize("rate", [10.0, 12.5, 7.0, 100.0, 1.0, 0.5])
def test_resampling_equals_interpolation(spark, rate):
    draw = np.random.default_rng(9)
    lines = [(n, *(None if draw.random() < 0.3 else float(draw.normal()) for _ in "xyz")) for n in range(3, 60) if draw.random() < 0.8]
    table = spark.createDataFrame([(1, *row, rate) for row in lines] + [(2, 5, 1.0, None, 2.0, rate)], "file_id long, line_no long, x double, y double, z double, rate double")
    found = {(r.file_id, r.tick): [r.x, r.y, r.z] for r in resample(table, F.col("rate")).collect()}
    expected = {} if rate < 1 else {(1, t): v for t, v in direct_ticks(lines, rate).items()} | {(2, t): v for t, v in direct_ticks([(5, 1.0, None, 2.0)], rate).items()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == [None if v is None else pytest.approx(v, abs=1e-9) for v in values], key


def test_ten_hertz_files_keep_their_valid_cells(spark, tables):
    root = tables[0]
    ticks = ingest.resample_to_10hz(spark, root)
    kept = ingest.read_recordings(spark, root).distinct().join(ticks.withColumn("line_no", F.col("tick") + 1).select("file_id", "line_no", F.col("x").alias("at_tick")), ["file_id", "line_no"])
    assert kept.where("x is not null").count() > 5000 and kept.where("x is not null and x != at_tick").isEmpty()


def test_strongest_frequency_equals_the_definition():
    draw = np.random.default_rng(10)
    for m in (2, 3, 13, 200, 211):
        values = draw.normal(size=m) + 3 * np.sin(np.arange(m) * 1.1)
        power = [abs(np.sum((values - values.mean()) * np.exp(-2j * np.pi * np.arange(m) * k / m))) ** 2 for k in range(1, m // 2 + 1)]
        assert strongest_frequency(values) == 1 + int(np.argmax(power)) == strongest_frequency(5 - 2 * values)
    assert strongest_frequency(np.full(20, 0.1)) is None
    # Two equally strong waves: the slower one counts.
    turn = 2 * np.pi * np.arange(60) / 60
    assert strongest_frequency(np.sin(12 * turn) + np.cos(5 * turn)) == 5


def test_pace_of_pairs(spark, tables):
    root = tables[0]
    found = study.pair_pace(spark, root).collect()
    pairs = study.pair_recordings(spark, root).where("status = 'paired'").collect()
    assert sorted(r[:3] for r in found) == sorted(r[:3] for r in pairs)
    series = ingest.trim_tail(spark, root).where("axis = 'X'").toPandas()
    paces = {key: 600 * strongest_frequency(own.sort_values("pos").value.to_numpy()) / len(own) for key, own in series.groupby(["folder", "recording"])}
    for row in found:
        left, right = paces.get((row.folder, row.left_recording)), paces.get((row.folder, row.right_recording))
        assert (row.left_pace, row.right_pace) == (left, right)
        assert row.pace_ratio == (None if None in (left, right) else pytest.approx(max(left, right) / min(left, right)))


def test_contrast_of_cohorts(spark):
    # Mean slice variances of left and right feet, made up so that injured people are less even.
    means = {"normal": [(1.0, 1.1), (2.0, 1.9), (3.0, 3.2)], "injury": [(1.0, 2.0), (5.0, 2.0)]}
    pairs = [("s", c, f"L{c}{i}", f"R{c}{i}", "X", "ok") for c, own in means.items() for i in range(len(own))]
    pairs += [("s", "normal", "Lnormal0", "Rnormal0", "Y", "ok"), ("s", "injury", "L9", None, "X", "unpaired")]
    summary = [("s", f"{side}{c}{i}", axis, both[k]) for c, own in means.items() for i, both in enumerate(own) for k, side in enumerate("LR") for axis in "XY"]
    tests = spark.createDataFrame(pairs, "folder string, cohort string, left_recording string, right_recording string, axis string, status string")
    found = {r.axis: r for r in study.contrast(tests, spark.createDataFrame(summary, "folder string, recording string, axis string, mean double")).collect()}
    normal, injury = (np.array([abs(a - b) / (a + b) for a, b in means[c]]) for c in ("normal", "injury"))
    pooled = (2 * normal.var(ddof=1) + injury.var(ddof=1)) / 3
    t = (normal.mean() - injury.mean()) / math.sqrt(pooled * (1 / 3 + 1 / 2))
    row = found["X"]
    assert (row.n_normal, row.n_injury, row.df) == (3, 2, 3) and row.t_stat < 0
    assert (row.mean_normal, row.mean_injury, row.t_stat) == tuple(map(pytest.approx, (normal.mean(), injury.mean(), t)))
    assert row.p_value == pytest.approx(float(two_sided_p(np.array([t]), np.array([3.0]))[0]))
    row = found["Y"]
    assert (row.n_normal, row.n_injury, row.df, row.mean_injury, row.t_stat, row.p_value) == (1, 0, -1, None, None, None)


def test_large_and_small_groups_are_ranked_alike(spark, monkeypatch, tables):
    rows = spark.createDataFrame([(g, f"r{(i * 7919) % 1000:03d}") for g, n in (("a", 500), ("b", 3)) for i in range(n)], "side string, recording string")
    whole, split = (running_sums(rows, ["side"], "recording", {"no": F.lit(1)}, most).orderBy("side", "recording").collect() for most in (500, 499))
    assert whole == split and [r.no for r in whole] == [*range(1, 501), 1, 2, 3]
    found = study.pair_recordings(spark, tables[0]).orderBy("folder", "cohort", "pair_no").collect()
    monkeypatch.setattr(pairing, "RANKED_IN_ONE_TASK", 1)
    assert found == study.pair_recordings(spark, tables[0]).orderBy("folder", "cohort", "pair_no").collect()

"""Strides, changes of gait, lags between feet and adjusted p-values against direct evaluations."""

import math
from itertools import combinations

import numpy as np
import pytest

from stridewise.operators import discoveries
from stridewise.operators.changes import run_starts
from stridewise.operators.lag import best_lag
from stridewise.plans import study
from tests import gait_fixture as fx


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    fx.write_tables(spark, folder, *fx.build_tables())
    return folder


def direct_starts(values):
    """The best of all ways to cut ``values``."""
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0
    ways = []
    for k in range(n):
        for inner in combinations(range(1, n), k):
            cuts = [0, *inner, n]
            ways.append((sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, cuts[1:])), k, [0, *inner]))
    least = min(ways)[0] + 1e-9 * (values**2).sum()
    return min(way[1:] for way in ways if way[0] <= least)[1]


def test_runs_are_the_cheapest_cut():
    draw = np.random.default_rng(1)
    cases = [np.array(v, float) for v in ([3], [1, 2], [0, 0, 0, 0], [5] * 7, [1, 5, 1], [1, 1, 1, 9, 9, 9], [0, 4, 4, 0, 4, 4, 0])]
    cases += [draw.exponential(size=n) + 6 * (np.arange(n) >= n // 2) * (n % 3 > 0) for n in range(2, 12) for _ in range(6)]
    for values in cases:
        assert run_starts(values) == direct_starts(values), values
        assert run_starts(values * 1e4) == direct_starts(values)
    long = draw.normal(10, 1, 20_000) + 20 * (np.arange(20_000) >= 7_000)
    assert 7_000 in run_starts(long)


def direct_lag(left, right):
    """The best of all shifts, each measured by itself."""
    found = []
    for s in range(1 - len(left), len(right)):
        a, b = max(0, -s), min(len(left), len(right) - s)
        x, y = left[a:b], right[a + s : b + s]
        if 2 * (b - a) >= min(len(left), len(right)) and np.ptp(x) > 1e-9 and np.ptp(y) > 1e-9:
            found.append((np.corrcoef(x, y)[0, 1], s))
    if not found:
        return None
    return min(((abs(s), -s, c) for c, s in found if c >= max(found)[0] - 1e-9))


def test_lag_is_the_best_of_all_shifts():
    draw = np.random.default_rng(2)
    walk = np.sin(np.arange(300) * 0.7) + draw.normal(size=300)
    still = np.concatenate([np.zeros(120), walk[:60]])
    turn = np.sin(2 * np.pi * np.arange(80) / 8)
    flat = np.full(40, 2.5)
    cases = [(walk[20:220], walk[:200]), (walk[:50], walk[30:280]), (walk, -walk), (still, walk), (still, still[::-1]), (turn, turn), (turn, -turn), (flat, walk), (walk[:1], walk[:2]), (1000 + walk, walk[7:])]
    for left, right in cases:
        found, expected = best_lag(left, right), direct_lag(left, right)
        assert (found is None) == (expected is None)
        if found:
            assert (abs(found[0]), -found[0]) == expected[:2] and found[1] == pytest.approx(expected[2], abs=1e-9)
    assert best_lag(walk[20:220], walk[:200])[0] == 20


def test_adjusted_pvalues_equal_the_definition(spark):
    draw = np.random.default_rng(3)
    families = {"X": [*draw.random(200) ** 3, *[0.01] * 50, 0.0, 0.0, 1.0], "Y": [0.04], "Z": [0.03] * 5}
    table = spark.createDataFrame([(a, i, float(p)) for a, own in families.items() for i, p in enumerate(own)], "axis string, no int, p_value double")
    found = {(r.axis, r.no): r.adjusted_p for r in discoveries.adjust(table, "axis").collect()}
    assert len(found) == sum(map(len, families.values()))
    for axis, own in families.items():
        own = np.array(own)
        raised = {p: len(own) * p / (own <= p).sum() for p in own}
        for i, p in enumerate(own):
            assert found[axis, i] == pytest.approx(min(r for q, r in raised.items() if q >= p), abs=1e-12) and p <= found[axis, i] <= 1


def test_adjusted_pvalues_keep_every_test(spark, root):
    found = study.adjusted_pvalues(spark, root)
    tests = study.pair_ttest(spark, root).where("status = 'ok'")
    assert sorted(r[:5] for r in found.collect()) == sorted(tests.select("folder", "cohort", "pair_no", "axis", "p_value").collect())
    assert found.where("significant != (adjusted_p <= 0.05)").isEmpty()

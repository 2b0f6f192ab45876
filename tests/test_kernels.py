"""Filter and p-value kernels against known values and their properties."""

import numpy as np
import pytest

from stridewise.functions.butterworth import context_length, design, filtfilt, filtfilt_chunk, impulse_response
from stridewise.functions.student_t import two_sided_p

RAMP = np.array([(7 * i) % 11 for i in range(20)], dtype=float)


@pytest.mark.parametrize(
    "cutoff, b0, a1, a2, a3",
    [
        (0.35, 0.071761203843782, -0.868220544221195, 0.534404667070719, -0.092094492099269),
        (0.7, 0.374452692590160, 1.161917483671732, 0.695942755789651, 0.137761301259893),
        (0.9, 0.729440722639082, 2.374094743709352, 1.929355669091215, 0.532075368312092),
    ],
)
def test_design_coefficients(cutoff, b0, a1, a2, a3):
    b, a = design(cutoff)
    assert np.allclose(b, b0 * np.array([1, 3, 3, 1]), atol=1e-14)
    assert np.allclose(a, [1, a1, a2, a3], atol=1e-14)


@pytest.mark.parametrize(
    "cutoff, expected",
    [
        (0.35, [-0.001189963, 3.861434955, 3.658782730, 1.000675020]),
        (0.7, [0.004895832, 4.965466381, 4.409306584, 0.988155731]),
        (0.9, [0.053491687, 6.895467306, 3.487762736, 0.872759703]),
    ],
)
def test_filter_known_outputs(cutoff, expected):
    y = filtfilt(RAMP, cutoff)
    assert np.allclose(y[[0, 1, 10, 19]], expected, atol=5e-9)


def test_filter_keeps_constants_and_is_linear():
    rng = np.random.default_rng(1)
    assert np.allclose(filtfilt(np.full(50, -2.5), 0.35), -2.5, atol=1e-12)
    u, v = rng.normal(size=200), rng.normal(size=200)
    assert np.allclose(filtfilt(2 * u + 3 * v, 0.7), 2 * filtfilt(u, 0.7) + 3 * filtfilt(v, 0.7), atol=1e-12)


def test_filter_halves_a_sine_at_the_cutoff():
    cutoff = 0.35
    i = np.arange(2000)
    y = filtfilt(np.sin(np.pi * cutoff * i), cutoff)
    assert abs(np.max(np.abs(y[500:1500])) - 0.5) < 1e-3


@pytest.mark.parametrize("cutoff", [0.1, 0.35, 0.9])
def test_chunks_with_context_equal_whole_series(cutoff):
    rng = np.random.default_rng(2)
    x = rng.normal(size=3000)
    whole = filtfilt(x, cutoff)
    h, o, size = impulse_response(cutoff), context_length(cutoff), 700
    out = np.empty_like(x)
    for c in range(0, len(x), size):
        lo, hi = max(0, c - o), min(len(x), c + size + o)
        y = filtfilt_chunk(x[lo:hi], h, lo == 0, hi == len(x))
        out[c : c + size] = y[c - lo : c - lo + size]
    assert np.max(np.abs(out - whole)) < 1e-12


def test_filter_rejects_short_series():
    with pytest.raises(ValueError):
        filtfilt(np.ones(12), 0.35)


@pytest.mark.parametrize(
    "t, df, p",
    [
        (1, 1, 0.5),
        (1, 2, 0.4226497308),
        (2, 5, 0.1019394788),
        (2.228138851986, 10, 0.05),
        (-1.8973665961, 8, 0.0943497728),
        (12, 20, 1.359556e-10),
        (30, 40, 4.850908e-29),
    ],
)
def test_student_t_known_values(t, df, p):
    assert np.isclose(two_sided_p(t, df), p, rtol=1e-6)


def test_student_t_edges():
    p = two_sided_p(np.array([0.0, np.nan, 3.0, np.inf]), np.array([4, 4, 0, 7]))
    assert p[0] == pytest.approx(1.0)
    assert np.isnan(p[1]) and np.isnan(p[2])
    assert p[3] == 0.0
    assert two_sided_p(-2.5, 9) == pytest.approx(two_sided_p(2.5, 9))

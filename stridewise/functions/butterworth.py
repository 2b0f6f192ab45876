"""Zero-phase third-order Butterworth low-pass filter, in NumPy.

The gait signals are filtered forward and then backward with a digital
third-order Butterworth low-pass, so the result has no phase shift.  The
recipe is the textbook one:

* design by the bilinear transform with pre-warping; the cutoff is a
  fraction of the Nyquist frequency;
* extend the series at both ends by odd reflection of 12 samples
  (three times the filter length);
* start each pass in the steady state of its first value, which is the
  same as pretending that value had been seen forever before;
* run forward, reverse, run again, reverse, and drop the padding.

Each pass is evaluated as a convolution with the filter's impulse response,
cut where the remaining tail is below 1e-17 of its mass.  The poles lie
inside radius 0.86 for every cutoff from 0.1 to 0.9, so the cut falls after
a few hundred samples and the result equals the recursive form to rounding.
The same decay bounds how much context a chunk of a long series needs: see
:func:`context_length` and :func:`filtfilt_chunk`.
"""

from __future__ import annotations

import numpy as np

ORDER = 3
# Odd-reflection padding at each end: three times the number of coefficients.
PAD = 3 * (ORDER + 1)
# Relative mass of the impulse-response tail that may be cut away.
TAIL = 1e-17


def design(cutoff: float) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients ``(b, a)`` of the digital low-pass for ``cutoff`` in (0, 1)."""
    if not 0.0 < cutoff < 1.0:
        raise ValueError(f"cutoff must lie strictly between 0 and 1, got {cutoff}")
    k = np.tan(np.pi * cutoff / 2.0)
    den = np.convolve([1.0 + k, k - 1.0], [1.0 + k + k * k, 2.0 * k * k - 2.0, 1.0 - k + k * k])
    a = den / den[0]
    b = (k**3) * np.array([1.0, 3.0, 3.0, 1.0]) / den[0]
    return b, a


def pole_radius(cutoff: float) -> float:
    """Largest pole modulus; the filter's memory decays like ``radius ** n``."""
    _, a = design(cutoff)
    return float(np.max(np.abs(np.roots(a))))


def impulse_response(cutoff: float) -> np.ndarray:
    """The filter's impulse response, cut where its tail mass falls below ``TAIL``."""
    b, a = design(cutoff)
    radius = pole_radius(cutoff)
    # Enough samples for the geometric decay to pass TAIL with room to spare.
    n = int(np.ceil(np.log(TAIL) / np.log(radius))) * 2 + 64
    h = np.zeros(n)
    for i in range(n):
        acc = b[i] if i < len(b) else 0.0
        for j in range(1, len(a)):
            if i - j >= 0:
                acc -= a[j] * h[i - j]
        h[i] = acc
    mass = np.abs(h)
    tail = np.cumsum(mass[::-1])[::-1]
    keep = int(np.argmax(tail < TAIL * mass.sum()))
    return h[: max(keep, len(b))].copy()


def context_length(cutoff: float) -> int:
    """Samples after which the filter has forgotten its start (impulse-response length)."""
    return len(impulse_response(cutoff))


def _steady_pass(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """One causal pass started in the steady state of ``x[0]``.

    The steady state of a unit-gain low-pass under a constant input equals that
    constant, so the output is ``x[0]`` plus the response to ``x - x[0]`` with
    zero history.
    """
    base = x[0]
    return base + np.convolve(x - base, h)[: len(x)]


def filtfilt(x: np.ndarray, cutoff: float) -> np.ndarray:
    """Forward-backward low-pass of one whole series (more than 12 values)."""
    return filtfilt_chunk(np.asarray(x, dtype=np.float64), impulse_response(cutoff), True, True)


def filtfilt_chunk(x: np.ndarray, h: np.ndarray, at_start: bool, at_end: bool) -> np.ndarray:
    """Forward-backward low-pass of a window of a series, given the impulse response ``h``.

    ``at_start`` / ``at_end`` say whether the window holds the true first /
    last value of the series.  Only there is the series padded by odd
    reflection; an inner edge is started in steady state instead, and the
    caller discards :func:`context_length` values next to it, where that start
    still shows.
    """
    x = np.asarray(x, dtype=np.float64)
    n = len(x)
    if (at_start or at_end) and n <= PAD:
        raise ValueError(f"a series needs more than {PAD} values to be filtered, got {n}")
    parts = []
    if at_start:
        parts.append(2.0 * x[0] - x[PAD:0:-1])
    parts.append(x)
    if at_end:
        parts.append(2.0 * x[-1] - x[-2 : -PAD - 2 : -1])
    ext = np.concatenate(parts)
    forward = _steady_pass(ext, h)
    both = _steady_pass(forward[::-1], h)[::-1]
    lo = PAD if at_start else 0
    return both[lo : lo + n]

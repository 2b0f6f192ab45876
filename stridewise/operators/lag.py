"""The time shift between the two feet of a pair, by cross-correlation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSTANT = 1e-9  # values within this range don't move
SAME_CORRELATION = 1e-9
ROUNDING = 1e-12  # of sums over a whole series, relative to its sum of squares


def _correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    if np.ptp(x) <= CONSTANT or np.ptp(y) <= CONSTANT:
        return None
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def best_lag(left: np.ndarray, right: np.ndarray) -> tuple[int, float] | None:
    """How many values later ``right`` shows the movement of ``left``, and their correlation at that shift.

    Shifts count if at least half the shorter series overlaps and both move
    there.  One Fourier transform estimates all shifts; those that rounding
    could make the best are then measured exactly.
    """
    n, m = len(left), len(right)
    shift = np.arange(1 - n, m)
    start, end = np.maximum(0, -shift), np.minimum(n, m - shift)
    enough = 2 * (end - start) >= min(n, m)
    shift, start, end = shift[enough], start[enough], end[enough]
    size = end - start

    x, y = left - left.mean(), right - right.mean()
    length = 1 << (n + m).bit_length()
    products = np.fft.irfft(np.conj(np.fft.rfft(x, length)) * np.fft.rfft(y, length), length)[shift]

    def sums(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        total, square = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
        part = total[first + size] - total[first]
        return part, square[first + size] - square[first] - part**2 / size, square[-1]

    (x_sum, x_spread, x_all), (y_sum, y_spread, y_all) = sums(x, start), sums(y, start + shift)
    sure = (x_spread > np.maximum(1e-9 * x_all, size * CONSTANT**2)) & (y_spread > np.maximum(1e-9 * y_all, size * CONSTANT**2))
    x_spread, y_spread = np.where(sure, x_spread, 1.0), np.where(sure, y_spread, 1.0)
    estimate = (products - x_sum * y_sum / size) / np.sqrt(x_spread * y_spread)
    error = ROUNDING * (x_all / x_spread + y_all / y_spread)
    least = np.max(np.where(sure, estimate - error, -1.0)) - 2 * SAME_CORRELATION
    near = np.flatnonzero(~sure | (estimate + error >= least))
    exact = [(_correlation(left[start[k] : end[k]], right[start[k] + shift[k] : end[k] + shift[k]]), int(shift[k])) for k in near]
    exact = [(c, s) for c, s in exact if c is not None]
    if not exact:
        return None
    top = max(exact)[0]
    lag, correlation = min(((s, c) for c, s in exact if c >= top - SAME_CORRELATION), key=lambda found: (abs(found[0]), -found[0]))
    return lag, correlation


def lags(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """``lag`` and ``correlation`` of each pair of which both recordings have a series and some shift counts.

    ``pairs`` has ``folder``, ``cohort``, ``pair_no`` and both recordings;
    ``series`` has ``folder``, ``recording``, ``pos`` and ``value``.  A task
    holds the values of one pair at a time.
    """
    foot = [F.struct(F.lit(side == "left").alias("is_left"), F.col(f"{side}_recording").alias("recording")) for side in ("left", "right")]
    feet = pairs.select("folder", "cohort", "pair_no", F.inline(F.array(*foot)))

    def lag(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        is_left, values = table.column("is_left").to_numpy(), table.column("value").to_numpy()
        found = best_lag(values[is_left], values[~is_left]) if 0 < is_left.sum() < len(is_left) else None
        key = [table.column(c)[: int(found is not None)] for c in ("folder", "cohort", "pair_no")]
        shift, correlation = ([found[0]], [found[1]]) if found else ([], [])
        return pa.table([*key, pa.array(shift, pa.int32()), pa.array(correlation, pa.float64())], names=["folder", "cohort", "pair_no", "lag", "correlation"])

    both = feet.join(series.select("folder", "recording", "pos", "value"), ["folder", "recording"]).drop("recording")
    return both.groupBy("folder", "cohort", "pair_no").applyInArrow(lag, "folder string, cohort string, pair_no int, lag int, correlation double")

"""Changes in the way of walking: a series of slice variances cut into runs of similar ones."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

NO_MOVEMENT = 1e-12  # variances below count as 0
SAME_COST = 1e-9  # costs this close, relative to the sum of squares, count as equal


def run_starts(values: np.ndarray) -> list[int]:
    """Where the runs start that cut ``values`` at the lowest cost.

    A run costs its squared deviations from its mean, plus a fixed price that
    grows with the noise between neighbours.  At equal costs the fewest runs
    win, then the earliest starts.  Works from the end to the start and drops
    ends of runs that can't be best any more, so steady noise takes about
    linear time.
    """
    n = len(values)
    price = float(np.mean(np.diff(values) ** 2)) * math.log(n) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    same = SAME_COST * float(np.sum(values**2))
    cost, runs, after = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    ends = np.array([n])
    for i in range(n - 1, -1, -1):
        within = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(within, 0) + cost[ends]
        cost[i] = total.min() + price
        equal = ends[total + price <= cost[i] + same]
        fewest = equal[runs[equal] == runs[equal].min()]
        after[i], runs[i] = fewest.min(), runs[fewest[0]] + 1
        ends = np.append(ends[total <= cost[i] + same], i)
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def gait_runs(slices: DataFrame) -> DataFrame:
    """The runs of each series of ``slices``: ``folder``, ``recording``, ``axis``, ``slice_id`` and ``variance``.

    A task holds the slices of one series at a time, a twentieth of its samples.
    """

    def runs(table: pa.Table) -> pa.Table:
        table = table.sort_by("slice_id")
        ids, values = table.column("slice_id").to_numpy(), table.column("variance").to_numpy()
        values = np.where(values < NO_MOVEMENT, 0.0, values)
        starts = np.array(run_starts(values))
        ends = np.append(starts[1:], len(values))
        means = [values[a:b].mean() for a, b in zip(starts, ends, strict=True)]
        series = [pa.repeat(table.column(c)[0], len(starts)) for c in ("folder", "recording", "axis")]
        found = [np.arange(1, len(starts) + 1, dtype=np.int32), ids[starts].astype(np.int32), ids[ends - 1].astype(np.int32), np.array(means)]
        return pa.table([*series, *map(pa.array, found)], names=["folder", "recording", "axis", "run_no", "first_slice", "last_slice", "mean_variance"])

    schema = "folder string, recording string, axis string, run_no int, first_slice int, last_slice int, mean_variance double"
    return slices.select("folder", "recording", "axis", "slice_id", "variance").groupBy("folder", "recording", "axis").applyInArrow(runs, schema)

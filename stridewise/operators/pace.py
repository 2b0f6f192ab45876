"""The walking pace of a recording: its strongest frequency, in strides per minute."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SAMPLES_PER_MINUTE = 600
# Powers this close to the largest one, relative to it, count as equal.
SAME_POWER = 1e-9


def strongest_frequency(values: np.ndarray) -> int | None:
    """How many whole waves of the strongest frequency fit into ``values``; None if they are all equal."""
    if len(values) < 2 or values.min() == values.max():
        return None
    power = np.abs(np.fft.rfft(values - values.mean())[1:]) ** 2
    return 1 + int(np.argmax(power >= power.max() * (1 - SAME_POWER)))


def pace(series: DataFrame) -> DataFrame:
    """``pace`` of each recording from one of its axes: ``folder``, ``recording``, ``pos`` and ``value``.

    A task holds the values of one recording at a time.
    """

    def strides(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("pos").to_numpy())
        waves = strongest_frequency(table.column("value").to_numpy()[order])
        found = None if waves is None else SAMPLES_PER_MINUTE * waves / len(order)
        return pa.table([table.column("folder")[:1], table.column("recording")[:1], pa.array([found], pa.float64())], names=["folder", "recording", "pace"])

    return series.select("folder", "recording", "pos", "value").groupBy("folder", "recording").applyInArrow(strides, "folder string, recording string, pace double")

"""The low-pass step: every trimmed axis series through the zero-phase filter.

The filter is recursive, so no window frame expresses it; it runs as an Arrow
UDF, NumPy on Arrow buffers.  Each of its rows is a *chunk* of one series, never a whole one:
positions are cut into chunks of ``chunk_size`` values and each chunk also
receives the neighbouring values the filter needs to forget its start
(:func:`~stridewise.functions.butterworth.context_length`, a few hundred).
Only the chunk's own positions are emitted, so results equal filtering the
whole series at once to rounding, while no row holds more than
``chunk_size + 2 * context`` values however long a recording is.  Typical
recordings fit in one chunk and are sent exactly once, many in one batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridewise.functions.butterworth import filtfilt_chunk, impulse_response

# Per-axis cutoffs as fractions of the Nyquist frequency (1.75, 3.5 and 4.5 Hz at 10 Hz).
DEFAULT_CUTOFFS = {"X": 0.35, "Y": 0.7, "Z": 0.9}
DEFAULT_CHUNK = 8192


def _grid(cutoffs: Mapping[str, float | Sequence[float]]) -> dict[str, tuple[float, ...]]:
    out = {}
    for axis, value in cutoffs.items():
        values = tuple(value) if isinstance(value, (list, tuple)) else (value,)
        out[axis] = tuple(float(v) for v in values)
    return out


def lowpass_all(
    series: DataFrame,
    cutoffs: Mapping[str, float | Sequence[float]] = DEFAULT_CUTOFFS,
    keys: Sequence[str] = ("folder", "recording"),
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Filters every series of ``series`` at each of its axis's cutoffs.

    ``series`` has ``keys``, ``axis``, ``pos`` (0-based, contiguous),
    ``value`` and ``n_values`` (the series length, at least 13).  The result
    has ``keys``, ``axis``, ``cutoff``, ``pos``, ``value`` and ``n_values``.
    Axes without a cutoff are left out.
    """
    grid = _grid(cutoffs)
    responses = {c: impulse_response(c) for cs in grid.values() for c in cs}
    context = max(len(h) for h in responses.values())
    size = max(int(chunk_size), context)
    keys = list(keys)

    pos, n = F.col("pos"), F.col("n_values")
    home = F.floor(pos / size).cast("int")
    prev_needed = (home >= 1) & (pos - home * size < context)
    next_needed = ((home + 1) * size < n) & ((home + 1) * size - pos <= context)
    chunks = F.filter(
        F.array(home, F.when(prev_needed, home - 1), F.when(next_needed, home + 1)), lambda c: c.isNotNull()
    )
    routed = series.where(F.col("axis").isin(list(grid))).select(
        *keys, "axis", "pos", "value", "n_values", F.explode(chunks).alias("chunk")
    )

    ordered = F.array_sort(F.collect_list(F.struct("pos", "value")))
    gathered = routed.groupBy(*keys, "axis", "chunk").agg(F.max("n_values").alias("n_values"), ordered.alias("part"))

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def run(axis: pa.Array, chunk: pa.Array, total: pa.Array, first: pa.Array, last: pa.Array, parts: pa.Array) -> pa.Array:
        """Each chunk's own values, filtered at every cutoff of its axis."""
        values = parts.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        bounds = parts.offsets.to_numpy()
        found, per_chunk = [np.empty(0)], [0]
        for i, (name, c, n, lo, end) in enumerate(zip(*(column.to_pylist() for column in (axis, chunk, total, first, last)), strict=True)):
            part, hi = values[bounds[i] : bounds[i + 1]], end + 1
            if hi - lo != len(part):
                raise ValueError("series positions must be contiguous")
            for cutoff in grid[name]:
                found.append(filtfilt_chunk(part, responses[cutoff], lo == 0, hi == n)[c * size - lo : (c + 1) * size - lo])
            per_chunk.append(len(found) - 1)
        ends = pa.array(np.cumsum([len(part) for part in found]), pa.int32())
        return pa.ListArray.from_arrays(pa.array(per_chunk, pa.int32()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found))))

    positions = F.col("part.pos")
    results = run("axis", "chunk", "n_values", positions[0], F.element_at(positions, -1), F.col("part.value"))
    tried = F.create_map(*[x for axis, cs in grid.items() for x in (F.lit(axis), F.array(*map(F.lit, cs)))])[F.col("axis")]
    filtered = gathered.select(*keys, "axis", "chunk", "n_values", tried.alias("cutoffs"), results.alias("results"))
    per_cutoff = filtered.select(*keys, "axis", "chunk", "n_values", F.inline(F.arrays_zip("cutoffs", "results")).alias("cutoff", "values"))
    rows = per_cutoff.select(*keys, "axis", "cutoff", "chunk", "n_values", F.posexplode("values").alias("place", "value"))
    return rows.select(*keys, "axis", "cutoff", (F.col("chunk") * size + F.col("place")).cast("int").alias("pos"), "value", "n_values")


def lowpass(
    series: DataFrame,
    cutoffs: Mapping[str, float] = DEFAULT_CUTOFFS,
    keys: Sequence[str] = ("folder", "recording"),
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Filtered values of every series at one cutoff per axis."""
    return lowpass_all(series, cutoffs, keys, chunk_size).drop("cutoff")

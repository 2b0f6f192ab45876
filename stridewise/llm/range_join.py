"""All pairs of vectors within an angle, by an exact range join in metric space.

Pivots divide the vectors into cells.  By the triangle inequality a vector can
only have partners in another cell if it isn't much farther from that cell's
pivot than from its own, nor from the cell's outermost vector than the angle.
In many dimensions that leaves most cells, so a vector first visits them as a
short sketch, whose distances are never too large.  Only to cells where its
sketch is near another it is copied whole, and the cells join independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from stridewise.llm.components import connected_components
from stridewise.llm.tables import read_table
from stridewise.llm.vectors import matrix, usable_vector
from stridewise.session import stored

LEAST_COSINE = 0.93
CELL_ROWS = 32768
# Pivots for each label, at most; beyond them cells grow and are compared in more blocks.
MOST_PIVOTS = 512
ROUNDING = 1e-9
# Directions of a sketch, one byte each, and vectors compared at once.
DIRECTIONS = 32
TILE_ROWS, TILE_COLUMNS = 256, 4096
# A table of guests is sent to all tasks up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 2_000_000


def angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def cosine_links(vectors: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``a < b`` of all pairs of unit vectors with a cosine of at least ``least``, part by part.

    Single precision rules out most pairs; those near the limit are taken
    again in double precision.
    """
    short, doubt = vectors.astype(np.float32), 1e-5 + 1e-7 * vectors.shape[1]
    for top in range(0, len(vectors), TILE_ROWS):
        for left in range(top, len(vectors), TILE_COLUMNS):
            cosines = short[top : top + TILE_ROWS] @ short[left : left + TILE_COLUMNS].T
            a, b = np.nonzero(cosines >= least - doubt)
            unsure = cosines[a, b] < least + doubt
            a, b = a + top, b + left
            right = a < b
            for at in np.array_split(np.flatnonzero(unsure & right), 1 + len(a) // TILE_COLUMNS):
                right[at] = (vectors[a[at]] * vectors[b[at]]).sum(axis=1) >= least
            if right.any():
                yield a[right], b[right]


def tie(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Notes the links of ``a`` with ``b`` in ``first``, each place's first connected one."""
    while len(a):
        a, b = first[a], first[b]
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(first, b, a)
        while (first[first] != first).any():
            first[:] = first[first]


@lru_cache
def directions(dimensions: int) -> np.ndarray:
    """Orthogonal directions, the same ones in every task."""
    drawn = np.random.default_rng(0).standard_normal((dimensions, dimensions))
    return np.linalg.qr(drawn)[0][:, :DIRECTIONS]


def sketches(units: np.ndarray) -> np.ndarray:
    """Unit vectors along a few directions, in steps of 1/127."""
    return np.rint(127 * (units @ directions(units.shape[1]))).astype(np.int8)


def near_any(guests: np.ndarray, residents: np.ndarray, least: float) -> np.ndarray:
    """Which ``guests`` may have a cosine of at least ``least`` with one of ``residents``, by their sketches."""
    farthest = np.sqrt(2 - 2 * least) + np.sqrt(guests.shape[1]) / 127 + 1e-3
    guests, residents = guests / np.float32(127), residents / np.float32(127)
    a, b = ((x * x).sum(axis=1) for x in (guests, residents))
    near = np.zeros(len(guests), bool)
    for top in range(0, len(guests), TILE_ROWS):
        part = slice(top, top + TILE_ROWS)
        for left in range(0, len(residents), TILE_COLUMNS):
            other = slice(left, left + TILE_COLUMNS)
            near[part] |= (2 * (guests[part] @ residents[other].T) - b[other] >= a[part, None] - farthest**2).any(axis=1)
    return near


def near_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Vectors link when their ``label`` is equal and not null, and their cosine
    is at least ``least_cosine``.  Unusable vectors (missing, zero, or with a
    missing or non-finite component) and rows without ``vec_id`` link with
    nothing.  Equal vectors are compared once and counted as often as they occur.
    """
    spark = embeddings.sparkSession
    reach = float(np.arccos(least_cosine)) + ROUNDING
    # Components stay as short as they come; sums are taken in double precision.
    kind = np.float32 if embeddings.schema["embedding"].dataType.elementType == FloatType() else np.float64
    rows = embeddings.select("vec_id", "label", usable_vector(F.col("embedding"), kind).alias("vector"))
    usable = rows.where("vec_id is not null and label is not null and vector is not null")
    # Labels and dimensions divide the work: only equal ones are compared.
    space = F.xxhash64("label", F.octet_length("vector")).alias("space")
    points = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("space", space), "points")

    # Labels that fit one cell need no pivot, however many such labels there are.
    sizes = points.groupBy("space").agg(F.least(F.lit(MOST_PIVOTS), F.ceil(F.count("*") / CELL_ROWS)).alias("pivots")).where("pivots > 1")
    slot = F.pmod(F.xxhash64("id"), "pivots").alias("slot")
    chosen = points.join(F.broadcast(sizes), "space").groupBy("space", slot).agg(F.min_by("vector", "id").alias("vector")).orderBy("space", "slot").collect()
    pivots: dict[int, list[bytes]] = {}
    for row in chosen:
        pivots.setdefault(row.space, []).append(bytes(row.vector))
    shared = spark.sparkContext.broadcast({k: _units(np.frombuffer(b"".join(v), kind).reshape(len(v), -1)) for k, v in pivots.items()})

    @F.arrow_udf("cell int, angle double, sketch binary")
    def home(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        cell, angle, sketch = np.zeros(len(spaces), np.int32), np.zeros(len(spaces)), [None] * len(spaces)
        for key, at in _by_value(spaces):
            if key in shared.value:
                units = _units(matrix(vectors.take(at), kind))
                apart = angles(units, shared.value[key])
                cell[at], angle[at] = apart.argmin(axis=1), apart.min(axis=1)
                for row, short in zip(at.tolist(), sketches(units), strict=True):
                    sketch[row] = short.tobytes()
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(angle), pa.array(sketch, pa.binary())], ["cell", "angle", "sketch"])

    homes = stored(points.select("id", "space", home("space", "vector").alias("home")).select("id", "space", "home.*"), "homes")
    divided = homes.where("sketch is not null")
    radius = {(r.space, r.cell): r.radius for r in divided.groupBy("space", "cell").agg(F.max("angle").alias("radius")).collect()}

    @F.arrow_udf("array<int>")
    def neighbours(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        found: list[list[int]] = [[]] * len(spaces)
        for key, at in _by_value(spaces):
            if key in shared.value:
                apart = angles(_units(matrix(vectors.take(at), kind)), shared.value[key])
                outer = np.array([radius.get((key, k), -10.0) for k in range(apart.shape[1])])
                near = (apart <= outer + reach) & (apart <= apart.min(axis=1, keepdims=True) + 2 * reach) & (np.arange(apart.shape[1]) < apart.argmin(axis=1)[:, None])
                for row, cells_near in zip(at.tolist(), near, strict=True):
                    found[row] = np.flatnonzero(cells_near).tolist()
        return pa.array(found, pa.list_(pa.int32()))

    def visit(part: pa.Table) -> pa.Table:
        guest = part.column("guest").to_numpy()
        short = np.frombuffer(b"".join(part.column("sketch").to_pylist()), np.int8).reshape(len(part), -1)
        return part.select(["id", "space", "cell"]).filter(pa.array(guest)).filter(pa.array(near_any(short[guest], short[~guest], least_cosine)))

    # A pair from two cells meets in the one of lower number.
    visitors = points.select("id", "space", home("space", "vector").sketch.alias("sketch"), neighbours("space", "vector").alias("cells"))
    visits = visitors.select("id", "space", F.explode("cells").alias("cell"), "sketch", F.lit(True).alias("guest"))
    visits = visits.union(divided.select("id", "space", "cell", "sketch", F.lit(False)))
    guests = stored(visits.groupBy("space", "cell").applyInArrow(visit, "id long, space long, cell int"), "guests")
    counted = homes.select("space", "cell").union(guests.select("space", "cell")).groupBy("space", "cell").count()
    blocks = counted.select("space", "cell", F.ceil(F.col("count") / (2 * CELL_ROWS)).cast("int").alias("blocks")).where("blocks > 1")
    if guests.count() <= BROADCAST_ROWS:
        guests = F.broadcast(guests)

    columns = ["id", "copies", "space", "vector", "cell"]
    residents = points.select("*", home("space", "vector").cell.alias("cell")).select(*columns, F.lit(False).alias("guest"))
    placed = residents.union(points.join(guests, ["id", "space"]).select(*columns, F.lit(True)))
    placed = (
        placed.join(F.broadcast(blocks), ["space", "cell"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("side", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64("space", "cell", F.least("side", "with"), F.greatest("side", "with")))
    )

    def join(part: pa.Table) -> pa.Table:
        part = part.sort_by("id")
        ids, copies, guest, side = (part.column(c).to_numpy() for c in ("id", "copies", "guest", "side"))
        links, first, halves = np.zeros(len(ids), np.int64), np.arange(len(ids)), side.min() < side.max()
        for a, b in cosine_links(_units(matrix(part.column("vector"), kind)), least_cosine):
            new = ~(guest[a] & guest[b]) & ((side[a] != side[b]) | (not halves))
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            tie(first, a, b)
        return pa.table({"id": ids, "links": links, "tied": ids[first]})

    found = stored(placed.select("unit", "id", "copies", "vector", "guest", "side").groupBy("unit").applyInArrow(join, "id long, links long, tied long"), "near-vectors")
    components = connected_components(found.select("id", "tied"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    digest = F.unhex(F.md5("vector")).alias("digest")
    result = points.select("label", digest, "id", "copies").join(links, "id").join(components, "id", "left")
    result = result.select("label", "digest", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (
        rows.select("vec_id", "label", digest)
        .join(result, ["label", "digest"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _by_value(values: pa.Array) -> list[tuple[int, np.ndarray]]:
    """Each distinct value with the places where it stands."""
    values = values.to_numpy()
    return [(key, np.flatnonzero(values == key)) for key in set(values.tolist())]


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among the vectors of each label."""
    return near_vectors(read_table(spark, folder, "embeddings"))

"""Nearest neighbours by counting collisions on random lines.

Vectors are projected on random lines and sorted on each.  A query looks at a
window around itself on every line and widens all windows together.  Vectors
that fall into enough windows are close with high probability; only their
distances are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewise.llm.tables import read_table
from stridewise.llm.vectors import matrix, usable_vector
from stridewise.session import stored

NEIGHBOURS = 10
LINES = 48
# A vector is verified when it falls into this share of the windows.
LEAST_SHARE = 0.6
WIDENING = 1.4
# Windows this many times as wide as the last neighbour's distance hold about 0.77 of what lies at that distance.
ENOUGH = 1.2
INDEX_ROWS, QUERY_ROWS = 8192, 16384


class CollisionIndex:
    """Sorted projections of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors, self.lines = vectors, np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        projected = vectors @ self.lines
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()
        self.first = max(float(projected.std(axis=0).mean()) / 4, 1e-9)

    def candidates(self, center: np.ndarray, half: float) -> np.ndarray:
        """Rows that lie within ``half`` of ``center`` on enough lines."""
        windows = [order[np.searchsorted(line, c - half) : np.searchsorted(line, c + half, "right")] for order, line, c in zip(self.order, self.sorted, center, strict=True)]
        return np.flatnonzero(np.bincount(np.concatenate(windows), minlength=len(self.vectors)) >= LEAST_SHARE * LINES)

    def search(self, query: np.ndarray, wanted: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``wanted`` nearest rows but ``own``, ties to the smaller id."""
        center, half = query @ self.lines, self.first
        while True:
            near = self.candidates(center, half)
            near = near[ids[near] != own]
            apart = np.sqrt(((self.vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], apart))[:wanted]
            every = self.sorted[:, 0].min() >= (center - half).max() and self.sorted[:, -1].max() <= (center + half).min()
            if every or len(best) == wanted and half >= ENOUGH * apart[best[-1]]:
                return ids[near[best]], apart[best]
            half *= WIDENING


def nearest(embeddings: DataFrame, is_query, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of each query's nearest vectors.

    ``is_query`` is the condition that makes a row a query.  Every other row
    is a candidate.  Unusable vectors (missing, zero, or with a missing or
    non-finite component) and rows without ``vec_id`` take no part.  Vectors of
    different lengths are not compared.

    Blocks of queries meet blocks of indexed rows, so a task's memory doesn't
    depend on the table's size.
    """
    rows = stored(embeddings.select("vec_id", usable_vector(F.col("embedding")).alias("vector"), is_query.alias("asks")).where("vec_id is not null and vector is not null"), "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    # Small tables are cut too, so that all cores take part.
    blocks, query_blocks = max(16, -(-size.rows // INDEX_ROWS)), max(1, -(-size.queries // QUERY_ROWS))
    key, length = F.xxhash64("vec_id"), F.octet_length("vector").alias("length")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.select("vec_id", "vector", F.pmod(key, F.lit(blocks)).cast("int").alias("block"), numbers(query_blocks).alias("queries"), length)
    asking = rows.where("asks").select("vec_id", "vector", numbers(blocks).alias("block"), F.pmod(key, F.lit(query_blocks)).cast("int").alias("queries"), length)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(candidates) and len(queries):
            index, ids = CollisionIndex(matrix(candidates.column("vector"))), candidates.column("vec_id").to_numpy()
            for own, query in zip(queries.column("vec_id").to_pylist(), matrix(queries.column("vector")), strict=True):
                near, apart = index.search(query, neighbours, ids, own)
                found += zip([own] * len(near), near.tolist(), apart.tolist(), strict=True)
        query_id, vec_id, score = zip(*found, strict=True) if found else ((),) * 3
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    found = indexed.groupBy("block", "queries", "length").cogroup(asking.groupBy("block", "queries", "length")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

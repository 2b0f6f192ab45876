"""Lloyd's clustering of vectors in whole numbers, without measuring every vector against every centroid.

Each vector keeps a lower bound on its distance to all centroids but its own.
When centroids move, the bound of a whole cluster is loosened by how much
nearer any of them can have come to the sphere around that cluster, which the
plane through the move and the sphere's centre tells.  Only vectors whose
bound doesn't rule out another centroid are measured against all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.tables import read_table
from stridewise.session import stored

DIMENSIONS = 64
UNITS = 64  # whole numbers per 1.0 of a component
# Squared distances between vectors of such components still fit a long.
LARGEST = 1 << 27
PLACE = "cluster int, distance long, others double"


def whole_vector(embedding: Column, dimensions: int = DIMENSIONS) -> Column:
    """``floor(64 * x)`` of each component; null unless there are ``dimensions`` finite ones.

    Components beyond ``LARGEST`` count as that.
    """
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(embedding, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * UNITS))).cast("int"))
    return F.when((F.size(embedding) == dimensions) & ~bad, whole)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much another centroid's move can have shortened its distance to a member, at most.

    Members lie within ``radius`` of the cluster's centroid before the move.
    A move of length s brings a centroid nearer to x by at most s * cos(a),
    where a is the angle at the move's midpoint between the move and x.  The
    widest such cosine over a sphere lies in the plane of the move and the
    sphere's centre.
    """
    moves, middles = after - before, (before + after) / 2
    drift = np.linalg.norm(moves, axis=1)
    most = np.zeros(len(before))
    for k, centre in enumerate(before):
        away = centre - middles
        far = np.linalg.norm(away, axis=1)
        angle = np.arccos(np.clip((away * moves).sum(axis=1) / np.maximum(far * drift, 1e-300), -1, 1))
        half_width = np.where(far > radius[k], np.arcsin(np.minimum(1, radius[k] / np.maximum(far, 1e-300))), np.pi)
        nearer = drift * np.maximum(0, np.cos(np.maximum(0, angle - half_width)))
        most[k] = np.delete(nearer, k).max(initial=0)
    return most


def assign(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, its squared distance, the bound on all others, and how many were measured in full.

    ``others`` bounds the distance to all centroids but ``cluster`` from below.  Ties go to the smaller number.
    """
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    # Bounds are rounded, so a vector keeps its centroid only by a clear margin.
    unclear = np.flatnonzero(np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= others)
    points = vectors[unclear]
    apart = (points**2).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(axis=1)
    rows, nearest = np.arange(len(points)), apart.argmin(axis=1)
    cluster, others = cluster.copy(), others.copy()
    cluster[unclear], distance[unclear] = nearest, apart[rows, nearest]
    next_best = apart.astype(np.float64)
    next_best[rows, nearest] = np.inf
    others[unclear] = np.sqrt(next_best.min(axis=1, initial=np.inf))
    return cluster, distance, others, len(unclear)


def _placed(vectors: DataFrame, centroids: np.ndarray, nearer: np.ndarray) -> DataFrame:
    """``vectors`` with their ``place`` among ``centroids``, after others may have come ``nearer`` to each cluster."""

    @F.arrow_udf(PLACE)
    def place(vector: pa.Array, cluster: pa.Array, others: pa.Array) -> pa.Array:
        points = vector.flatten().to_numpy().astype(np.int64).reshape(len(vector), -1)
        own = cluster.to_numpy(zero_copy_only=False).astype(np.int64)
        found = assign(points, centroids, own, others.to_numpy(zero_copy_only=False) - nearer[own])
        return pa.StructArray.from_arrays([pa.array(found[0].astype(np.int32)), pa.array(found[1]), pa.array(found[2])], ["cluster", "distance", "others"])

    return vectors.select("vec_id", "vector", place("vector", "place.cluster", "place.others").alias("place"))


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``centroid``, ``cluster_inertia`` and ``inertia`` of each vector.

    Vectors count in whole numbers (:func:`whole_vector`); those that are
    missing, of another length or not finite are left out.  The first
    centroids are the vectors whose ids have the smallest hashes; there are
    fewer if the table has fewer vectors.  Repeated ids and equal vectors are
    separate rows.  An inertia too large for a long is null.

    The driver holds only the centroids.  Each round stores the vectors with
    their bounds, so a lost executor costs no earlier round.
    """
    spark = embeddings.sparkSession
    start = F.struct(F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("others"))
    vectors = embeddings.select("vec_id", whole_vector(F.col("embedding"), dimensions).alias("vector"), start.alias("place")).where("vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select("vector", order.alias("order")).orderBy(F.asc_nulls_last("order"), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), dimensions)

    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dimensions)]
    nearer = np.zeros(len(first))
    for _ in range(rounds):
        vectors = stored(_placed(vectors, centroids, nearer), "placed-vectors")
        before, radius = centroids, np.zeros(len(first))
        centroids = before.copy()
        for row in vectors.groupBy("place.cluster").agg(F.count("*").alias("n"), F.max("place.distance").alias("far"), *sums).collect():
            centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(dimensions)]
            radius[row.cluster] = np.sqrt(row.far)
        nearer = loosening(before.astype(float), centroids.astype(float), radius)
    places = stored(_placed(vectors, centroids, nearer).select("vec_id", "place.cluster", "place.distance"), "places")

    sizes = {row.cluster: row.inertia for row in places.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in sizes.values() or sum(sizes.values()) >= 1 << 63 else sum(sizes.values())
    ends = [(k, centroid, sizes.get(k), total) for k, centroid in enumerate(centroids.tolist())]
    ends = spark.createDataFrame(ends, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return places.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector among 16, after three rounds, with a digest of its centroid."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")

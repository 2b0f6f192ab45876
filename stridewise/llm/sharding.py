"""Uniform shuffle of a table into shards of equal row counts.

The rows are dealt by a communication matrix: how many rows of each block go
to each shard is drawn from the multivariate hypergeometric distribution,
which is how a uniform permutation would deal them.  Rows are permuted within
their block, exchanged, and permuted again within their shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewise.llm.tables import read_table

# NumPy draws from smaller populations only.
NUMPY_POPULATION = 900_000_000
BROADCAST_BYTES = 64 << 20


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows are among the ``good`` ones of a population of any size.

    Large populations are drawn from the same distribution by the ratios of
    its neighbouring probabilities, 12 standard deviations to each side.
    """
    if good + bad < NUMPY_POPULATION:
        return int(draw.hypergeometric(good, bad, taken))
    share = good / (good + bad)
    reach = 12 * (math.sqrt(taken * share * (1 - share)) + 1)
    low, high = max(0, taken - bad, math.floor(taken * share - reach)), min(taken, good, math.ceil(taken * share + reach))
    k = np.arange(low, high, dtype=np.float64)
    ratios = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, draw.random() * chances[-1], "right"))


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; shard totals are at most one apart."""
    draw, total = np.random.default_rng(seed), sum(block_rows)
    left = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = np.zeros((len(block_rows), shards), dtype=np.int64)
    for block, rows in enumerate(block_rows):
        others = total
        for shard, room in enumerate(left):
            others -= room
            matrix[block, shard] = sent = hypergeometric(draw, room, others, rows) if rows else 0
            left[shard], rows, total = room - sent, rows - sent, total - sent
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = 65_536, least_blocks: int = 512) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0 up, without gaps in a shard).

    All of a row's columns decide its random keys, so a repeated or restarted
    run deals the same table the same way, however it is partitioned.  Equal
    rows are interchangeable.  Columns of the input named ``shard`` or ``slot``
    are replaced.  An empty table stays empty.

    The driver holds one row count per block and shard.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(F.struct(*columns).alias("row"))
    parts = [F.col("row").getField(c) for c in columns]
    keyed = rows.select("row", F.xxhash64(F.lit(seed), *parts).alias("first"), F.xxhash64(F.lit(~seed), *parts).alias("second"))

    total = rows.count()
    blocks = max(least_blocks, -(-total // block_rows))
    keyed = keyed.withColumn("block", F.pmod("first", F.lit(blocks)))
    counts = {r["block"]: r["count"] for r in keyed.groupBy("block").count().collect()}
    matrix = communication_matrix([counts.get(b, 0) for b in range(blocks)], shards, seed)
    cuts = spark.createDataFrame([(b, to) for b, to in enumerate(np.cumsum(matrix, axis=1).tolist())], "block long, cuts array<long>")
    if matrix.nbytes <= BROADCAST_BYTES:
        cuts = F.broadcast(cuts)

    place = F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
    sent = (
        keyed.withColumn("place", place)
        .join(cuts, "block")
        .withColumn("shard", F.size(F.filter("cuts", lambda cut: cut < F.col("place"))))
        .withColumn("bin", F.pmod("second", F.lit(max(16, -(-total // (shards * block_rows))))))
        .select("row", "first", "second", "shard", "bin")
    )
    # Bins split a shard's second permutation over tasks; each starts where the bins before it end.
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "bin").count().select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    if total // block_rows * 24 <= BROADCAST_BYTES:
        starts = F.broadcast(starts)
    within = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("second", "first"))
    return (
        sent.withColumn("within", within)
        .join(starts, ["shard", "bin"])
        .select("row.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents"), 24).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

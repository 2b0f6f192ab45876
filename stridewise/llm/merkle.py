"""A Merkle tree over the rows of a table, with a proof for every row.

Rows of a group form a binary tree in their order, and the groups' roots form
another one.  Only every tenth level is stored.  A proof needs the levels in
between too: they are computed again for one aligned subtree at a time, from
its stored nodes, give their siblings to the proofs and are forgotten.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridewise.llm.tables import read_table
from stridewise.operators.ranking import running_sums
from stridewise.session import stored

# Levels from one stored level to the next; a subtree has 2 ** LEVELS stored nodes at most.
LEVELS = 10
# A step of a proof: what stands before and after the node in the text whose digest is its parent.
PROOF = "array<struct<before: string, after: string>>"
ADDED = ("subroot", "root", "proof")


def record_digest(*values: Column) -> Column:
    """SHA-256 of ``values``, each with its length in bytes, or ``-`` for a missing one, so that no two records are written alike."""
    fields = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that ``proof`` leads to from the digest ``node``."""
    return F.aggregate(proof, node, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def subtree(nodes: list[str], whole_tree: bool) -> list[list[str]]:
    """``nodes`` and the levels above them, up to the next stored one or, in a ``whole_tree``, the root."""
    levels = [nodes]
    while len(levels) <= LEVELS and not (whole_tree and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _levels(table: pa.Table) -> tuple[int, list[list[str]]]:
    """The number of a subtree's first stored node, and the levels of that subtree."""
    start = table.column("position")[0].as_py() >> LEVELS << LEVELS
    return start, subtree(table.column("digest").to_pylist(), start == 0 and len(table) < 1 << LEVELS)


def _parents(table: pa.Table) -> pa.Table:
    start, levels = _levels(table.sort_by("position"))
    return pa.table({"tree": table.column("tree")[:1], "position": pa.array([start >> LEVELS]), "digest": pa.array(levels[-1])})


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` (``tree``, ``position`` from 0, ``digest``) and every tenth level above them; the last has one node a tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("position")).first()[0] or 0) > 0:
        block = F.shiftright("position", LEVELS).alias("block")
        levels.append(stored(levels[-1].select("tree", "position", "digest").groupBy("tree", block).applyInArrow(_parents, "tree string, position long, digest string"), "nodes"))
    return levels


def with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof``, where ``above`` has the ``subroot`` and the ``proof`` of the next stored level."""
    schema = StructType([*nodes.schema.fields, above.schema["subroot"], above.schema["proof"]])
    arrow_schema = to_arrow_schema(schema)

    def prove(table: pa.Table, parent: pa.Table) -> pa.Table:
        if not len(table):
            return arrow_schema.empty_table()
        table = table.sort_by("position")
        start, levels = _levels(table)
        at, steps = table.column("position").to_numpy() - start, []
        for level, known in enumerate(levels[:-1]):
            place = at >> level
            sibling = np.array([*known, ""], dtype=object)[np.minimum(place ^ 1, len(known))]
            steps.append((np.where(place & 1, sibling, ""), np.where(place & 1, "", sibling)))
        for step in parent.column("proof")[0].as_py():
            steps.append((np.full(len(at), step["before"], object), np.full(len(at), step["after"], object)))
        before, after = (pa.array(np.stack([s[k] for s in steps], axis=1).ravel() if steps else [], pa.string()) for k in (0, 1))
        ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(steps))
        proof = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([before, after], ["before", "after"]))
        return pa.table([*table.columns, pa.repeat(parent.column("subroot")[0], len(at)), proof], names=arrow_schema.names).cast(arrow_schema)

    block = F.shiftright("position", LEVELS)
    return nodes.groupBy("tree", block.alias("block")).cogroup(above.groupBy("tree", F.col("position").alias("block"))).applyInArrow(prove, schema)


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with proofs that end in those of ``above``, which has a row for each tree."""
    for nodes in reversed(levels[:-1] or levels):
        above = with_proofs(nodes, above.select("tree", "position", "subroot", "proof"))
    return above


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """``position`` from 0 of each row in its ``tree``, by ``order``."""
    return stored(running_sums(rows, ["tree"], order, {"position": F.lit(1)}).withColumn("position", F.col("position") - 1), "leaves")


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the table and their ``proof`` up to the root.

    A group's rows are leaves by ``order``, and two neighbouring nodes (or a
    last one alone) have the digest of their joined digests as parent, until
    one is left.  The groups' roots are joined likewise, by ``group``.
    Missing values of ``group`` form the first group, and missing values of
    ``order`` come first in it; ties follow the digest, so equal rows are
    interchangeable.  Columns of the input named as the added ones are
    replaced.  An empty table stays empty.

    ``rows`` should be slim: a task holds those of one subtree, up to 1,024.
    """
    columns = [c for c in rows.columns if c not in ADDED]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Many rows may share all their columns; their number spreads them over tasks.
    place = F.struct(F.col(order).alias("order"), F.col(digest).alias("digest"), F.monotonically_increasing_id().alias("row"))
    leaves = rows.select(tree.alias("tree"), place.alias("place"), F.col(digest).alias("digest"), F.struct(*columns).alias("row"))
    levels = stored_levels(_numbered(leaves, "place").drop("place"))

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = stored_levels(_numbered(subroots, "name"))
    root = top[-1].first()
    above = _proven(top, top[-1].select("tree", "position", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof")))
    above = _proven(levels, above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "proof"))
    return above.select("row.*", "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest entry of every document, and whether its proof holds after some lengths were tampered with.

    One in seven documents is taken to have one more character than it had
    when the tree was built.
    """
    documents = read_table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = documents.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(tampered, leaf(F.col("n_chars") + 1)).alias("found"))
    proven = merkle_proofs(rows, "lang", "doc_id", "leaf")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.coalesce("found", "leaf"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

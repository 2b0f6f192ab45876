"""The Merkle manifest against a tree that is built level by level in Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from stridewise.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def parents(nodes):
    return [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]


def siblings(nodes, at):
    """The other nodes of each run on the way up, as (before, after)."""
    steps = []
    while len(nodes) > 1:
        other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
        steps.append((other, "") if at & 1 else ("", other))
        nodes, at = parents(nodes), at >> 1
    return steps


def top_of(nodes):
    while len(nodes) > 1:
        nodes = parents(nodes)
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_a_tree_built_whole(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    groups = {None: 1, "de": 5, "en": 37, "fr": 8, "é": 2}
    rows = [(i, group, digest(str(i))) for group, n in groups.items() for i in range(100 * len(group or ""), 100 * len(group or "") + n)]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string").repartition(5)
    found = {(r.lang, r.id): r for r in merkle.merkle_proofs(table, "lang", "id", "leaf").collect()}
    assert len(found) == len(rows)
    leaves = {group: [leaf for _, g, leaf in sorted(rows, key=lambda r: r[0]) if g == group] for group in groups}
    subroots = [top_of(nodes) for nodes in leaves.values()]
    for k, (group, nodes) in enumerate(leaves.items()):
        for at in range(len(nodes)):
            row = found[group, 100 * len(group or "") + at]
            assert (row.subroot, row.root) == (subroots[k], top_of(subroots))
            assert [tuple(step) for step in row.proof] == siblings(nodes, at) + siblings(subroots, k)


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    rows = [(None, "a", 1), (None, "a", 1), (7, "a", 2), (7, "a", 2), (7, None, 3)] * 30
    table = spark.createDataFrame(rows, "doc_id long, lang string, root int").withColumn("position", F.lit("mine"))
    table = table.withColumn("leaf", merkle.record_digest(F.col("doc_id"), F.col("lang")))
    proven = merkle.merkle_proofs(table, "lang", "doc_id", "leaf")
    assert proven.columns == ["doc_id", "lang", "position", "leaf", "subroot", "root", "proof"]
    found = proven.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 150 and all(r.folded == r.root and r.position == "mine" for r in found)
    assert merkle.merkle_proofs(table.limit(0), "lang", "doc_id", "leaf").count() == 0


def test_only_tampered_documents_fail(spark, tmp_path):
    rows = [(i, None if i % 9 == 0 else f"täxt {i}" * (i % 5), "en" if i % 3 else None, "web", None if i % 4 == 0 else i) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in merkle.document_proofs(spark, str(tmp_path)).collect()}
    written = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    for doc_id, text, lang, source, n_chars in rows:
        row = found[doc_id]
        assert row.leaf == digest(*map(written, (doc_id, source, lang, n_chars, text)))
        assert row.verified == (n_chars is None or zlib.crc32(str(doc_id).encode()) % 7 > 0)

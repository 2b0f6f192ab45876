"""The vector operators against all pairs of a small table."""

import numpy as np
from pyspark import SparkContext
from pyspark.sql import functions as F

from stridewise.llm import range_join
from stridewise.llm.nearest import nearest
from stridewise.llm.range_join import near_vectors


def table(spark):
    draw = np.random.default_rng(1)
    centers = draw.standard_normal((12, 16))
    vectors = [(centers[i % 12] + 0.25 * draw.standard_normal(16)).tolist() for i in range(400)]
    vectors[50:60] = [vectors[3]] * 10
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v, None if i % 41 == 5 else i % 2) for i, v in enumerate([*vectors, *odd])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_range_join_equals_all_pairs(spark):
    rows, embeddings = table(spark)
    vectors = np.array([v for _, v, _ in rows[:400]])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([-1 if label is None else label for _, _, label in rows[:400]])
    links = (units @ units.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(links, False)
    component = np.arange(400)
    for _ in range(400):
        component = np.array([min(component[i], component[links[i]].min(initial=400)) for i in range(400)])
    found = {r.vec_id: r for r in near_vectors(embeddings).collect()}
    assert len(found) == 404 and links.any()
    assert [found[i].n_links for i in range(404)] == [*links.sum(axis=1), 0, 0, 0, 0]
    assert [found[i].component_id for i in range(404)] == [*component, 400, 401, 402, 403]


def test_only_divided_labels_send_pivots(spark, monkeypatch):
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))
    monkeypatch.setattr(range_join, "CELL_ROWS", 40)
    draw = np.random.default_rng(2)
    centers = draw.standard_normal((100, 8))
    # Label 0 has 100 close pairs and is divided; each other label has one pair.
    rows = [(i, (centers[i % 100] + 0.01 * draw.standard_normal(8)).tolist(), 0 if i < 200 else 1 + i % 100) for i in range(400)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    pivots = [value for value in sent if isinstance(value, dict)]
    assert [[len(vectors) for vectors in value.values()] for value in pivots] == [[5]]
    assert all(r.n_links >= 1 for r in found) and len(found) == 400
    assert all(r.n_links == 1 and r.component_id == 200 + r.vec_id % 100 for r in found if r.vec_id >= 200)


def test_nearest_neighbours_reach_high_recall(spark):
    rows, embeddings = table(spark)
    vectors = np.array([v for _, v, _ in rows[:400]])
    found = nearest(embeddings, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 400, 20):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(400), apart))[:10].tolist()))
    assert hits >= 0.9 * 200


def test_vectors_of_different_lengths_are_searched_apart(spark):
    rows = [(i, [float(i + 1)] * (2 if i % 2 else 3)) for i in range(40)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 4, 2).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == {(0, 1): 2, (0, 2): 4, (1, 1): 3, (1, 2): 5, (2, 1): 0, (2, 2): 4, (3, 1): 1, (3, 2): 5}


def test_links_between_cells_copy_few_vectors(spark, monkeypatch):
    placed, stored = [], range_join.stored
    monkeypatch.setattr(range_join, "stored", lambda df, name: placed.append((name, stored(df, name))) or placed[-1][1])
    monkeypatch.setattr(range_join, "CELL_ROWS", 100)
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((1000, 64))
    vectors[500:550] = vectors[:50] + 0.2 * draw.standard_normal((50, 64))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum(axis=1) - 1
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert links.sum() >= 90
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(links.tolist()))
    # Random directions are far apart, so hardly any vector belongs near another cell.
    assert dict(placed)["near-vectors"].count() <= 1100

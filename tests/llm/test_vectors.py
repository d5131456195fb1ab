"""Vector searches against brute force, on small tables made up here."""

import numpy as np
import pytest

from ledgerlens.llm import near_dup, neighbours
from ledgerlens.llm.near_dup import near_duplicate_vectors
from ledgerlens.llm.neighbours import nearest_neighbours

SCHEMA = "label string, embedding array<float>, vec_id long, n int"


def table(spark, rows):
    return spark.createDataFrame(
        [("x", v if v is None else [None if x is None else float(x) for x in v], i, 0) for i, v in rows], SCHEMA)


def random_rows(n, width=24, seed=1):
    return np.random.default_rng(seed).normal(size=(n, width)).astype(np.float32)


ODD = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [1.0, None] * 12),
       (905, [float("inf")] * 24), (None, [1.0] * 24)]


def brute_force(points, ids, queries, k):
    scores = np.round(points.astype(float) @ points.astype(float).T, 12)
    want = {}
    for q in queries:
        order = sorted((-scores[q, j], ids[j]) for j in range(len(ids)) if j != q)[:k]
        want[ids[q]] = [i for _, i in order]
    return want


def found_by(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


@pytest.mark.parametrize("scale", [False, True])
def test_neighbours_recall(spark, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)      # several leaves and blocks
    points = random_rows(1500)
    if scale:       # inner products of vectors of unlike lengths
        points *= np.linspace(0.5, 1.5, len(points), dtype=np.float32)[:, None]
    vectors = table(spark, [*enumerate(points), *ODD])
    found = found_by(nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10))
    want = brute_force(points, range(1500), range(0, 1500, 20), 10)
    assert found.keys() == want.keys() and all(len(x) == 10 for x in found.values())
    assert np.mean([len({*want[q]} & {*found[q]}) / 10 for q in want]) >= 0.9


def test_neighbours_of_few_rows_are_exact(spark):
    points = random_rows(40)
    points[10:30] = points[10]      # ties go to the smaller id
    vectors = table(spark, [*enumerate(points), (3, points[3]), *ODD])
    rows = nearest_neighbours(vectors, vectors.where("vec_id in (3, 12, 902)"), k=5)
    assert found_by(rows) == brute_force(points, range(40), [3, 12], 5)
    assert {r.query_id: r.score for r in rows.where("rank = 1").collect()}[12] == pytest.approx(
        float(points[12].astype(float) @ points[12].astype(float)), abs=1e-14)
    assert len(found_by(nearest_neighbours(vectors, vectors.where("vec_id = 3"), k=100))[3]) == 39


def test_neighbours_of_nothing(spark):
    vectors = table(spark, ODD)
    assert nearest_neighbours(vectors, vectors).count() == 0
    assert nearest_neighbours(vectors.where("false"), vectors.where("false")).count() == 0


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_ROWS", 16)         # large buckets are split
    random = np.random.default_rng(2)
    points = random_rows(600)
    points[100:180] = points[100] + random.normal(size=(80, 24)) * 0.08
    points[200:230] = points[200]                           # copies
    points[300:340] = points[300] + np.cumsum(random.normal(size=(40, 24)) * 0.2, axis=0)   # a chain of links
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(600)
    while (now := np.where(near, component, 600).min(axis=1)).tolist() != component.tolist():
        component = now
    got = {r.vec_id: r for r in near_duplicate_vectors(
        table(spark, [*enumerate(points), (7, points[7]), *ODD]), recall=0.9999).collect()}
    assert len(got) == 600 + len(ODD)
    assert [got[i].component_id for i in range(600)] == component.tolist()
    assert [got[i].n_links for i in range(600)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].kept == (component[i] == i) for i in range(600))
    for i, _ in ODD:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


@pytest.mark.parametrize("n_rows", [100_000, 100_000_000])
def test_tables_reach_the_recall_at_any_size(n_rows):
    random = np.random.default_rng(4)
    rows, aside = random.normal(size=(2, 12_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    codes = near_dup.fit_codes(rows[:8000], n_rows, 0.95, 0.98)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    near = 0.95 * rows + np.sqrt(1 - 0.95 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    assert (codes.keys(rows[8000:]) == codes.keys(near[8000:])).any(axis=1).mean() >= 0.97


def test_a_recall_out_of_reach_compares_all_pairs():
    rows = random_rows(200, width=2)
    codes = near_dup.fit_codes(rows / np.linalg.norm(rows, axis=1, keepdims=True), 200, -0.99, 1.0)
    assert (codes.keys(rows) == 0).all()


def test_near_duplicates_of_nothing(spark):
    vectors = table(spark, ODD)
    assert near_duplicate_vectors(vectors).count() == len(ODD)
    assert near_duplicate_vectors(vectors.where("false")).count() == 0

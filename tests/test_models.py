"""Classifiers, folds and scaling on small tables the tests build.

Rows are made up for the test: six normal features, the class set by a linear
rule (separable) or drawn at random (no signal)."""

import numpy as np
import pandas as pd
import pytest
from ledgerlens.models.evaluation import classification_metrics
from ledgerlens.models.folds import kfold, stratified_kfold
from ledgerlens.models.neighbours import NearestNeighbours
from ledgerlens.models.perceptron import Perceptron
from ledgerlens.models.scaling import standardize
from ledgerlens.models.splits import split_tables

FEATURES = [f"x{i}" for i in range(6)]


def _table(spark, n=360, seed=3, shuffled=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES)))
    y = (x[:, 0] + 0.6 * x[:, 1] > 0.4).astype(int)
    if shuffled:
        y = rng.permutation(y)
    pdf = pd.DataFrame(x, columns=FEATURES)
    # Ids are not in row order, and one row repeats another's features exactly.
    pdf.insert(0, "loan_id", (np.arange(n) * 7919) % 100003)
    pdf["class"] = y
    pdf.loc[n - 1, FEATURES] = pdf.loc[0, FEATURES].values
    pdf.loc[n - 1, "class"] = pdf.loc[0, "class"]
    return spark.createDataFrame(pdf)


def _accuracy(scores):
    m = classification_metrics(scores, ("repeat", "fold")).toPandas()
    return float((m["accuracy"] * m["loans"]).sum() / m["loans"].sum())


@pytest.fixture(scope="module")
def separable(spark):
    data = _table(spark)
    return {scaled: split_tables(data, FEATURES, k=3, repeats=1, seed=5, scale=scaled)
            for scaled in (True, False)}


def test_knn_matches_brute_force(spark, separable):
    sp = separable[True]
    got = NearestNeighbours(k=5).score(sp).toPandas()
    train = sp.train.select("fold", "loan_id", "label", "x").toPandas()
    test = sp.evaluate.select("fold", "loan_id", "x").toPandas()
    want = {}
    for fold, rows in test.groupby("fold"):
        tr = train[train.fold == fold]
        tx = np.stack(tr.x.values)
        for lid, x in zip(rows.loan_id, rows.x):
            d = np.sqrt(((tx - np.asarray(x)) ** 2).sum(axis=1))
            order = np.lexsort((tr.loan_id.values, d))[:5]
            want[(fold, lid)] = tr.label.values[order].mean()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert r.p_default == pytest.approx(want[(r.fold, r.loan_id)])


def test_kfold_is_a_partition_per_repeat(spark):
    data = _table(spark).select("loan_id")
    folded = kfold(data, k=4, repeats=2, seed=9).toPandas()
    assert len(folded) == 2 * 360
    for _, rows in folded.groupby("repeat"):
        assert rows.loan_id.is_unique and len(rows) == 360
        sizes = rows.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == {0, 1, 2, 3}
    a = folded[folded.repeat == 0].set_index("loan_id").fold
    b = folded[folded.repeat == 1].set_index("loan_id").fold
    assert (a != b.reindex(a.index)).any()
    again = kfold(data, k=4, repeats=2, seed=9).toPandas()
    pd.testing.assert_frame_equal(
        folded.sort_values(["repeat", "loan_id"]).reset_index(drop=True),
        again.sort_values(["repeat", "loan_id"]).reset_index(drop=True))


def test_stratified_folds_keep_class_ratio_in_id_order(spark):
    data = _table(spark).select("loan_id", "class")
    got = stratified_kfold(data, k=10).toPandas()
    for _, rows in got.groupby("class"):
        rows = rows.sort_values("loan_id")
        n = len(rows)
        expected = np.concatenate([np.full(n // 10 + (1 if f < n % 10 else 0), f)
                                   for f in range(10)])
        assert list(rows.fold) == list(expected)


def test_standardize_uses_population_std(spark):
    data = _table(spark)
    got = standardize(data, FEATURES, keep=["loan_id"]).toPandas().sort_values("loan_id")
    src = data.toPandas().sort_values("loan_id")
    for f in FEATURES:
        v = src[f].values
        np.testing.assert_allclose(got[f].values, (v - v.mean()) / v.std(ddof=0), rtol=1e-9)


def test_larger_penalty_shrinks_the_weights():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 6))
    y = (x[:, 0] > 0).astype(float)
    sizes = [sum((w ** 2).sum() for w in Perceptron(hidden=16, penalty=p, max_iter=200, rate=0.01).fit(
        x, y, np.arange(200), np.random.default_rng(1))) for p in (0.0, 1.0, 10.0)]
    assert sizes[0] > sizes[1] > sizes[2]

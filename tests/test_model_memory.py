"""What a fit or a prediction holds beside its rows is bounded."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.models.boosting import RealAdaBoost
from ledgerlens.models.neighbours import NearestNeighbours
from ledgerlens.models.splits import Splits


def _peak_bytes(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_neighbours_hold_few_distances_at_once():
    random = np.random.default_rng(1)
    known, x = random.normal(size=(60_000, 5)), random.normal(size=(300, 5))
    model = known, np.zeros(60_000), np.arange(60_000)
    assert _peak_bytes(lambda: NearestNeighbours().predict(model, x)) < 50e6


def test_boosting_takes_little_memory_beside_the_rows():
    random = np.random.default_rng(1)
    x = random.normal(size=(20_000, 40))
    y = (x[:, 0] > 1).astype(float)
    assert _peak_bytes(lambda: RealAdaBoost(rounds=2).fit(x, y, np.arange(len(y)), random)) < 3.5 * x.nbytes


def test_neighbours_are_scored_without_models_on_the_driver(spark, monkeypatch):
    x = [[float(i)] for i in range(60)]
    train = spark.createDataFrame([(0, 0, i, float(i > 30), x[i]) for i in range(60)],
                                  "repeat int, fold int, loan_id long, label double, x array<double>")
    monkeypatch.setattr(NearestNeighbours, "group_rows", 7)
    monkeypatch.setattr(NearestNeighbours, "models", None)
    splits = Splits(train, train.withColumn("split", F.lit("test")), [(0, 0)], ["x"])
    scores = {r["loan_id"]: r["p_default"] for r in NearestNeighbours(k=1).score(splits).collect()}
    assert scores == {i: float(i > 30) for i in range(60)}

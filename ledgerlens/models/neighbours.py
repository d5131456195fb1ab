"""Vote of the nearest training loans."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .per_split import SCORE_FIELDS, SplitClassifier
from .splits import SCORE_COLUMNS, Splits


class NearestNeighbours(SplitClassifier):
    """Share of bad loans among the ``k`` nearest training loans (Euclidean,
    unweighted, ties in distance broken by loan id)."""

    name = "knn"
    distances = 1_000_000
    group_rows = 20_000

    def __init__(self, k: int = 5):
        self.k = k

    def fit(self, x, y, ids, random) -> tuple:
        return x, y, ids

    def predict(self, model, x) -> np.ndarray:
        known, y, ids = model
        k = min(self.k, len(y))
        lengths = (known ** 2).sum(axis=1)
        out = np.empty(len(x))
        # The distances held at once don't grow with the training loans.
        step = max(1, self.distances // len(y))
        for start in range(0, len(x), step):
            part = x[start:start + step]
            rough = part @ known.T
            rough *= -2
            rough += lengths
            rough += (part ** 2).sum(axis=1)[:, None]
            least = np.partition(rough, k - 1, axis=1)[:, k - 1:k]
            # The product rounds, so all that may be among the nearest are measured again.
            largest = max(rough.max(), -rough.min())
            row, near = np.nonzero(rough <= least + 1e-9 * (1 + largest))
            distance = ((part[row] - known[near]) ** 2).sum(axis=1)
            order = np.lexsort((ids[near], distance, row))
            row, near = row[order], near[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            out[start:start + step] = np.bincount(row[first], y[near[first]], len(part)) / k
        return out

    def score(self, splits: Splits, models: dict | None = None) -> DataFrame:
        """Score ``splits.evaluate``.  A model is as large as its training set, so unless
        ``models`` are given, about ``group_rows`` loans at a time meet the training
        loans of their split in a task, and no model passes the driver."""
        if models is not None:
            return super().score(splits, models)
        group = ["repeat", "fold", "part"]
        largest = splits.evaluate.groupBy("repeat", "fold").count().agg(F.max("count")).first()[0] or 1
        parts = -(-largest // self.group_rows)
        known = self.learned(splits).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))) \
            .toDF("repeat", "fold", "loan_id", "label", "x", "part")     # apart from the rows, if both are one table
        rows = splits.evaluate.select(*SCORE_COLUMNS[:-1], "x") \
            .withColumn("part", F.pmod(F.xxhash64("loan_id"), F.lit(parts)).cast("int"))

        def predict(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
            p = 0.0
            if len(rows) and len(known):
                known = known.sort_values("loan_id")
                model = np.stack(known["x"].to_numpy()), known["label"].to_numpy(float), known["loan_id"].to_numpy()
                p = self.predict(model, np.stack(rows["x"].to_numpy()))
            return rows[SCORE_COLUMNS[:-1]].assign(p_default=p)

        tasks = 2 * len(splits.keys) * parts
        return rows.repartition(tasks, *group).groupBy(*group).cogroup(
            known.repartition(tasks, *group).groupBy(*group)).applyInPandas(predict, SCORE_FIELDS)

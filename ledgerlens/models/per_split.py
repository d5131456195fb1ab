"""Classifiers that one task fits per split.

The splits of a cross-validation are many and their training sets small, so
every split is fitted as a whole by one task, and all splits at the same time.
What a task reads is bounded: of a larger training set, ``max_rows`` loans are
learned from, chosen by a hash of their id.  Scoring covers every loan, in
batches, with the fitted models sent to all executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stage import stage_table
from .splits import SCORE_COLUMNS, Splits

MODEL_FIELDS = "repeat int, fold int, model binary"
SCORE_FIELDS = "repeat int, fold int, split string, loan_id long, label double, p_default double"


def save_models(spark: SparkSession, models: dict, path: str) -> dict:
    """Write fitted models as a new version of a table and return them as read back."""
    rows = [(repeat, fold, pickle.dumps(model)) for (repeat, fold), model in models.items()]
    return _loaded(stage_table(spark.createDataFrame(rows, MODEL_FIELDS), path))


def _loaded(fitted: DataFrame) -> dict:
    return {(r["repeat"], r["fold"]): pickle.loads(r["model"]) for r in fitted.collect()}


class SplitClassifier:
    """Base: a subclass says how to fit arrays and how to predict."""

    name = "classifier"
    max_rows = 100_000
    seed = 0

    def fit(self, x: np.ndarray, y: np.ndarray, ids: np.ndarray, random: np.random.Generator):
        """The model of the rows ``x`` with the classes ``y`` (1 = bad)."""
        raise NotImplementedError

    def predict(self, model, x: np.ndarray) -> np.ndarray:
        """Probability of default of each row."""
        raise NotImplementedError

    def learned(self, splits: Splits) -> DataFrame:
        """The training rows that each split's model learns from."""
        split = ["repeat", "fold"]
        sizes = splits.train.groupBy(*split).agg(F.count("*").alias("n"))     # one row per split
        return splits.train.join(F.broadcast(sizes), split) \
            .where(F.pmod(F.xxhash64("loan_id", *split), "n") < self.max_rows) \
            .select(*split, "loan_id", "label", "x")

    def models(self, splits: Splits) -> dict:
        """The fitted model of each ``(repeat, fold)``.  A training set with one
        class can only predict that class: its model is the number 0 or 1."""
        split = ["repeat", "fold"]

        def fit(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("loan_id")
            y, ids = rows["label"].to_numpy(float), rows["loan_id"].to_numpy()
            model = float(y[0])
            if (y != y[0]).any():
                model = self.fit(np.stack(rows["x"].to_numpy()), y, ids, np.random.default_rng(self.seed))
            return rows[split].head(1).assign(model=pickle.dumps(model))

        # More partitions than splits, so that few tasks get two of them.
        fitted = self.learned(splits).repartition(4 * len(splits.keys), *split).groupBy(*split).applyInPandas(
            fit, MODEL_FIELDS)
        return _loaded(fitted)

    def score(self, splits: Splits, models: dict | None = None) -> DataFrame:
        """Score ``splits.evaluate`` with ``models`` (default: fitted here)."""
        models = self.models(splits) if models is None else models
        models = splits.train.sparkSession.sparkContext.broadcast(models)

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for key, rows in batch.groupby(["repeat", "fold"]):
                    model = models.value.get(key, 0.0)
                    p = model if isinstance(model, float) else self.predict(model, np.stack(rows["x"].to_numpy()))
                    yield rows.drop(columns="x").assign(p_default=p)

        return splits.evaluate.select(*SCORE_COLUMNS[:-1], "x").mapInPandas(predict, SCORE_FIELDS)

"""Classifiers that score loans by their probability of default.

Every classifier implements ``score(splits) -> DataFrame`` returning
``(repeat, fold, split, loan_id, label, p_default)`` for each row of
``splits.evaluate``.  MLlib estimators are fitted once per split (splits are
submitted from a small thread pool so that their jobs overlap).  Those that
MLlib lacks, or has without their limits, are fitted by one task per split (see
``per_split``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .splits import SCORE_COLUMNS, Splits


def split_counts(splits: Splits) -> dict[tuple[int, int], tuple[int, int]]:
    """(rows, bad rows) of each split's training set: one small aggregate."""
    rows = (splits.train.groupBy("repeat", "fold")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad")).collect())
    return {(r["repeat"], r["fold"]): (r["n"], int(r["bad"] or 0)) for r in rows}


def _one_split(df: DataFrame, key) -> DataFrame:
    r, f = key
    return df.where((F.col("repeat") == r) & (F.col("fold") == f))


def _constant(evaluate: DataFrame, p: float) -> DataFrame:
    return evaluate.withColumn("p_default", F.lit(float(p)))


class Classifier:
    """Base: per-split fitting with a thread pool."""

    name = "classifier"
    # Fits of small splits are bound by job scheduling, so eight run at once.
    parallel_splits = 8

    def estimator(self, train_rows: int):
        raise NotImplementedError

    def _score_split(self, splits: Splits, key, counts) -> DataFrame:
        n, bad = counts.get(key, (0, 0))
        evaluate = _one_split(splits.evaluate, key)
        if n == 0 or bad in (0, n):
            # A training set with one class (possible on tiny data) can only
            # predict that class.
            return _constant(evaluate, 1.0 if n and bad == n else 0.0)
        model = self.estimator(n).fit(_one_split(splits.train, key))
        out = model.transform(evaluate)
        return out.withColumn("p_default", vector_to_array("probability")[1])

    def score(self, splits: Splits) -> DataFrame:
        counts = split_counts(splits)
        with ThreadPoolExecutor(max_workers=self.parallel_splits) as pool:
            parts = list(pool.map(lambda key: self._score_split(splits, key, counts).select(
                *SCORE_COLUMNS), splits.keys))
        return reduce(DataFrame.unionByName, parts)


class GaussianNB(Classifier):
    """Gaussian naive Bayes: per class, independent normal features."""
    name = "gaussian_nb"

    def estimator(self, train_rows):
        return NaiveBayes(modelType="gaussian", featuresCol="features", labelCol="label")


class L2Logistic(Classifier):
    """Logistic regression with an L2 penalty of strength ``C`` on the summed
    log-loss; MLlib averages the loss, so its ``regParam`` is 1 / (C·n)."""
    name = "logistic_regression"

    def __init__(self, C: float = 1.0, max_iter: int = 100):
        self.C, self.max_iter = C, max_iter

    def estimator(self, train_rows):
        return LogisticRegression(regParam=1.0 / (self.C * train_rows), elasticNetParam=0.0,
                                  standardization=False, maxIter=self.max_iter,
                                  family="binomial")

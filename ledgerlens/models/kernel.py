"""RBF-kernel support vector machine, approximated with random Fourier
features (Rahimi and Recht, 2007) so that training is a linear SVM.

z(x) = sqrt(2/D)·cos(W·x + b) with W ~ N(0, 2γ), b ~ U(0, 2π) drawn from a
seed makes z(x)·z(y) ≈ exp(-γ·|x - y|²).  The feature map runs in Arrow
batches (NumPy inside each task); MLlib's ``LinearSVC`` is fitted on z with
``regParam = 1/(C·n)`` (the hinge loss is summed in the SVM objective and
averaged in MLlib's), and a logistic curve fitted to the training margins
maps margins to probabilities.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .classifiers import split_counts
from .splits import SCORE_COLUMNS, Splits


def fourier_map(inputs: int, components: int, gamma: float, seed: int):
    """A pandas UDF mapping array<double> feature rows to Fourier features."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(inputs, components))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    scale = np.sqrt(2.0 / components)

    @pandas_udf("array<double>")
    def fourier(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        m = np.vstack(x.to_numpy())
        z = scale * np.cos(m @ w + b)
        return pd.Series(list(z))

    return fourier


class RbfSvm:
    name = "rbf_svm"

    def __init__(self, C: float = 10.0, gamma: float = 0.0015, components: int = 256,
                 seed: int = 0, parallel_splits: int = 8, max_iter: int = 100):
        self.C, self.gamma, self.D, self.seed = C, gamma, components, seed
        self.parallel, self.max_iter = parallel_splits, max_iter

    def _score_split(self, splits: Splits, key, counts, fmap) -> DataFrame:
        r, f = key
        n, bad = counts.get(key, (0, 0))
        evaluate = splits.evaluate.where((F.col("repeat") == r) & (F.col("fold") == f))
        if n == 0 or bad in (0, n):
            return evaluate.withColumn("p_default", F.lit(1.0 if n and bad == n else 0.0))
        train = splits.train.where((F.col("repeat") == r) & (F.col("fold") == f))
        train = train.withColumn("features", array_to_vector(fmap("x")))
        svm = LinearSVC(regParam=1.0 / (self.C * n), maxIter=self.max_iter,
                        standardization=False).fit(train)
        platt_in = VectorAssembler(inputCols=["margin"], outputCol="mfeat")
        tm = svm.transform(train).withColumn("margin", vector_to_array("rawPrediction")[1])
        platt = LogisticRegression(featuresCol="mfeat", labelCol="label", regParam=0.0,
                                   probabilityCol="platt_p", rawPredictionCol="platt_raw",
                                   predictionCol="platt_pred").fit(platt_in.transform(tm))
        ev = evaluate.withColumn("features", array_to_vector(fmap("x")))
        em = svm.transform(ev).withColumn("margin", vector_to_array("rawPrediction")[1])
        out = platt.transform(platt_in.transform(em))
        return out.withColumn("p_default", vector_to_array("platt_p")[1])

    def score(self, splits: Splits) -> DataFrame:
        counts = split_counts(splits)
        fmap = fourier_map(len(splits.feature_names), self.D, self.gamma, self.seed)
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            parts = list(pool.map(lambda key: self._score_split(splits, key, counts, fmap).select(
                *SCORE_COLUMNS), splits.keys))
        return reduce(DataFrame.unionByName, parts)

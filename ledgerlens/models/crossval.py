"""Cross-validation across classifiers, soft-vote ensembles and model inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.features import complete_rows, feature_names
from ..session import shared_dir
from .boosting import RealAdaBoost
from .classifiers import GaussianNB, L2Logistic
from .kernel import RbfSvm
from .neighbours import NearestNeighbours
from .perceptron import Perceptron
from .splits import SCORE_COLUMNS, split_tables
from .trees import ExtraTrees, GradientBoosting, RandomForest

BASE_MODELS = ("gaussian_nb", "logistic_regression", "knn", "random_forest", "extra_trees",
               "adaboost", "gradient_boosting", "mlp", "rbf_svm")

# Soft-vote ensembles: the five strongest models, and all nine.
ENSEMBLES = {
    "vote5": ("random_forest", "extra_trees", "adaboost", "gradient_boosting", "rbf_svm"),
    "vote9": BASE_MODELS,
}

# Models that see standardised features (tree ensembles are scale-free).
SCALED = {"gaussian_nb", "logistic_regression", "knn", "mlp", "rbf_svm"}


def make_model(name: str, seed: int = 0, **overrides):
    """A classifier with the default settings of the model comparison."""
    factories = {
        "gaussian_nb": lambda: GaussianNB(),
        "logistic_regression": lambda: L2Logistic(C=1.0),
        "knn": lambda: NearestNeighbours(k=5),
        "random_forest": lambda: RandomForest(trees=200, depth=7, features_per_split=5,
                                              min_leaf=3, seed=seed),
        "extra_trees": lambda: ExtraTrees(trees=200, depth=7, features_per_split=5, seed=seed),
        "adaboost": lambda: RealAdaBoost(rounds=300, rate=0.2),
        "gradient_boosting": lambda: GradientBoosting(rounds=200, rate=0.02, depth=5,
                                                      features_per_split=9, min_leaf=30,
                                                      seed=seed),
        "mlp": lambda: Perceptron(hidden=200, max_iter=1000, seed=seed),
        "rbf_svm": lambda: RbfSvm(C=10.0, gamma=0.0015, seed=seed),
    }
    model = factories[name]()
    for key, value in overrides.items():
        setattr(model, key, value)
    return model


def model_input(features: DataFrame) -> DataFrame:
    """Complete feature rows, checkpointed so that model fits start from a
    short plan instead of re-deriving the features."""
    shared_dir(features.sparkSession)
    return complete_rows(features, feature_names()).checkpoint()


def cross_validate(data: DataFrame, models=BASE_MODELS, ensembles=ENSEMBLES, k: int = 4,
                   repeats: int = 2, seed: int = 0, score_train: bool = True) -> DataFrame:
    """Fit every model on the same seeded folds and score test (and training)
    rows.  Returns ``(model, repeat, fold, split, loan_id, label, p_default)``;
    ensembles average their members' probabilities per row."""
    names = feature_names()
    layouts = {}
    for scaled in (True, False):
        if any((m in SCALED) == scaled for m in models):
            layouts[scaled] = split_tables(data, names, k, repeats, seed, scale=scaled,
                                           score_train=score_train)

    def scored(name: str) -> DataFrame:
        scores = make_model(name, seed).score(layouts[name in SCALED])
        return scores.select(F.lit(name).alias("model"), *SCORE_COLUMNS).checkpoint()

    with ThreadPoolExecutor(max_workers=len(models)) as pool:     # models don't wait for each other
        parts = list(pool.map(scored, models))
    scores = reduce(DataFrame.unionByName, parts)
    for ens, members in (ensembles or {}).items():
        if set(members) <= set(models):
            vote = (scores.where(F.col("model").isin(*members))
                    .groupBy("repeat", "fold", "split", "loan_id")
                    .agg(F.max("label").alias("label"), F.avg("p_default").alias("p_default")))
            scores = scores.unionByName(vote.select(F.lit(ens).alias("model"), *SCORE_COLUMNS))
    return scores.withColumn("label", F.col("label").cast("int"))


def out_of_fold(data: DataFrame, name: str, k: int = 4, seed: int = 0) -> DataFrame:
    """One row per loan: its test fold, class and the probability of default
    from the model fitted on the other folds."""
    sp = split_tables(data, feature_names(), k, 1, seed, scale=name in SCALED)
    scores = make_model(name, seed).score(sp)
    return scores.select("loan_id", "fold", F.col("label").cast("int").alias("class"),
                         "p_default")

"""Queries that fold, scale, score and compare loan models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import crossval as CV
from ..models.folds import kfold, stratified_kfold
from ..models.scaling import standardize_long
from ..operators.features import feature_names
from .features import feature_table_of

# Seed of every registered model query.
SEED = 7


def model_input_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.model_input(feature_table_of(spark, data_dir))


def standardize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_long(model_input_of(spark, data_dir), feature_names())


def kfold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    folded = kfold(model_input_of(spark, data_dir).select("loan_id"), k=4, repeats=2, seed=SEED)
    return folded.select("repeat", "loan_id", "fold")


def stratified_kfold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_input_of(spark, data_dir).select("loan_id", "class")
    return stratified_kfold(rows, k=10).select("loan_id", "class", "fold")


def _oof(name):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return CV.out_of_fold(model_input_of(spark, data_dir), name, k=4, seed=SEED)
    query.__name__ = f"{name}_query"
    query.__doc__ = f"Out-of-fold probability of default from {name.replace('_', ' ')}."
    return query


gaussian_nb_query = _oof("gaussian_nb")
logistic_regression_query = _oof("logistic_regression")
knn_query = _oof("knn")
random_forest_query = _oof("random_forest")
extra_trees_query = _oof("extra_trees")
adaboost_query = _oof("adaboost")
gradient_boosting_query = _oof("gradient_boosting")
mlp_query = _oof("mlp")
rbf_svm_query = _oof("rbf_svm")


def cross_validate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.cross_validate(model_input_of(spark, data_dir), k=4, repeats=2, seed=SEED)


def ensemble_vote_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both soft-vote ensembles on one repeat of seeded folds."""
    scores = CV.cross_validate(model_input_of(spark, data_dir), k=4, repeats=1, seed=SEED,
                               score_train=False)
    votes = scores.where(F.col("model").isin(*CV.ENSEMBLES))
    return votes.select(F.col("model").alias("ensemble"), "loan_id", "fold",
                        F.col("label").alias("class"), "p_default",
                        F.when(F.col("p_default") > 0.5, 1).otherwise(0).alias("predicted"))

"""Cross-validation splits as long tables.

Every model is trained per split, where a split is ``(repeat, fold)``: its
training rows are the repeat's rows outside ``fold`` and its test rows those
inside.  ``split_tables`` lays both out as long tables keyed by the split, with
features standardised by that split's training statistics, so that models can
be fitted one split at a time or all splits in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .folds import kfold
from .scaling import apply_scaler, fold_scaler

SCORE_COLUMNS = ["repeat", "fold", "split", "loan_id", "label", "p_default"]
LABEL_META = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


@dataclass
class Splits:
    """``train``: one row per split and training row; ``evaluate``: one row per
    split and row to score, with ``split`` = 'test' or 'train'.  Both carry
    ``repeat, fold, loan_id, label`` (double, with two-class metadata),
    ``x`` (array<double>) and ``features`` (vector)."""
    train: DataFrame
    evaluate: DataFrame
    keys: list[tuple[int, int]]
    feature_names: list[str]


def finish(df: DataFrame, features) -> DataFrame:
    x = F.array(*[F.col(f).cast("double") for f in features])
    label = F.col("class").cast("double").alias("label", metadata=LABEL_META)
    return df.select("repeat", "fold", *[c for c in ("split",) if c in df.columns], "loan_id",
                     label, x.alias("x")).withColumn("features", array_to_vector("x"))


def split_tables(data: DataFrame, features, k: int = 4, repeats: int = 1, seed: int = 0,
                 scale: bool = True, score_train: bool = False) -> Splits:
    """Lay out the ``k``-fold × ``repeats`` splits of ``data`` (one row per loan
    with ``loan_id``, ``class`` and the feature columns)."""
    features = list(features)
    shared_dir(data.sparkSession)
    folded = kfold(data.select("loan_id", "class", *features), k, repeats, seed)
    # Checkpoints cut the lineage back to the raw tables: every fit and every
    # boosting round would otherwise re-analyse the whole feature pipeline.
    folded = folded.withColumnRenamed("fold", "own_fold").checkpoint()
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("own_fold"))
    train = folded.withColumn("fold", F.explode(others))
    test = folded.withColumn("fold", F.col("own_fold")).withColumn("split", F.lit("test"))
    evaluate = test
    if score_train:
        evaluate = test.unionByName(train.withColumn("split", F.lit("train")))
    if scale:
        stats = fold_scaler(folded.withColumnRenamed("own_fold", "fold"), features)
        train = apply_scaler(train, stats, features)
        evaluate = apply_scaler(evaluate, stats, features)
    train = finish(train, features).checkpoint()
    evaluate = finish(evaluate, features).checkpoint()
    keys = [(r, f) for r in range(repeats) for f in range(k)]
    return Splits(train, evaluate, keys, features)

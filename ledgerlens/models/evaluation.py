"""Scoring tables → metrics, votes, rankings and lift.

A score table has one row per scored loan with ``label`` (1 = bad), and
``p_default``; grouping columns (model, repeat, fold, ...) are parameters.  A
loan is predicted bad when ``p_default > 0.5`` (exactly 0.5 is good).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordinal import running_sums

DEFAULT_PCTS = tuple(range(10, 101, 5))


def predicted(p_default="p_default"):
    return F.when(F.col(p_default) > 0.5, F.lit(1)).otherwise(F.lit(0))


def _ratio(num, den, when_zero=0.0):
    return F.when(den == 0, F.lit(when_zero)).otherwise(num.cast("double") / den)


def classification_metrics(scores: DataFrame, group_cols=("model", "fold")) -> DataFrame:
    """Per group: loans, accuracy, recall and precision of the bad class (0
    when undefined), the good-loan share and lift = accuracy / good share
    (NULL when the share is 0)."""
    pred = predicted()
    y = F.col("label").cast("int")
    agg = scores.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(pred == y).alias("_ok"),
        F.count_if((pred == 1) & (y == 1)).alias("_tp"),
        F.count_if(y == 1).alias("_bad"),
        F.count_if(pred == 1).alias("_pbad"),
        F.count_if(y == 0).alias("_good"))
    acc = _ratio(F.col("_ok"), F.col("loans"))
    share = _ratio(F.col("_good"), F.col("loans"))
    return agg.select(*group_cols, "loans", acc.alias("accuracy"),
                      _ratio(F.col("_tp"), F.col("_bad")).alias("recall"),
                      _ratio(F.col("_tp"), F.col("_pbad")).alias("precision"),
                      share.alias("good_share"),
                      F.when(share > 0, acc / share).alias("lift"))


def soft_vote(scores: DataFrame, members, key_cols=("fold", "loan_id"),
              model_col: str = "model") -> DataFrame:
    """Unweighted mean of the members' ``p_default`` per key; ``predicted`` is 1
    when the mean exceeds 0.5 (a tie goes to good)."""
    rows = scores.where(F.col(model_col).isin(*members))
    agg = rows.groupBy(*key_cols).agg(F.max(F.col("label").cast("int")).alias("label"),
                                      F.avg("p_default").alias("p_default"))
    return agg.select(*key_cols, "label", "p_default", predicted().alias("predicted"))


def _cut_points(scores: DataFrame, fold_cols, pcts) -> DataFrame:
    """Per fold and pct, the lowest ``p_good`` still selected (the t-th
    highest, t = floor(n·pct/100)), with the cumulative counts there.  No row
    for t = 0."""
    pg = (F.lit(1.0) - F.col("p_default"))
    ok = (predicted() == F.col("label").cast("int")).cast("long")
    good = (F.col("label").cast("int") == 0).cast("long")
    per_value = (scores.select(*fold_cols, pg.alias("p_good"), ok.alias("ok"), good.alias("good"))
                 .groupBy(*fold_cols, "p_good")
                 .agg(F.count(F.lit(1)).alias("cnt"), F.sum("ok").alias("ok"),
                      F.sum("good").alias("good"))
                 .withColumn("_desc", -F.col("p_good")))
    cum = running_sums(per_value, "_desc", ["cnt", "ok", "good"], group_cols=fold_cols)
    sizes = scores.groupBy(*fold_cols).agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(F.col("label").cast("int") == 0).alias("n_good"))
    pct = F.explode(F.array(*[F.lit(p) for p in pcts])).alias("pct")
    targets = sizes.select(*fold_cols, "n", "n_good", pct).withColumn(
        "t", F.floor(F.col("n") * F.col("pct") / 100).cast("long")).where(F.col("t") > 0)
    targets = targets.select(*[F.col(c).alias(f"_f_{c}") for c in fold_cols], "n", "n_good",
                             "pct", "t")
    cond = [F.col(c) == F.col(f"_f_{c}") for c in fold_cols] + [
        F.col("cum_cnt") - F.col("cnt") < F.col("t"), F.col("cum_cnt") >= F.col("t")]
    return (cum.join(F.broadcast(targets), cond)
            .select(*fold_cols, "pct", "n", "n_good",
                    F.col("p_good").alias("threshold"), "cum_cnt", "cum_ok", "cum_good"))


def top_fraction(scores: DataFrame, pcts=DEFAULT_PCTS, fold_cols=("fold",)) -> DataFrame:
    """Per fold and pct, the loans whose ``p_good = 1 - p_default`` is at least
    the t-th highest of the fold, ties kept (so more than t may be chosen);
    none when t = 0.  The cut-offs table (folds × pcts rows) is broadcast."""
    cuts = _cut_points(scores, list(fold_cols), pcts)
    pg = (F.lit(1.0) - F.col("p_default")).alias("p_good")
    rows = scores.select(*fold_cols, "loan_id", pg, F.col("label").cast("int").alias("label"))
    cuts = cuts.select(*[F.col(c).alias(f"_f_{c}") for c in fold_cols], "pct", "threshold")
    cond = [F.col(c) == F.col(f"_f_{c}") for c in fold_cols] + [
        F.col("p_good") >= F.col("threshold")]
    return (rows.join(F.broadcast(cuts), cond)
            .select(*fold_cols, F.col("pct").cast("int").alias("pct"),
                    "loan_id", "p_good", "label"))


def lift_curve(scores: DataFrame, pcts=DEFAULT_PCTS, fold_cols=("fold",)) -> DataFrame:
    """For the safest pct of loans: accuracy, success rate (share of good
    loans) and their lifts over the fold's good share; mean and population std
    over folds (folds with nothing selected are left out of that pct)."""
    cuts = _cut_points(scores, list(fold_cols), pcts)
    base = F.col("n_good") / F.col("n")
    per_fold = cuts.select(
        "pct", (F.col("cum_ok") / F.col("cum_cnt")).alias("accuracy"),
        (F.col("cum_good") / F.col("cum_cnt")).alias("success"), base.alias("base"))
    per_fold = per_fold.select(
        "pct", "accuracy", "success", "base",
        F.when(F.col("base") > 0, F.col("accuracy") / F.col("base")).alias("accuracy_lift"),
        F.when(F.col("base") > 0, F.col("success") / F.col("base")).alias("success_lift"))
    stats = []
    for m in ("accuracy", "success", "accuracy_lift", "success_lift", "base"):
        stats += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    return (per_fold.groupBy("pct").agg(F.count(F.lit(1)).alias("folds"), *stats)
            .select(F.col("pct").cast("int").alias("pct"), "folds", *[
                f"{m}_{s}" for m in ("accuracy", "success", "accuracy_lift", "success_lift",
                                     "base") for s in ("mean", "std")]))


def model_leaderboard(fold_metrics: DataFrame, metrics=("accuracy", "lift"),
                      model_col: str = "model") -> DataFrame:
    """Per model and metric: mean, sample std, min and max over folds, and the
    rank of the mean within the metric (1 = highest; ties share the smaller)."""
    long = fold_metrics.select(model_col, *[F.col(m).cast("double") for m in metrics]).unpivot(
        [model_col], list(metrics), "metric", "value")
    v = F.col("value")
    agg = long.groupBy(model_col, "metric").agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.max(v).alias("max"))
    w = Window.partitionBy("metric").orderBy(F.desc("mean"))
    return agg.withColumn("rank", F.rank().over(w).cast("int"))

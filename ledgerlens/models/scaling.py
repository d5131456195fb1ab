"""Z-scores with the population standard deviation.

``standardize`` fits on all given rows.  ``fold_scaler`` gives every
cross-validation split its own training statistics without one pass per
split: per-fold sums of x and x² are aggregated once, and a split's training
statistics are the totals minus its own fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _z(value, mean, std):
    return F.when(std > 0, (value - mean) / std).otherwise(F.lit(0.0))


def fit_moments(df: DataFrame, features) -> dict[str, tuple[float, float]]:
    """Mean and population std of each feature (one small aggregate row)."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def standardize(df: DataFrame, features, keep=("loan_id",)) -> DataFrame:
    """Wide z-scores: each feature replaced by its z-score over ``df``; a
    constant feature becomes 0."""
    moments = fit_moments(df, features)
    cols = [_z(F.col(f).cast("double"), F.lit(m), F.lit(s or 0.0)).alias(f)
            for f, (m, s) in moments.items()]
    return df.select(*keep, *cols)


def standardize_long(df: DataFrame, features, id_col: str = "loan_id") -> DataFrame:
    """One row per id and feature: the value and its z-score."""
    moments = fit_moments(df, features)
    rows = df.select(id_col, *[F.col(f).cast("double").alias(f) for f in features])
    long = rows.unpivot([id_col], list(features), "feature", "value")
    m = F.create_map(*[x for f, (mu, _) in moments.items() for x in (F.lit(f), F.lit(mu))])
    s = F.create_map(*[x for f, (_, sd) in moments.items() for x in (F.lit(f), F.lit(sd or 0.0))])
    return long.select(id_col, "feature", "value",
                       _z(F.col("value"), m[F.col("feature")], s[F.col("feature")]).alias("z"))


def fold_scaler(folded: DataFrame, features, split_cols=("repeat", "fold")) -> DataFrame:
    """Training-fold statistics for every split.

    ``folded`` has one row per (repeat, id) with its ``fold``.  Returns one row
    per (repeat, fold) with ``m_<f>`` and ``s_<f>``: mean and population std
    over the rows *not* in that fold.  The table has repeats × k rows.
    """
    rep, fold = split_cols
    sums = []
    for f in features:
        x = F.col(f).cast("double")
        sums += [F.sum(x).alias(f"sx_{f}"), F.sum(x * x).alias(f"sq_{f}")]
    per_fold = folded.groupBy(rep, fold).agg(F.count(F.lit(1)).alias("n"), *sums)
    totals = per_fold.groupBy(rep).agg(
        F.sum("n").alias("tn"),
        *[F.sum(f"{p}_{f}").alias(f"t{p}_{f}") for f in features for p in ("sx", "sq")])
    joined = per_fold.join(totals, rep)
    n = F.col("tn") - F.col("n")
    cols = []
    for f in features:
        mean = (F.col(f"tsx_{f}") - F.col(f"sx_{f}")) / n
        var = (F.col(f"tsq_{f}") - F.col(f"sq_{f}")) / n - mean * mean
        cols += [mean.alias(f"m_{f}"), F.sqrt(F.greatest(var, F.lit(0.0))).alias(f"s_{f}")]
    return joined.select(rep, fold, n.alias("train_rows"), *cols)


def apply_scaler(rows: DataFrame, stats: DataFrame, features, on=("repeat", "fold"),
                 rel_tol: float = 1e-9) -> DataFrame:
    """Replace each feature with its z-score under the statistics of the split
    named by the ``on`` columns (stats has repeats × k rows and is broadcast).
    A standard deviation below ``rel_tol`` × |mean| counts as zero, since the
    one-pass variance carries rounding noise for constant features."""
    joined = rows.join(F.broadcast(stats), list(on))
    out = []
    for f in features:
        m, s = F.col(f"m_{f}"), F.col(f"s_{f}")
        s_eff = F.when(s > F.abs(m) * rel_tol, s).otherwise(F.lit(0.0))
        out.append(_z(F.col(f).cast("double"), m, s_eff).alias(f))
    keep = [c for c in rows.columns if c not in features]
    return joined.select(*keep, *out)

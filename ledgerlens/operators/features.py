"""The per-loan model feature table.

47 features: three months before the loan of eleven panel metrics (metric-
major, lags 1, 2, 3), then age, gender, the account district's facts, card,
instalment size, amount and holder count; plus the ``class`` label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .alignment import align_months
from .monthly import BALANCE_METRICS, FLOW_METRICS, LAG_METRICS
from .profile import DISTRICT_FEATURES

PROFILE_FEATURES = ("age", "gender") + DISTRICT_FEATURES + ("has_card", "permonth", "amount",
                                                            "ndisp")


def lag_names(months: int = 3, metrics=LAG_METRICS) -> list[str]:
    return [f"{m}_{k}mb" for m in metrics for k in range(1, months + 1)]


def feature_names(months: int = 3) -> list[str]:
    return lag_names(months) + list(PROFILE_FEATURES)


def lag_features(panel: DataFrame, loan: DataFrame, months: int = 3,
                 fill_flows: bool = True) -> DataFrame:
    """Long → wide: ``{metric}_{k}mb`` for k = 1..months, one row per loan.

    With ``fill_flows`` the eight inflow/outflow metrics are 0 where the panel
    has no month; balances stay NULL.  Each cell has one source row, so the
    pivot is a conditional ``max`` in one aggregation.
    """
    long = align_months(panel, loan, months, True)
    cells = []
    for m in LAG_METRICS:
        for k in range(1, months + 1):
            cell = F.max(F.when(F.col("k") == k, F.col(m)))
            if fill_flows and m in FLOW_METRICS:
                zero = F.lit(0).cast("long") if m.endswith("_count") else F.lit(0.0)
                cell = F.coalesce(cell, zero)
            cells.append(cell.alias(f"{m}_{k}mb"))
    return long.groupBy("loan_id").agg(*cells)


def feature_table(profile: DataFrame, panel: DataFrame, loan: DataFrame,
                  months: int = 3) -> DataFrame:
    """One row per loan and OWNER disposition present in ``profile`` (the
    client profile, which already requires the client and the account's
    district), with its 47 features and ``class`` (1 for B or D)."""
    borrowers = profile.where((F.col("has_loan") == 1) & F.col("status2").isNotNull())
    rows = borrowers.select(
        "loan_id",
        (F.datediff("loan_date", "birthdate") / F.lit(365.0)).alias("age"),
        "gender", *DISTRICT_FEATURES, "has_card",
        F.try_divide(F.col("amount").cast("double"), F.col("duration")).alias("permonth"),
        "amount", "ndisp", F.col("status2").alias("class"))
    lags = lag_features(panel, loan, months)
    return (rows.join(lags, "loan_id", "left")
            .select("loan_id", *feature_names(months), "class"))


def complete_rows(features: DataFrame, names=None) -> DataFrame:
    """Rows without a NULL feature (the models' input)."""
    names = list(names or [c for c in features.columns if c not in ("loan_id", "class")])
    return features.dropna(subset=names)


def class_balance(features: DataFrame) -> DataFrame:
    """Bad loans, all loans and the accuracy of calling every loan good."""
    return features.agg(
        F.count_if(F.col("class") == 1).alias("bad"),
        F.count(F.lit(1)).alias("loans")).select(
        "bad", "loans",
        F.try_divide((F.col("loans") - F.col("bad")).cast("double"), F.col("loans"))
         .alias("baseline_accuracy"))


__all__ = ["BALANCE_METRICS", "PROFILE_FEATURES", "class_balance", "complete_rows",
           "feature_names", "feature_table", "lag_features", "lag_names"]

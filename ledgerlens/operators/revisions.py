"""What a new version of the monthly panel changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .monthly import MONTHLY_METRICS


def panel_changes(before: DataFrame, after: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Account months that only ``after`` has (``added``) or that have another value
    in any metric (``changed``), with mean balance and savings of both versions.
    Numbers less than ``tolerance`` apart count as equal, and so do two NULLs."""
    def differs(metric: str):
        old, new = F.col(f"old.{metric}"), F.col(f"new.{metric}")
        return F.coalesce(F.abs(new - old) >= tolerance, old.isNull() != new.isNull())

    key = ["account_id", "month_end"]
    both = after.select(*key, F.struct(*MONTHLY_METRICS).alias("new")).join(
        before.select(*key, F.struct(*MONTHLY_METRICS).alias("old")), key, "left")
    change = F.when(F.col("old").isNull(), "added").when(reduce(lambda a, b: a | b, map(differs, MONTHLY_METRICS)), "changed")
    return both.withColumn("change", change).where("change is not null").select(
        *key, "change",
        F.col("old.balance_avg").alias("balance_avg_before"), F.col("new.balance_avg").alias("balance_avg_after"),
        F.round("old.savings", 2).alias("savings_before"), F.round("new.savings", 2).alias("savings_after"))

"""Line up the monthly panel around each loan's start.

"k months before" and "k months from" a loan are calendar months, so the
range condition of a month-end lying in ``[start - k months, start - (k-1)
months)`` is exactly an equality on one month-end.  Loans are exploded to
their ``window`` offsets and equi-joined to the panel on
``(account_id, month_end)``; no range or Cartesian join is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .monthly import LAG_METRICS
from .profile import default_label, loans_decoded


def _offsets(loan: DataFrame, window: int, before: bool) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    lo = loans_decoded(loan).select("loan_id", "account_id", "start_date")
    k = F.explode(F.sequence(F.lit(1), F.lit(window)))
    rows = lo.select("*", k.alias("k"))
    shift = -F.col("k") if before else F.col("k") - 1
    return rows.withColumn("month_end", F.last_day(F.add_months("start_date", shift)))


def align_months(panel: DataFrame, loan: DataFrame, window: int, before: bool,
                 metrics=LAG_METRICS) -> DataFrame:
    """One row per loan and k = 1..window.  Before: lag k is the calendar month
    k months before the start month.  After: lead k is the month k-1 months
    after it (lead 1 is the start month).  Metrics are NULL where the panel
    lacks the month, including for a loan whose account has no postings."""
    offsets = _offsets(loan, window, before)
    values = panel.select("account_id", "month_end", *metrics)
    return (offsets.join(values, ["account_id", "month_end"], "left")
            .select("loan_id", "account_id", "start_date", F.col("k").cast("int").alias("k"),
                    "month_end", *metrics))


def months_before(panel: DataFrame, loan: DataFrame, window: int = 20) -> DataFrame:
    return align_months(panel, loan, window, True).drop("account_id", "start_date")


def months_after(panel: DataFrame, loan: DataFrame, window: int = 60) -> DataFrame:
    return align_months(panel, loan, window, False).drop("account_id", "start_date")


def loan_offsets(panel: DataFrame, loan: DataFrame, back: int = 20, forward: int = 60,
                 metrics=LAG_METRICS) -> DataFrame:
    """Both directions in one table: offset ``-j`` is lag j, ``+j`` is lead j."""
    b = align_months(panel, loan, back, True, metrics).withColumn("k", -F.col("k"))
    f = align_months(panel, loan, forward, False, metrics)
    return b.unionByName(f).select("loan_id", "account_id", "k", "start_date", "month_end",
                                   *metrics)


def loan_timeline(panel: DataFrame, loan: DataFrame) -> DataFrame:
    """Each borrower's monthly series on an axis of days / 30 since the start."""
    lo = loans_decoded(loan).select("loan_id", "account_id", "start_date")
    days = F.datediff("month_end", "start_date")
    rows = lo.join(panel.select("account_id", "month_end", "balance_avg", "savings"),
                   "account_id")
    return rows.select("loan_id", "month_end", days.alias("days"),
                       (days / F.lit(30.0)).alias("offset_exact"),
                       F.expr("datediff(month_end, start_date) div 30").cast("int").alias("offset"),
                       "balance_avg", "savings")


def event_study(panel: DataFrame, loan: DataFrame, metric: str = "balance_avg",
                back: int = 20, forward: int = 60) -> DataFrame:
    """Good versus bad loans per signed month offset: n, mean, sample std, min
    and max of ``metric``.  The groups are few and large, so every statistic is
    algebraic and combined map-side."""
    aligned = loan_offsets(panel, loan, back, forward, metrics=(metric,))
    labels = loan.select("loan_id", default_label("status").alias("status2"))
    v = F.col(metric)
    return (aligned.join(labels, "loan_id").where(F.col("status2").isNotNull())
            .groupBy("status2", F.col("k").alias("offset"))
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 F.min(v).alias("min"), F.max(v).alias("max")))

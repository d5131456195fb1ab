"""Monthly account panel: balance band, day-weighted mean balance and flows.

Plan shape (two exchanges, none keyed on an account alone until the data is
down to one row per account-day):

1. one row per posting (exchange on ``(account_id, date)``),
2. per account-day: closing balance and the day's inflow/outflow partials (the
   same partitioning),
3. per account: a ``lead`` window over its posting days gives each closing
   balance the run of days it holds for; runs are cut at month edges and
   weighted by their length, so the daily series is never materialised.
   The monthly aggregate reuses the window's partitioning.

Money is summed in integer cents so that sums do not depend on the order in
which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ledger import with_run_end

# The 14 monthly metrics, in panel order.
MONTHLY_METRICS = (
    "pos_amount_min", "pos_amount_max", "pos_amount_avg", "pos_count", "pos_sum",
    "neg_amount_min", "neg_amount_max", "neg_amount_avg", "neg_count", "neg_sum",
    "balance_min", "balance_max", "balance_avg", "savings",
)

# The 11 metrics lined up around loans (the 14 minus both sums and savings).
LAG_METRICS = (
    "pos_amount_min", "pos_amount_max", "pos_amount_avg", "pos_count",
    "neg_amount_min", "neg_amount_max", "neg_amount_avg", "neg_count",
    "balance_min", "balance_max", "balance_avg",
)

COUNT_METRICS = ("pos_count", "neg_count")
FLOW_METRICS = tuple(m for m in LAG_METRICS if m.startswith(("pos_", "neg_")))
BALANCE_METRICS = ("balance_min", "balance_max", "balance_avg")

PANEL_COLUMNS = ("account_id", "month_end") + MONTHLY_METRICS


def _cents(c):
    return F.round(F.col(c) * 100).cast("long")


def daily_facts(ledger: DataFrame) -> DataFrame:
    """Per account and posting day: closing balance and the day's flow partials.

    ``ledger`` needs ``trans_id, account_id, date, balance, amount2`` with one
    row per posting.  A zero amount is in neither flow.
    """
    a2 = F.col("amount2")
    pos = F.when(a2 > 0, a2)
    neg = F.when(a2 < 0, a2)
    cents = _cents("amount2")
    return (ledger.groupBy("account_id", F.col("date").alias("day"))
            .agg(F.max_by("balance", "trans_id").alias("closing_balance"),
                 F.min(pos).alias("pos_min"), F.max(pos).alias("pos_max"),
                 F.count(pos).alias("pos_n"), F.sum(F.when(a2 > 0, cents)).alias("pos_c"),
                 F.min(neg).alias("neg_min"), F.max(neg).alias("neg_max"),
                 F.count(neg).alias("neg_n"), F.sum(F.when(a2 < 0, cents)).alias("neg_c")))


def month_pieces(daily: DataFrame) -> DataFrame:
    """Cut each closing balance's run of days at month edges.

    One row per account, run and calendar month it touches, with the number of
    days it covers there.  The day's flows ride on the piece of the month the
    posting day lies in; later pieces carry NULL flows.
    """
    runs = with_run_end(daily)
    first_month = F.trunc("day", "month")
    last_month = F.trunc(F.date_sub("run_end", 1), "month")
    exploded = runs.withColumn(
        "m", F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))))
    month_end = F.last_day("m")
    start = F.greatest(F.col("day"), F.col("m"))
    stop = F.least(F.col("run_end"), F.date_add(month_end, 1))
    own = F.col("m") == first_month
    flows = ["pos_min", "pos_max", "pos_n", "pos_c", "neg_min", "neg_max", "neg_n", "neg_c"]
    return exploded.select(
        "account_id", month_end.alias("month_end"),
        F.datediff(stop, start).alias("days"), "closing_balance",
        *[F.when(own, F.col(c)).alias(c) for c in flows])


def _balance_aggs():
    weighted = F.sum(_cents("closing_balance") * F.col("days"))
    return [F.min("closing_balance").alias("balance_min"),
            F.max("closing_balance").alias("balance_max"),
            (weighted / F.sum("days") / F.lit(100.0)).alias("balance_avg")]


def monthly_balance(ledger: DataFrame) -> DataFrame:
    """Min, max and day-weighted mean closing balance per account and month,
    quiet months included, edge months partial."""
    pieces = month_pieces(daily_facts(ledger))
    return pieces.groupBy("account_id", "month_end").agg(*_balance_aggs())


def _flow_stats(prefix: str, mn, mx, n, cents):
    return [mn.alias(f"{prefix}_amount_min"), mx.alias(f"{prefix}_amount_max"),
            F.try_divide(cents, n * F.lit(100.0)).alias(f"{prefix}_amount_avg"),
            n.alias(f"{prefix}_count"), (cents / F.lit(100.0)).alias(f"{prefix}_sum")]


def _monthly_flow(ledger: DataFrame, positive: bool) -> DataFrame:
    a2 = F.col("amount2")
    rows = ledger.where(a2 > 0 if positive else a2 < 0)
    prefix = "pos" if positive else "neg"
    return (rows.groupBy("account_id", "month_end")
            .agg(*_flow_stats(prefix, F.min(a2), F.max(a2), F.count(F.lit(1)),
                              F.sum(_cents("amount2")))))


def monthly_inflow(ledger: DataFrame) -> DataFrame:
    """Statistics of positive signed amounts per account and month with one."""
    return _monthly_flow(ledger, True)


def monthly_outflow(ledger: DataFrame) -> DataFrame:
    """Statistics of negative signed amounts (kept negative) per account and
    month with one."""
    return _monthly_flow(ledger, False)


def monthly_stats(ledger: DataFrame) -> DataFrame:
    """The 14-metric monthly panel, one row per account and month from its first
    to its last posting month.

    Min, max and mean of a flow are NULL in a month without that flow; counts
    and sums are 0; ``savings = pos_sum + neg_sum``.
    """
    pieces = month_pieces(daily_facts(ledger))
    pos_n = F.coalesce(F.sum("pos_n"), F.lit(0)).cast("long")
    neg_n = F.coalesce(F.sum("neg_n"), F.lit(0)).cast("long")
    pos_c = F.coalesce(F.sum("pos_c"), F.lit(0))
    neg_c = F.coalesce(F.sum("neg_c"), F.lit(0))
    agg = pieces.groupBy("account_id", "month_end").agg(
        *_flow_stats("pos", F.min("pos_min"), F.max("pos_max"), pos_n, pos_c),
        *_flow_stats("neg", F.min("neg_min"), F.max("neg_max"), neg_n, neg_c),
        *_balance_aggs(),
        ((pos_c + neg_c) / F.lit(100.0)).alias("savings"))
    return agg.select(*PANEL_COLUMNS)

"""Loan instalments due and paid, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .profile import loans_decoded


def _cents(column: str):
    return F.sum(F.round(F.col(column) * 100).cast("long"))


def loan_arrears(loan: DataFrame, instalments: DataFrame, last_posting: DataFrame) -> DataFrame:
    """Per account with a loan and calendar month: instalments ``due``, ``paid``
    and the ``arrears`` since the first row, negative when the account is ahead.

    Months run from the one after the account's earliest loan start to the month
    of ``last_posting`` (one row with ``last_day``), quiet months included.  A
    loan is due in the ``duration`` months after its start.  ``instalments`` is
    the ledger of instalment postings.  Sums are kept in cents.
    """
    loans = loans_decoded(loan).select("account_id", "duration", "payments", F.trunc("start_date", "month").alias("start"))
    months = loans.groupBy("account_id").agg(F.min("start").alias("start")).join(F.broadcast(last_posting)) \
        .withColumn("first", F.add_months("start", 1)).where("first <= last_day") \
        .select("account_id", F.explode(F.expr("sequence(first, last_day, interval 1 month)")).alias("month")) \
        .select("account_id", F.last_day("month").alias("month_end"))
    due = loans.where("duration > 0").select(
        "account_id", "payments", F.explode(F.sequence(F.lit(1), "duration")).alias("k"), "start").groupBy(
        "account_id", F.last_day(F.add_months("start", F.col("k"))).alias("month_end")).agg(_cents("payments").alias("due"))
    paid = instalments.groupBy("account_id", "month_end").agg((-_cents("amount2")).alias("paid"))
    key = ["account_id", "month_end"]
    rows = months.join(due, key, "left").join(paid, key, "left").fillna(0, ["due", "paid"])
    so_far = Window.partitionBy("account_id").orderBy("month_end")
    return rows.withColumn("arrears", F.sum(F.col("due") - F.col("paid")).over(so_far)).select(
        *key, *[(F.col(c) / 100).alias(c) for c in ("due", "paid", "arrears")])

"""Report queries: table health, account descriptions, cohorts, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as RP
from ..operators.monthly import monthly_stats
from ..session import checkpointed
from ..sources.bank import read_bank_tables, read_table
from .ledger import ledger_of
from .features import loan_panel_of
from .profile import client_profile_of, loans_with_status


def table_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.table_counts(read_bank_tables(spark, data_dir))


def validate_bank_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.validate_bank_tables(read_bank_tables(spark, data_dir))


def distinct_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.distinct_accounts(read_table(spark, data_dir, "trans"),
                                read_table(spark, data_dir, "loan"))


def account_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.account_summary(monthly_stats(ledger_of(spark, data_dir)))


def flatten_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-account summary as one wide row per account: a column
    ``{metric}_{stat}`` for each monthly metric and statistic."""
    return RP.flatten_summary(account_summary_query(spark, data_dir))


def good_cohort_monthly(spark: SparkSession, data_dir: str, panel: DataFrame) -> DataFrame:
    good = loans_with_status(spark, data_dir, "A", "C")
    return RP.cohort_monthly(panel, good, skip=6)


def cohort_monthly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_cohort_monthly(spark, data_dir, loan_panel_of(spark, data_dir))


def account_statement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = checkpointed(loan_panel_of(spark, data_dir))     # read for the accounts and for their cohort
    bad = loans_with_status(spark, data_dir, "B")
    return RP.account_statement(panel, bad, good_cohort_monthly(spark, data_dir, panel))


def _finished_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = client_profile_of(spark, data_dir)
    return profile.where((F.upper(F.trim("status")) == "B") & F.col("remaining").isNotNull())


def remaining_payments_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _finished_unpaid(spark, data_dir).select(F.col("remaining").cast("double").alias("v"))
    return RP.fixed_histogram(spark, rows, "v", 0.5, 1.0, 19)


def remaining_share_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _finished_unpaid(spark, data_dir).select(
        F.try_divide(F.col("remaining") * F.lit(100.0), F.col("duration")).alias("v"))
    return RP.range_histogram(spark, checkpointed(rows), "v", 10)


def compare_distributions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good (A, C) versus bad (B, D) accounts: histograms of each account's mean
    and sample std of monthly ``balance_avg``."""
    panel = loan_panel_of(spark, data_dir)
    summary = RP.account_summary(panel, metrics=("balance_avg",))
    loan = read_table(spark, data_dir, "loan")
    s = F.upper(F.trim("status"))
    pops = (loan.select("account_id", F.when(s.isin("A", "C"), "good")
                        .when(s.isin("B", "D"), "bad").alias("population"))
            .where(F.col("population").isNotNull()).distinct())
    per_account = summary.join(pops, "account_id").select("population", "account_id",
                                                           "mean", "std")
    long = per_account.unpivot(["population", "account_id"], ["mean", "std"], "stat", "value")
    hist = RP.range_histogram(spark, checkpointed(long), "value", 100, group_cols=("population", "stat"))
    return hist.withColumnRenamed("rows", "accounts")

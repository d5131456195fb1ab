"""Queries over the posting ledger and the monthly account panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import (decode_operation, decode_purpose, decode_type, is_loan_payment,
                               signed_amount)
from ..functions.dates import calendar_parts, parse_yymmdd
from ..operators import ledger as L
from ..operators import monthly as M
from ..sources.bank import read_table
from ..sources.stage import stored


def trans_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trans")


def ledger_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised ledger (one row per posting) of a data folder."""
    return L.normalize_ledger(trans_of(spark, data_dir))


def loan_ledger_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised ledger of the accounts that have a loan."""
    borrowers = read_table(spark, data_dir, "loan").select("account_id").distinct()
    return L.normalize_ledger(trans_of(spark, data_dir).join(borrowers, "account_id", "left_semi"))


def instalments_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised ledger's loan instalments.  Other postings are left out
    before any row moves."""
    return L.normalize_ledger(trans_of(spark, data_dir).where(is_loan_payment("k_symbol")))


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the normalised ledger that panel and recurring payments
    use, computed once for queries that read them several times.  Every call
    writes a place of its own, so earlier results stay readable."""
    return stored(ledger_of(spark, data_dir).select(
        "trans_id", "account_id", "date", "typetrans", "operationtrans", "k_symboltrans", "amount",
        "amount2", "balance"))


def parse_yymmdd_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct packed date of postings, accounts and loans, decoded."""
    packed = (trans_of(spark, data_dir).select("date")
              .unionByName(read_table(spark, data_dir, "account").select("date"))
              .unionByName(read_table(spark, data_dir, "loan").select("date"))
              .where(F.col("date").isNotNull()).distinct())
    return packed.select(F.col("date").alias("packed"), parse_yymmdd("date").alias("day"))


def signed_amount_query(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = L.distinct_postings(trans_of(spark, data_dir))
    return postings.select("trans_id", "amount",
                           signed_amount("type", "amount").alias("amount2"))


def decode_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = L.distinct_postings(trans_of(spark, data_dir))
    return postings.select("trans_id", decode_type("type").alias("typetrans"),
                           decode_operation("operation").alias("operationtrans"),
                           decode_purpose("k_symbol").alias("k_symboltrans"))


def normalize_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ledger_columns(ledger_of(spark, data_dir))


def calendar_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = L.distinct_postings(trans_of(spark, data_dir))
    day = parse_yymmdd("date")
    year, month, month_end = calendar_parts(day)
    return postings.select("trans_id", day.alias("date"), year.alias("year"),
                           month.alias("month"), month_end.alias("month_end"))


def account_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of every account holding a loan of status B (finished, unpaid)."""
    loans = read_table(spark, data_dir, "loan")
    chosen = loans.where(F.upper(F.trim("status")) == "B").select("account_id")
    postings = trans_of(spark, data_dir).join(chosen, "account_id", "left_semi")
    return L.account_ledger(L.normalize_ledger(postings), chosen)


def loan_payments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loan_payments(instalments_of(spark, data_dir))


def end_of_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.end_of_day(ledger_of(spark, data_dir))


def daily_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.daily_balance(ledger_of(spark, data_dir))


def monthly_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_balance(ledger_of(spark, data_dir))


def monthly_inflow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_inflow(ledger_of(spark, data_dir))


def monthly_outflow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_outflow(ledger_of(spark, data_dir))


def monthly_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_stats(ledger_of(spark, data_dir))

"""From raw postings to the ledger, and per-day views of it.

A posting delivered twice carries the same ``trans_id`` (the copies are
identical), so every job first keeps one row per posting.  That step shuffles on
account and day, as the per-day views after it do: the ledger moves once, and a
busy account stays spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import (codes_valid, decode_operation, decode_purpose, decode_type,
                               is_loan_payment, signed_amount)
from ..functions.dates import calendar_parts, parse_yymmdd
from .spread import spread


def distinct_postings(trans: DataFrame) -> DataFrame:
    """One row per posting (repeated deliveries are identical copies)."""
    return spread(trans, "account_id", "date").dropDuplicates(["account_id", "date", "trans_id"])


def validate_codes(trans: DataFrame) -> DataFrame:
    """Pass rows through, failing the query on a type, operation or purpose code
    outside the bank's lists.  Written as a filter so that column pruning cannot
    drop the check when the decoded labels are not used downstream."""
    return trans.where(codes_valid("type", "operation", "k_symbol"))


def normalize_ledger(trans: DataFrame, on_unknown: str = "error",
                     dedupe: bool = True) -> DataFrame:
    """Raw postings → ledger.

    Adds the decoded ``date``, ``year``, ``month``, ``month_end``, the English
    ``typetrans``/``operationtrans``/``k_symboltrans`` labels and the signed
    ``amount2``; other columns are copied.  Unknown codes fail the query unless
    ``on_unknown='unknown'``.
    """
    day = parse_yymmdd("date")
    year, month, month_end = calendar_parts(day)
    decoded = trans.select(
        "trans_id", "account_id",
        day.alias("date"), year.alias("year"), month.alias("month"),
        month_end.alias("month_end"),
        decode_type("type", on_unknown).alias("typetrans"),
        decode_operation("operation", on_unknown).alias("operationtrans"),
        decode_purpose("k_symbol", on_unknown).alias("k_symboltrans"),
        "amount",
        signed_amount("type", "amount").alias("amount2"),
        "balance", "bank", "account",
        "k_symbol",
    )
    # Copies of a posting are identical, so decoding before de-duplication is
    # safe, and it lets column pruning keep only fixed-width columns in the
    # de-duplicating aggregate when the text labels are not needed.
    return distinct_postings(decoded) if dedupe else decoded


def ledger_columns(ledger: DataFrame) -> DataFrame:
    """The ledger's published columns (drops the raw purpose code)."""
    return ledger.select("trans_id", "account_id", "date", "year", "month", "month_end",
                         "typetrans", "operationtrans", "k_symboltrans", "amount", "amount2",
                         "balance", "bank", "account")


def account_ledger(ledger: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Posting history of chosen accounts, cut to eight columns.

    ``account_ids`` is a DataFrame with an ``account_id`` column (any size; it
    is semi-joined, so it is never collected).  An id without postings gives no
    rows.
    """
    chosen = account_ids.select("account_id").where(F.col("account_id").isNotNull())
    return (ledger.join(chosen, "account_id", "left_semi")
            .select("trans_id", "account_id", "date", "typetrans", "operationtrans", "amount",
                    "amount2", "balance", "k_symboltrans"))


def loan_payments(ledger: DataFrame) -> DataFrame:
    """Postings whose purpose is a loan instalment (code ``UVER``)."""
    return (ledger.where(is_loan_payment("k_symbol"))
            .select("trans_id", "account_id", "date", "amount", "amount2", "balance"))


def end_of_day(ledger: DataFrame, order: str = "trans_id") -> DataFrame:
    """Closing balance per account and posting day.

    The closing posting of a day is the one with the greatest ``trans_id``, or with
    the greatest value of another column ``order``, which the result then keeps; with
    ``seq`` (see ``read_table``) it is the day's last posting in the file.
    Aggregating to one row per account-day bounds every later window by the
    number of days, however many postings a busy account has.
    """
    last = [F.max("trans_id").alias("last_trans_id")]
    if order != "trans_id":
        last = [F.max_by("trans_id", order).alias("last_trans_id"), F.max(order).alias(order)]
    return (ledger.groupBy("account_id", F.col("date").alias("day"))
            .agg(F.max_by("balance", order).alias("closing_balance"), *last, F.count(F.lit(1)).alias("postings")))


def with_run_end(daily: DataFrame) -> DataFrame:
    """Add ``run_end``: the next posting day of the account, or the day after
    its last posting day.  A closing balance holds over ``[day, run_end)``."""
    w = Window.partitionBy("account_id").orderBy("day")
    return spread(daily, "account_id").withColumn("run_end",
                                                  F.coalesce(F.lead("day").over(w), F.date_add("day", 1)))


def daily_balance(ledger: DataFrame) -> DataFrame:
    """Balance on every calendar day from an account's first to last posting day,
    carried forward over days without postings."""
    runs = with_run_end(end_of_day(ledger))
    return (runs.select("account_id", "day", "closing_balance",
                        F.explode(F.sequence("day", F.date_sub("run_end", 1))).alias("d"))
            .select("account_id", F.col("d").alias("day"),
                    F.col("closing_balance").alias("balance"),
                    (F.col("d") == F.col("day")).alias("has_postings")))

"""Queries over recurring payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import recurring as R
from .ledger import ledger_of, stored_ledger


def recurring_signatures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recurring_signatures(ledger_of(spark, data_dir), ntimes=5)


def recurring_adaptive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recurring_adaptive(ledger_of(spark, data_dir), share=0.25)


def recurring_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = stored_ledger(spark, data_dir)
    return R.recurring_rows(ledger, R.recurring_adaptive(ledger)).select(
        "trans_id", *R.SIGNATURE_KEYS)


def monthly_stats_extended_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_stats_extended(stored_ledger(spark, data_dir))

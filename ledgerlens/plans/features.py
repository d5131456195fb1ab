"""Queries that line the panel up around loans and build model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import alignment as AL
from ..operators import features as FE
from ..operators.monthly import monthly_stats
from ..sources.bank import read_table
from .ledger import ledger_of, loan_ledger_of
from .profile import client_profile_of


def panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_stats(ledger_of(spark, data_dir))


def loan_panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel of the accounts that have a loan."""
    return monthly_stats(loan_ledger_of(spark, data_dir))


def months_before_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.months_before(loan_panel_of(spark, data_dir), read_table(spark, data_dir, "loan"), 20)


def months_after_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.months_after(loan_panel_of(spark, data_dir), read_table(spark, data_dir, "loan"), 60)


def loan_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.loan_timeline(loan_panel_of(spark, data_dir), read_table(spark, data_dir, "loan"))


def event_study_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.event_study(loan_panel_of(spark, data_dir), read_table(spark, data_dir, "loan"),
                          "balance_avg")


def feature_table_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_table(client_profile_of(spark, data_dir), loan_panel_of(spark, data_dir),
                            read_table(spark, data_dir, "loan"))


def feature_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table_of(spark, data_dir)


def class_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.class_balance(feature_table_of(spark, data_dir))

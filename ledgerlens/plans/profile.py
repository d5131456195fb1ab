"""Queries over accounts, holders, cards and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import decode_birth_number
from ..operators import profile as PR
from ..sources.bank import read_bank_tables, read_table
from .ledger import instalments_of


def _t(spark, data_dir, *names):
    return read_bank_tables(spark, data_dir, names)


def decode_birth_number_query(spark: SparkSession, data_dir: str) -> DataFrame:
    client = read_table(spark, data_dir, "client")
    gender, birthdate = decode_birth_number("birth_number")
    return client.select("client_id", gender.alias("gender"), birthdate.alias("birthdate"))


def join_entities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "account", "loan", "disp", "client", "district", "card")
    return PR.join_entities(t["account"], t["loan"], t["disp"], t["client"], t["district"],
                            t["card"])


def client_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "disp", "loan", "card")
    return PR.client_flags(t["disp"], t["loan"], t["card"])


def default_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    loan = read_table(spark, data_dir, "loan")
    return loan.select("loan_id", "status", PR.default_label("status").alias("status2"))


def holder_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.holder_counts(read_table(spark, data_dir, "disp"))


def repayment_progress_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.repayment_progress(read_table(spark, data_dir, "loan"), instalments_of(spark, data_dir))


def borrowers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "loan", "disp", "client")
    return PR.owner_borrowers(t["loan"], t["disp"], t["client"])


def loan_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "account", "loan")
    return PR.loan_summary(t["account"], t["loan"], instalments_of(spark, data_dir))


def loan_end_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.loan_end_date(read_table(spark, data_dir, "loan"))


def loan_ratios_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.loan_ratios(read_table(spark, data_dir, "loan"), instalments_of(spark, data_dir))


def age_at_loan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "loan", "disp", "client")
    return PR.age_at_loan(t["loan"], t["disp"], t["client"])


def client_profile_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "account", "disp", "client", "district", "card", "loan")
    return PR.client_profile(t["account"], t["disp"], t["client"], t["district"], t["card"],
                             t["loan"], instalments_of(spark, data_dir))


def loans_with_status(spark: SparkSession, data_dir: str, *statuses: str) -> DataFrame:
    loan = read_table(spark, data_dir, "loan")
    return loan.where(F.upper(F.trim("status")).isin(*statuses))

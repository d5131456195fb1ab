"""Accounts, holders, cards and loans: denormalised profiles and loan facts.

Keys join with SQL semantics: a NULL key matches nothing.  Sides are
de-duplicated to one row per key before a flag join so that a second card or
loan never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_loan_payment, normalized_code
from ..functions.dates import decode_birth_number, parse_yymmdd, shift_months

GOOD_STATUSES = ("A", "C")
BAD_STATUSES = ("B", "D")

# District facts used as model features.
DISTRICT_FEATURES = ("A4", "A5", "A6", "A7", "A11", "A13", "A14", "A16")


def default_label(status) -> F.Column:
    """0 for a good loan (A finished/paid, C running/fine), 1 for a bad one
    (B finished/unpaid, D running/in debt), NULL otherwise or without a loan."""
    s = normalized_code(status)
    return (F.when(s.isin(*GOOD_STATUSES), F.lit(0))
            .when(s.isin(*BAD_STATUSES), F.lit(1)))


def is_owner(disp_type) -> F.Column:
    return F.coalesce(normalized_code(disp_type) == F.lit("OWNER"), F.lit(False))


def clients_decoded(client: DataFrame) -> DataFrame:
    gender, birthdate = decode_birth_number("birth_number")
    return client.select("client_id", gender.alias("gender"), birthdate.alias("birthdate"),
                         F.col("district_id").alias("client_district_id"))


def loans_decoded(loan: DataFrame) -> DataFrame:
    return loan.withColumn("start_date", parse_yymmdd("date"))


def loan_end_date(loan: DataFrame) -> DataFrame:
    """Start date shifted by the duration in calendar months (day clamped)."""
    start = parse_yymmdd("date")
    return loan.select("loan_id", start.alias("start_date"), "duration",
                       shift_months(start, F.col("duration")).alias("end_date"))


def holder_counts(disp: DataFrame) -> DataFrame:
    """``ndisp``: distinct dispositions per account."""
    return (disp.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.count_distinct("disp_id").alias("ndisp")))


def payments_made(ledger: DataFrame) -> DataFrame:
    """Distinct instalment postings (purpose ``UVER``) per account; accounts
    without one are absent, so a left join yields NULL, not 0."""
    return (ledger.where(is_loan_payment("k_symbol"))
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("payments_made")))


def repayment_progress(loan: DataFrame, ledger: DataFrame) -> DataFrame:
    """Instalments paid per loan's account and months remaining.  Instalments
    are matched by account, so two loans of one account see the same count."""
    made = payments_made(ledger)
    return (loan.join(made, "account_id", "left")
            .select("loan_id", "account_id", "duration", "payments_made",
                    (F.col("duration") - F.col("payments_made")).cast("long").alias("remaining")))


def loan_ratios(loan: DataFrame, ledger: DataFrame) -> DataFrame:
    made = payments_made(ledger)
    remaining = (F.col("duration") - F.col("payments_made")).cast("long")
    return (loan.join(made, "account_id", "left")
            .select("loan_id",
                    F.try_divide(F.col("amount").cast("double"), F.col("duration")).alias("permonth"),
                    "payments_made", remaining.alias("remaining"),
                    F.try_divide(remaining * F.lit(100.0), F.col("duration")).alias("remaining_pct")))


def client_flags(disp: DataFrame, loan: DataFrame, card: DataFrame) -> DataFrame:
    """``has_loan``: the account has a loan and the disposition is its OWNER;
    ``has_card``: a card hangs off the disposition."""
    loan_accounts = (loan.select("account_id").where(F.col("account_id").isNotNull())
                     .distinct().withColumn("_loan", F.lit(True)))
    carded = (card.select("disp_id").where(F.col("disp_id").isNotNull())
              .distinct().withColumn("_card", F.lit(True)))
    rows = disp.join(loan_accounts, "account_id", "left").join(carded, "disp_id", "left")
    return rows.select(
        "disp_id",
        F.when(F.col("_loan").isNotNull() & is_owner("type"), 1).otherwise(0).alias("has_loan"),
        F.when(F.col("_card").isNotNull(), 1).otherwise(0).alias("has_card"))


def join_entities(account: DataFrame, loan: DataFrame, disp: DataFrame, client: DataFrame,
                  district: DataFrame, card: DataFrame) -> DataFrame:
    """Five full outer equi-joins: account–loan and dispositions on the account,
    clients on the disposition's client, districts on the account's district,
    cards on the disposition.  Every input row appears at least once."""
    a = account.select(F.col("account_id").alias("a_account_id"),
                       F.col("district_id").alias("account_district_id"))
    ln = loan.select(F.col("account_id").alias("l_account_id"), "loan_id", "status")
    d = disp.select("disp_id", F.col("client_id").alias("d_client_id"),
                    F.col("account_id").alias("d_account_id"), F.col("type").alias("disp_type"))
    c = client.select(F.col("client_id").alias("c_client_id"),
                      F.col("district_id").alias("client_district_id"))
    dist = district.select("A1")
    cd = card.select("card_id", F.col("disp_id").alias("card_disp_id"))
    al = a.join(ln, F.col("a_account_id") == F.col("l_account_id"), "full")
    acct = F.coalesce("a_account_id", "l_account_id")
    ald = al.join(d, acct == F.col("d_account_id"), "full")
    aldc = ald.join(c, F.col("d_client_id") == F.col("c_client_id"), "full")
    aldcd = aldc.join(dist, F.col("account_district_id") == F.col("A1"), "full")
    out = aldcd.join(cd, F.col("disp_id") == F.col("card_disp_id"), "full")
    return out.select(
        F.coalesce("a_account_id", "l_account_id", "d_account_id").alias("account_id"),
        "loan_id", F.coalesce("disp_id", "card_disp_id").alias("disp_id"),
        F.coalesce("d_client_id", "c_client_id").alias("client_id"), "disp_type",
        "account_district_id", "client_district_id", "A1", "card_id", "status")


def owner_borrowers(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """One row per loan and OWNER disposition of its account whose client
    exists, with the owner's decoded birth number and the loan's start date."""
    owners = disp.where(is_owner("type")).select("disp_id", "client_id", "account_id")
    clients = clients_decoded(client)
    return (loans_decoded(loan).join(owners, "account_id").join(clients, "client_id")
            .select("loan_id", "account_id", "disp_id", "client_id", "gender", "birthdate",
                    "start_date", "status"))


def age_at_loan(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    b = owner_borrowers(loan, disp, client)
    return b.select("loan_id", "client_id",
                    (F.datediff("start_date", "birthdate") / F.lit(365.0)).alias("age"))


def loan_summary(account: DataFrame, loan: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per account and each of its loans (one row with NULL loan columns for an
    account without a loan): terms, start and end dates, instalments seen,
    and ``outcome`` good / bad / none."""
    lo = loans_decoded(loan).select(
        "account_id", "loan_id", "status", "amount", "duration", "payments", "start_date")
    label = default_label("status")
    rows = (account.select("account_id").join(lo, "account_id", "left")
            .join(payments_made(ledger), "account_id", "left"))
    return rows.select(
        "account_id", "loan_id", "status", "amount", "duration", "payments", "start_date",
        shift_months("start_date", F.col("duration")).alias("end_date"), "payments_made",
        F.when(F.col("loan_id").isNull(), F.lit("none"))
         .when(label == 0, F.lit("good")).when(label == 1, F.lit("bad"))
         .otherwise(F.lit("none")).alias("outcome"))


def client_profile(account: DataFrame, disp: DataFrame, client: DataFrame,
                   district: DataFrame, card: DataFrame, loan: DataFrame,
                   ledger: DataFrame) -> DataFrame:
    """One row per disposition and loan of its account (``loan_id`` NULL when
    the account has none).  Dispositions whose account, client or account
    district is missing are left out.  District facts describe the account's
    district."""
    carded = (card.select("disp_id").where(F.col("disp_id").isNotNull()).distinct()
              .withColumn("has_card", F.lit(1)))
    dist = district.select(F.col("A1").alias("account_district_id"), *DISTRICT_FEATURES)
    acct = account.select("account_id", F.col("district_id").alias("account_district_id"))
    lo = loans_decoded(loan).select("account_id", "loan_id", "status",
                                    F.col("start_date").alias("loan_date"), "amount",
                                    "duration", "payments")
    rows = (disp.select("disp_id", "client_id", "account_id", F.col("type").alias("disp_type"))
            .join(carded, "disp_id", "left")
            .join(clients_decoded(client), "client_id")
            .join(acct, "account_id")
            .join(dist, "account_district_id")
            .join(lo, "account_id", "left")
            .join(holder_counts(disp), "account_id", "left")
            .join(payments_made(ledger), "account_id", "left"))
    label = default_label("status")
    return rows.select(
        "disp_id", "client_id", "account_id", "disp_type", "loan_id", "gender", "birthdate",
        "client_district_id", "account_district_id", *DISTRICT_FEATURES,
        F.when(F.col("loan_id").isNotNull() & is_owner("disp_type"), 1).otherwise(0)
         .alias("has_loan"),
        F.coalesce("has_card", F.lit(0)).alias("has_card"),
        "status", label.alias("status2"), "loan_date", "amount", "duration", "payments",
        "ndisp", "payments_made",
        (F.col("duration") - F.col("payments_made")).cast("long").alias("remaining"))

"""Recurring payments: repeated posting signatures and the postings that match.

A signature is a distinct ``(account_id, typetrans, operationtrans, amount,
amount2, k_symboltrans)``; its repetitions are its distinct postings.  Spacing
in time is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import OPERATION_LABELS, PURPOSE_LABELS, TYPE_LABELS
from ..sources.stage import stored
from .monthly import MONTHLY_METRICS, monthly_stats

SIGNATURE_KEYS = ("account_id", "typetrans", "operationtrans", "amount", "amount2",
                  "k_symboltrans")


def signature_counts(ledger: DataFrame, keys=SIGNATURE_KEYS) -> DataFrame:
    """Repetitions of every signature (rows with a NULL key are left out)."""
    keys = list(keys)
    rows = ledger.dropna(subset=keys)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("repetitions"))


def recurring_signatures(ledger: DataFrame, ntimes: float = 5, keys=SIGNATURE_KEYS) -> DataFrame:
    """Signatures repeated at least ``ntimes``."""
    return signature_counts(ledger, keys).where(F.col("repetitions") >= ntimes)


def _join_account(rows: DataFrame, per_account: DataFrame, spread_by: str, parts: int = 16) -> DataFrame:
    """Join one row per account to an account's many rows.  These are spread over
    ``parts`` tasks by ``spread_by``, as one account may have a large share."""
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    copies = per_account.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(copies, ["account_id", "_part"]).drop("_part")


def account_months(ledger: DataFrame) -> DataFrame:
    """Calendar months from an account's first to its last posting month."""
    span = ledger.groupBy("account_id").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    months = F.months_between(F.trunc("d1", "month"), F.trunc("d0", "month")).cast("long") + 1
    return span.select("account_id", months.alias("months"))


def recurring_adaptive(ledger: DataFrame, share: float = 0.25) -> DataFrame:
    """Signatures repeated at least ``share`` × the account's months (unrounded).

    With four months or fewer (and the default share) every signature
    qualifies.
    """
    counts = signature_counts(ledger)
    return (_join_account(counts, account_months(ledger), "amount")
            .where(F.col("repetitions") >= F.lit(share) * F.col("months"))
            .select(*SIGNATURE_KEYS, "repetitions", "months"))


def _bit(labels: dict[str, str], column: str):
    """Bit of a decoded label within its code list (labels repeat in the
    operation and purpose lists, so a label maps to the first code's bit)."""
    order = []
    for label in labels.values():
        if label not in order:
            order.append(label)
    table = F.create_map(*[F.lit(x) for i, lab in enumerate(order) for x in (lab, 1 << i)])
    return F.coalesce(F.element_at(table, F.col(column)), F.lit(0)).cast("long")


def _amount_bits(amount: str, amount2: str):
    return (F.when(F.col(amount) >= 0, F.lit(1)).otherwise(F.lit(2))
            + F.when(F.col(amount2) >= 0, F.lit(4)).otherwise(F.lit(8))).cast("long")


def recurring_rows(ledger: DataFrame, signatures: DataFrame, match: str = "columns") -> DataFrame:
    """Postings that look recurring.

    ``match='columns'``: each of the posting's five values (type, operation,
    amount, signed amount, purpose) occurs in *some* signature of its account,
    not necessarily the same one.  ``match='tuple'``: the whole five-value
    combination is a signature.  Column matching is a superset of tuple
    matching.

    Column matching is one equi-join on ``(account_id, |amount|)``: the
    account's signature codes are folded into bit masks per account (a code
    list has at most eight entries), and the amounts into four flag bits per
    absolute amount, so no per-account set is ever collected.
    """
    if match == "tuple":
        sig = signatures.select(*SIGNATURE_KEYS)
        return ledger.join(sig, list(SIGNATURE_KEYS), "left_semi").select(
            "trans_id", *SIGNATURE_KEYS)
    if match != "columns":
        raise ValueError("match must be 'columns' or 'tuple'")
    codes = signatures.groupBy("account_id").agg(
        F.bit_or(_bit(TYPE_LABELS, "typetrans")).alias("type_mask"),
        F.bit_or(_bit(OPERATION_LABELS, "operationtrans")).alias("op_mask"),
        F.bit_or(_bit(PURPOSE_LABELS, "k_symboltrans")).alias("purpose_mask"))
    amounts = signatures.groupBy("account_id", F.abs("amount").alias("abs_amount")).agg(
        F.bit_or(_amount_bits("amount", "amount2")).alias("amount_flags"))
    lookup = _join_account(amounts, codes, "abs_amount")
    postings = ledger.withColumn("abs_amount", F.abs("amount"))
    matched = postings.join(lookup, ["account_id", "abs_amount"])
    a_bit = F.when(F.col("amount") >= 0, F.lit(1)).otherwise(F.lit(2)).cast("long")
    s_bit = F.when(F.col("amount2") >= 0, F.lit(4)).otherwise(F.lit(8)).cast("long")
    ok = (((F.col("amount_flags").bitwiseAND(a_bit)) != 0)
          & ((F.col("amount_flags").bitwiseAND(s_bit)) != 0)
          & ((F.col("type_mask").bitwiseAND(_bit(TYPE_LABELS, "typetrans"))) != 0)
          & ((F.col("op_mask").bitwiseAND(_bit(OPERATION_LABELS, "operationtrans"))) != 0)
          & ((F.col("purpose_mask").bitwiseAND(_bit(PURPOSE_LABELS, "k_symboltrans"))) != 0))
    return matched.where(ok).select("trans_id", *SIGNATURE_KEYS, *[
        c for c in ("date", "balance") if c in ledger.columns])


def monthly_stats_extended(ledger: DataFrame, share: float = 0.25,
                           match: str = "columns") -> DataFrame:
    """The 14-metric panel beside the same 14 metrics over recurring postings.

    ``_rep`` metrics use the recurring postings alone (their own first-to-last
    range and reported balances).  Months outside that range have NULL in all
    14 ``_rep`` columns; an account with no recurring posting has 0 in all 14 in
    every month.  Signatures and recurring months are read twice each, so both
    are stored.
    """
    panel = monthly_stats(ledger)
    recurring = recurring_rows(ledger, stored(recurring_adaptive(ledger, share)), match)
    rep = stored(monthly_stats(recurring).select(
        "account_id", "month_end", *[F.col(m).alias(f"{m}_rep") for m in MONTHLY_METRICS]))
    has_rep = rep.select("account_id").distinct().withColumn("_has_rep", F.lit(True))
    joined = (panel.join(rep, ["account_id", "month_end"], "left")
              .join(has_rep, "account_id", "left"))
    zero = F.col("_has_rep").isNull()
    rep_cols = []
    for m in MONTHLY_METRICS:
        zero_value = F.lit(0).cast("long") if m.endswith("_count") else F.lit(0.0)
        rep_cols.append(F.when(zero, zero_value).otherwise(F.col(f"{m}_rep")).alias(f"{m}_rep"))
    return joined.select("account_id", "month_end", *MONTHLY_METRICS, *rep_cols)

"""The bank's short codes and their English labels.

Codes are compared after trimming surrounding white space, in any case.  An
unknown code fails the query by default, because a new code in a delivery
would otherwise flow silently into the wrong monthly flow or purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posting type code -> label.
TYPE_LABELS = {
    "PRIJEM": "CREDIT",
    "VYDAJ": "WITHDRAWAL",
    "VYBER": "WITHDRAWAL IN CASH",
}

# Operation code -> label ("UNKNOWN" is what a missing operation becomes).
OPERATION_LABELS = {
    "VKLAD": "CREDIT IN CASH",
    "PREVOD Z UCTU": "COLLECTION FROM OTHER BANK",
    "VYBER": "WITHDRAWAL IN CASH",
    "PREVOD NA UCET": "REMITTANCE TO OTHER BANK",
    "VYBER KARTOU": "CREDIT CARD WITHDRAWAL",
    "UNKNOWN": "UNKNOWN",
}

# Purpose (k_symbol) code -> label ("UNKNOWN" is what a missing purpose becomes).
PURPOSE_LABELS = {
    "POJISTNE": "INSURANCE PAYMENT",
    "SLUZBY": "PAYMENT FOR STATEMENT",
    "UROK": "INTEREST CREDITED",
    "SANKC. UROK": "SANCTION",
    "SIPO": "HOUSEHOLD",
    "DUCHOD": "PENSION",
    "UVER": "LOAN PAYMENT",
    "UNKNOWN": "UNKNOWN",
}

CREDIT_CODE = "PRIJEM"
LOAN_PAYMENT_CODE = "UVER"
UNKNOWN = "UNKNOWN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_code(code) -> Column:
    """Upper-case, trimmed code; empty or blank text becomes NULL."""
    c = F.upper(F.trim(_col(code)))
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def _lookup(code, labels: dict[str, str], what: str, missing_is_unknown: bool,
            on_unknown: str) -> Column:
    key = normalized_code(code)
    table = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    label = F.try_element_at(table, key)
    if on_unknown == "error":
        bad = F.raise_error(F.concat(F.lit(f"unknown {what} code: '"),
                                     F.coalesce(_col(code), F.lit("NULL")), F.lit("'")))
    elif on_unknown == "unknown":
        bad = F.lit(UNKNOWN)
    else:
        raise ValueError("on_unknown must be 'error' or 'unknown'")
    if missing_is_unknown:
        return F.when(key.isNull(), F.lit(UNKNOWN)).when(label.isNull(), bad).otherwise(label)
    return F.when(label.isNull(), bad).otherwise(label)


def decode_type(code, on_unknown: str = "error") -> Column:
    return _lookup(code, TYPE_LABELS, "type", False, on_unknown)


def decode_operation(code, on_unknown: str = "error") -> Column:
    return _lookup(code, OPERATION_LABELS, "operation", True, on_unknown)


def decode_purpose(code, on_unknown: str = "error") -> Column:
    return _lookup(code, PURPOSE_LABELS, "purpose", True, on_unknown)


def is_credit(type_code) -> Column:
    return F.coalesce(normalized_code(type_code) == F.lit(CREDIT_CODE), F.lit(False))


def signed_amount(type_code, amount) -> Column:
    """``amount`` for a credit (``PRIJEM``), ``-amount`` for every withdrawal."""
    a = _col(amount)
    return F.when(is_credit(type_code), a).otherwise(-a)


def is_loan_payment(purpose_code) -> Column:
    return F.coalesce(normalized_code(purpose_code) == F.lit(LOAN_PAYMENT_CODE), F.lit(False))


def codes_valid(type_code, operation_code, purpose_code) -> Column:
    """TRUE when all three codes are known; otherwise the query fails."""
    return (decode_type(type_code).isNotNull() & decode_operation(operation_code).isNotNull()
            & decode_purpose(purpose_code).isNotNull())

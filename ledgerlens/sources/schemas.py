"""Declared schemas of the bank's eight export tables.

Column names and types are fixed here so that every job reads the same types
whatever the storage format, and so that a delivery with a changed type fails
at the scan instead of producing silently different numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANS = _schema(
    ("trans_id", _L), ("account_id", _L), ("date", _I), ("type", _S), ("operation", _S),
    ("amount", _D), ("balance", _D), ("k_symbol", _S), ("bank", _S), ("account", _L))

ACCOUNT = _schema(("account_id", _L), ("district_id", _L), ("frequency", _S), ("date", _I))

CLIENT = _schema(("client_id", _L), ("birth_number", _L), ("district_id", _L))

DISP = _schema(("disp_id", _L), ("client_id", _L), ("account_id", _L), ("type", _S))

CARD = _schema(("card_id", _L), ("disp_id", _L), ("type", _S), ("issued", _S))

LOAN = _schema(
    ("loan_id", _L), ("account_id", _L), ("date", _I), ("amount", _L), ("duration", _I),
    ("payments", _D), ("status", _S))

STANDING_ORDER = _schema(
    ("order_id", _L), ("account_id", _L), ("bank_to", _S), ("account_to", _L), ("amount", _D),
    ("k_symbol", _S))

DISTRICT = _schema(
    ("A1", _L), ("A2", _S), ("A3", _S), ("A4", _L), ("A5", _L), ("A6", _L), ("A7", _L),
    ("A8", _L), ("A9", _L), ("A10", _D), ("A11", _L), ("A12", _S), ("A13", _D), ("A14", _L),
    ("A15", _S), ("A16", _L))

# Table name -> schema, in the order the bank documents its export.
BANK_SCHEMAS: dict[str, T.StructType] = {
    "trans": TRANS,
    "account": ACCOUNT,
    "client": CLIENT,
    "disp": DISP,
    "card": CARD,
    "loan": LOAN,
    "standing_order": STANDING_ORDER,
    "district": DISTRICT,
}

BANK_TABLES = tuple(BANK_SCHEMAS)

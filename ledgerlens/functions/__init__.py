"""Column expressions shared by the operators: packed dates and bank codes."""

from .codes import decode_operation, decode_purpose, decode_type, is_credit, signed_amount
from .dates import (age_at, calendar_parts, decode_birth_number, parse_yymmdd,
                    shift_months)

__all__ = [
    "age_at", "calendar_parts", "decode_birth_number", "decode_operation", "decode_purpose",
    "decode_type", "is_credit", "parse_yymmdd", "shift_months", "signed_amount",
]

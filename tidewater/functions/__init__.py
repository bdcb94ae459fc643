"""Column expressions: missing values, integer repair, text hygiene, timestamps, geometry."""

from tidewater.functions.integers import whole_number
from tidewater.functions.missing import is_missing
from tidewater.functions.stamps import iso_text, parse_iso, parse_iso_strict, quarantine_name
from tidewater.functions.text import (
    decode_utf8, empty_to_null, flatten_newlines, float_text, nan_to_null, strip_nul,
)

__all__ = [
    "decode_utf8", "empty_to_null", "flatten_newlines", "float_text", "is_missing",
    "iso_text", "nan_to_null", "parse_iso", "parse_iso_strict", "quarantine_name",
    "strip_nul", "whole_number",
]

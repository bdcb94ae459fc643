"""Exact repair of integer-like values into nullable 64-bit integers.

Floats give their value when finite, whole and within the bigint range. Text is
trimmed of spaces and read as a decimal number with optional sign, fraction and
exponent; it gives a value only when that number is exactly whole and fits in a
bigint. The text path works on the digits themselves, so large values keep
every digit (no detour through double) and nothing is ever rounded.
Everything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import sqltext as sql


def whole_number(column: str, dtype: T.DataType, strict: bool = False) -> Column:
    """Column expression repairing the named column into bigint (see module docstring).

    With ``strict=True`` a present value that does not repair raises an error
    naming the column instead of turning into NULL.
    """
    name = sql.ident(column)
    repaired = sql.whole_number(name, dtype)
    if strict:
        repaired = (f"CASE WHEN {name} IS NOT NULL AND ({repaired}) IS NULL THEN "
                    f"CAST(raise_error(concat('not a whole number in {column}: ', "
                    f"CAST({name} AS STRING))) AS BIGINT) ELSE {repaired} END")
    return F.expr(repaired)

"""Text hygiene expressions used before values leave Spark for text files or a database."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import sqltext


def flatten_newlines(col: Column) -> Column:
    """Replace each LF and each CR with one space."""
    return F.replace(F.replace(col, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def strip_nul(col: Column) -> Column:
    """Delete every NUL (U+0000) character; database text columns reject it."""
    return F.replace(col, F.lit("\u0000"), F.lit(""))


def decode_utf8(col: Column) -> Column:
    """Bytes to text as UTF-8; each maximal invalid byte subsequence becomes U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def nan_to_null(col: Column, dtype: T.DataType) -> Column:
    """NaN becomes NULL; infinities and every other value stay."""
    return F.nanvl(col, F.lit(None).cast(dtype))


def empty_to_null(col: Column) -> Column:
    """An empty string becomes NULL; strings of spaces stay."""
    return F.nullif(col, F.lit(""))


def float_text(column: str) -> Column:
    """The named double column as the shortest round-trip decimal in plain notation."""
    return F.expr(sqltext.double_text(sqltext.ident(column)))

"""Column rewrites as Spark SQL expression text.

Wide rewrites (every string column, 21 integer columns, ...) are issued as
one ``selectExpr`` per step: Spark parses each expression once on the JVM
side, instead of the driver building every expression node through a
separate call. Each builder takes the SQL text of its input (usually a quoted
column name) and returns SQL text.
"""

from __future__ import annotations

from pyspark.sql import types as T


def ident(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


# ---------------------------------------------------------------- text hygiene

def flatten_newlines(x: str) -> str:
    """LF and CR each become one space.

    ``replace`` searches bytes and returns a value without line breaks as it
    is, which costs far less on long free text than rebuilding every string.
    """
    return f"replace(replace({x}, char(10), ' '), char(13), ' ')"


def strip_nul(x: str) -> str:
    """NUL characters are deleted."""
    return f"replace({x}, char(0), '')"


def decode_utf8(x: str) -> str:
    """Bytes as UTF-8 text; each maximal invalid subsequence becomes U+FFFD."""
    return f"make_valid_utf8(CAST({x} AS STRING))"


def nan_to_null(x: str, dtype: T.DataType) -> str:
    return f"nanvl({x}, CAST(NULL AS {sql_type(dtype)}))"


def empty_to_null(x: str) -> str:
    return f"nullif({x}, '')"


def is_missing(x: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({x} IS NULL OR isnan({x}))"
    return f"({x} IS NULL)"


# The JVM's exponent spelling of a double: sign, leading digit, fraction, exponent.
_SCIENTIFIC = "^(-?)([0-9])[.]([0-9]+)[Ee][+]?(-?[0-9]+)$"


def double_text(x: str) -> str:
    """A double as the shortest decimal that reads back to it, in plain notation.

    The JVM spells large and small values with an exponent (``1.0E20``); the
    decimal point is moved instead, and a trailing ``.0`` is dropped, so 6.5
    gives ``6.5``, 3.0 gives ``3`` and NaN gives ``NaN``. Some JVMs spell a few
    such values with a digit too many (1e23 as ``9.999999999999999E22``), so one
    digit fewer is tried first.
    """
    number = f"CAST({x} AS DOUBLE)"
    p = f"'{_SCIENTIFIC}'"
    digits_after = f"length(regexp_extract(CAST({number} AS STRING), {p}, 3))"
    fewer = f"format_string(concat('%.', {digits_after} - 1, 'e'), {number})"
    spelled = (f"CASE WHEN {digits_after} > 1 AND CAST({fewer} AS DOUBLE) = {number} "
               f"THEN {fewer} ELSE CAST({number} AS STRING) END")
    s = "s"
    digits = (f"concat(regexp_extract({s}, {p}, 2), "
              f"regexp_replace(regexp_extract({s}, {p}, 3), '0+$', ''))")
    point = f"(CAST(regexp_extract({s}, {p}, 4) AS INT) + 1)"
    expanded = (f"CASE WHEN {point} >= length({digits}) "
                f"THEN concat({digits}, repeat('0', {point} - length({digits}))) "
                f"WHEN {point} <= 0 THEN concat('0.', repeat('0', -{point}), {digits}) "
                f"ELSE concat(substring({digits}, 1, {point}), '.', "
                f"substring({digits}, {point} + 1)) END")
    plain = (f"CASE WHEN {s} RLIKE {p} THEN concat(regexp_extract({s}, {p}, 1), {expanded}) "
             f"ELSE {s} END")
    return f"transform(array({spelled}), s -> regexp_replace({plain}, '[.]0$', ''))[0]"


# ---------------------------------------------------------------- whole numbers

# sign, integer digits, fraction digits, exponent of a decimal number
NUMBER_PATTERN = "^([+-]?)([0-9]*)(?:[.]([0-9]*))?(?:[eE]([+-]?[0-9]+))?\\\\z"
_MAX_DIGITS = 19  # digits of the largest bigint, 9223372036854775807


def float_to_whole(x: str) -> str:
    """A finite whole float within the bigint range as bigint, else NULL."""
    return (f"CASE WHEN NOT isnan({x}) AND {x} >= -9223372036854775808D "
            f"AND {x} < 9223372036854775808D AND {x} % 1 = 0 THEN CAST({x} AS BIGINT) END")


def decimal_to_whole(x: str) -> str:
    return f"CASE WHEN {x} % 1 = 0 THEN try_cast({x} AS BIGINT) END"


# plain integers of up to 18 digits always fit in a bigint and need no further parsing
PLAIN_INTEGER_PATTERN = "^[+-]?[0-9]{1,18}\\\\z"


def number_parts(x: str) -> str:
    """Stage 1 of the text rule: the pieces of the trimmed text as a struct.

    Plain integers (the usual case) are cast at once into ``v`` and skip the
    regular-expression parsing of the later stages.
    """
    s = f"trim(CAST({x} AS STRING))"
    p = f"'{NUMBER_PATTERN}'"
    plain = f"({s} RLIKE '{PLAIN_INTEGER_PATTERN}')"
    ip, fp = f"regexp_extract({s}, {p}, 2)", f"regexp_extract({s}, {p}, 3)"

    def unless_plain(expr: str) -> str:
        return f"CASE WHEN {plain} THEN NULL ELSE {expr} END"

    return (f"named_struct('v', CASE WHEN {plain} THEN CAST({s} AS BIGINT) END, "
            f"'ok', {unless_plain(f'{s} RLIKE {p} AND length({ip}) + length({fp}) > 0')}, "
            f"'sign', {unless_plain(f'regexp_extract({s}, {p}, 1)')}, "
            f"'ip', {unless_plain(ip)}, 'fp', {unless_plain(fp)}, "
            f"'ex', {unless_plain(f'regexp_extract({s}, {p}, 4)')})")


def number_scaled(x: str) -> str:
    """Stage 2: digits, significant digits, decimal shift and trailing zeros."""
    digits = f"concat({x}.ip, {x}.fp)"
    # no text is long enough to balance an exponent of more than 12 digits
    plain = f"regexp_replace({x}.ex, '^([+-]?)0+(?=[0-9])', '$1')"
    exponent = (f"CASE WHEN {x}.ex = '' THEN 0L "
                f"WHEN length({plain}) <= 13 THEN try_cast({plain} AS BIGINT) END")
    return (f"named_struct('v', {x}.v, 'ok', {x}.ok, 'sign', {x}.sign, 'digits', {digits}, "
            f"'significant', regexp_replace({digits}, '^0+', ''), "
            f"'shift', {exponent} - length({x}.fp), "
            f"'zeros', length({digits}) - length(regexp_replace({digits}, '0+$', '')))")


def number_value(x: str) -> str:
    """Stage 3: the exact bigint of digits * 10^shift, or NULL.

    With shift >= 0 zeros are appended (19 digits at most); with shift < 0 the
    dropped digits must all be trailing zeros.
    """
    sig, shift, digits = f"{x}.significant", f"{x}.shift", f"{x}.digits"
    magnitude = (
        f"CASE WHEN {sig} = '' THEN '0' "
        f"WHEN {shift} IS NULL THEN NULL "
        f"WHEN {shift} >= 0 THEN CASE WHEN length({sig}) + {shift} <= {_MAX_DIGITS} "
        f"THEN concat({sig}, repeat('0', try_cast({shift} AS INT))) END "
        f"ELSE CASE WHEN {x}.zeros >= -{shift} "
        f"THEN substring({digits}, 1, try_cast(length({digits}) + {shift} AS INT)) END END")
    return (f"CASE WHEN {x}.v IS NOT NULL THEN {x}.v "
            f"WHEN {x}.ok THEN try_cast(concat({x}.sign, {magnitude}) AS BIGINT) END")


def text_to_whole(x: str) -> str:
    """The whole text rule in one expression (for single columns)."""
    return number_value(f"({number_scaled(f'({number_parts(x)})')})")


def whole_number(x: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return f"CAST({x} AS BIGINT)"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float_to_whole(f"CAST({x} AS DOUBLE)")
    if isinstance(dtype, T.DecimalType):
        return decimal_to_whole(x)
    return text_to_whole(x)


def is_integral_or_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType,
                              T.DoubleType, T.FloatType, T.DecimalType))

"""Row filters and column repairs for occurrence records.

Each function is ``DataFrame -> DataFrame`` and builds one projection over the
whole row (a ``selectExpr`` of SQL text from ``functions.sqltext``), so a wide
table stays one projection inside whole-stage codegen.
The column set comes from the analyzed schema: a repair whose column is absent
is simply not part of the plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import sqltext as sql
from tidewater.functions.geometry import geometry_wkt
from tidewater.schema import GEOMETRY_COLUMN, INTEGER_COLUMNS, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """The data lacks columns that a step requires."""

    def __init__(self, missing: Iterable[str], what: str):
        self.missing = list(missing)
        super().__init__(f"{what}: data lacks column(s) {', '.join(self.missing)}")


def _q(name: str) -> Column:
    return F.col(sql.ident(name))


def _map_columns(df: DataFrame, rewrite) -> DataFrame:
    """Apply ``rewrite(field) -> SQL text | None`` to every top-level column.

    The whole step is one ``selectExpr``, so its cost on the driver does not
    grow with the number of expression nodes.
    """
    out = []
    for field in df.schema.fields:
        name = sql.ident(field.name)
        expr = rewrite(field)
        out.append(name if expr is None else f"{expr} AS {name}")
    return df.selectExpr(*out)


def coordinates_present(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """True when every required coordinate is neither NULL nor NaN."""
    names = list(required)
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, "coordinate filter")
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.expr(" AND ".join(f"NOT {sql.is_missing(sql.ident(n), types[n])}" for n in names))


def drop_missing_coordinates(df: DataFrame,
                             required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose coordinates are all present; no range check (999 stays).

    Written as ``IS NOT NULL`` plus ``NOT isnan`` so the NULL part reaches the
    Parquet scan as a pushed filter.
    """
    return df.where(coordinates_present(df, required))


def coerce_integers(df: DataFrame, columns: Iterable[str] = INTEGER_COLUMNS,
                    strict: bool = False) -> DataFrame:
    """Repair integer-like columns into nullable bigint; absent columns are skipped.

    Text columns are parsed in three projections (number parts, scaled
    digits, value) so that every intermediate is computed once per value.
    With ``strict=True`` a present value that does not repair fails the job,
    naming the column and the value.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = [c for c in columns if c in types]
    text = {c for c in wanted if not sql.is_integral_or_numeric(types[c])}
    raw = {c: f"__raw_{i}" for i, c in enumerate(wanted)} if strict else {}
    staged = df.selectExpr("*", *[f"{sql.ident(c)} AS {r}" for c, r in raw.items()]) \
        if raw else df
    if text:
        for stage in (sql.number_parts, sql.number_scaled, sql.number_value):
            staged = _map_columns(staged, lambda f, stage=stage: stage(sql.ident(f.name))
                                  if f.name in text else None)
    numeric = {c for c in wanted if c not in text}
    out = _map_columns(staged, lambda f: sql.whole_number(sql.ident(f.name), types[f.name])
                       if f.name in numeric else None)
    if strict:
        def check(f: T.StructField):
            if f.name not in raw:
                return None
            name, before = sql.ident(f.name), raw[f.name]
            return (f"CASE WHEN {before} IS NOT NULL AND {name} IS NULL THEN CAST(raise_error("
                    f"concat('not a whole number in {f.name}: ', CAST({before} AS STRING)))"
                    f" AS BIGINT) ELSE {name} END")
        out = _map_columns(out, check).drop(*raw.values())
    return out


def flatten_newlines(df: DataFrame) -> DataFrame:
    """Replace LF and CR with a space in every top-level string column."""
    return _map_columns(df, lambda f: sql.flatten_newlines(sql.ident(f.name))
                        if isinstance(f.dataType, T.StringType) else None)


def geometry_to_wkt(df: DataFrame, column: str = GEOMETRY_COLUMN) -> DataFrame:
    """Rewrite a binary WKB column as WKT text; undecodable values become NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if not isinstance(types.get(column), T.BinaryType):
        return df
    return df.select(*[geometry_wkt(_q(c)).alias(c) if c == column else _q(c)
                       for c in df.columns])


def strip_nul(df: DataFrame) -> DataFrame:
    """Delete NUL characters from every top-level string column."""
    return _map_columns(df, lambda f: sql.strip_nul(sql.ident(f.name))
                        if isinstance(f.dataType, T.StringType) else None)


def decode_binary(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Decode binary columns (all of them by default) as UTF-8 text, replacing bad bytes."""
    wanted = None if columns is None else set(columns)
    return _map_columns(df, lambda f: sql.decode_utf8(sql.ident(f.name))
                        if isinstance(f.dataType, T.BinaryType)
                        and (wanted is None or f.name in wanted) else None)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every float and double column."""
    return _map_columns(df, lambda f: sql.nan_to_null(sql.ident(f.name), f.dataType)
                        if _is_float(f.dataType) else None)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Give values the form a bulk loader produces: '' and NaN arrive as NULL."""
    def rewrite(f: T.StructField):
        if isinstance(f.dataType, T.StringType):
            return sql.empty_to_null(sql.ident(f.name))
        if _is_float(f.dataType):
            return sql.nan_to_null(sql.ident(f.name), f.dataType)
        return None
    return _map_columns(df, rewrite)


def make_text_safe(df: DataFrame) -> DataFrame:
    """Safe for delimited text: bytes decoded, NUL removed, NaN to NULL; '' stays ''."""
    def rewrite(f: T.StructField):
        if isinstance(f.dataType, T.BinaryType):
            return sql.strip_nul(sql.decode_utf8(sql.ident(f.name)))
        if isinstance(f.dataType, T.StringType):
            return sql.strip_nul(sql.ident(f.name))
        if _is_float(f.dataType):
            return sql.nan_to_null(sql.ident(f.name), f.dataType)
        return None
    return _map_columns(df, rewrite)


def load_form(df: DataFrame) -> DataFrame:
    """The values a bulk load stores: NUL removed, then '' and NaN become NULL."""
    def rewrite(f: T.StructField):
        if isinstance(f.dataType, T.StringType):
            return sql.empty_to_null(sql.strip_nul(sql.ident(f.name)))
        if _is_float(f.dataType):
            return sql.nan_to_null(sql.ident(f.name), f.dataType)
        return None
    return _map_columns(df, rewrite)


def repair_columns(df: DataFrame, geometry: bool = True) -> DataFrame:
    """Integer repair, newline flattening and (optionally) geometry to WKT, no row filter."""
    out = coerce_integers(df).transform(flatten_newlines)
    return out.transform(geometry_to_wkt) if geometry else out


def loadable_occurrences(df: DataFrame) -> DataFrame:
    """Coordinate filter, integer repair and newline flattening; geometry stays binary."""
    return df.transform(drop_missing_coordinates).transform(coerce_integers) \
        .transform(flatten_newlines)


def clean_occurrences(df: DataFrame) -> DataFrame:
    """The fixed cleaning order: coordinate filter, integers, newlines, geometry to WKT.

    Sparse columns are not dropped here; see ``profile.drop_sparse_columns``.
    """
    return loadable_occurrences(df).transform(geometry_to_wkt)

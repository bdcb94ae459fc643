"""Reports of values the cleaning cannot repair, for the data owners to fix at the source."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import sqltext as sql
from tidewater.functions.geometry import geometry_wkt
from tidewater.operators import cleaning
from tidewater.schema import GEOMETRY_COLUMN, INTEGER_COLUMNS

ROW_KEYS = ("source_file", "file_row", "id")


def integer_coercion_rejects(df: DataFrame, columns: Iterable[str] = INTEGER_COLUMNS,
                             keys: Iterable[str] = ROW_KEYS) -> DataFrame:
    """One row per (row, column) whose present value repairs to NULL.

    raw_value is the stored text for strings and the shortest round-trip
    decimal for floats ('6.5', 'NaN'). The repair is the staged one of
    ``cleaning.coerce_integers``; the raw values ride along under other
    names, and the failing cells are exploded from one projection, with no
    shuffle.
    """
    keys = list(keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    raw = {c: f"__raw_{i}" for i, c in enumerate(present)}
    narrow = df.selectExpr(*[sql.ident(k) for k in keys], *[sql.ident(c) for c in present],
                           *[f"{sql.ident(c)} AS {r}" for c, r in raw.items()])
    repaired = cleaning.coerce_integers(narrow, present)
    cells = []
    for name in present:
        before = raw[name]
        text = (sql.double_text(before) if isinstance(types[name], (T.DoubleType, T.FloatType))
                else f"CAST({before} AS STRING)")
        cells.append(f"CASE WHEN {before} IS NOT NULL AND {sql.ident(name)} IS NULL THEN "
                     f"named_struct('column_name', '{name}', 'raw_value', {text}) END")
    failing = f"filter(array({', '.join(cells)}), c -> c IS NOT NULL)"
    return (repaired.selectExpr(*[sql.ident(k) for k in keys], f"explode({failing}) AS __c")
            .selectExpr(*[sql.ident(k) for k in keys], "__c.column_name", "__c.raw_value"))


def geometry_parse_failures(df: DataFrame, column: str = GEOMETRY_COLUMN) -> DataFrame:
    """Rows whose geometry is present but does not decode, with the dataset and byte length."""
    present = df.where(F.col(column).isNotNull())
    return (present.withColumn("__wkt", geometry_wkt(F.col(column)))
            .where(F.col("__wkt").isNull())
            .select("source_file", "file_row", "id", "dataset_id",
                    F.length(column).cast("int").alias("byte_length")))

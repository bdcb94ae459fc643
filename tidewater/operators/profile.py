"""Missing-value profiles and the sparse-column decision.

A profile is one aggregation over the data: a row count and one
``count_if(missing)`` per column, computed map-side and merged, so it costs one
scan however wide the table and however skewed any grouping key. The wide
result is turned into one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import sqltext as sql
from tidewater.schema import DEFAULT_NULL_THRESHOLD, REQUIRED_COLUMNS

_ROWS = "__rows"


def _missing_aggregates(df: DataFrame, columns: Sequence[str], prefix: str | None = None):
    """``count_if(missing)`` per column; ``prefix`` reads them as fields of a struct."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.expr(f"count_if({sql.is_missing(f'{prefix}.c{i}' if prefix else sql.ident(c), types[c])})")
            .alias(f"__m{i}") for i, c in enumerate(columns)]


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unpivot(wide: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Wide counts to one row per (keys, column)."""
    pairs = ", ".join(f"named_struct('column_name', {_string_literal(c)}, "
                      f"'missing_count', CAST(__m{i} AS BIGINT))"
                      for i, c in enumerate(columns))
    key_sql = [sql.ident(k) for k in keys]
    long = wide.selectExpr(*key_sql, f"CAST({_ROWS} AS BIGINT) AS row_count",
                           f"inline(array({pairs}))")
    return long.selectExpr(*key_sql, "column_name", "row_count", "missing_count",
                           "try_divide(CAST(missing_count AS DOUBLE), "
                           "CAST(row_count AS DOUBLE)) AS missing_ratio")


def missing_counts(df: DataFrame, by: Sequence[str] = (),
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Wide per-group counts: the ``by`` keys, ``__rows`` and ``__m<i>`` per column."""
    columns = list(columns if columns is not None else [c for c in df.columns if c not in by])
    aggs = [F.count(F.lit(1)).alias(_ROWS), *_missing_aggregates(df, columns)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, row_count, missing_count, missing_ratio.

    NULL, or NaN in a float column, is missing; '' and empty arrays are present.
    With no rows the counts are 0 and the ratio is NULL.
    """
    columns = list(columns if columns is not None else df.columns)
    return _unpivot(missing_counts(df, (), columns), [], columns)


def null_profile_by(df: DataFrame, keys: Sequence[str],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """The profile per group of ``keys`` (for example per dataset or per batch)."""
    keys = list(keys)
    columns = list(columns if columns is not None else [c for c in df.columns if c not in keys])
    return _unpivot(missing_counts(df, keys, columns), keys, columns)


def sampled_null_profile(df: DataFrame, sample_rows: int = 200_000,
                         seed: int = 17) -> DataFrame:
    """Estimated missing ratio per column from a Bernoulli row sample.

    The fraction is chosen so about ``sample_rows`` rows are profiled (all rows
    when the data is smaller); with 200,000 rows the standard error of every
    ratio is below 0.0012. The row count comes from Parquet metadata, so the
    estimate reads a fraction of the values of a full profile.
    """
    total = df.count()
    fraction = 1.0 if total <= sample_rows else sample_rows / total
    sample = df if fraction >= 1.0 else df.sample(withReplacement=False, fraction=fraction,
                                                  seed=seed)
    return null_profile(sample).select("column_name", "missing_ratio")


def retained(ratio_col, threshold: float):
    """A column is kept when its ratio is at most ``threshold``; NULL (no rows) is kept."""
    return ratio_col.isNull() | (ratio_col <= F.lit(threshold))


def column_retention_report(profile: DataFrame,
                            threshold: float = DEFAULT_NULL_THRESHOLD) -> DataFrame:
    """Two rows, retained true and false: column_count and the names in code-point order.

    One aggregation over the profile (one row per column) yields both rows, so
    a group without columns still appears, with count 0 and an empty list.
    """
    kept = retained(F.col("missing_ratio"), threshold)
    name = F.col("column_name")
    summary = profile.agg(
        F.count_if(kept).alias("__n_kept"),
        F.sort_array(F.collect_list(F.when(kept, name))).alias("__kept"),
        F.count_if(~kept).alias("__n_dropped"),
        F.sort_array(F.collect_list(F.when(~kept, name))).alias("__dropped"))
    rows = F.array(
        F.struct(F.lit(True).alias("retained"), F.col("__n_kept").alias("column_count"),
                 F.col("__kept").alias("columns")),
        F.struct(F.lit(False).alias("retained"), F.col("__n_dropped").alias("column_count"),
                 F.col("__dropped").alias("columns")))
    return summary.select(F.inline(rows))


def sparse_columns(profile: DataFrame, threshold: float = DEFAULT_NULL_THRESHOLD,
                   keep: Iterable[str] = REQUIRED_COLUMNS) -> list[str]:
    """Names whose missing ratio exceeds ``threshold``, never those in ``keep``.

    The profile has one row per column, so it is small enough for the driver.
    """
    keep = set(keep)
    rows = profile.where(~retained(F.col("missing_ratio"), threshold)) \
        .select("column_name").collect()
    return [r["column_name"] for r in rows if r["column_name"] not in keep]


def drop_sparse_columns(df: DataFrame, threshold: float = DEFAULT_NULL_THRESHOLD,
                        keep: Iterable[str] = REQUIRED_COLUMNS,
                        profile: DataFrame | None = None) -> DataFrame:
    """All rows, with only the columns whose missing ratio is at most ``threshold``.

    The decision is made once over the whole input (one aggregation), then
    applied as a projection; coordinate columns are always kept.
    """
    profile = profile if profile is not None else null_profile(df)
    dropped = set(sparse_columns(profile, threshold, keep))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in dropped])

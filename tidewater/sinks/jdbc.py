"""Database targets through Spark's JDBC data source.

The batch load writes Parquet targets by default; these functions point the
same plan at a database table instead. Spark's JDBC writer commits per
partition, so the load decides every batch's outcome before writing (see
``plans.ingest``) and only accepted rows reach the table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def checked_table_name(table: str) -> str:
    """A plain, optionally schema-qualified table name; anything else is refused."""
    if not _IDENTIFIER.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def create_table_if_absent(df: DataFrame, url: str, table: str,
                           properties: dict[str, str] | None = None) -> None:
    """Create ``table`` with ``df``'s columns and no rows; an existing table is left alone."""
    df.limit(0).write.jdbc(url, checked_table_name(table), mode="ignore",
                           properties=properties or {})


def append_rows(df: DataFrame, url: str, table: str, batch_rows: int = 10_000,
                partitions: int | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Append rows by position of the table's columns, ``batch_rows`` per insert batch.

    ``partitions`` bounds the number of concurrent connections.
    """
    props = {"batchsize": str(batch_rows), **(properties or {})}
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url, checked_table_name(table), mode="append", properties=props)


def table_columns(spark: SparkSession, url: str, table: str,
                  properties: dict[str, str] | None = None) -> list[str]:
    """The table's column names in ordinal order."""
    return spark.read.jdbc(url, checked_table_name(table), properties=properties or {}).columns

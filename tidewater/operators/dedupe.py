"""Collapsing repeated deliveries of occurrence records and replays of the metrics log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_identical_rows(df: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column.

    NULL equals NULL, NaN equals NaN, binary and arrays compare by content
    (Spark normalizes floating keys when grouping). Rows that differ anywhere,
    such as corrections with the same id, all stay. Partial aggregation
    collapses copies before the shuffle, so a heavily copied row costs little.
    """
    return df.distinct()


# Ordering of versions of one record: latest modification first (NULL oldest), then
# latest landing, then the greatest landing file name and position.
VERSION_ORDER = ("modified", "landed_at", "source_file", "file_row")


def latest_version_per_key(df: DataFrame, key: str = "id",
                           order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the version greatest by ``order``, all columns unchanged.

    ``max_by`` over a struct of the ordering columns is an associative choice,
    so it runs as a partial aggregation: a key holding a large share of all
    rows is reduced on each map task before the shuffle, and merging data in
    any order or in several passes picks the same version.
    """
    columns = df.columns
    ordering = F.struct(*[F.col(f"`{c}`") for c in order])
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    picked = df.groupBy(key).agg(F.max_by(row, ordering).alias("__row"))
    return picked.select(*[F.col("__row")[c].alias(c) for c in columns])


def upsert_by_key(current: DataFrame | None, incoming: DataFrame, key: str = "id",
                  order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Merge ``incoming`` into ``current``: one latest version per key."""
    merged = incoming if current is None else current.unionByName(incoming)
    return latest_version_per_key(merged, key, order)

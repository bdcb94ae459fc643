"""What corrected deliveries changed: the version history of every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.dedupe import VERSION_ORDER

# Columns that say where a version came from rather than what the record holds.
DELIVERY_COLUMNS = ("source_file", "file_row", "landed_at", "modified")


def record_version_history(occ: DataFrame, key: str = "id",
                           order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per version of each record, with the columns that it changed.

    Versions are numbered from 1 in ``order``; a row read twice from the same
    place in a landing file is one version. ``replaced_at`` is the next version's
    ``modified``. NULL equals NULL and NaN equals NaN when values are compared.
    All windows share one partitioning and order, so the rows are shuffled and
    sorted once.
    """
    versions = Window.partitionBy(key).orderBy(*order)
    place = F.struct("source_file", "file_row")
    content = [c for c in occ.columns if c != key and c not in DELIVERY_COLUMNS]
    once = (occ.withColumn("__copy", F.lag(place).over(versions).eqNullSafe(place))
            .where("NOT __copy")
            .select(key, *order, F.struct(*content).alias("__now")))
    compared = once.select(
        key, "source_file", "file_row", "modified", "__now",
        F.row_number().over(versions).cast("bigint").alias("version"),
        F.lag("__now").over(versions).alias("__before"),
        F.lead("modified").over(versions).alias("replaced_at"),
        F.lead(F.lit(True)).over(versions).isNull().alias("is_current"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("__now")[c].eqNullSafe(F.col("__before")[c]), F.lit(c)) for c in content]))
    return compared.select(
        key, "version", "source_file", "file_row", "modified", "replaced_at", "is_current",
        F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))

"""The occurrence landing data: checking it exists, reading it, listing its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SourceMissingError(FileNotFoundError):
    """The landing path does not exist."""


class NoSourceFilesError(ValueError):
    """The landing path exists but holds no Parquet files."""


class EmptySourceError(ValueError):
    """The landing data holds no rows."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def validate_source(spark: SparkSession, path: str, suffix: str = ".parquet") -> None:
    """Fail before any work when ``path`` is missing or holds no Parquet files.

    ``path`` may be a single file or a folder; a folder is listed without
    recursion, as a landing zone is flat.
    """
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        raise SourceMissingError(f"landing source {path} does not exist")
    status = fs.getFileStatus(hpath)
    if status.isFile():
        return
    for entry in fs.listStatus(hpath):
        name = entry.getPath().getName()
        if entry.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            return
        if entry.isDirectory() and name.endswith(suffix):
            return
    raise NoSourceFilesError(f"no {suffix} files in landing source {path}")


def read_landing(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 merge_schema: bool = False, partitions: int | None = None) -> DataFrame:
    """Read every landing file under ``path`` as one table, after validating it.

    ``partitions`` deals the rows out to that many tasks, for files with so few
    row groups that most cores would idle; it shuffles all rows, and filters on
    the result no longer reach the scan.
    """
    validate_source(spark, path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    rows = reader.parquet(path)
    return rows.repartition(partitions) if partitions else rows


def require_rows(df: DataFrame, what: str = "landing data") -> None:
    """Raise :class:`EmptySourceError` when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptySourceError(f"{what} holds no rows")


def source_manifest(occurrences: DataFrame) -> DataFrame:
    """One row per landing file named in the data: rows, landing time, largest file_row.

    Rows are counted as they appear, copies included; names compare exactly.
    """
    return (occurrences.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("landed_at").alias("landed_at"),
                 F.max("file_row").alias("max_file_row")))

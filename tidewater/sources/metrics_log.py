"""Reading the per-batch metrics log, from Parquet or from its CSV form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.stamps import parse_iso_strict
from tidewater.schema import METRICS_LOG_SCHEMA
from tidewater.sources.landing import SourceMissingError, _hadoop_path


def read_metrics_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw log with its fixed schema; ``timestamp`` stays text.

    ``fmt`` is ``parquet`` or ``csv`` (with a header); it is guessed from the
    path when not given. A missing log is an error; an empty one gives no rows.
    """
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        raise SourceMissingError(f"metrics log {path} does not exist")
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return (spark.read.schema(METRICS_LOG_SCHEMA)
                .option("header", "true").option("mode", "FAILFAST").csv(path))
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in METRICS_LOG_SCHEMA.fields if f.name in df.columns])


def scan_metrics(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The log ready for reporting: fixed schema and ``timestamp`` parsed.

    Text that is not ISO ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` fails the job.
    """
    log = read_metrics_log(spark, path, fmt)
    return log.withColumn("timestamp", parse_iso_strict(F.col("timestamp")))

"""Per-run, one-minute throughput windows over the metrics log read as a stream.

The log folder is read as a file stream. Replayed rows (same ``seq``) are
dropped across micro-batches by streaming de-duplication, and the windows are
kept without a watermark, so a row arriving late, in any order, still lands in
its window. The state holds one key per ``seq`` and one group per window; the
RocksDB state store keeps it on disk when it outgrows memory.

Every micro-batch saves the state of all partitions, however few rows it has.
So micro-batches are bounded by their size and not by a number of files, and
each writes only the windows that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.stamps import parse_iso
from tidewater.operators.metrics import positive
from tidewater.schema import METRICS_LOG_SCHEMA

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def per_minute_windows(log: DataFrame) -> DataFrame:
    """Aggregate (streaming or static) log rows into per-run one-minute windows."""
    rows = (log.where(F.col("run_id").isNotNull() & F.col("timestamp").isNotNull())
            .dropDuplicates(["seq"])
            .withColumn("__ts", parse_iso(F.col("timestamp")))
            .where(F.col("__ts").isNotNull()))
    rps = F.col("rows_per_second")
    return (rows.groupBy("run_id", F.date_trunc("minute", F.col("__ts"))
                         .cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum("rows_processed").alias("rows_processed"),
                 F.avg(F.when(positive(rps), rps)).alias("mean_rows_per_second")))


WINDOWS_SCHEMA = ("run_id bigint, window_start timestamp_ntz, batches bigint, "
                  "rows_processed bigint, mean_rows_per_second double")
_IN_MEMORY = "HDFSBackedStateStoreProvider"  # the provider when none is set


def run_throughput_per_minute(spark: SparkSession, log_dir: str, work_dir: str,
                              pattern: str = "*.parquet",
                              max_bytes_per_trigger: int = 256 << 20) -> DataFrame:
    """Run the aggregation over ``log_dir``, a log file or a folder of them, and return the final windows.

    A micro-batch takes files up to ``max_bytes_per_trigger``, at least one. It
    writes the windows that it changed to its own epoch folder under
    ``work_dir/windows``; the newest state of each window is returned.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    if (spark.conf.get(provider, None) or _IN_MEMORY).endswith(_IN_MEMORY):
        spark.conf.set(provider, ROCKSDB_PROVIDER)
    log = log_dir.rstrip("/")  # read as a pattern that fits this name only: a plain path must be a folder
    stream = (spark.readStream.schema(METRICS_LOG_SCHEMA)
              .option("pathGlobFilter", pattern)
              .option("maxBytesPerTrigger", max_bytes_per_trigger)
              .parquet(f"{log[:-1]}[{log[-1]}]"))
    out = f"{work_dir}/windows"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # a replay rewrites only its own folder
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(f"{out}/epoch-{epoch_id:08d}")

    query = (per_minute_windows(stream).writeStream.outputMode("update")
             .foreachBatch(publish)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_windows(spark, out)


def latest_windows(spark: SparkSession, out: str) -> DataFrame:
    """Each window as the newest finished epoch that changed it left it."""
    from tidewater.sources.landing import _hadoop_path
    hpath, fs = _hadoop_path(spark, out)
    if not fs.exists(hpath):  # the log held no rows, so no micro-batch ran
        return spark.createDataFrame([], WINDOWS_SCHEMA)
    done = [f"{out}/{s.getPath().getName()}" for s in fs.listStatus(hpath)
            if fs.exists(s.getPath().suffix("/_SUCCESS"))]
    values = ["batches", "rows_processed", "mean_rows_per_second"]
    return (spark.read.parquet(*done).groupBy("run_id", "window_start")
            .agg(F.max_by(F.struct(*values), "epoch").alias("newest"))
            .select("run_id", "window_start", *[f"newest.{v}" for v in values]))

"""Incremental load of a landing folder with Structured Streaming.

The landing folder is read as a file stream with a fixed schema, oldest files
first, at most ``max_files_per_trigger`` files per micro-batch. Each
micro-batch goes through the same rules as the batch load
(:mod:`tidewater.plans.ingest`): batches never span files, so a micro-batch
holding whole files decides exactly the outcomes the batch load decides.

A micro-batch holds at most ``max_files_per_trigger`` files, so its
per-batch outcome table (one row per batch of those files) is small and is
brought to the driver to decide the micro-batch's status and metrics. Its rows
are read from the landing files by each step, which takes only the columns that
it needs; holding whole rows in memory costs more than reading them again.

Every write of a micro-batch is keyed by its epoch and replaces what that
epoch wrote before: accepted rows go to ``<target>/epoch-<n>``, rejected rows
to quarantine partitions ``(stream_id, epoch, batch_id)`` with dynamic
partition overwrite, and the metrics row to ``<metrics>/epoch-<n>``. Spark
replays an epoch whose commit was not recorded (a crash or a stop during its
write) with the same files, so after a restart every landing file is loaded
exactly once and no quarantine entry is duplicated.
"""

from __future__ import annotations

import datetime as _dt
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.stamps import iso_text
from tidewater.operators import cleaning
from tidewater.plans import ingest
from tidewater.plans.measure import Interval, memory_used_mb
from tidewater.schema import (
    DEFAULT_BATCH_ROWS, METRICS_LOG_SCHEMA, OCCURRENCE_SCHEMA, STATUS_EMPTY, STATUS_FAILED,
    STATUS_LOADED, STATUS_MISALIGNED,
)
from tidewater.sinks import files
from tidewater.sources.landing import validate_source


@dataclass
class StreamLoad:
    """Folders of one incremental load."""

    landing_dir: str
    target_path: str
    checkpoint_path: str
    quarantine_path: str
    metrics_path: str
    stream_id: int

    def target(self, spark: SparkSession) -> DataFrame:
        return ingest.read_target(spark, self.target_path)

    def metrics(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.metrics_path):
            return spark.createDataFrame([], METRICS_LOG_SCHEMA)
        return files.read_parquet_tree(spark, self.metrics_path, METRICS_LOG_SCHEMA)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("header", "true").csv(self.quarantine_path)


def micro_batch_status(seen: set[str]) -> str:
    """Outcome of a micro-batch: loaded unless a batch was rejected (then its reason)."""
    if STATUS_MISALIGNED in seen:
        return STATUS_MISALIGNED
    if STATUS_FAILED in seen:
        return STATUS_FAILED
    if STATUS_LOADED in seen:
        return STATUS_LOADED
    return STATUS_EMPTY


class _MicroBatchLoader:
    """The ``foreachBatch`` function: load one micro-batch idempotently."""

    def __init__(self, load: StreamLoad, target: ingest.Target, batch_rows: int,
                 stop_after: int | None = None):
        self.load = load
        self.target = target
        self.batch_rows = batch_rows
        self.stop_after = stop_after
        self.done = 0
        self.enough = threading.Event()

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        interval = Interval().start()
        outcomes = ingest.batch_outcomes(df, self.target, self.batch_rows).cache()
        try:
            summary = ingest.status_summary(outcomes)
            target_dir = f"{self.load.target_path}/epoch-{epoch_id:08d}"
            if STATUS_LOADED in summary:
                clean = ingest.keyed_clean(df, self.batch_rows)
                ingest.loaded_rows(clean, outcomes, self.target, self.batch_rows, summary) \
                    .write.mode("overwrite").parquet(target_dir)
            if STATUS_FAILED in summary or STATUS_MISALIGNED in summary:
                refused = ingest.source_rows_of_rejected(df, outcomes, self.batch_rows)
                rejected = (ingest.quarantine_rows(ingest.keyed_clean(refused, self.batch_rows),
                                                   outcomes, self.target, self.batch_rows)
                            .withColumn("stream_id", F.lit(self.load.stream_id).cast("bigint"))
                            .withColumn("epoch", F.lit(epoch_id).cast("bigint")))
                files.write_quarantine(rejected, self.load.quarantine_path,
                                       ["stream_id", "epoch", "batch_id"])
            kept = sum(k for status, (_, k) in summary.items() if status != STATUS_EMPTY)
            status = micro_batch_status(set(summary))
            interval.stop()
            if kept > 0:
                self._write_metrics(spark, epoch_id, status, int(kept), interval)
        finally:
            outcomes.unpersist()
        self.done += 1
        if self.stop_after is not None and self.done >= self.stop_after:
            self.enough.set()

    def _write_metrics(self, spark: SparkSession, epoch_id: int, status: str, kept: int,
                       interval: Interval) -> None:
        ended = _dt.datetime.now().replace(tzinfo=None)
        seconds = interval.seconds
        row = (epoch_id, self.load.stream_id, epoch_id, status, ended, seconds, kept,
               kept / seconds if seconds > 0 else 0.0, interval.cpu_percent, self.batch_rows,
               memory_used_mb())
        values = {f.name: F.lit(v) for f, v in zip(METRICS_LOG_SCHEMA.fields, row)}
        values["timestamp"] = iso_text(F.lit(ended).cast("timestamp_ntz"))
        spark.range(1).select(*[values[f.name].cast(f.dataType).alias(f.name)
                                for f in METRICS_LOG_SCHEMA.fields]) \
            .coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.load.metrics_path}/epoch-{epoch_id:08d}")


def occurrence_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int,
                      schema: T.StructType = OCCURRENCE_SCHEMA) -> DataFrame:
    """The landing folder as a file stream: fixed schema, oldest files first."""
    validate_source(spark, landing_dir)
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .option("pathGlobFilter", "*.parquet")
            .parquet(landing_dir))


def run_incremental_load(spark: SparkSession, landing_dir: str, target: ingest.Target,
                         work_dir: str, max_files_per_trigger: int = 1,
                         batch_rows: int = DEFAULT_BATCH_ROWS,
                         stop_after: int | None = None,
                         stream_id: int | None = None,
                         trigger: dict | None = None) -> StreamLoad:
    """Load ``landing_dir`` into the Parquet target under ``work_dir`` as a stream.

    Runs with an available-now trigger until every file is consumed, or, with
    ``stop_after``, stops the query once that many micro-batches have been
    loaded (the next one may be cut off mid-write). Calling it again with the
    same ``work_dir`` and ``stream_id`` resumes from the checkpoint. ``trigger`` sets the
    pace instead, e.g. ``{"processingTime": "30 seconds"}``, which keeps running.
    """
    load = StreamLoad(landing_dir, f"{work_dir}/{target.name}", f"{work_dir}/checkpoint",
                      f"{work_dir}/quarantine", f"{work_dir}/metrics",
                      stream_id if stream_id is not None else ingest.new_run_id())
    source = occurrence_stream(spark, landing_dir, max_files_per_trigger)
    ingest.create_target_if_absent(
        spark, load.target_path,
        ingest.target_schema(cleaning.clean_occurrences(source), target))
    loader = _MicroBatchLoader(load, target, batch_rows, stop_after)
    query = (source.writeStream.foreachBatch(loader)
             .option("checkpointLocation", load.checkpoint_path)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    if stop_after is None:
        query.awaitTermination()
        return load
    while query.isActive and not loader.enough.wait(0.2):
        pass
    query.stop()
    return load

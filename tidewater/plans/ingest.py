"""The batch load: validate, clean, align, load, quarantine and log metrics.

The landing data is cut into batches (``operators.batches``). A batch is
loaded whole or rejected whole:

* ``misaligned`` when the target names a column the cleaned data lacks (this
  depends only on schemas, so it holds for every batch of the load);
* ``failed`` when a row that passes the coordinate filter holds NULL, in load
  form, in a column the target declares non-nullable;
* ``empty`` when no row passes the coordinate filter (no load, no metrics);
* ``loaded`` otherwise.

The plan reads the landing data twice. The first pass is one aggregation per
batch that decides every outcome and also yields the missing-value profile;
its small result is written as a table of the run. The second pass cleans the
rows once and writes the accepted batches to the target and the rejected ones
to quarantine, picking them with a join against that per-batch table. Nothing
of the data passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.stamps import iso_text
from tidewater.operators import batches as batching
from tidewater.operators import cleaning, profile
from tidewater.operators.alignment import missing_target_columns
from tidewater.plans.measure import Interval, memory_used_mb
from tidewater.schema import (
    DEFAULT_BATCH_ROWS, METRICS_LOG_SCHEMA, STATUS_EMPTY, STATUS_FAILED, STATUS_LOADED,
    STATUS_MISALIGNED,
)
from tidewater.sinks import files
from tidewater.sources.landing import require_rows
from tidewater.sources.targets import CATALOG_SPARK_TYPES


@dataclass
class Target:
    """A load target: its name and ordered columns with nullability and catalog type."""

    name: str
    columns: list[tuple[str, bool, str | None]] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def non_nullable(self) -> list[str]:
        return [c[0] for c in self.columns if not c[1]]

    @classmethod
    def from_catalog(cls, catalog: DataFrame, table: str) -> Target:
        rows = (catalog.where(F.col("table_name") == table)
                .select("column_name", "is_nullable", "data_type")
                .orderBy("ordinal_position").collect())
        return cls(table, [(r[0], bool(r[1]), r[2]) for r in rows])

    @classmethod
    def from_frame(cls, df: DataFrame, name: str) -> Target:
        """A target that takes the frame's columns as they are, all nullable."""
        return cls(name, [(f.name, True, None) for f in df.schema.fields])


# ---------------------------------------------------------------- per-batch outcomes

def batch_outcomes(occ: DataFrame, target: Target, batch_rows: int = DEFAULT_BATCH_ROWS,
                   profile_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per batch with its counts and outcome.

    Columns: batch_id, source_file, file_batch, landed_at, rows_read,
    rows_kept (rows passing the coordinate filter), status; with
    ``profile_columns`` also the wide missing counts ``__m<i>`` of the raw
    values of the batch before filtering (see ``profile.missing_counts``).
    """
    # cleaning keeps every column (only types change), so names are known from the input
    clean_columns = occ.columns
    misaligned = bool(missing_target_columns(clean_columns, target.names))
    checked = [c for c in target.non_nullable if c in clean_columns]
    profile_columns = list(profile_columns or [])

    # Raw values travel inside structs, which the column repairs (top-level only) leave
    # alone: the batch key and, for the profile, every profiled column.
    extra = [cleaning.coordinates_present(occ).alias("__pass"),
             F.struct("source_file", "file_row", "landed_at").alias("__key")]
    if profile_columns:
        extra.append(F.struct(*[F.col(f"`{c}`").alias(f"c{i}")
                                for i, c in enumerate(profile_columns)]).alias("__raw"))
    flagged = occ.select(*[F.col(f"`{c}`") for c in checked], *extra)
    loadform = cleaning.load_form(cleaning.repair_columns(flagged))
    bad = F.lit(False)
    for name in checked:
        bad = bad | F.col(f"`{name}`").isNull()
    keyed = loadform.select(
        F.col("__key.source_file").alias("source_file"), F.col("__key.file_row").alias("file_row"),
        F.col("__key.landed_at").alias("landed_at"), "__pass", bad.alias("__bad"),
        *(["__raw"] if profile_columns else []))
    aggregates: list[Column] = [
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("__pass")).alias("rows_kept"),
        F.count_if(F.col("__pass") & F.col("__bad")).alias("__bad_rows"),
    ]
    aggregates += profile._missing_aggregates(occ, profile_columns, prefix="__raw")
    outcomes = batching.batch_facts(keyed, batch_rows, aggregates)
    status = (F.when(F.col("rows_kept") == 0, F.lit(STATUS_EMPTY))
              .when(F.lit(misaligned), F.lit(STATUS_MISALIGNED))
              .when(F.col("__bad_rows") > 0, F.lit(STATUS_FAILED))
              .otherwise(F.lit(STATUS_LOADED)))
    return outcomes.withColumn("status", status).drop("__bad_rows")


def profile_from_outcomes(outcomes: DataFrame, columns: Sequence[str],
                          by_batch: bool = False) -> DataFrame:
    """The missing-value profile (whole data, or per batch) from the per-batch counts."""
    columns = list(columns)
    if by_batch:
        wide = outcomes.select("batch_id", F.col("rows_read").alias("__rows"),
                               *[f"__m{i}" for i in range(len(columns))])
        return profile._unpivot(wide, ["batch_id"], columns)
    wide = outcomes.agg(F.coalesce(F.sum("rows_read"), F.lit(0)).alias("__rows"),
                        *[F.coalesce(F.sum(f"__m{i}"), F.lit(0)).alias(f"__m{i}")
                          for i in range(len(columns))])
    return profile._unpivot(wide, [], columns)


def row_accounting(outcomes: DataFrame) -> DataFrame:
    """Per batch: rows read, dropped by the coordinate filter, loaded and quarantined."""
    kept = F.col("rows_kept")
    return outcomes.select(
        "batch_id", "rows_read",
        (F.col("rows_read") - kept).alias("rows_dropped"),
        F.when(F.col("status") == STATUS_LOADED, kept).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_loaded"),
        F.when(F.col("status").isin(STATUS_FAILED, STATUS_MISALIGNED), kept)
        .otherwise(F.lit(0)).cast("bigint").alias("rows_quarantined"),
        "status")


# ---------------------------------------------------------------- rows of chosen batches

def with_batch_key(occ: DataFrame, batch_rows: int) -> DataFrame:
    """Add ``__key``: the raw (source_file, file_batch) of each row, kept through cleaning."""
    return occ.withColumn("__key", F.struct(
        F.col("source_file"), batching.file_batch(batch_rows).alias("file_batch")))


def keyed_clean(occ: DataFrame, batch_rows: int) -> DataFrame:
    """Cleaned rows that still carry their raw batch key."""
    return cleaning.clean_occurrences(with_batch_key(occ, batch_rows))


REJECTED = (STATUS_FAILED, STATUS_MISALIGNED)


def _chosen_batches(outcomes: DataFrame, statuses: Sequence[str]) -> DataFrame:
    return (outcomes.where(F.col("status").isin(*statuses))
            .select(F.col("source_file").alias("__bk_file"),
                    F.col("file_batch").alias("__bk_batch"), "batch_id", "status"))


def source_rows_of_rejected(occ: DataFrame, outcomes: DataFrame, batch_rows: int) -> DataFrame:
    """The raw rows of rejected batches, so that only these are cleaned for quarantine."""
    keyed = (occ.withColumn("__bk_file", F.col("source_file"))
             .withColumn("__bk_batch", batching.file_batch(batch_rows)))
    return keyed.join(_chosen_batches(outcomes, REJECTED), ["__bk_file", "__bk_batch"],
                      "left_semi").drop("__bk_file", "__bk_batch")


def _with_join_key(clean: DataFrame, batch_rows: int) -> DataFrame:
    if "__key" not in clean.columns:
        clean = with_batch_key(clean, batch_rows)
    return clean.withColumn("__bk_file", F.col("__key.source_file")) \
        .withColumn("__bk_batch", F.col("__key.file_batch"))


def rows_of_batches(clean: DataFrame, outcomes: DataFrame, statuses: Sequence[str],
                    batch_rows: int) -> DataFrame:
    """Cleaned rows of the batches whose status is in ``statuses``, with batch_id and status.

    Rows are matched on their raw batch key (``__key``, see :func:`keyed_clean`),
    so cleaning the file name cannot move a row to another batch. The
    per-batch table is filtered first, so the join side holds only the chosen
    batches.
    """
    chosen = _chosen_batches(outcomes, statuses)
    return _with_join_key(clean, batch_rows).join(chosen, ["__bk_file", "__bk_batch"], "inner") \
        .drop("__bk_file", "__bk_batch", "__key")


def rows_of_accepted_batches(clean: DataFrame, outcomes: DataFrame, batch_rows: int,
                             summary: dict[str, tuple[int, int]]) -> DataFrame:
    """Cleaned rows of loaded batches, found without joining the whole batch table.

    Every cleaned row passed the coordinate filter, so its batch is not empty:
    it loads unless its batch was rejected. With no rejected batch that needs
    no join at all; otherwise the rows are anti-joined with the rejected
    batches only.
    """
    rejected = sum(summary.get(status, (0, 0))[0] for status in REJECTED)
    if rejected == 0:
        return clean.drop("__key") if "__key" in clean.columns else clean
    chosen = _chosen_batches(outcomes, REJECTED)
    return _with_join_key(clean, batch_rows).join(chosen, ["__bk_file", "__bk_batch"],
                                                  "left_anti") \
        .drop("__bk_file", "__bk_batch", "__key")


def loaded_rows(clean: DataFrame, outcomes: DataFrame, target: Target,
                batch_rows: int, summary: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Rows of loaded batches in load form, with exactly the target's columns in order."""
    summary = summary if summary is not None else status_summary(outcomes)
    rows = rows_of_accepted_batches(clean, outcomes, batch_rows, summary)
    return cleaning.load_form(rows.select(*[F.col(f"`{c}`") for c in target.names]))


def quarantine_rows(clean: DataFrame, outcomes: DataFrame, target: Target,
                    batch_rows: int) -> DataFrame:
    """Rows of rejected batches: batch_id, reason, then the columns, made text-safe.

    A failed batch keeps the target's columns; a misaligned one cannot be
    aligned, so it keeps every cleaned column.
    """
    data_columns = [c for c in clean.columns if c != "__key"]
    misaligned = bool(missing_target_columns(data_columns, target.names))
    rows = rows_of_batches(clean, outcomes, REJECTED, batch_rows)
    columns = data_columns if misaligned else target.names
    shaped = rows.select("batch_id", F.col("status").alias("reason"),
                         *[F.col(f"`{c}`") for c in columns])
    return cleaning.make_text_safe(shaped)


def first_rows_of_rejected(clean: DataFrame, outcomes: DataFrame, batch_rows: int,
                           n: int = 3) -> DataFrame:
    """The ``n`` loadable rows with the smallest file_row of each rejected batch.

    ``row_number() <= n`` is planned with a per-partition group limit before
    the shuffle, so only n rows per batch and task are moved.
    """
    rows = rows_of_batches(clean.select("source_file", "file_row", "id"), outcomes,
                           REJECTED, batch_rows)
    w = Window.partitionBy("batch_id").orderBy("file_row", "id")
    return (rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
            .select("batch_id", "source_file", "file_row", "id"))


# ---------------------------------------------------------------- target creation

def target_schema(clean: DataFrame, target: Target) -> T.StructType:
    """Schema of a new target: cleaned types where the data has the column, else the catalog's."""
    types = {f.name: f.dataType for f in clean.schema.fields}
    fields = []
    for name, nullable, catalog_type in target.columns:
        dtype = types.get(name)
        if dtype is None:
            dtype = T._parse_datatype_string(CATALOG_SPARK_TYPES.get(catalog_type or "", "string"))
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def create_target_if_absent(spark: SparkSession, target_path: str,
                            schema: T.StructType) -> bool:
    """Create an empty Parquet target holding only the schema; False when it exists."""
    if files.exists(spark, target_path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{target_path}/created")
    return True


def read_target(spark: SparkSession, target_path: str) -> DataFrame:
    """All rows of a Parquet target (its creation folder and every load unit)."""
    return files.read_parquet_tree(spark, target_path)


# ---------------------------------------------------------------- metrics

def status_summary(outcomes: DataFrame) -> dict[str, tuple[int, int]]:
    """Batches and kept rows per status: at most four rows, brought to the driver."""
    rows = outcomes.groupBy("status").agg(F.count(F.lit(1)), F.sum("rows_kept")).collect()
    return {r[0]: (int(r[1]), int(r[2] or 0)) for r in rows}


def metrics_rows(outcomes: DataFrame, run_id: int, batch_rows: int, interval: Interval,
                 first_seq: int, total: int | None = None) -> DataFrame:
    """One metrics row per non-empty batch, in the log's schema.

    The load of all batches is one Spark job, so each batch is given the
    job's wall time in proportion to its rows; ``timestamp`` is the end of the
    job and the CPU and memory readings are the driver host's. Sequence
    numbers continue the log in batch order (empty batches leave gaps).
    """
    measured = outcomes.where(F.col("status") != STATUS_EMPTY)
    if total is None:
        total = measured.agg(F.sum("rows_kept")).first()[0] or 0
    ended = _dt.datetime.now().replace(tzinfo=None)
    seconds = F.lit(interval.seconds) * F.col("rows_kept") / F.lit(max(total, 1))
    return measured.select(
        (F.lit(first_seq) + F.col("batch_id")).cast("bigint").alias("seq"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("batch_id").cast("bigint"),
        F.col("status"),
        iso_text(F.lit(ended).cast("timestamp_ntz")).alias("timestamp"),
        seconds.cast("double").alias("processing_time"),
        F.col("rows_kept").cast("bigint").alias("rows_processed"),
        F.when(seconds > 0, F.col("rows_kept") / seconds).otherwise(F.lit(0.0))
        .cast("double").alias("rows_per_second"),
        F.lit(interval.cpu_percent).cast("double").alias("cpu_usage"),
        F.lit(batch_rows).cast("int").alias("batch_size"),
        F.lit(memory_used_mb()).cast("double").alias("memory_mb"),
    )


def next_seq(spark: SparkSession, metrics_path: str) -> int:
    if not files.exists(spark, metrics_path):
        return 0
    last = spark.read.parquet(metrics_path).agg(F.max("seq")).first()[0]
    return 0 if last is None else int(last) + 1


def write_metrics(rows: DataFrame, metrics_path: str) -> None:
    """Append metrics rows to the Parquet metrics log in its fixed schema."""
    rows.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_LOG_SCHEMA.fields]) \
        .write.mode("append").parquet(metrics_path)


def append_metrics_csv(rows: DataFrame, metrics_path: str) -> None:
    """Append metrics rows to a CSV metrics log (each new file carries the header).

    ``sources.scan_metrics`` reads such a log back with its fixed schema.
    """
    rows.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_LOG_SCHEMA.fields]) \
        .write.mode("append").options(**files.QUARANTINE_CSV_OPTIONS).csv(metrics_path)


def append_metrics(spark: SparkSession, rows: DataFrame, metrics_path: str) -> None:
    """Append a run's metrics rows to the Parquet metrics log; an empty run writes nothing."""
    if rows.isEmpty():
        return
    write_metrics(rows, metrics_path)


# ---------------------------------------------------------------- the whole load

@dataclass
class LoadResult:
    """Where a load wrote and what it decided."""

    run_id: int
    target_path: str
    run_dir: str
    metrics_path: str
    quarantine_path: str
    outcomes_path: str
    profile_path: str
    created_target: bool

    def outcomes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.outcomes_path)

    def target(self, spark: SparkSession) -> DataFrame:
        return read_target(spark, self.target_path)

    def metrics(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.metrics_path)
        return log.where(F.col("run_id") == F.lit(self.run_id))

    def null_profile(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.profile_path)

    @property
    def salvaged_quarantine_path(self) -> str:
        """Where a salvage writes the quarantine anew, without the rows that it recovered."""
        return f"{self.run_dir}/quarantine_after_salvage"

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rows in quarantine now: those that a finished salvage left there, else all that the load rejected."""
        salvaged = files.exists(spark, f"{self.salvaged_quarantine_path}/_SUCCESS")
        path = self.salvaged_quarantine_path if salvaged else self.quarantine_path
        if not files.exists(spark, path) or not files.has_folders(spark, path):
            return spark.createDataFrame([], "reason string, run_id int, batch_id int")
        return spark.read.options(**files.QUARANTINE_CSV_OPTIONS).csv(path)


def ingest(spark: SparkSession, occ: DataFrame, target: Target, target_path: str,
           run_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS,
           metrics_path: str | None = None, run_id: int | None = None,
           clean: DataFrame | None = None) -> LoadResult:
    """Load ``occ`` into the Parquet target at ``target_path``, batch by batch.

    ``run_dir`` receives the run's per-batch outcomes, null profile and
    quarantine (CSV, partitioned by run and batch); the metrics log defaults
    to ``run_dir/metrics_log`` and is appended to. ``clean`` overrides the
    cleaned rows (used when sparse columns are dropped first). The source must
    have been validated; an empty source fails here, before any write.
    """
    require_rows(occ)
    run_id = run_id if run_id is not None else new_run_id()
    metrics_path = metrics_path or f"{run_dir}/metrics_log"
    outcomes_path = f"{run_dir}/batches"
    profile_path = f"{run_dir}/null_profile"
    quarantine_path = f"{run_dir}/quarantine"
    own_clean = clean
    clean = clean if clean is not None else keyed_clean(occ, batch_rows)
    profile_columns = occ.columns

    # pass 1: one aggregation decides every batch and yields the null profile
    outcomes = materialize(batch_outcomes(occ, target, batch_rows, profile_columns),
                           outcomes_path)
    profile_from_outcomes(outcomes, profile_columns).write.mode("errorifexists") \
        .parquet(profile_path)

    created = create_target_if_absent(spark, target_path,
                                      target_schema(clean.drop("__key"), target))
    summary = status_summary(outcomes)

    # pass 2: accepted rows to the target, rejected rows to quarantine
    interval = Interval().start()
    if STATUS_LOADED in summary:
        loaded_rows(clean, outcomes, target, batch_rows, summary).write.mode("errorifexists") \
            .parquet(f"{target_path}/run-{run_id}")
    if STATUS_FAILED in summary or STATUS_MISALIGNED in summary:
        refused = own_clean if own_clean is not None else keyed_clean(
            source_rows_of_rejected(occ, outcomes, batch_rows), batch_rows)
        rejected = quarantine_rows(refused, outcomes, target, batch_rows) \
            .withColumn("run_id", F.lit(run_id).cast("bigint"))
        files.write_quarantine(rejected, quarantine_path, ["run_id", "batch_id"], replace=False)
    interval.stop()

    measured = sum(kept for status, (_, kept) in summary.items() if status != STATUS_EMPTY)
    if any(status != STATUS_EMPTY for status in summary):
        rows = metrics_rows(outcomes, run_id, batch_rows, interval,
                            next_seq(spark, metrics_path), measured)
        write_metrics(rows, metrics_path)
    return LoadResult(run_id, target_path, run_dir, metrics_path, quarantine_path,
                      outcomes_path, profile_path, created)


def bootstrap_target(spark: SparkSession, occ: DataFrame, target_path: str) -> DataFrame:
    """Create an empty target with the cleaned data's columns and types, if absent.

    Returns one row per column of the target: ordinal_position, column_name,
    spark_type. The cleaned schema comes from the analyzer, so no row is
    cleaned to find it; an existing target is left alone and its own columns
    are returned. A source without rows fails and creates nothing.
    """
    if files.exists(spark, target_path):
        schema = read_target(spark, target_path).schema
    else:
        require_rows(occ)
        schema = cleaning.clean_occurrences(occ).schema
        create_target_if_absent(spark, target_path, schema)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "ordinal_position int, column_name string, spark_type string")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table of the run and read it back.

    This cuts the lineage (a lost executor never recomputes the landing scan
    for it) and gives the planner the table's real size for join decisions.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    from tidewater.session import new_run_folder
    return new_run_folder(spark, job)


def new_run_id() -> int:
    """A run id: milliseconds since the epoch, plus a random tail against collisions."""
    return int(time.time() * 1000) * 1000 + uuid.uuid4().int % 1000


def ingest_without_sparse_columns(spark: SparkSession, occ: DataFrame, table: str,
                                  run_dir: str, threshold: float = 0.95,
                                  batch_rows: int = DEFAULT_BATCH_ROWS,
                                  metrics_path: str | None = None) -> LoadResult:
    """The documented load: drop mostly-missing columns, then create the target and load.

    The missing ratio of every column is measured once over all rows; columns
    above ``threshold`` are dropped (never the coordinates) and recorded in
    ``run_dir/dropped_columns``. Rows are cleaned, the target is created from
    the kept cleaned columns, and since it matches the data every non-empty
    batch loads.
    """
    require_rows(occ)
    whole = profile.null_profile(occ)
    whole.write.mode("errorifexists").parquet(f"{run_dir}/null_profile_before_drop")
    whole = spark.read.parquet(f"{run_dir}/null_profile_before_drop")
    dropped = profile.sparse_columns(whole, threshold)
    spark.createDataFrame([(c,) for c in dropped], "column_name string") \
        .write.mode("errorifexists").parquet(f"{run_dir}/dropped_columns")
    kept = occ.select(*[F.col(f"`{c}`") for c in occ.columns if c not in set(dropped)])
    clean = keyed_clean(kept, batch_rows)
    target = Target.from_frame(clean.drop("__key"), table)
    return ingest(spark, kept, target, f"{run_dir}/{table}", run_dir, batch_rows,
                  metrics_path, clean=clean)

"""Each job of the package as a function of a session and a folder of tables.

The folder holds one Parquet table per name (``occurrence``,
``target_column``, ``load_run``, ``metrics_log``). Jobs that write (targets,
quarantine, metrics, stream checkpoints) write under a fresh folder inside the
session's ``spark.checkpoint.dir``. Every function returns a DataFrame; nothing
is collected except schemas, target contracts and per-column summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import alignment, batches, cleaning, dedupe, profile
from tidewater.sources import landing, targets
from tidewater.sources import metrics_log as metrics_source


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_landing(spark, table_path(tables_dir, "occurrence"))


def target_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return targets.read_target_catalog(spark, table_path(tables_dir, "target_column"))


def metrics_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_source.read_metrics_log(spark, table_path(tables_dir, "metrics_log"))


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "load_run"))


# ---------------------------------------------------------------- cleaning

def loadable_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that can be loaded, after coordinate filter, integer repair and newline flattening."""
    return cleaning.loadable_occurrences(occurrences(spark, tables_dir))


def clean_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable record through the full cleaning order, geometry as WKT."""
    return cleaning.clean_occurrences(occurrences(spark, tables_dir))


def drop_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with both coordinates present (NaN counts as missing)."""
    return cleaning.drop_missing_coordinates(occurrences(spark, tables_dir))


def coerce_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with the 21 integer-like columns repaired to bigint."""
    return cleaning.coerce_integers(occurrences(spark, tables_dir))


def flatten_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with line breaks in text replaced by spaces."""
    return cleaning.flatten_newlines(occurrences(spark, tables_dir))


def strip_nul(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with NUL characters removed from text."""
    return cleaning.strip_nul(occurrences(spark, tables_dir))


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with float NaN turned into NULL."""
    return cleaning.nan_to_null(occurrences(spark, tables_dir))


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records in bulk-load form: empty strings and NaN as NULL."""
    return cleaning.empty_to_null(occurrences(spark, tables_dir))


def make_text_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records made safe for delimited text."""
    return cleaning.make_text_safe(cleaning.clean_occurrences(occurrences(spark, tables_dir)))


def decode_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw verbatim bytes of every record decoded as UTF-8."""
    occ = occurrences(spark, tables_dir).select("source_file", "file_row", "id", "verbatim")
    return cleaning.decode_binary(occ, ["verbatim"])


def geometry_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's geometry as WKT (NULL when undecodable)."""
    occ = occurrences(spark, tables_dir).select("source_file", "file_row", "id", "geometry")
    return cleaning.geometry_to_wkt(occ)


# ---------------------------------------------------------------- profiles

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values of every column over all landing rows."""
    return profile.null_profile(occurrences(spark, tables_dir))


def null_profile_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values per column for each publishing dataset."""
    return profile.null_profile_by(occurrences(spark, tables_dir), ["dataset_id"])


def sampled_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of missing values per column from a row sample."""
    return profile.sampled_null_profile(occurrences(spark, tables_dir))


def column_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns kept and dropped at the 0.95 null threshold."""
    return profile.column_retention_report(profile.null_profile(occurrences(spark, tables_dir)))


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records without the columns that are mostly missing."""
    return profile.drop_sparse_columns(occurrences(spark, tables_dir))


# ---------------------------------------------------------------- sources, targets, batches

def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files behind the data with row counts and landing times."""
    return landing.source_manifest(occurrences(spark, tables_dir))


def target_columns(spark: SparkSession, tables_dir: str,
                   table: str = "occurrence_clean") -> DataFrame:
    """The column contract of one target, in ordinal order."""
    return targets.target_columns(target_catalog(spark, tables_dir), table)


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's columns against the data's: matched, missing or extra."""
    data_columns = occurrences(spark, tables_dir).columns
    return alignment.check_required_columns(target_catalog(spark, tables_dir), data_columns)


def align_to_target(spark: SparkSession, tables_dir: str,
                    table: str = "occurrence_core") -> DataFrame:
    """Cleaned records reshaped to a target's exact column list."""
    contract = targets.target_contract(target_catalog(spark, tables_dir), table)
    clean = cleaning.clean_occurrences(occurrences(spark, tables_dir))
    return alignment.align_to_target(clean, [name for name, _ in contract])


def assign_batches(spark: SparkSession, tables_dir: str,
                   batch_rows: int = 10_000) -> DataFrame:
    """The landing data cut into numbered batches that never span files."""
    return batches.assign_batches(occurrences(spark, tables_dir), batch_rows)


# ---------------------------------------------------------------- de-duplication

def dedupe_redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every row delivered more than once identically."""
    return dedupe.dedupe_identical_rows(occurrences(spark, tables_dir))


# ---------------------------------------------------------------- the batch load

def _target(spark: SparkSession, tables_dir: str, table: str):
    from tidewater.plans.ingest import Target
    return Target.from_catalog(target_catalog(spark, tables_dir), table)


def run_ingest(spark: SparkSession, tables_dir: str, table: str = "occurrence_clean",
               batch_rows: int = 10_000):
    """Run the batch load of the landing data into a fresh Parquet target named ``table``."""
    from tidewater.plans import ingest
    run_dir = ingest.new_run_dir(spark, "ingest")
    return ingest.ingest(spark, occurrences(spark, tables_dir),
                         _target(spark, tables_dir, table), f"{run_dir}/{table}", run_dir,
                         batch_rows)


def ingest_occurrence_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing data into occurrence_clean; returns the rows written to the target."""
    result = run_ingest(spark, tables_dir, "occurrence_clean")
    return result.target(spark)


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics rows the load into occurrence_clean appends, one per non-empty batch."""
    from tidewater.functions.stamps import parse_iso
    from pyspark.sql import functions as F
    result = run_ingest(spark, tables_dir, "occurrence_clean")
    return result.metrics(spark).select(
        "batch_id", "status", "rows_processed", "batch_size",
        parse_iso(F.col("timestamp")).alias("timestamp"), "processing_time",
        "rows_per_second", "cpu_usage", "memory_mb")


def batch_row_accounting(spark: SparkSession, tables_dir: str,
                         table: str = "occurrence_clean", batch_rows: int = 10_000) -> DataFrame:
    """Every landing row per batch: dropped, loaded or quarantined, with the batch outcome."""
    from tidewater.plans import ingest
    outcomes = ingest.batch_outcomes(occurrences(spark, tables_dir),
                                     _target(spark, tables_dir, table), batch_rows)
    return ingest.row_accounting(outcomes)


def empty_batches(spark: SparkSession, tables_dir: str, batch_rows: int = 10_000) -> DataFrame:
    """Batches that lose every row to the coordinate filter."""
    from pyspark.sql import functions as F
    from tidewater.operators.cleaning import coordinates_present
    occ = occurrences(spark, tables_dir)
    facts = batches.batch_facts(occ, batch_rows, [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(coordinates_present(occ)).alias("__kept")])
    return facts.where(F.col("__kept") == 0).select("batch_id", "source_file", "file_batch",
                                                      "rows")


def null_profile_per_batch(spark: SparkSession, tables_dir: str,
                           batch_rows: int = 10_000) -> DataFrame:
    """Share of missing values per column within each batch, before filtering."""
    from pyspark.sql import functions as F
    occ = occurrences(spark, tables_dir)
    columns = occ.columns
    aggs = [F.count(F.lit(1)).alias("__rows"), *profile._missing_aggregates(occ, columns)]
    facts = batches.batch_facts(occ, batch_rows, aggs)
    return profile._unpivot(facts, ["batch_id"], columns)


def quarantine_rejected_batches(spark: SparkSession, tables_dir: str,
                                table: str = "occurrence_core",
                                batch_rows: int = 10_000) -> DataFrame:
    """Rows of every batch a load into ``table`` rejects, with the reason; also written as CSV."""
    from pyspark.sql import functions as F
    from tidewater.plans import ingest
    from tidewater.sinks import files as file_sinks
    occ = occurrences(spark, tables_dir)
    target = _target(spark, tables_dir, table)
    run_dir = ingest.new_run_dir(spark, "quarantine")
    outcomes = ingest.materialize(ingest.batch_outcomes(occ, target, batch_rows),
                                  f"{run_dir}/batches")
    rejected = ingest.source_rows_of_rejected(occ, outcomes, batch_rows)
    rows = ingest.materialize(
        ingest.quarantine_rows(ingest.keyed_clean(rejected, batch_rows), outcomes, target,
                               batch_rows), f"{run_dir}/rejected_rows")
    run_id = ingest.new_run_id()
    file_sinks.write_quarantine(rows.withColumn("run_id", F.lit(run_id).cast("bigint")),
                                f"{run_dir}/quarantine", ["run_id", "batch_id"], replace=False)
    return rows


def salvage_rejected_batches(spark: SparkSession, tables_dir: str,
                             table: str = "occurrence_core",
                             batch_rows: int = 10_000) -> DataFrame:
    """Load into ``table``, then recover the good rows of rejected batches; every such row's verdict."""
    from tidewater.plans.salvage import salvage_rejected
    load = run_ingest(spark, tables_dir, table, batch_rows)
    return salvage_rejected(spark, occurrences(spark, tables_dir), _target(spark, tables_dir, table),
                            load, batch_rows)


def failed_batch_sample(spark: SparkSession, tables_dir: str, table: str = "occurrence_core",
                        batch_rows: int = 10_000) -> DataFrame:
    """First three loadable rows of each batch a load into ``table`` rejects."""
    from tidewater.plans import ingest
    occ = occurrences(spark, tables_dir)
    outcomes = ingest.materialize(
        ingest.batch_outcomes(occ, _target(spark, tables_dir, table), batch_rows),
        f"{ingest.new_run_dir(spark, 'failed-sample')}/batches")
    loadable = cleaning.drop_missing_coordinates(occ)
    return ingest.first_rows_of_rejected(loadable, outcomes, batch_rows)


def export_copy_files(spark: SparkSession, tables_dir: str, table: str = "occurrence_clean",
                      batch_rows: int = 10_000) -> DataFrame:
    """Rows a load into ``table`` would write, as COPY-ready tab-separated lines (also written)."""
    from tidewater.plans import ingest
    from tidewater.sinks import files as file_sinks
    occ = occurrences(spark, tables_dir)
    target = _target(spark, tables_dir, table)
    run_dir = ingest.new_run_dir(spark, "export")
    outcomes = ingest.materialize(ingest.batch_outcomes(occ, target, batch_rows),
                                  f"{run_dir}/batches")
    rows = ingest.materialize(
        ingest.loaded_rows(ingest.keyed_clean(occ, batch_rows), outcomes, target, batch_rows,
                           ingest.status_summary(outcomes)), f"{run_dir}/loaded_rows")
    return file_sinks.write_copy_files(rows, f"{run_dir}/{table}")


def bootstrap_target_table(spark: SparkSession, tables_dir: str,
                           table: str = "occurrence_bootstrap") -> DataFrame:
    """Create an empty target from the cleaned data's schema; list its columns."""
    from tidewater.plans import ingest
    run_dir = ingest.new_run_dir(spark, "bootstrap")
    return ingest.bootstrap_target(spark, occurrences(spark, tables_dir), f"{run_dir}/{table}")


def ingest_dropping_sparse_columns(spark: SparkSession, tables_dir: str,
                                   table: str = "occurrence_sparse_dropped",
                                   threshold: float = 0.95,
                                   batch_rows: int = 10_000) -> DataFrame:
    """The documented load: drop sparse columns, create the target from the rest, load."""
    from tidewater.plans import ingest
    return ingest.ingest_without_sparse_columns(
        spark, occurrences(spark, tables_dir), table, ingest.new_run_dir(spark, "ingest-sparse"),
        threshold, batch_rows).target(spark)


# ---------------------------------------------------------------- the metrics log

def scan_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics log with its fixed schema and a parsed timestamp."""
    return metrics_source.scan_metrics(spark, table_path(tables_dir, "metrics_log"))


def dedupe_metrics_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics log without replays, rewritten under the checkpoint folder and returned."""
    from tidewater.operators import metrics
    from tidewater.plans import ingest
    out = f"{ingest.new_run_dir(spark, 'metrics-dedupe')}/metrics_log"
    metrics.replays_removed(metrics_log(spark, tables_dir)).write.mode("errorifexists") \
        .parquet(out)
    return spark.read.parquet(out)


def validate_metrics_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each metrics row breaks; rows with issues are also set aside."""
    from pyspark.sql import functions as F
    from tidewater.operators import metrics
    from tidewater.plans import ingest
    log = metrics_log(spark, tables_dir)
    run_dir = ingest.new_run_dir(spark, "metrics-validate")
    issues = metrics.validate_metrics_log(log)
    issues.write.mode("errorifexists").parquet(f"{run_dir}/issues")
    issues = spark.read.parquet(f"{run_dir}/issues")
    flagged = issues.groupBy("seq").agg(F.sort_array(F.collect_set("issue")).alias("issues"))
    metrics.replays_removed(log).join(flagged, "seq", "inner") \
        .write.mode("errorifexists").parquet(f"{run_dir}/set_aside")
    return issues


def positive_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics rows with a positive throughput reading."""
    from tidewater.operators import metrics
    return metrics.positive_throughput(metrics_log(spark, tables_dir))


def drop_incomplete_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics rows with both a timestamp and a throughput reading."""
    from tidewater.operators import metrics
    return metrics.drop_incomplete_metrics(metrics_log(spark, tables_dir))


def recompute_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged throughput next to the rate recomputed from rows and duration."""
    from tidewater.operators import metrics
    return metrics.recompute_throughput(metrics_log(spark, tables_dir))


def cpu_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches with CPU above 40 percent, with throughput and a percent label."""
    from tidewater.operators import metrics
    return metrics.cpu_outliers(metrics_log(spark, tables_dir))


def cpu_throughput_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of CPU use with throughput over all logged batches."""
    from tidewater.operators import metrics
    return metrics.cpu_throughput_correlation(metrics_log(spark, tables_dir))


def cpu_throughput_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of throughput against CPU use."""
    from tidewater.operators import metrics
    return metrics.cpu_throughput_fit(metrics_log(spark, tables_dir))


def throughput_stability_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread and coefficient of variation of each run's throughput."""
    from tidewater.operators import metrics
    return metrics.throughput_stability(metrics_log(spark, tables_dir))


def throughput_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile throughput per run."""
    from tidewater.operators import metrics
    return metrics.throughput_quantiles(metrics_log(spark, tables_dir))


def memory_growth_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory growth per hour of each run."""
    from tidewater.operators import metrics
    return metrics.memory_growth(metrics_log(spark, tables_dir))


def processing_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches slower than three times their run's median."""
    from tidewater.operators import metrics
    return metrics.processing_time_outliers(metrics_log(spark, tables_dir))


def batch_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch numbers missing from each run's metrics."""
    from tidewater.operators import metrics
    return metrics.batch_id_gaps(metrics_log(spark, tables_dir))


def format_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO batch end times and quarantine file names."""
    from tidewater.operators import metrics
    return metrics.format_stamps(metrics_log(spark, tables_dir))


def loaded_row_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per run."""
    from tidewater.operators import metrics
    return metrics.loaded_row_total(load_runs(spark, tables_dir), metrics_log(spark, tables_dir))


def running_loaded_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded so far after each batch of each run."""
    from tidewater.operators import metrics
    return metrics.running_loaded_total(metrics_log(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: batches by outcome, rows loaded, mean throughput, time span."""
    from tidewater.operators import metrics
    return metrics.run_summary(load_runs(spark, tables_dir), metrics_log(spark, tables_dir))


def load_time_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load run's duration split into measured work, pauses and the unmeasured rest."""
    from tidewater.operators import metrics
    return metrics.load_time_breakdown(load_runs(spark, tables_dir), metrics_log(spark, tables_dir))


def throughput_by_configuration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput compared across run mode and configured batch size."""
    from tidewater.operators import metrics
    return metrics.throughput_by_configuration(load_runs(spark, tables_dir),
                                               metrics_log(spark, tables_dir))


def rolling_throughput_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput with a 10-batch rolling mean inside each run."""
    from tidewater.operators import metrics
    return metrics.rolling_throughput_by_run(metrics_log(spark, tables_dir))


def performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput with a 10-batch rolling mean, CPU, memory and time per batch, in time order."""
    from tidewater.operators import metrics
    return metrics.performance_report(metrics_log(spark, tables_dir))


def throughput_smoothing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput with a strict 5-row rolling mean in log order."""
    from tidewater.operators import metrics
    return metrics.throughput_smoothing_report(metrics_log(spark, tables_dir))


# ---------------------------------------------------------------- streaming and merges

def throughput_per_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics log read as a stream into per-run one-minute throughput windows."""
    from tidewater.plans import ingest
    from tidewater.streaming import metrics_stream
    return metrics_stream.run_throughput_per_minute(
        spark, table_path(tables_dir, "metrics_log"),
        ingest.new_run_dir(spark, "metrics-per-minute"))


def upsert_occurrences_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing data into a target keeping one latest version per record id."""
    from tidewater.plans import ingest
    from tidewater.sinks import merge
    target = f"{ingest.new_run_dir(spark, 'upsert')}/occurrence_current"
    return merge.merge_by_key(spark, occurrences(spark, tables_dir), target, key="id")


def dropped_rows_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publishing dataset, records lost to the coordinate filter."""
    from pyspark.sql import functions as F
    from tidewater.operators.cleaning import coordinates_present
    occ = occurrences(spark, tables_dir)
    per = occ.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~coordinates_present(occ)).alias("rows_dropped"))
    return per.withColumn("dropped_share", F.col("rows_dropped") / F.col("rows"))


def integer_coercion_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every present integer-like value that the integer repair turns into NULL."""
    from tidewater.operators import rejects
    return rejects.integer_coercion_rejects(occurrences(spark, tables_dir))


def geometry_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose geometry bytes are present but cannot be decoded."""
    from tidewater.operators import rejects
    return rejects.geometry_parse_failures(occurrences(spark, tables_dir))


def cpu_vs_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU reading against throughput per batch (the scatter series of the report)."""
    from tidewater.operators import metrics
    return metrics.cpu_vs_throughput_series(metrics_log(spark, tables_dir))


def metrics_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics log in time order with parsed timestamps."""
    from tidewater.operators import metrics
    return metrics.metrics_by_time(metrics_log(spark, tables_dir))


def memory_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory in use over time (the memory series of the report)."""
    from tidewater.operators import metrics
    return metrics.memory_series(metrics_log(spark, tables_dir))


def batch_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing time per batch number (the batch-time series of the report)."""
    from tidewater.operators import metrics
    return metrics.batch_time_series(metrics_log(spark, tables_dir))


def coordinate_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, records that load with impossible coordinates or (0, 0); the records are written as a table."""
    from tidewater.operators import reports
    from tidewater.plans import ingest
    located = reports.located_records(occurrences(spark, tables_dir))
    reports.flagged_records(located).write.parquet(
        f"{ingest.new_run_dir(spark, 'coordinate-range')}/flagged_records")
    return reports.coordinate_range_report(located)


def landing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, how long before its landing its records last changed."""
    from tidewater.operators import reports
    return reports.landing_freshness(occurrences(spark, tables_dir))


def taxon_richness_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct taxa in each one-degree cell, for a biodiversity map."""
    from tidewater.operators import reports
    return reports.taxon_richness_grid(occurrences(spark, tables_dir))


def record_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each record, when it was replaced and which columns it changed."""
    from tidewater.operators import history
    return history.record_version_history(occurrences(spark, tables_dir))


def occurrence_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day that each landing row covers, and where the date came from."""
    from tidewater.operators import dates
    return dates.occurrence_dates(occurrences(spark, tables_dir))


def isolated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than 1,000 km from every other record of their taxon."""
    from tidewater.operators import isolation
    return isolation.isolated_records(occurrences(spark, tables_dir))


def restore_taxon_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a taxon id, with the ids that other records have for their name."""
    from tidewater.operators import taxa
    return taxa.restore_taxon_ids(occurrences(spark, tables_dir))

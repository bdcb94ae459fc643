"""Recovery of rejected batches: good rows are loaded after all, bad ones stay in quarantine.

A batch is rejected whole, often for a single row. Here every row of such a
batch is judged alone against the target's column contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning
from tidewater.plans import ingest
from tidewater.schema import DEFAULT_BATCH_ROWS
from tidewater.sinks import files

RECOVERED, KEPT = "recovered", "kept"


def columns_at_fault(columns: list[str], target: ingest.Target) -> Column:
    """Target columns, in order, that the data lacks or that are NULL where the target forbids it."""
    faults = [F.lit(name) if name not in columns else F.when(F.col(f"`{name}`").isNull(), F.lit(name))
              for name, nullable, _ in target.columns if name not in columns or not nullable]
    return F.array_compact(F.array(*faults)) if faults else F.array().cast("array<string>")


def salvage_rejected(spark: SparkSession, occ: DataFrame, target: ingest.Target,
                     load: ingest.LoadResult, batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Judge each row that ``load`` set aside from ``occ`` and append the good ones to its target.

    Returns one row per quarantined row (repeats included): batch_id, then
    source_file, file_row and id as the landing data has them, outcome and
    bad_columns. Rows that stay are written to a new version of the quarantine,
    with all columns that it had and their bad columns; from then on
    ``load.quarantine`` reads that version. The verdicts are stored before either
    write and each write goes to a folder of its own, so a call after a stop
    does what is left to do, and a call after a finished one adds nothing and
    returns only the rows that stayed.
    """
    judged_path = f"{load.run_dir}/salvage"
    recovered_path = f"{load.target_path}/run-{load.run_id}-recovered"
    left_path = load.salvaged_quarantine_path

    if not files.exists(spark, f"{judged_path}/_SUCCESS"):
        outcomes = load.outcomes(spark)
        rejected = ingest.source_rows_of_rejected(occ, outcomes, batch_rows).withColumn(
            "__source", F.struct("source_file", "file_row", "id"))
        rows = cleaning.load_form(ingest.rows_of_batches(
            ingest.keyed_clean(rejected, batch_rows), outcomes, ingest.REJECTED, batch_rows))
        data = [c for c in rows.columns if c not in ("batch_id", "status", "__source")]
        columns = data if ingest.missing_target_columns(data, target.names) else target.names
        rows.select("batch_id", "__source", F.col("status").alias("reason"), columns_at_fault(data, target).alias("bad_columns"),
                    F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")).write.mode("errorifexists").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    good = F.size("bad_columns") == 0

    finished = files.exists(spark, f"{left_path}/_SUCCESS")
    if not finished:
        if not files.exists(spark, f"{recovered_path}/_SUCCESS") and not judged.where(good).isEmpty():
            judged.where(good).select("row.*").write.mode("errorifexists").parquet(recovered_path)
        left = judged.where(~good).select(F.lit(load.run_id).cast("bigint").alias("run_id"), "batch_id",
                                          "reason", "bad_columns", "row.*")
        files.write_quarantine(cleaning.make_text_safe(left), left_path, ["run_id", "batch_id"], replace=False)
    report = judged.select("batch_id", "__source.*", F.when(good, RECOVERED).otherwise(KEPT).alias("outcome"),
                           "bad_columns")
    return report.where(F.col("outcome") == KEPT) if finished else report

"""Analyses of the per-batch metrics log.

The log is append-only: a run appended twice repeats its rows with the same
``seq``, so analyses that count batches first keep one row per ``seq``.
``timestamp`` is ISO text; analyses parse it leniently (text that is not ISO
counts as no timestamp) while :func:`tidewater.sources.scan_metrics` is strict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.missing import is_missing
from tidewater.functions.stamps import iso_text, parse_iso, quarantine_name
from tidewater.operators import ordering
from tidewater.schema import STATUS_FAILED, STATUS_LOADED, STATUS_MISALIGNED

DEFAULT_CPU_THRESHOLD = 40.0


def replays_removed(log: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are identical replays."""
    return log.dropDuplicates(["seq"])


def positive(col: Column) -> Column:
    """True for a reading above 0; NULL and NaN are not (Spark orders NaN above all)."""
    return F.coalesce((col > 0) & ~F.isnan(col), F.lit(False))


def positive_throughput(log: DataFrame) -> DataFrame:
    """Rows with rows_per_second > 0; missing and zero readings drop out."""
    return log.where(positive(F.col("rows_per_second")))


def drop_incomplete_metrics(log: DataFrame,
                            subset: Sequence[str] = ("timestamp", "rows_per_second")) -> DataFrame:
    """Drop rows where any listed column is NULL (or NaN for floats); '' is present."""
    types = {f.name: f.dataType for f in log.schema.fields}
    cond = F.lit(True)
    for name in subset:
        cond = cond & ~is_missing(F.col(name), types[name])
    return log.where(cond)


def with_parsed_time(log: DataFrame, name: str = "timestamp") -> DataFrame:
    return log.withColumn(name, parse_iso(F.col("timestamp")))


def expected_rate(rows: Column, seconds: Column) -> Column:
    """Rows divided by seconds, or 0 unless the duration is positive."""
    return F.when(seconds > 0, rows / seconds).otherwise(F.lit(0.0)).cast("double")


def recompute_throughput(log: DataFrame) -> DataFrame:
    """seq, the logged rows_per_second and the rate recomputed from rows and duration."""
    return log.select("seq", "rows_per_second",
                      expected_rate(F.col("rows_processed"), F.col("processing_time"))
                      .alias("recomputed"))


def cpu_outliers(log: DataFrame, threshold: float = DEFAULT_CPU_THRESHOLD) -> DataFrame:
    """Batches with cpu_usage above ``threshold`` and positive throughput, labelled '<int>%'."""
    complete = drop_incomplete_metrics(log, ("cpu_usage", "rows_per_second"))
    hot = positive_throughput(complete).where(F.col("cpu_usage") > F.lit(threshold))
    label = F.concat(F.col("cpu_usage").try_cast("bigint").cast("string"), F.lit("%"))
    return hot.select("seq", "cpu_usage", "rows_per_second", label.alias("label"))


def cpu_vs_throughput(log: DataFrame) -> DataFrame:
    """CPU reading and throughput of batches with both readings and positive throughput."""
    complete = drop_incomplete_metrics(log, ("cpu_usage", "rows_per_second"))
    return positive_throughput(complete)


def cpu_vs_throughput_series(log: DataFrame) -> DataFrame:
    """seq, CPU reading and throughput of every batch with both readings and positive throughput."""
    return cpu_vs_throughput(log).select("seq", "cpu_usage", "rows_per_second")


def metrics_by_time(log: DataFrame) -> DataFrame:
    """The log with parsed timestamps, sorted by time (NULL last) then seq.

    ``orderBy`` is a range-partitioned sort, so no task holds the whole log.
    """
    return with_parsed_time(log).orderBy(F.col("timestamp").asc_nulls_last(), "seq")


def memory_series(log: DataFrame) -> DataFrame:
    """Memory in use over time for batches with positive throughput, in time order."""
    return metrics_by_time(positive_throughput(log)).select("seq", "timestamp", "memory_mb")


def batch_time_series(log: DataFrame) -> DataFrame:
    """Processing time per batch number (position in time order before filtering).

    Batches without positive throughput leave gaps in the numbers.
    """
    rows = with_parsed_time(log).select("seq", "timestamp", "rows_per_second",
                                        "processing_time")
    numbered = ordering.global_position(rows, [F.col("timestamp").asc_nulls_last(), F.col("seq")],
                                        "batch_number")
    return positive_throughput(numbered).select("batch_number", "seq", "processing_time")


def cpu_throughput_correlation(log: DataFrame) -> DataFrame:
    """n and Pearson r of cpu_usage with rows_per_second; r NULL when undefined."""
    pairs = cpu_vs_throughput(log)
    x, y = F.col("cpu_usage"), F.col("rows_per_second")
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("r"))


def cpu_throughput_fit(log: DataFrame) -> DataFrame:
    """Least-squares line rows_per_second = intercept + slope * cpu_usage, and its r2.

    Replays count once. All NULL but n when n < 2 or the CPU reading is constant.
    """
    pairs = cpu_vs_throughput(replays_removed(log))
    x, y = F.col("cpu_usage"), F.col("rows_per_second")
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.regr_intercept(y, x).alias("intercept"),
                     F.regr_slope(y, x).alias("slope"), F.regr_r2(y, x).alias("r2"))


def throughput_stability(log: DataFrame) -> DataFrame:
    """Per run: n, mean, sample stddev and coefficient of variation of positive throughput."""
    rows = positive_throughput(replays_removed(log.where(F.col("run_id").isNotNull())))
    rps = F.col("rows_per_second")
    stats = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(rps).alias("mean"),
                                       F.stddev_samp(rps).alias("stddev"))
    return stats.withColumn("cv", F.try_divide(F.col("stddev"), F.col("mean")))


def throughput_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run: exact n and approximate p50, p90, p99 of positive throughput.

    ``percentile_approx`` returns actual values whose rank is within
    n / ``accuracy`` of the requested one; its sketch merges map-side.
    """
    rows = positive_throughput(replays_removed(log.where(F.col("run_id").isNotNull())))
    q = F.percentile_approx("rows_per_second", [0.5, 0.9, 0.99], accuracy)
    stats = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return stats.select("run_id", "n", F.col("__q")[0].alias("p50"),
                        F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def memory_growth(log: DataFrame) -> DataFrame:
    """Per run: n and the least-squares slope of memory_mb against hours elapsed.

    The slope does not depend on where the hours start, so hours since the
    epoch are used; Spark's covariance aggregates are computed stably. NULL
    when n < 2 or all timestamps are equal.
    """
    rows = with_parsed_time(replays_removed(
        log.where(F.col("run_id").isNotNull() & F.col("timestamp").isNotNull())))
    rows = rows.where(F.col("timestamp").isNotNull())
    hours = F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(3.6e9)
    rows = rows.withColumn("__h", hours)
    stats = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.covar_samp("__h", "memory_mb").alias("cxy"),
                                       F.var_samp("__h").alias("vx"))
    return stats.select("run_id", "n",
                        F.when(F.col("vx") > 0, F.try_divide(F.col("cxy"), F.col("vx")))
                        .alias("slope_mb_per_hour"))


def processing_time_outliers(log: DataFrame, k: float = 3.0) -> DataFrame:
    """Batches whose processing time exceeds k times the median of their run.

    The median is exact; a run with median 0 flags every batch with positive
    time, and its ratio is NULL.
    """
    rows = replays_removed(log.where(F.col("run_id").isNotNull()))
    medians = ordering.exact_median(rows, ["run_id"], "processing_time", "run_median")
    joined = rows.join(medians, "run_id", "inner")
    flagged = joined.where(F.col("processing_time") > F.lit(k) * F.col("run_median"))
    return flagged.select("run_id", "seq", "batch_id", "processing_time", "run_median",
                          F.try_divide(F.col("processing_time"), F.col("run_median"))
                          .alias("ratio"))


def batch_id_gaps(log: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Per run, every batch number from 0 to the run's largest that has no metrics row.

    Distinct batch numbers are bucketed by value range, so a window never
    holds more than ``range_rows`` of them; the largest number of each earlier
    bucket of the run carries the gaps across bucket edges. Long gaps are cut
    into ranges of as many numbers, which are spread before they are listed.
    """
    present = (log.where(F.col("run_id").isNotNull() & (F.col("batch_id") >= 0))
               .select("run_id", "batch_id").distinct()
               .withColumn("__bucket", F.floor(F.col("batch_id") / range_rows)))
    bucket_max = present.groupBy("run_id", "__bucket").agg(F.max("batch_id").alias("__top"))
    earlier = Window.partitionBy("run_id").orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.withColumn("__carry", F.max("__top").over(earlier)).drop("__top")
    in_bucket = Window.partitionBy("run_id", "__bucket").orderBy("batch_id")
    with_prev = (present.join(carried, ["run_id", "__bucket"], "inner")
                 .withColumn("__prev", F.coalesce(F.lag("batch_id").over(in_bucket),
                                                  F.col("__carry"), F.lit(-1))))
    gaps = with_prev.where(F.col("batch_id") - F.col("__prev") > 1)
    ranges = gaps.select("run_id", (F.col("batch_id") - 1).alias("__last"), F.explode(F.sequence(
        F.col("__prev") + 1, F.col("batch_id") - 1, F.lit(range_rows))).alias("__first"))
    return ranges.repartition("run_id", "__first").select("run_id", F.explode(F.sequence(
        F.col("__first"), F.least("__last", F.col("__first") + (range_rows - 1)))).alias("batch_id"))


def format_stamps(log: DataFrame) -> DataFrame:
    """seq, ISO text of the batch end and the quarantine file name of the batch."""
    rows = log.where(F.col("timestamp").isNotNull() & F.col("batch_id").isNotNull())
    ts = parse_iso(F.col("timestamp"))
    return rows.select("seq", iso_text(ts).alias("iso_text"),
                       quarantine_name(F.col("batch_id"), ts).alias("quarantine_name"))


def validate_metrics_log(log: DataFrame, block_rows: int = ordering.DEFAULT_BLOCK_ROWS
                         ) -> DataFrame:
    """One row per (seq, issue) for every rule a metrics row breaks.

    Issues: no_run, no_timestamp (NULL or not ISO), no_throughput (NULL or
    NaN), no_cpu, cpu_range (outside 0..100), bad_rate (logged rate differs
    from rows / seconds by more than one part in a million) and clock_back
    (earlier than the previous timestamped batch of the same run, by seq).
    """
    rows = with_parsed_time(replays_removed(log))
    with_run = rows.where(F.col("run_id").isNotNull())
    previous = ordering.previous_value(with_run, "timestamp", ["seq"], ["run_id"],
                                       "__prev_ts", block_rows)
    without_run = rows.where(F.col("run_id").isNull()) \
        .withColumn("__prev_ts", F.lit(None).cast("timestamp_ntz"))
    rows = previous.unionByName(without_run)
    rps = F.col("rows_per_second")
    expected = expected_rate(F.col("rows_processed"), F.col("processing_time"))
    tolerance = F.lit(1e-6) * F.greatest(F.abs(rps), F.abs(expected))
    checks = [
        ("no_run", F.col("run_id").isNull() | F.col("batch_id").isNull()),
        ("no_timestamp", F.col("timestamp").isNull()),
        ("no_throughput", rps.isNull() | F.isnan(rps)),
        ("no_cpu", F.col("cpu_usage").isNull()),
        ("cpu_range", F.col("cpu_usage").isNotNull()
         & ~F.col("cpu_usage").between(0, 100)),
        ("bad_rate", rps.isNotNull() & ~F.isnan(rps) & (F.abs(rps - expected) > tolerance)),
        ("clock_back", F.col("timestamp") < F.col("__prev_ts")),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                      lambda x: x.isNotNull())
    return rows.select("seq", F.explode(issues).alias("issue"))


def loaded_rows_per_run(log: DataFrame) -> DataFrame:
    """Per run_id: rows of batches that loaded (replays once); other outcomes add 0."""
    rows = replays_removed(log.where(F.col("run_id").isNotNull()))
    return rows.groupBy("run_id").agg(F.coalesce(F.sum(F.when(
        F.col("status") == STATUS_LOADED, F.col("rows_processed"))), F.lit(0))
        .cast("bigint").alias("loaded_rows"))


def loaded_row_total(runs: DataFrame, log: DataFrame) -> DataFrame:
    """One row per load run: rows loaded (0 when no batch loaded)."""
    per_run = loaded_rows_per_run(log)
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("loaded_rows", F.lit(0)).cast("bigint")
                    .alias("loaded_rows")))


def running_loaded_total(log: DataFrame, block_rows: int = ordering.DEFAULT_BLOCK_ROWS
                         ) -> DataFrame:
    """Rows loaded so far after each batch of each run, in batch order."""
    rows = replays_removed(log.where(F.col("run_id").isNotNull()))
    rows = rows.select("run_id", "seq", "batch_id", "status",
                       F.when(F.col("status") == STATUS_LOADED, F.col("rows_processed"))
                       .otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"))
    order = [F.col("batch_id").asc_nulls_last(), F.col("seq")]
    return ordering.running_sum(rows, "loaded_rows", order, ["run_id"], "running_total",
                                block_rows) \
        .withColumn("running_total", F.col("running_total").cast("bigint"))


def run_summary(runs: DataFrame, log: DataFrame) -> DataFrame:
    """One row per load run: batches by outcome, rows loaded, mean throughput, time span."""
    rows = with_parsed_time(replays_removed(log.where(F.col("run_id").isNotNull())))
    status = F.col("status")
    per_run = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(status == STATUS_LOADED).alias("loaded_batches"),
        F.count_if(status == STATUS_FAILED).alias("failed_batches"),
        F.count_if(status == STATUS_MISALIGNED).alias("misaligned_batches"),
        F.sum(F.when(status == STATUS_LOADED, F.col("rows_processed"))).alias("loaded_rows"),
        F.avg(F.when(positive(F.col("rows_per_second")), F.col("rows_per_second")))
        .alias("mean_rows_per_second"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    zero = F.lit(0).cast("bigint")
    return runs.select("run_id", "target_table", "exit_status").join(per_run, "run_id", "left") \
        .select("run_id", "target_table", "exit_status",
                *[F.coalesce(c, zero).alias(c) for c in
                  ("batches", "loaded_batches", "failed_batches", "misaligned_batches",
                   "loaded_rows")],
                "mean_rows_per_second", "first_ts", "last_ts")


def load_time_breakdown(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per load run: total time, measured work, configured pauses and the unmeasured rest, in seconds.

    The load pauses once after each measured batch. Replayed log rows count
    once. Times that involve the total are NULL for a run that never finished,
    and the rest is NULL for a run without metrics; it is negative when the log
    claims more time than the run took.
    """
    per_run = replays_removed(log.where(F.col("run_id").isNotNull())).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("processing_time").alias("processing_seconds"))
    total = F.expr("CAST(CAST(CAST(finished_at - started_at AS INTERVAL SECOND) AS DECIMAL(18, 6)) AS DOUBLE)")
    rest = F.col("total_seconds") - F.col("processing_seconds") - F.col("pause_seconds")
    return (runs.join(per_run, "run_id", "left").select(
        "run_id", "mode", "host", "batch_rows", total.alias("total_seconds"), F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        F.coalesce("processing_seconds", F.lit(0.0)).alias("processing_seconds"),
        (F.coalesce("batches", F.lit(0)) * F.col("throttle_seconds")).cast("double").alias("pause_seconds"))
        .withColumn("unmeasured_seconds", F.when(F.col("batches") > 0, rest)))


def throughput_by_configuration(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per (mode, batch_rows) of the runs: runs, batches, rows loaded, mean throughput."""
    config = runs.select("run_id", "mode", "batch_rows")
    rows = replays_removed(log.where(F.col("run_id").isNotNull()))
    matched = rows.join(config, "run_id", "inner")
    per_config = matched.groupBy("mode", "batch_rows").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.when(F.col("status") == STATUS_LOADED, F.col("rows_processed")))
        .alias("loaded_rows"),
        F.avg(F.when(positive(F.col("rows_per_second")), F.col("rows_per_second")))
        .alias("mean_rows_per_second"))
    run_counts = config.groupBy("mode", "batch_rows").agg(F.count(F.lit(1)).alias("runs"))
    zero = F.lit(0).cast("bigint")
    return run_counts.join(per_config, ["mode", "batch_rows"], "left").select(
        "mode", "batch_rows", "runs", F.coalesce("batches", zero).alias("batches"),
        F.coalesce("loaded_rows", zero).alias("loaded_rows"), "mean_rows_per_second")


def rolling_throughput_by_run(log: DataFrame, window: int = 10,
                              block_rows: int = ordering.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Positive throughput with a rolling mean of up to ``window`` batches within each run."""
    rows = positive_throughput(replays_removed(log.where(F.col("run_id").isNotNull())))
    rows = with_parsed_time(rows).select("run_id", "seq", "timestamp", "rows_per_second")
    order = [F.col("timestamp").asc_nulls_last(), F.col("seq")]
    return ordering.rolling_mean(rows, "rows_per_second", order, window, 1, ["run_id"],
                                 "smoothed", block_rows)


def performance_report(log: DataFrame, window: int = 10,
                       block_rows: int = ordering.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The load performance series over the whole log as one series.

    Rows are ordered by time (NULL last, then seq); batch_number is the
    position in that order before filtering. Rows with positive throughput
    get the mean of up to ``window`` kept rows ending at them.
    """
    rows = with_parsed_time(log).select("seq", "run_id", "timestamp", "rows_per_second",
                                        "cpu_usage", "memory_mb", "processing_time")
    order = [F.col("timestamp").asc_nulls_last(), F.col("seq")]
    numbered = ordering.global_position(rows, order, "batch_number")
    kept = ordering.renumbered(positive_throughput(numbered), "batch_number", "kept_number", block_rows)
    smoothed = ordering.rolling_mean(kept, "rows_per_second", ["batch_number"], window, 1,
                                     (), "smoothed_throughput", block_rows, numbered="kept_number")
    return smoothed.select("batch_number", "seq", "run_id", "timestamp", "rows_per_second",
                           "smoothed_throughput", "cpu_usage", "memory_mb", "processing_time")


def throughput_smoothing_report(log: DataFrame, window: int = 5,
                                block_rows: int = ordering.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Positive, complete rows in log order with a strict ``window``-row rolling mean."""
    rows = positive_throughput(drop_incomplete_metrics(log, ("timestamp", "rows_per_second")))
    rows = with_parsed_time(rows).select("seq", "timestamp", "rows_per_second")
    return ordering.rolling_mean(rows, "rows_per_second", ["seq"], window, window, (),
                                 "smoothed", block_rows)

"""Metrics-log analyses against reference SQL run by DuckDB, on clean and dirty logs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.operators import metrics, metrics_sql, ordering
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.positive_throughput, metrics_sql.POSITIVE_THROUGHPUT_SQL),
    (jobs.drop_incomplete_metrics, metrics_sql.DROP_INCOMPLETE_METRICS_SQL),
    (jobs.recompute_throughput, metrics_sql.RECOMPUTE_THROUGHPUT_SQL),
    (jobs.scan_metrics, metrics_sql.SCAN_METRICS_SQL),
    (jobs.dedupe_metrics_log, metrics_sql.DEDUPE_METRICS_LOG_SQL),
    (jobs.format_stamps, metrics_sql.FORMAT_STAMPS_SQL),
    (jobs.cpu_outlier_report, metrics_sql.CPU_OUTLIER_REPORT_SQL),
    (jobs.cpu_throughput_correlation, metrics_sql.CPU_THROUGHPUT_CORRELATION_SQL),
    (jobs.cpu_throughput_fit, metrics_sql.CPU_THROUGHPUT_FIT_SQL),
    (jobs.throughput_stability_by_run, metrics_sql.THROUGHPUT_STABILITY_BY_RUN_SQL),
    (jobs.memory_growth_by_run, metrics_sql.MEMORY_GROWTH_BY_RUN_SQL),
    (jobs.processing_time_outliers, metrics_sql.PROCESSING_TIME_OUTLIERS_SQL),
    (jobs.batch_id_gaps, metrics_sql.BATCH_ID_GAPS_SQL),
    (jobs.loaded_row_total, metrics_sql.LOADED_ROW_TOTAL_SQL),
    (jobs.running_loaded_total, metrics_sql.RUNNING_LOADED_TOTAL_SQL),
    (jobs.run_summary, metrics_sql.RUN_SUMMARY_SQL),
    (jobs.load_time_breakdown, metrics_sql.LOAD_TIME_BREAKDOWN_SQL),
    (jobs.throughput_by_configuration, metrics_sql.THROUGHPUT_BY_CONFIGURATION_SQL),
    (jobs.rolling_throughput_by_run, metrics_sql.ROLLING_THROUGHPUT_BY_RUN_SQL),
    (jobs.performance_report, metrics_sql.PERFORMANCE_REPORT_SQL),
    (jobs.throughput_smoothing_report, metrics_sql.THROUGHPUT_SMOOTHING_REPORT_SQL),
    (jobs.validate_metrics_log, metrics_sql.VALIDATE_METRICS_LOG_SQL),
    (jobs.throughput_per_minute_stream, metrics_sql.THROUGHPUT_PER_MINUTE_SQL),
    (jobs.cpu_vs_throughput, metrics_sql.CPU_VS_THROUGHPUT_SQL),
    (jobs.metrics_by_time, metrics_sql.METRICS_BY_TIME_SQL),
    (jobs.memory_series, metrics_sql.MEMORY_SERIES_SQL),
    (jobs.batch_time_series, metrics_sql.BATCH_TIME_SERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r["run_id"]: r for r in jobs.throughput_quantiles(spark, tables).collect()}
    con = duck(tables)
    values = con.execute(
        "SELECT run_id, list(rows_per_second ORDER BY rows_per_second) FROM "
        "(SELECT * FROM metrics_log QUALIFY row_number() OVER (PARTITION BY seq) = 1) "
        "WHERE run_id IS NOT NULL AND rows_per_second > 0 "
        "AND lower(CAST(rows_per_second AS VARCHAR)) NOT IN ('nan', '-nan') "
        "GROUP BY run_id").fetchall()
    assert set(got) == {run for run, _ in values}
    for run, ordered in values:
        n = len(ordered)
        assert got[run]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[run][name]
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (run, name, value)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _log(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, run_id bigint, batch_id bigint, status string, "
                                       "timestamp string, processing_time double, "
                                       "rows_processed bigint, rows_per_second double, "
                                       "cpu_usage double, batch_size int, memory_mb double")


def test_small_cases(spark):
    # made-up metrics rows for the edge cases of the report functions
    rows = [(i, 1, i, "loaded", f"2025-07-01T10:00:0{i}", 1.0, 100, v, 50.0, 10, 10.0)
            for i, v in enumerate([10.0, 20.0, 30.0, 40.0, 50.0, 60.0])]
    log = _log(spark, rows)
    smooth = [r["smoothed"] for r in metrics.throughput_smoothing_report(log).orderBy("seq").collect()]
    assert smooth == [None, None, None, None, 30.0, 40.0]
    rolling = [r["smoothed"] for r in metrics.rolling_throughput_by_run(log).orderBy("seq").collect()]
    assert rolling[:3] == [10.0, 15.0, 20.0]
    corr = metrics.cpu_throughput_correlation(log).collect()[0]
    assert corr["n"] == 6 and corr["r"] is None
    recomputed = _log(spark, [(1, 1, 0, "loaded", None, 0.0, 100, 0.0, 1.0, 10, 1.0),
                              (2, 1, 1, "loaded", None, 4.0, 100, 25.0, 1.0, 10, 1.0)])
    assert [r["recomputed"] for r in metrics.recompute_throughput(recomputed).orderBy("seq")
            .collect()] == [0.0, 25.0]
    label = _log(spark, [(1, 1, 0, "loaded", None, 1.0, 1, 5.0, 40.9, 10, 1.0),
                         (2, 1, 1, "loaded", None, 1.0, 1, 5.0, 40.0, 10, 1.0)])
    assert [r["label"] for r in metrics.cpu_outliers(label).collect()] == ["40%"]
    report = _log(spark, [(1, 1, 0, "loaded", "2025-07-01T10:00:01", 1.0, 1, 5.0, 1.0, 1, 1.0),
                          (2, 1, 1, "loaded", "2025-07-01T10:00:02", 1.0, 1, 0.0, 1.0, 1, 1.0),
                          (3, 1, 2, "loaded", "2025-07-01T10:00:03", 1.0, 1, 7.0, 1.0, 1, 1.0)])
    assert [r["batch_number"] for r in metrics.performance_report(report)
            .orderBy("batch_number").collect()] == [0, 2]


def test_blocked_windows_equal_plain_windows(spark):
    # made-up series with several runs, ties in time and NULL timestamps
    import random
    rng = random.Random(3)
    rows = []
    for seq in range(400):
        run = rng.choice([1, 1, 1, 2, 3])
        ts = None if rng.random() < 0.05 else f"2025-07-01T10:{rng.randrange(60):02d}:00"
        rows.append((seq, run, seq, rng.choice(["loaded", "failed"]), ts, rng.random(),
                     rng.randrange(100), rng.choice([0.0, rng.random() * 100]), 1.0, 10, 1.0))
    log = _log(spark, rows)
    for block in (7, 50):
        blocked = metrics.rolling_throughput_by_run(log, block_rows=block)
        plain = metrics.rolling_throughput_by_run(log, block_rows=10_000)
        assert sorted(blocked.collect()) == sorted(plain.collect())
        blocked = metrics.running_loaded_total(log, block_rows=block)
        plain = metrics.running_loaded_total(log, block_rows=10_000)
        assert sorted(blocked.collect()) == sorted(plain.collect())
        blocked = metrics.validate_metrics_log(log, block_rows=block)
        plain = metrics.validate_metrics_log(log, block_rows=10_000)
        assert sorted(blocked.collect()) == sorted(plain.collect())
        blocked = metrics.throughput_smoothing_report(log, block_rows=block)
        plain = metrics.throughput_smoothing_report(log, block_rows=10_000)
        assert sorted(blocked.collect()) == sorted(plain.collect())
    rows = ordering.global_position(log, [F.col("timestamp").asc_nulls_last(), "seq"]).collect()
    rows.sort(key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(len(rows)))
    order = [(r["timestamp"] is None, r["timestamp"] or "", r["seq"]) for r in rows]
    assert order == sorted(order)


def test_exact_median_with_ties(spark):
    import random
    import statistics
    rng = random.Random(9)
    rows = [(k, float(rng.choice([0, 1, 1, 2, 5, rng.randrange(100)])))
            for k in (1, 2, 3) for _ in range(rng.randrange(1, 300))]
    df = spark.createDataFrame(rows, "k bigint, v double")
    distributed = {r["k"]: r["median"] for r in
                   ordering.exact_median(df, ["k"], "v", accuracy=50).collect()}
    for k in (1, 2, 3):
        assert distributed[k] == statistics.median([v for key, v in rows if key == k])


def test_batch_id_gaps_across_buckets(spark):
    rows = [(i, 7, b, "loaded", None, 1.0, 1, 1.0, 1.0, 1, 1.0)
            for i, b in enumerate([0, 1, 5, 9, 10, 23])]
    gaps = metrics.batch_id_gaps(_log(spark, rows), range_rows=4)
    assert sorted(r["batch_id"] for r in gaps.collect()) == \
        [2, 3, 4, 6, 7, 8, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22]


def test_fit_of_a_constant_throughput(spark, sf_tiny):
    log = spark.read.parquet(f"{sf_tiny}/metrics_log.parquet")
    flat = metrics.cpu_throughput_fit(log.withColumn("rows_per_second", F.lit(5.0))).first()
    assert (flat["intercept"], flat["slope"], flat["r2"]) == (5.0, 0.0, 1.0)
    still = metrics.cpu_throughput_fit(log.withColumn("cpu_usage", F.lit(5.0))).first()
    assert still["n"] > 1 and (still["intercept"], still["slope"], still["r2"]) == (None, None, None)


def test_throughput_stream_reads_files_and_folders(spark, sf_tiny, scratch):
    from tidewater.streaming.metrics_stream import run_throughput_per_minute
    log = spark.read.parquet(f"{sf_tiny}/metrics_log.parquet")
    log.repartition(3).write.parquet(f"{scratch}/parts")
    log.limit(0).write.parquet(f"{scratch}/none")
    one = run_throughput_per_minute(spark, f"{sf_tiny}/metrics_log.parquet", f"{scratch}/a")
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    key = lambda df: sorted((r["run_id"], r["window_start"], r["batches"], r["rows_processed"]) for r in df.collect())
    assert key(one) == key(run_throughput_per_minute(spark, f"{scratch}/parts", f"{scratch}/b"))
    assert run_throughput_per_minute(spark, f"{scratch}/none", f"{scratch}/c").count() == 0


def test_throughput_stream_takes_many_small_files_at_once(spark, sf_tiny, scratch):
    from tidewater.streaming.metrics_stream import run_throughput_per_minute
    log = spark.read.parquet(f"{sf_tiny}/metrics_log.parquet")
    log.union(log).repartition(6).write.parquet(f"{scratch}/parts")
    together = run_throughput_per_minute(spark, f"{scratch}/parts", f"{scratch}/a")
    assert len(list(Path(f"{scratch}/a/windows").glob("epoch-*"))) == 1
    # One file at a time: windows and replayed rows are spread over the micro-batches.
    apart = run_throughput_per_minute(spark, f"{scratch}/parts", f"{scratch}/b", max_bytes_per_trigger=1)
    assert len(list(Path(f"{scratch}/b/windows").glob("epoch-*"))) == 6
    key = lambda df: sorted((r["run_id"], r["window_start"], r["batches"], r["rows_processed"], round(r["mean_rows_per_second"] or -1, 6)) for r in df.collect())
    assert key(together) == key(apart) == key(run_throughput_per_minute(spark, f"{sf_tiny}/metrics_log.parquet", f"{scratch}/c"))


def test_positions_are_renumbered_across_blocks(spark):
    kept = [0, 1, 5, 12, 13, 14, 40, 41]
    df = spark.createDataFrame([(p, float(p)) for p in kept], "pos bigint, v double")
    got = ordering.renumbered(df, "pos", "n", block_rows=5)
    assert [tuple(r) for r in got.select("pos", "n").orderBy("pos").collect()] == list(zip(kept, range(8)))
    means = ordering.rolling_mean(got, "v", ["pos"], 3, 1, block_rows=3, numbered="n").orderBy("pos").collect()
    assert [r["smoothed"] for r in means] == [sum(kept[max(0, i - 2):i + 1]) / min(3, i + 1) for i in range(8)]

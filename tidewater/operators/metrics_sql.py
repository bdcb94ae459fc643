"""Reference SQL for the metrics-log analyses, in DuckDB's dialect.

Each constant states what the analysis of the same name in
:mod:`tidewater.operators.metrics` returns, over views named ``metrics_log``
and ``load_run``. They serve as an independent check of the Spark plans on
small logs; they are not used to compute anything at scale.
"""

# NaN is tested through its text form, which holds for every NaN bit pattern stored in
# Parquet (DuckDB's isnan() misses some of them).

# one row per seq: rows sharing a seq are identical replays
_DISTINCT_SEQ = "(SELECT * FROM metrics_log QUALIFY row_number() OVER (PARTITION BY seq) = 1)"

# ISO 'yyyy-MM-ddTHH:mm:ss[.ffffff]' text parsed to a timestamp, NULL otherwise
_PARSED_TS = ("CASE WHEN regexp_full_match(timestamp, "
              "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') "
              "THEN TRY_CAST(timestamp AS TIMESTAMP) END")

_POSITIVE_RPS = "(rows_per_second > 0 AND NOT (lower(CAST(rows_per_second AS VARCHAR)) IN ('nan', '-nan')))"

POSITIVE_THROUGHPUT_SQL = f"SELECT * FROM metrics_log WHERE {_POSITIVE_RPS}"

DROP_INCOMPLETE_METRICS_SQL = """
SELECT * FROM metrics_log
WHERE timestamp IS NOT NULL AND rows_per_second IS NOT NULL AND NOT (lower(CAST(rows_per_second AS VARCHAR)) IN ('nan', '-nan'))
"""

RECOMPUTE_THROUGHPUT_SQL = """
SELECT seq, rows_per_second,
       CASE WHEN processing_time > 0 THEN rows_processed / processing_time ELSE 0.0 END
         AS recomputed
FROM metrics_log
"""

SCAN_METRICS_SQL = f"""
SELECT seq, run_id, batch_id, status, {_PARSED_TS} AS timestamp, processing_time,
       rows_processed, rows_per_second, cpu_usage, batch_size, memory_mb
FROM metrics_log
"""

DEDUPE_METRICS_LOG_SQL = f"SELECT * FROM {_DISTINCT_SEQ}"

FORMAT_STAMPS_SQL = f"""
WITH t AS (SELECT seq, batch_id, {_PARSED_TS} AS ts FROM metrics_log
           WHERE timestamp IS NOT NULL AND batch_id IS NOT NULL)
SELECT seq,
       strftime(ts, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(ts) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END AS iso_text,
       'failed_chunk_' || CAST(batch_id AS VARCHAR) || '_' || strftime(ts, '%Y%m%d_%H%M%S')
         || '.csv' AS quarantine_name
FROM t
"""

CPU_OUTLIER_REPORT_SQL = f"""
SELECT seq, cpu_usage, rows_per_second,
       CAST(CAST(trunc(cpu_usage) AS BIGINT) AS VARCHAR) || '%' AS label
FROM metrics_log
WHERE cpu_usage IS NOT NULL AND NOT (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan')) AND rows_per_second IS NOT NULL
  AND {_POSITIVE_RPS} AND cpu_usage > 40
"""

CPU_THROUGHPUT_CORRELATION_SQL = f"""
SELECT count(*) AS n,
       covar_samp(cpu_usage, rows_per_second)
         / NULLIF(stddev_samp(cpu_usage) * stddev_samp(rows_per_second), 0) AS r
FROM metrics_log
WHERE cpu_usage IS NOT NULL AND NOT (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan')) AND {_POSITIVE_RPS}
"""

CPU_THROUGHPUT_FIT_SQL = f"""
WITH p AS (SELECT cpu_usage AS x, rows_per_second AS y FROM {_DISTINCT_SEQ}
           WHERE cpu_usage IS NOT NULL AND NOT (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan')) AND {_POSITIVE_RPS}),
s AS (SELECT count(*) AS n, covar_samp(x, y) AS cxy, var_samp(x) AS vx, var_samp(y) AS vy,
             avg(x) AS mx, avg(y) AS my FROM p)
SELECT n,
       my - (CASE WHEN vx > 0 THEN cxy / vx END) * mx AS intercept,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM s
"""

THROUGHPUT_STABILITY_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS n, avg(rows_per_second) AS mean,
       stddev_samp(rows_per_second) AS stddev,
       stddev_samp(rows_per_second) / NULLIF(avg(rows_per_second), 0) AS cv
FROM {_DISTINCT_SEQ}
WHERE run_id IS NOT NULL AND {_POSITIVE_RPS}
GROUP BY run_id
"""

MEMORY_GROWTH_BY_RUN_SQL = f"""
WITH r AS (SELECT run_id, memory_mb, epoch_us({_PARSED_TS}) / 3.6e9 AS h
           FROM {_DISTINCT_SEQ} WHERE run_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT run_id, count(*) AS n,
       CASE WHEN var_samp(h) > 0 THEN covar_samp(h, memory_mb) / var_samp(h) END
         AS slope_mb_per_hour
FROM r WHERE h IS NOT NULL GROUP BY run_id
"""

PROCESSING_TIME_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_SEQ} WHERE run_id IS NOT NULL),
m AS (SELECT run_id, median(processing_time) AS run_median FROM r GROUP BY run_id)
SELECT r.run_id, seq, batch_id, processing_time, run_median,
       processing_time / NULLIF(run_median, 0) AS ratio
FROM r JOIN m USING (run_id)
WHERE processing_time > 3 * run_median
"""

BATCH_ID_GAPS_SQL = """
WITH present AS (SELECT DISTINCT run_id, batch_id FROM metrics_log
                 WHERE run_id IS NOT NULL AND batch_id IS NOT NULL),
top AS (SELECT run_id, max(batch_id) AS m FROM present GROUP BY run_id),
every AS (SELECT run_id, unnest(range(0, m + 1)) AS batch_id FROM top)
SELECT run_id, batch_id FROM every
EXCEPT SELECT run_id, batch_id FROM present
"""

LOADED_ROW_TOTAL_SQL = f"""
SELECT l.run_id, CAST(coalesce(sum(CASE WHEN m.status = 'loaded' THEN m.rows_processed END), 0)
                      AS BIGINT) AS loaded_rows
FROM load_run l LEFT JOIN {_DISTINCT_SEQ} m ON m.run_id = l.run_id
GROUP BY l.run_id
"""

RUNNING_LOADED_TOTAL_SQL = f"""
SELECT run_id, seq, batch_id, status,
       CAST(CASE WHEN status = 'loaded' THEN rows_processed ELSE 0 END AS BIGINT) AS loaded_rows,
       CAST(sum(CASE WHEN status = 'loaded' THEN rows_processed ELSE 0 END) OVER (
         PARTITION BY run_id ORDER BY batch_id NULLS LAST, seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM {_DISTINCT_SEQ} WHERE run_id IS NOT NULL
"""

RUN_SUMMARY_SQL = f"""
WITH m AS (SELECT run_id, count(*) AS batches,
                  count(*) FILTER (WHERE status = 'loaded') AS loaded_batches,
                  count(*) FILTER (WHERE status = 'failed') AS failed_batches,
                  count(*) FILTER (WHERE status = 'misaligned') AS misaligned_batches,
                  sum(CASE WHEN status = 'loaded' THEN rows_processed END) AS loaded_rows,
                  avg(CASE WHEN {_POSITIVE_RPS} THEN rows_per_second END) AS mean_rows_per_second,
                  min({_PARSED_TS}) AS first_ts, max({_PARSED_TS}) AS last_ts
           FROM {_DISTINCT_SEQ} WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT l.run_id, l.target_table, l.exit_status,
       coalesce(m.batches, 0) AS batches, coalesce(m.loaded_batches, 0) AS loaded_batches,
       coalesce(m.failed_batches, 0) AS failed_batches,
       coalesce(m.misaligned_batches, 0) AS misaligned_batches,
       CAST(coalesce(m.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       m.mean_rows_per_second, m.first_ts, m.last_ts
FROM load_run l LEFT JOIN m USING (run_id)
"""

THROUGHPUT_BY_CONFIGURATION_SQL = f"""
WITH c AS (SELECT mode, batch_rows, count(*) AS runs FROM load_run GROUP BY mode, batch_rows),
m AS (SELECT l.mode, l.batch_rows, count(*) AS batches,
             sum(CASE WHEN d.status = 'loaded' THEN d.rows_processed END) AS loaded_rows,
             avg(CASE WHEN {_POSITIVE_RPS} THEN d.rows_per_second END) AS mean_rows_per_second
      FROM {_DISTINCT_SEQ} d JOIN load_run l ON d.run_id = l.run_id
      GROUP BY l.mode, l.batch_rows)
SELECT c.mode, c.batch_rows, c.runs, coalesce(m.batches, 0) AS batches,
       CAST(coalesce(m.loaded_rows, 0) AS BIGINT) AS loaded_rows, m.mean_rows_per_second
FROM c LEFT JOIN m ON c.mode = m.mode AND c.batch_rows = m.batch_rows
"""

ROLLING_THROUGHPUT_BY_RUN_SQL = f"""
WITH r AS (SELECT run_id, seq, {_PARSED_TS} AS timestamp, rows_per_second
           FROM {_DISTINCT_SEQ} WHERE run_id IS NOT NULL AND {_POSITIVE_RPS})
SELECT run_id, seq, timestamp, rows_per_second,
       avg(rows_per_second) OVER (PARTITION BY run_id ORDER BY timestamp NULLS LAST, seq
                                  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS smoothed
FROM r
"""

PERFORMANCE_REPORT_SQL = f"""
WITH t AS (SELECT seq, run_id, {_PARSED_TS} AS timestamp, rows_per_second, cpu_usage,
                  memory_mb, processing_time FROM metrics_log),
n AS (SELECT *, row_number() OVER (ORDER BY timestamp NULLS LAST, seq) - 1 AS batch_number
      FROM t),
k AS (SELECT * FROM n WHERE {_POSITIVE_RPS})
SELECT batch_number, seq, run_id, timestamp, rows_per_second,
       avg(rows_per_second) OVER (ORDER BY batch_number
                                  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS smoothed_throughput,
       cpu_usage, memory_mb, processing_time
FROM k
"""

THROUGHPUT_SMOOTHING_REPORT_SQL = f"""
WITH k AS (SELECT seq, {_PARSED_TS} AS timestamp, rows_per_second FROM metrics_log
           WHERE timestamp IS NOT NULL AND rows_per_second IS NOT NULL
             AND NOT (lower(CAST(rows_per_second AS VARCHAR)) IN ('nan', '-nan')) AND rows_per_second > 0)
SELECT seq, timestamp, rows_per_second,
       CASE WHEN count(*) OVER w = 5 THEN avg(rows_per_second) OVER w END AS smoothed
FROM k WINDOW w AS (ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

THROUGHPUT_PER_MINUTE_SQL = f"""
WITH r AS (SELECT run_id, date_trunc('minute', {_PARSED_TS}) AS window_start, rows_processed,
                  rows_per_second
           FROM {_DISTINCT_SEQ} WHERE run_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT run_id, window_start, count(*) AS batches, sum(rows_processed) AS rows_processed,
       avg(CASE WHEN {_POSITIVE_RPS} THEN rows_per_second END) AS mean_rows_per_second
FROM r WHERE window_start IS NOT NULL GROUP BY run_id, window_start
"""

VALIDATE_METRICS_LOG_SQL = f"""
WITH d AS (SELECT *, {_PARSED_TS} AS ts FROM {_DISTINCT_SEQ}),
p AS (SELECT *, CASE WHEN run_id IS NOT NULL THEN
                  last_value(ts IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prev_ts,
             CASE WHEN processing_time > 0 THEN rows_processed / processing_time ELSE 0.0 END
               AS expected
      FROM d)
SELECT seq, 'no_run' AS issue FROM p WHERE run_id IS NULL OR batch_id IS NULL
UNION ALL SELECT seq, 'no_timestamp' FROM p WHERE ts IS NULL
UNION ALL SELECT seq, 'no_throughput' FROM p WHERE rows_per_second IS NULL OR (lower(CAST(rows_per_second AS VARCHAR)) IN ('nan', '-nan'))
UNION ALL SELECT seq, 'no_cpu' FROM p WHERE cpu_usage IS NULL
UNION ALL SELECT seq, 'cpu_range' FROM p
  WHERE cpu_usage IS NOT NULL AND NOT (cpu_usage BETWEEN 0 AND 100)
UNION ALL SELECT seq, 'bad_rate' FROM p
  WHERE rows_per_second IS NOT NULL AND NOT (lower(CAST(rows_per_second AS VARCHAR)) IN ('nan', '-nan'))
    AND abs(rows_per_second - expected) > 1e-6 * greatest(abs(rows_per_second), abs(expected))
UNION ALL SELECT seq, 'clock_back' FROM p WHERE ts < prev_ts
"""

CPU_VS_THROUGHPUT_SQL = f"""
SELECT seq, cpu_usage, rows_per_second FROM metrics_log
WHERE cpu_usage IS NOT NULL AND NOT (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan'))
  AND {_POSITIVE_RPS}
"""

METRICS_BY_TIME_SQL = f"""
SELECT seq, run_id, batch_id, status, {_PARSED_TS} AS timestamp, processing_time,
       rows_processed, rows_per_second, cpu_usage, batch_size, memory_mb
FROM metrics_log
"""

MEMORY_SERIES_SQL = f"""
SELECT seq, {_PARSED_TS} AS timestamp, memory_mb FROM metrics_log WHERE {_POSITIVE_RPS}
"""

BATCH_TIME_SERIES_SQL = f"""
WITH n AS (SELECT seq, rows_per_second, processing_time,
                  row_number() OVER (ORDER BY {_PARSED_TS} NULLS LAST, seq) - 1 AS batch_number
           FROM metrics_log)
SELECT batch_number, seq, processing_time FROM n WHERE {_POSITIVE_RPS}
"""

LOAD_TIME_BREAKDOWN_SQL = """
WITH m AS (SELECT run_id, count(*) AS n, sum(processing_time) AS work
           FROM (SELECT * FROM metrics_log QUALIFY row_number() OVER (PARTITION BY seq) = 1) GROUP BY run_id),
     r AS (SELECT l.*, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS total, n, work
           FROM load_run l LEFT JOIN m ON l.run_id = m.run_id)
SELECT run_id, mode, host, batch_rows, total AS total_seconds, coalesce(n, 0) AS batches,
       coalesce(work, 0) AS processing_seconds, CAST(coalesce(n, 0) * throttle_seconds AS DOUBLE) AS pause_seconds,
       total - work - n * throttle_seconds AS unmeasured_seconds
FROM r
"""

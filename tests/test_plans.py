"""Plan shapes that matter at scale: pushed filters, pruned scans, one Python step, no needless joins."""

from __future__ import annotations

from tidewater import jobs
from tidewater.plans import ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_coordinate_filter_reaches_the_scan(spark, sf_small):
    text = _formatted(jobs.drop_missing_coordinates(spark, sf_small))
    assert "PushedFilters: [IsNotNull(decimalLatitude), IsNotNull(decimalLongitude)]" in text


def test_cleaning_has_one_python_step(spark, sf_small):
    text = _plan(jobs.clean_occurrences(spark, sf_small))
    assert text.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in text


def test_narrow_jobs_read_only_their_columns(spark, sf_small):
    text = _formatted(jobs.dropped_rows_by_dataset(spark, sf_small))
    assert "ReadSchema: struct<dataset_id:string,decimalLatitude:double,decimalLongitude:double>" in text
    text = _formatted(jobs.source_manifest(spark, sf_small))
    assert "ReadSchema: struct<source_file:string,file_row:bigint,landed_at:timestamp_ntz>" in text


def test_profiles_aggregate_partially_before_the_shuffle(spark, sf_small):
    text = _plan(jobs.null_profile_by_dataset(spark, sf_small))
    assert "partial_count" in text


def test_load_without_rejections_does_not_join(spark, sf_small, scratch):
    occ = jobs.occurrences(spark, sf_small)
    target = jobs._target(spark, sf_small, "occurrence_clean")
    outcomes = ingest.materialize(ingest.batch_outcomes(occ, target, 10_000), f"{scratch}/b")
    summary = ingest.status_summary(outcomes)
    assert set(summary) == {"loaded"}
    plan = _plan(ingest.loaded_rows(ingest.keyed_clean(occ, 10_000), outcomes, target, 10_000,
                                    summary))
    assert "Join" not in plan


def test_load_with_rejections_broadcasts_only_rejected_batches(spark, sf_small, scratch):
    occ = jobs.occurrences(spark, sf_small)
    target = jobs._target(spark, sf_small, "occurrence_core")
    outcomes = ingest.materialize(ingest.batch_outcomes(occ, target, 10_000), f"{scratch}/b")
    summary = ingest.status_summary(outcomes)
    assert "failed" in summary
    plan = _plan(ingest.loaded_rows(ingest.keyed_clean(occ, 10_000), outcomes, target, 10_000,
                                    summary))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan

"""Occurrence jobs against reference SQL run by DuckDB, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.operators import occurrence_sql as sql
from tests.oracle import assert_same_rows

KEYS = ["source_file", "file_row", "id"]

FULL_ROWS = [
    (jobs.source_manifest, sql.SOURCE_MANIFEST_SQL, None),
    (jobs.dropped_rows_by_dataset, sql.DROPPED_ROWS_BY_DATASET_SQL, None),
    (jobs.assign_batches, sql.ASSIGN_BATCHES_SQL, None),
    (jobs.empty_batches, sql.EMPTY_BATCHES_SQL, None),
    (jobs.batch_row_accounting, sql.BATCH_ROW_ACCOUNTING_SQL, None),
    (jobs.target_columns, sql.TARGET_COLUMNS_SQL, None),
    (jobs.check_required_columns, sql.CHECK_REQUIRED_COLUMNS_SQL, None),
    (jobs.null_profile, sql.NULL_PROFILE_SQL, None),
    (jobs.null_profile_by_dataset, sql.NULL_PROFILE_BY_DATASET_SQL, None),
    (jobs.column_retention_report, sql.COLUMN_RETENTION_REPORT_SQL, None),
    (jobs.drop_missing_coordinates, sql.DROP_MISSING_COORDINATES_SQL, KEYS),
    (jobs.dedupe_redelivered_rows, sql.DEDUPE_REDELIVERED_ROWS_SQL, KEYS + ["modified"]),
    (jobs.upsert_occurrences_by_id, sql.UPSERT_OCCURRENCES_BY_ID_SQL,
     KEYS + ["modified", "scientificName"]),
    (jobs.flatten_newlines, sql.FLATTEN_NEWLINES_SQL,
     KEYS + ["scientificName", "occurrenceRemarks", "year"]),
    (jobs.strip_nul, sql.STRIP_NUL_SQL, KEYS + ["occurrenceRemarks", "recordedBy"]),
    (jobs.empty_to_null, sql.EMPTY_TO_NULL_SQL,
     KEYS + ["year", "individualCount", "basisOfRecord", "minimumDepthInMeters"]),
    (jobs.nan_to_null, sql.NAN_TO_NULL_SQL,
     KEYS + ["decimalLatitude", "decimalLongitude", "minimumDepthInMeters"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query,columns", FULL_ROWS, ids=[c[0].__name__ for c in FULL_ROWS])
def test_against_reference_sql(spark, data_root, folder, job, query, columns):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), query, tables, columns=columns)


def test_loadable_counts_and_laws(spark, sf_small):
    occ = jobs.occurrences(spark, sf_small)
    kept = jobs.drop_missing_coordinates(spark, sf_small)
    dropped = occ.subtract(kept.select(occ.columns))
    assert kept.count() + occ.exceptAll(kept).count() == occ.count()
    assert dropped.where(F.col("decimalLatitude").isNotNull()
                         & ~F.isnan("decimalLatitude")
                         & F.col("decimalLongitude").isNotNull()
                         & ~F.isnan("decimalLongitude")).count() == 0
    loadable = jobs.loadable_occurrences(spark, sf_small)
    assert loadable.count() == kept.count()
    assert dict(loadable.dtypes)["individualCount"] == "bigint"
    assert dict(loadable.dtypes)["geometry"] == "binary"
    assert loadable.where(F.col("occurrenceRemarks").rlike("[\r\n]")).count() == 0


def test_clean_occurrences_schema(spark, sf_small):
    clean = jobs.clean_occurrences(spark, sf_small)
    types = dict(clean.dtypes)
    assert clean.columns == jobs.occurrences(spark, sf_small).columns
    assert types["geometry"] == "string" and types["year"] == "bigint"
    assert types["flags"] == "array<string>" and types["verbatim"] == "binary"


def test_drop_sparse_columns_rule(spark):
    # made-up table: one column 95% missing (kept), one 96% (dropped), sparse coordinates kept
    rows = []
    for i in range(100):
        rows.append((i, "x" if i < 5 else None, "y" if i < 4 else None,
                     1.0 if i < 2 else float("nan"), 2.0))
    df = spark.createDataFrame(rows, "id long, null95 string, null96 string, "
                                     "decimalLatitude double, decimalLongitude double")
    from tidewater.operators import profile
    kept = profile.drop_sparse_columns(df)
    assert kept.columns == ["id", "null95", "decimalLatitude", "decimalLongitude"]
    report = {r["retained"]: r for r in profile.column_retention_report(
        profile.null_profile(df)).collect()}
    assert report[False]["columns"] == ["decimalLatitude", "null96"]
    empty = profile.null_profile(df.limit(0)).collect()
    assert all(r["row_count"] == 0 and r["missing_ratio"] is None for r in empty)


def test_sampled_profile_close_to_exact(spark, sf_small):
    occ = jobs.occurrences(spark, sf_small)
    from tidewater.operators import profile
    exact = {r["column_name"]: r["missing_ratio"] for r in profile.null_profile(occ).collect()}
    sampled = {r["column_name"]: r["missing_ratio"] for r in
               profile.sampled_null_profile(occ, sample_rows=3000).collect()}
    assert set(sampled) == set(exact)
    assert all(abs(sampled[c] - exact[c]) <= 0.05 for c in exact)


def test_rejects_and_failures(spark, sf_small):
    rejects = jobs.integer_coercion_rejects(spark, sf_small)
    values = {(r["column_name"], r["raw_value"]) for r in rejects.collect()}
    assert ("individualCount", "many") in values and ("month", "6.5") in values
    assert not any(c == "individualCount" and v in ("3", "3.0", " 7 ", "1e3") for c, v in values)
    failures = jobs.geometry_parse_failures(spark, sf_small).collect()
    assert failures and all(r["byte_length"] in (5, 21) for r in failures)


def test_source_errors(spark, scratch):
    from tidewater.sources import NoSourceFilesError, SourceMissingError, read_landing
    with pytest.raises(SourceMissingError):
        read_landing(spark, os.path.join(scratch, "absent"))
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(NoSourceFilesError):
        read_landing(spark, os.path.join(scratch, "empty"))


def test_upsert_in_passes_equals_one_pass(spark, sf_small, scratch):
    from tidewater.sinks import merge
    occ = jobs.occurrences(spark, sf_small)
    one = merge.merge_by_key(spark, occ, os.path.join(scratch, "one"))
    first, second = occ.randomSplit([0.5, 0.5], seed=3)
    merge.merge_by_key(spark, second, os.path.join(scratch, "two"))
    two = merge.merge_by_key(spark, first, os.path.join(scratch, "two"))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    assert one.count() == occ.select("id").distinct().count()


def _whole_by_decimal(value):
    """Independent statement of the integer rule, with exact decimal arithmetic."""
    import decimal
    import math
    import re
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value) or value != int(value):
            return None
        whole = int(value)
    elif isinstance(value, int):
        return value
    else:
        text = value.strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text):
            return None
        exact = decimal.Decimal(text)
        if exact != exact.to_integral_value():
            return None
        whole = int(exact)
    return whole if -2 ** 63 <= whole < 2 ** 63 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integer_rule_against_brute_force(spark, data_root, folder):
    from tidewater.schema import INTEGER_COLUMNS
    tables = os.path.join(data_root, folder)
    raw = jobs.occurrences(spark, tables).select("source_file", "file_row", *INTEGER_COLUMNS)
    repaired = jobs.coerce_integers(spark, tables).select("source_file", "file_row",
                                                          *INTEGER_COLUMNS)
    want = sorted(tuple([r[0], r[1]] + [_whole_by_decimal(v) for v in r[2:]])
                  for r in raw.collect())
    got = sorted(tuple(r) for r in repaired.collect())
    assert got == want
    rejects = {(r["source_file"], r["file_row"], r["column_name"]) for r in
               jobs.integer_coercion_rejects(spark, tables).collect()}
    expected = {(r["source_file"], r["file_row"], c) for r in raw.collect()
                for c in INTEGER_COLUMNS if r[c] is not None and _whole_by_decimal(r[c]) is None}
    assert rejects == expected

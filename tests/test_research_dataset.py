"""The research dataset: corrections, repeats and restarts, against a plain batch computation."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.operators.cleaning import clean_occurrences
from tidewater.schema import OCCURRENCE_SCHEMA
from tidewater.sinks import merge
from tidewater.sinks.landing_files import write_landing_files
from tidewater.streaming.research_dataset import COLUMNS, ResearchDataset


def _rows(spark, *rows):
    """Records made up for the test; whatever a row doesn't name is usable."""
    usual = {"dataset_id": "d", "source_file": "f", "decimalLatitude": 1.0, "decimalLongitude": 2.0, "aphiaid": 7.0,
             "eventDate": "2019-05", "landed_at": datetime(2025, 1, 1)}
    full = [usual | {"file_row": k} | row for k, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f) for f in OCCURRENCE_SCHEMA.names) for r in full], OCCURRENCE_SCHEMA)


def _state(dataset):
    return ({r.id for r in dataset.usable().collect()}, {r.id: r.faults for r in dataset.set_aside().collect()})


def test_every_fault_is_named(spark, scratch):
    nan = float("nan")
    dataset = ResearchDataset(spark, scratch)
    assert _state(dataset) == (set(), {})
    dataset.merge(_rows(
        spark, {"id": "good\nid", "absence": True}, {"id": "far", "decimalLatitude": 91.0}, {"id": "zero", "decimalLatitude": -0.0, "decimalLongitude": 0.0},
        {"id": "half", "decimalLatitude": nan, "decimalLongitude": 999.0, "aphiaid": 1.5, "eventDate": "soon"},
        {"id": "parts", "eventDate": None, "year": "2020.0", "month": 2.0}, {"id": "edge", "decimalLatitude": -90.0, "decimalLongitude": 180.0}))
    usable, aside = _state(dataset)
    assert usable == {"good id", "parts", "edge"}
    assert aside == {"far": ["out_of_range"], "zero": ["at_zero"], "half": ["not_located", "no_taxon", "no_date"]}
    found = {r.id: (r.start_date, r.end_date) for r in dataset.usable().collect()}
    assert found["parts"] == (date(2020, 2, 1), date(2020, 2, 29)) and found["edge"] == (date(2019, 5, 1), date(2019, 5, 31))


def test_corrections_withdraw_and_bring_back(spark, scratch):
    dataset = ResearchDataset(spark, scratch)
    first = _rows(spark, {"id": "a", "modified": datetime(2020, 1, 1)}, {"id": "b"})
    spoilt = _rows(spark, {"id": "a", "modified": datetime(2021, 1, 1), "aphiaid": None})
    mended = _rows(spark, {"id": "a", "modified": datetime(2022, 1, 1), "aphiaid": 9.0})
    dataset.merge(first)
    assert _state(dataset) == ({"a", "b"}, {})
    dataset.merge(spoilt)
    dataset.merge(first)  # an older version never stands in
    assert _state(dataset) == ({"b"}, {"a": ["no_taxon"]})
    dataset.merge(mended)
    assert _state(dataset) == ({"a", "b"}, {})


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stream_equals_batch(spark, data_root, scratch, table):
    folder = os.path.join(data_root, table)
    occ = jobs.occurrences(spark, folder)
    halves = [write_landing_files(occ.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == k), f"{scratch}/in{k}") for k in (1, 0)]
    dataset = ResearchDataset(spark, f"{scratch}/out")
    for landing in (halves[0], halves[0]):
        dataset.follow(landing, max_files_per_trigger=3)
    ResearchDataset(spark, f"{scratch}/out").merge(spark.read.schema(OCCURRENCE_SCHEMA).parquet(halves[1]))

    latest = jobs.upsert_occurrences_by_id(spark, folder).alias("o")
    days = jobs.occurrence_dates(spark, folder).drop("id")
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    expected = (clean_occurrences(latest).join(days, ["source_file", "file_row"])
                .where("aphiaid IS NOT NULL AND start_date IS NOT NULL")
                .where((F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~((lat == 0) & (lon == 0))).select(*COLUMNS))
    got = dataset.usable()
    assert got.count() and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert got.count() + dataset.set_aside().count() == occ.select("id").distinct().count()


def test_merge_rewrites_only_parts_that_receive_rows(spark, scratch):
    rows = lambda a, b, n: spark.range(a, b).select(F.col("id").cast("string").alias("id"), F.lit(n).alias("n"))
    target = f"{scratch}/target"
    merge.merge_by_key(spark, rows(0, 1000, 1), target, order=["n"], rows_per_part=50)
    before = {p.part: p for p in merge._parts(spark, target)}
    assert len(before) == 21 and sum(p.rows for p in before.values()) == 1000
    merged = merge.merge_by_key(spark, rows(5, 6, 2), target, order=["n"], rows_per_part=50)
    after = {p.part: p for p in merge._parts(spark, target)}
    assert sum(before[k].folder != after[k].folder for k in before) == 1
    assert merged.where("n = 2").count() == 1 and merged.count() == 1000
    # Growth cuts the target into more parts; a merge without rows leaves it alone.
    assert merge.merge_by_key(spark, rows(0, 5000, 3), target, order=["n"], rows_per_part=50).where("n = 3").count() == 5000
    assert len(merge._parts(spark, target)) > 100
    assert merge.merge_by_key(spark, rows(0, 0, 4), target, order=["n"]).count() == 5000
    assert len(merge.versions(spark, target)) == 3


def test_many_small_portions_are_merged_a_few_times(spark, scratch):
    rows = lambda a, b, n: spark.range(a, b).select(F.col("id").cast("string").alias("id"), F.lit(n).alias("n"))
    target = f"{scratch}/target"
    for k in range(16):  # each portion replaces half of the one before
        merge.add_by_key(spark, rows(10 * k, 10 * k + 20, k), target, order=["n"])
    assert len(merge.versions(spark, target)) <= 5
    expected = {str(i): min(i // 10, 15) for i in range(170)}
    assert {r.id: r.n for r in merge.current(spark, target, order=["n"]).collect()} == expected
    # A merge takes the waiting rows along.
    merged = merge.merge_by_key(spark, rows(0, 1, 99), target, order=["n"])
    assert {r.id: r.n for r in merged.collect()} == expected | {"0": 99} and merged.count() == 170

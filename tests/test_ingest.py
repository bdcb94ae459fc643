"""The batch load and the incremental stream on small landing data built by the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F
from tidewater.plans import ingest
from tidewater.plans.salvage import salvage_rejected
from tidewater.schema import OCCURRENCE_SCHEMA
from tidewater.streaming import incremental

COLUMNS = [f.name for f in OCCURRENCE_SCHEMA.fields]


def _row(file: str, file_row: int, landed: dt.datetime, **values):
    base = dict.fromkeys(COLUMNS)
    base.update(id=f"{file}-{file_row}", dataset_id="ds-1", source_file=file, file_row=file_row,
                landed_at=landed, decimalLatitude=10.0, decimalLongitude=20.0,
                basisOfRecord="HumanObservation", scientificName="Genus species",
                individualCount="3", flags=[])
    base.update(values)
    return tuple(base[c] for c in COLUMNS)


def landing_rows():
    """Made-up landing records: three files, batches of 4 rows, every outcome present."""
    t0 = dt.datetime(2025, 7, 1, 10, 0)
    rows = []
    # file a: batch 0 loads; batch 1 holds an empty basisOfRecord (non-nullable in the core target)
    for i in range(4):
        rows.append(_row("landing/a.parquet", i, t0, occurrenceRemarks='say "hi"\tthere\r\nnow'))
    rows.append(_row("landing/a.parquet", 4, t0, basisOfRecord=""))
    rows.append(_row("landing/a.parquet", 5, t0, decimalLatitude=float("nan")))
    # file b (landed earlier): all rows lack coordinates -> empty batch
    for i in range(3):
        rows.append(_row("landing/b.parquet", i, t0 - dt.timedelta(hours=1), decimalLongitude=None))
    # file c: repeated row, fractions and junk integers, NUL in text
    rows.append(_row("landing/c.parquet", 0, t0 + dt.timedelta(hours=1), individualCount="12.5",
                     recordedBy="a\x00b"))
    rows.append(_row("landing/c.parquet", 0, t0 + dt.timedelta(hours=1), individualCount="12.5",
                     recordedBy="a\x00b"))
    rows.append(_row("landing/c.parquet", 1, t0 + dt.timedelta(hours=1), month=6.5, year=" 2019 "))
    return rows


@pytest.fixture()
def landing(spark):
    return spark.createDataFrame(landing_rows(), OCCURRENCE_SCHEMA)


def core_target():
    return ingest.Target("core", [("id", False, "text"), ("decimalLongitude", False, "double precision"),
                                  ("decimalLatitude", False, "double precision"),
                                  ("basisOfRecord", False, "text"), ("year", True, "bigint"),
                                  ("individualCount", True, "bigint"),
                                  ("recordedBy", True, "text")])


def test_outcomes_and_accounting(landing):
    outcomes = ingest.batch_outcomes(landing, core_target(), batch_rows=4)
    got = {(r["source_file"], r["file_batch"]): (r["batch_id"], r["status"], r["rows_read"],
                                                 r["rows_kept"]) for r in outcomes.collect()}
    assert got == {
        ("landing/b.parquet", 0): (0, "empty", 3, 0),
        ("landing/a.parquet", 0): (1, "loaded", 4, 4),
        ("landing/a.parquet", 1): (2, "failed", 2, 1),
        ("landing/c.parquet", 0): (3, "loaded", 3, 3),
    }
    accounting = ingest.row_accounting(outcomes).collect()
    for r in accounting:
        assert r["rows_read"] == r["rows_dropped"] + r["rows_loaded"] + r["rows_quarantined"]
        assert not (r["rows_loaded"] and r["rows_quarantined"])


def test_misaligned_target(landing):
    target = ingest.Target("v2", core_target().columns + [("coordinatePrecision", True, "double")])
    statuses = {r["status"] for r in ingest.batch_outcomes(landing, target, 4).collect()}
    assert statuses == {"misaligned", "empty"}


def test_ingest_writes_target_quarantine_and_metrics(spark, landing, scratch):
    result = ingest.ingest(spark, landing, core_target(), f"{scratch}/core", scratch, batch_rows=4)
    target = result.target(spark)
    assert target.columns == core_target().names
    assert target.count() == 7
    assert target.where(F.col("recordedBy").contains("\x00")).count() == 0
    counts = [r["individualCount"] for r in target.collect()]
    assert counts.count(None) == 2 and sorted(c for c in counts if c is not None) == [3] * 5
    quarantine = spark.read.option("header", "true").csv(result.quarantine_path)
    assert {r["reason"] for r in quarantine.collect()} == {"failed"}
    assert quarantine.count() == 1
    metrics = result.metrics(spark).collect()
    assert sorted((r["batch_id"], r["status"], r["rows_processed"]) for r in metrics) == \
        [(1, "loaded", 4), (2, "failed", 1), (3, "loaded", 3)]
    assert all(r["batch_size"] == 4 and r["processing_time"] >= 0 for r in metrics)
    profile = {r["column_name"]: r["missing_count"] for r in result.null_profile(spark).collect()}
    assert profile["decimalLongitude"] == 3 and profile["decimalLatitude"] == 1


def test_salvage_loads_good_rows_of_rejected_batches_once(spark, landing, scratch):
    t0 = dt.datetime(2025, 7, 1, 10, 0)
    more = spark.createDataFrame([_row("landing/a.parquet", i, t0, id=i_d) for i, i_d in ((6, "good"), (6, "good"), (7, None))],
                                 OCCURRENCE_SCHEMA)
    occ = landing.union(more)
    load = ingest.ingest(spark, occ, core_target(), f"{scratch}/core", scratch, batch_rows=4)
    before = load.target(spark).count()
    assert load.quarantine(spark).count() == 4
    got = salvage_rejected(spark, occ, core_target(), load, 4)
    rows = [("landing/a.parquet", 4, "landing/a.parquet-4", "kept", ["basisOfRecord"]),
            ("landing/a.parquet", 6, "good", "recovered", []), ("landing/a.parquet", 6, "good", "recovered", []),
            ("landing/a.parquet", 7, None, "kept", ["id"])]
    assert sorted((tuple(r)[1:] for r in got.collect()), key=lambda r: r[1]) == rows
    assert {r["batch_id"] for r in got.collect()} == {2}
    target = load.target(spark)
    assert target.columns == core_target().names and target.count() == before + 2
    left = load.quarantine(spark)
    assert sorted(r["bad_columns"] for r in left.collect()) == ['["basisOfRecord"]', '["id"]']
    assert set(left.columns) == {"run_id", "batch_id", "reason", "bad_columns", *core_target().names}
    again = salvage_rejected(spark, occ, core_target(), load, 4).collect()
    assert len(again) == 2 and {r["outcome"] for r in again} == {"kept"}
    assert load.target(spark).count() == before + 2


def test_salvage_names_columns_that_the_data_lacks(spark, landing, scratch):
    target = ingest.Target("v2", core_target().columns + [("coordinatePrecision", True, "double precision")])
    load = ingest.ingest(spark, landing, target, f"{scratch}/v2", scratch, batch_rows=4)
    got = salvage_rejected(spark, landing, target, load, 4).collect()
    assert len(got) == 8 and all(r["bad_columns"][-1] == "coordinatePrecision" for r in got)
    assert load.target(spark).count() == 0
    left = load.quarantine(spark)
    assert left.count() == 8 and {r["reason"] for r in left.collect()} == {"misaligned"}
    assert "coordinatePrecision" not in left.columns and {"occurrenceRemarks", "scientificName", "geometry"} <= set(left.columns)


def test_quarantine_is_empty_when_all_rows_are_recovered(spark, scratch):
    t0 = dt.datetime(2025, 7, 1, 10, 0)
    occ = spark.createDataFrame([_row("landing/a.parquet", i, t0) for i in range(3)], OCCURRENCE_SCHEMA)
    load = ingest.ingest(spark, occ, core_target(), f"{scratch}/core", scratch, batch_rows=4)
    assert load.quarantine(spark).count() == 0
    assert salvage_rejected(spark, occ, core_target(), load, 4).count() == 0 and load.quarantine(spark).count() == 0


def test_sample_of_rejected_batches_by_hand(spark, scratch):
    t0 = dt.datetime(2025, 7, 1, 10, 0)
    bad = {"basisOfRecord": ""}
    # Made-up batches of 6 rows: one with a repeat and a row without coordinates, one with two rows, one that loads.
    rows = [_row("landing/a.parquet", i, t0, **values) for i, values in
            [(0, {"decimalLatitude": None}), (1, bad), (2, {}), (2, {}), (4, {}), (5, {})]]
    rows += [_row("landing/b.parquet", i, t0, **bad) for i in range(2)] + [_row("landing/c.parquet", 0, t0)]
    occ = spark.createDataFrame(rows, OCCURRENCE_SCHEMA)
    outcomes = ingest.materialize(ingest.batch_outcomes(occ, core_target(), 6), f"{scratch}/batches")
    clean = ingest.keyed_clean(ingest.source_rows_of_rejected(occ, outcomes, 6), 6)
    got = ingest.first_rows_of_rejected(clean, outcomes, 6).orderBy("source_file", "file_row").collect()
    assert [tuple(r)[1:3] for r in got] == [("landing/a.parquet", 1), ("landing/a.parquet", 2), ("landing/a.parquet", 2),
                                            ("landing/b.parquet", 0), ("landing/b.parquet", 1)]


def test_ingest_fails_before_writing_on_empty_source(spark, landing, scratch):
    from tidewater.sources import EmptySourceError
    with pytest.raises(EmptySourceError):
        ingest.ingest(spark, landing.limit(0), core_target(), f"{scratch}/core", scratch, 4)
    assert not os.path.exists(f"{scratch}/core")


def test_bootstrap_creates_once(spark, landing, scratch):
    columns = ingest.bootstrap_target(spark, landing, f"{scratch}/t").collect()
    types = {r["column_name"]: r["spark_type"] for r in columns}
    assert types["geometry"] == "string" and types["aphiaid"] == "bigint"
    assert [r["ordinal_position"] for r in columns] == list(range(1, len(COLUMNS) + 1))
    again = ingest.bootstrap_target(spark, landing.select("id"), f"{scratch}/t").collect()
    assert [r["column_name"] for r in again] == COLUMNS
    from tidewater.sources import EmptySourceError
    with pytest.raises(EmptySourceError):
        ingest.bootstrap_target(spark, landing.limit(0), f"{scratch}/u")
    assert not os.path.exists(f"{scratch}/u")


def test_sparse_columns_dropped_load(spark, landing, scratch):
    result = ingest.ingest_without_sparse_columns(spark, landing, "t", scratch, 0.95, 4)
    target = result.target(spark)
    assert "sex" not in target.columns and "decimalLatitude" in target.columns
    assert target.count() == 8
    dropped = {r[0] for r in spark.read.parquet(f"{scratch}/dropped_columns").collect()}
    assert "sex" in dropped


def _write_landing(spark, rows, folder):
    """Write each made-up landing file as its own Parquet file, mtimes in landing order."""
    os.makedirs(folder, exist_ok=True)
    df = spark.createDataFrame(rows, OCCURRENCE_SCHEMA)
    files = sorted({r[COLUMNS.index("source_file")] for r in rows})
    for name in files:
        out = f"{folder}/_tmp_{os.path.basename(name)}"
        df.where(F.col("source_file") == name).coalesce(1).write.parquet(out)
        part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
        final = f"{folder}/{os.path.basename(name)}"
        os.replace(f"{out}/{part}", final)
        landed = min(r[COLUMNS.index("landed_at")] for r in rows
                     if r[COLUMNS.index("source_file")] == name)
        stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(final, (stamp, stamp))


def test_stream_equals_batch_and_resumes(spark, landing, scratch):
    landing_dir = f"{scratch}/landing"
    _write_landing(spark, landing_rows(), landing_dir)
    batch = ingest.ingest(spark, landing, core_target(), f"{scratch}/batch/core",
                          f"{scratch}/batch", batch_rows=4).target(spark)
    streamed = incremental.run_incremental_load(spark, landing_dir, core_target(),
                                                f"{scratch}/stream", 1, 4).target(spark)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0
    load = incremental.run_incremental_load(spark, landing_dir, core_target(), f"{scratch}/resume",
                                            1, 4, stop_after=1, stream_id=9)
    resumed = incremental.run_incremental_load(spark, landing_dir, core_target(),
                                               f"{scratch}/resume", 1, 4, stream_id=9)
    assert resumed.target(spark).exceptAll(batch).count() == 0
    assert batch.exceptAll(resumed.target(spark)).count() == 0
    quarantine = load.quarantine(spark)
    assert quarantine.count() == 1
    metrics = resumed.metrics(spark).collect()
    assert sorted(r["rows_processed"] for r in metrics) == [3, 5]


def test_micro_batches_are_read_from_their_files(spark, scratch, monkeypatch):
    """Whole rows of a micro-batch are never held in memory between its steps."""
    landing_dir = f"{scratch}/landing"
    _write_landing(spark, landing_rows(), landing_dir)
    held, judge = [], ingest.batch_outcomes

    def outcomes(occ, *args):
        held.append(occ.is_cached or occ.storageLevel.useMemory)
        return judge(occ, *args)
    monkeypatch.setattr(ingest, "batch_outcomes", outcomes)
    incremental.run_incremental_load(spark, landing_dir, core_target(), f"{scratch}/stream", 1, 4)
    assert held and not any(held)


def test_replayed_epoch_overwrites(spark, scratch):
    """A micro-batch cut off during its write is replayed without duplicating rows."""
    landing_dir = f"{scratch}/landing"
    _write_landing(spark, landing_rows(), landing_dir)
    target = core_target()
    load = incremental.StreamLoad(landing_dir, f"{scratch}/w/core", f"{scratch}/w/cp",
                                  f"{scratch}/w/q", f"{scratch}/w/m", 1)
    loader = incremental._MicroBatchLoader(load, target, 4)
    rows = spark.createDataFrame(landing_rows(), OCCURRENCE_SCHEMA)
    loader(rows, 0)
    loader(rows, 0)
    written = spark.read.parquet(f"{scratch}/w/core/epoch-00000000")
    assert written.count() == 7
    assert spark.read.option("header", "true").csv(f"{scratch}/w/q").count() == 1


def test_batch_keys_survive_cleaning_of_file_names(spark, scratch):
    # made-up landing file whose name holds a line break and a NUL
    t0 = dt.datetime(2025, 7, 1)
    rows = [_row("landing/odd\nname\x00.parquet", i, t0) for i in range(3)]
    rows.append(_row("landing/odd\nname\x00.parquet", 3, t0, basisOfRecord=""))
    df = spark.createDataFrame(rows, OCCURRENCE_SCHEMA)
    result = ingest.ingest(spark, df, core_target(), f"{scratch}/core", scratch, batch_rows=2)
    assert result.target(spark).count() == 2
    quarantine = spark.read.option("header", "true").csv(result.quarantine_path)
    assert quarantine.count() == 2


def test_metrics_csv_round_trip(spark, sf_small, scratch):
    from tidewater import jobs
    from tidewater.sources import scan_metrics
    log = jobs.metrics_log(spark, sf_small)
    first, second = log.randomSplit([0.5, 0.5], seed=1)
    ingest.append_metrics_csv(first, f"{scratch}/metrics_csv")
    ingest.append_metrics_csv(second, f"{scratch}/metrics_csv")
    from_csv = scan_metrics(spark, f"{scratch}/metrics_csv", fmt="csv")
    from_parquet = jobs.scan_metrics(spark, sf_small)
    assert from_csv.schema == from_parquet.schema
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0
    with pytest.raises(Exception):
        scan_metrics(spark, f"{scratch}/absent.csv")


def test_quarantine_cleans_only_rejected_rows(spark, landing):
    target = ingest.Target("v2", core_target().columns + [("coordinatePrecision", True, "double")])
    outcomes = ingest.batch_outcomes(landing, target, 2)
    rejected = ingest.source_rows_of_rejected(landing, outcomes, 2)
    rows = ingest.quarantine_rows(ingest.keyed_clean(rejected, 2), outcomes, target, 2)
    every = ingest.quarantine_rows(ingest.keyed_clean(landing, 2), outcomes, target, 2)
    assert rows.count() == 8
    assert sorted(rows.collect()) == sorted(every.collect())

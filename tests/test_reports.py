"""Reports, version history and landing files on rows made for the tests."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from tidewater import jobs
from tidewater.functions.sqltext import double_text
from tidewater.operators import history, metrics, reports
from tidewater.sinks.landing_files import write_landing_files


def test_coordinate_ranges(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", 90.0, -180.0), ("a", 999.0, 0.0), ("a", -0.0, 0.0), ("a", inf, 1.0), ("a", None, 999.0), ("b", nan, 5.0),
            ("c", 0.0, 181.0), (None, 1.0, 1.0), ("a", 0.0, 5.0)]
    occ = spark.createDataFrame([(d, "f", i, y, x) for i, (d, y, x) in enumerate(rows)],
                                "dataset_id string, source_file string, file_row bigint, decimalLatitude double, decimalLongitude double")
    located = reports.located_records(occ)
    got = {r[0]: tuple(r)[1:] for r in reports.coordinate_range_report(located).collect()}
    assert got == {"a": (5, 2, 1, 0.6), "c": (1, 1, 0, 1.0), None: (1, 0, 0, 0.0)}
    assert [r["file_row"] for r in reports.flagged_records(located).collect()] == [1, 2, 3, 6]


def test_landing_freshness(spark):
    at = datetime(2025, 3, 30, 12)
    rows = [("f", at, datetime(2025, 3, 29, 12, 0, 0, 500_000)), ("f", at, None), ("g", at, None), ("h", at, datetime(2025, 3, 30, 12, 0, 2))]
    occ = spark.createDataFrame(rows * 2, "source_file string, landed_at timestamp_ntz, modified timestamp_ntz")
    assert {r["source_file"]: r["delay_seconds"] for r in reports.landing_freshness(occ).collect()} == {"f": 86399.5, "g": None, "h": -2.0}


def test_taxon_richness_grid(spark):
    nan = float("nan")
    rows = [("a", -0.5, 12.3, 1.0, None), ("b", -1.0, 12.0, 1.0, False), ("c", -0.1, 12.9, 2.5, None), ("d", 90.0, 180.0, None, None),
            ("e", 89.5, -180.0, 7.0, None), ("f", 0.0, 0.0, 7.0, True), ("g", nan, 0.0, 7.0, None), ("h", 999.0, 0.0, 7.0, None)]
    occ = spark.createDataFrame([(i, None, None, "f", k, *r) for k, (i, *r) in enumerate(rows)] * 2,
                                "id string, modified timestamp_ntz, landed_at timestamp_ntz, source_file string, file_row bigint, "
                                "decimalLatitude double, decimalLongitude double, aphiaid double, absence boolean")
    assert sorted(map(tuple, reports.taxon_richness_grid(occ).collect())) == [(-1, 12, 3, 1), (89, -180, 2, 1)]


def test_record_version_history(spark):
    nan, at = float("nan"), datetime(2025, 3, 30)
    one, two = datetime(2025, 1, 1), datetime(2025, 1, 2)
    rows = [("f", 0, at, None, "a", nan, ["x"], None), ("f", 0, at, None, "a", nan, ["x"], None), ("f", 1, at, one, "a", nan, ["x"], None),
            ("g", 0, at, two, "a", 0.0, None, "n"), ("h", 0, at, two, "a", -0.0, None, "m"), ("f", 2, at, one, None, 1.0, [], "n")]
    occ = spark.createDataFrame(rows, "source_file string, file_row bigint, landed_at timestamp_ntz, modified timestamp_ntz, id string, "
                                      "depth double, flags array<string>, name string")
    got = {(r["id"], r["version"]): tuple(r)[2:] for r in history.record_version_history(occ).collect()}
    assert got == {
        ("a", 1): ("f", 0, None, one, False, []), ("a", 2): ("f", 1, one, two, False, []),
        ("a", 3): ("g", 0, two, two, False, ["depth", "flags", "name"]), ("a", 4): ("h", 0, two, None, True, ["name"]),
        (None, 1): ("f", 2, one, None, True, [])}


def test_current_versions_are_the_merged_ones(spark, sf_tiny):
    keys = ["id", "source_file", "file_row"]
    current = jobs.record_version_history(spark, sf_tiny).where("is_current").select(keys)
    assert sorted(map(str, current.collect())) == sorted(map(str, jobs.upsert_occurrences_by_id(spark, sf_tiny).select(keys).collect()))


def test_long_gaps_are_listed_in_ranges(spark):
    log = spark.createDataFrame([(1, 2), (1, 2), (1, 30), (2, 0), (None, 9), (3, None)], "run_id bigint, batch_id bigint")
    got = sorted(map(tuple, metrics.batch_id_gaps(log, range_rows=7).collect()))
    assert got == [(1, b) for b in range(30) if b != 2]
    # The list of this gap would not fit in one array.
    far = spark.createDataFrame([(1, 3_000_000_000)], "run_id bigint, batch_id bigint")
    assert metrics.batch_id_gaps(far).limit(3).count() == 3


def test_double_text_is_the_shortest(spark):
    values = [1e23, 2e23, -1e23, 1.5e300, 6.5, 3.0, 1.2345678901234567e19, 1e20, float("nan"), 2.5e-7]
    rows = spark.createDataFrame([(v,) for v in values], "x double").selectExpr(double_text("x") + " AS t").collect()
    assert [r["t"] for r in rows] == [format(Decimal(repr(v)).normalize(), "f") if v == v else "NaN" for v in values]


def test_landing_files_keep_order_and_odd_names(spark, scratch):
    times = [datetime(2025, 3, 30), datetime(2025, 3, 29), None]
    names = ["in/x y%20:1.parquet", "old/x y%20:1.parquet", "ü=1"]
    rows = [(n, r, t) for n, t in zip(names, times) for r in range(25)]
    occ = spark.createDataFrame(rows, "source_file string, file_row bigint, landed_at timestamp_ntz")
    landing = write_landing_files(occ, scratch + "/out", batch_rows=5, batches_per_file=2)
    assert sorted(map(str, spark.read.parquet(landing).collect())) == sorted(map(str, occ.collect()))
    files = spark.read.parquet(landing).selectExpr(
        "source_file", "floor(file_row / 10) AS part", "_metadata.file_path", "unix_seconds(_metadata.file_modification_time) AS t").distinct().collect()
    assert len(files) == len({f["file_path"] for f in files}) == 9
    utc = {n: int(t.replace(tzinfo=timezone.utc).timestamp()) if t else 0 for n, t in zip(names, times)}
    assert all(f["t"] == utc[f["source_file"]] for f in files)


def test_short_landing_files_are_put_together(spark, scratch):
    rows = [(None if n == 7 else f"in/{n}", r, datetime(2025, 3, 1 + n) if n else None) for n in range(20) for r in range(7)]
    occ = spark.createDataFrame(rows + rows[:3], "source_file string, file_row bigint, landed_at timestamp_ntz")
    landing = write_landing_files(occ, scratch + "/out", batch_rows=5, batches_per_file=10, least_files=2)
    assert sorted(map(str, spark.read.parquet(landing).collect())) == sorted(map(str, occ.collect()))
    files = spark.read.parquet(landing).selectExpr("source_file", "floor(file_row / 5) AS batch", "landed_at", "_metadata.file_path AS file",
                                                   "_metadata.file_modification_time AS t").distinct().collect()
    # 40 batches in four files; each batch is whole, and files are in the order of landing.
    assert len({f["file"] for f in files}) == 4 and len(files) == 40
    ends = sorted((f["t"], f["landed_at"]) for f in files if f["landed_at"])
    assert [landed for _, landed in ends] == sorted(landed for _, landed in ends)

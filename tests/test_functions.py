"""Column expressions: integer repair, text hygiene, timestamps, number spelling, WKB."""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from tidewater.functions.geometry import format_number, wkb_series_to_wkt, wkb_to_wkt
from tidewater.functions.stamps import iso_text, parse_iso, parse_iso_strict, quarantine_name
from tidewater.functions.text import decode_utf8, float_text
from tidewater.operators import cleaning


def test_text_integers(spark):
    cases = {
        "3": 3, "3.0": 3, " 7 ": 7, "1e3": 1000, "-1": -1, "+5": 5, "5.": 5,
        "9007199254740993": 9007199254740993, "1.50e1": 15, "0.000": 0,
        "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808,
        "12.5": None, "many": None, "": None, "1d": None, "c. 40": None, "1,200": None,
        "9223372036854775808": None, "1e-30": None, ".5": None, "1E19": None, "1.25e1": None,
        "NaN": None, "Infinity": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = [r[0] for r in cleaning.coerce_integers(df, ["v"]).collect()]
    assert got == list(cases.values()) + [None]


def test_float_integers(spark):
    values = [123.0, -4.0, 6.5, float("nan"), float("inf"), float("-inf"),
              2.0 ** 63, -(2.0 ** 63), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in cleaning.coerce_integers(df, ["v"]).collect()]
    assert got == [123, -4, None, None, None, None, None, -(2 ** 63), None]


def test_strict_integers_raise(spark):
    df = spark.createDataFrame([("12.5",)], "v string")
    with pytest.raises(Exception, match="not a whole number in v"):
        cleaning.coerce_integers(df, ["v"], strict=True).collect()
    ok = spark.createDataFrame([("7",), (None,)], "v string")
    assert [r[0] for r in cleaning.coerce_integers(ok, ["v"], strict=True).collect()] == [7, None]


def test_integer_columns_absent_are_skipped(spark):
    df = spark.createDataFrame([(1.0, "x")], "aphiaid double, other string")
    out = cleaning.coerce_integers(df)
    assert out.columns == ["aphiaid", "other"]
    assert out.collect()[0] == (1, "x")


def test_flatten_newlines_laws(spark):
    df = spark.createDataFrame([("a\r\nb\tc",), ("x\ny",), (None,)], "s string")
    once = cleaning.flatten_newlines(df)
    assert [r[0] for r in once.collect()] == ["a  b\tc", "x y", None]
    twice = cleaning.flatten_newlines(once)
    assert once.collect() == twice.collect()


def test_strip_nul_and_empty(spark):
    df = spark.createDataFrame([("a\x00b",), ("\x00",), ("",), (" ",)], "s string")
    assert [r[0] for r in cleaning.strip_nul(df).collect()] == ["ab", "", "", " "]
    assert [r[0] for r in cleaning.empty_to_null(df).collect()] == ["a\x00b", "\x00", None, " "]
    assert [r[0] for r in cleaning.load_form(df).collect()] == ["ab", None, None, " "]


def test_decode_binary_matches_python(spark):
    rng = random.Random(7)
    samples = [bytes(rng.randrange(256) for _ in range(rng.randrange(12))) for _ in range(300)]
    samples += [b"a\xffb", b"\xe2\x82", b"\xed\xa0\x80z", b"x\xc0\xafy", b"\x00"]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "b binary")
    got = [r[0] for r in df.select(decode_utf8(F.col("b"))).collect()]
    assert got == [s.decode("utf-8", errors="replace") for s in samples]


def test_nan_to_null_keeps_infinity(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (999.0,), (None,)], "d double")
    got = [r[0] for r in cleaning.nan_to_null(df).collect()]
    assert got[0] is None and got[1] == float("inf") and got[2] == 999.0 and got[3] is None


def test_make_text_safe_is_idempotent(spark):
    df = spark.createDataFrame([(bytearray(b"a\x00\xffb"), "x\x00", float("nan"))],
                               "b binary, s string, d double")
    once = cleaning.make_text_safe(df)
    assert once.collect()[0] == ("a�b", "x", None)
    assert cleaning.make_text_safe(once).collect() == once.collect()


def test_timestamps(spark):
    df = spark.createDataFrame([("2025-07-01T10:00:00",), ("2025-07-01T10:00:00.123456",),
                                ("2025-07-01T10:00:00.120000",), ("junk",), (None,)], "t string")
    out = df.select(parse_iso(F.col("t")).alias("ts")).select(
        "ts", iso_text(F.col("ts")).alias("iso"),
        quarantine_name(F.lit(4), F.col("ts")).alias("name")).collect()
    assert [r.iso for r in out] == ["2025-07-01T10:00:00", "2025-07-01T10:00:00.123456",
                                    "2025-07-01T10:00:00.120000", None, None]
    assert out[0].name == "failed_chunk_4_20250701_100000.csv"
    with pytest.raises(Exception, match="unparsable"):
        df.select(parse_iso_strict(F.col("t"))).collect()


def test_float_text_round_trips(spark):
    values = [6.5, 3.0, 1e20, 1e-5, -8.25, 0.1, 123456789012.5, float("nan"), 2.5e-7, 1.0e22]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(float_text("d")).collect()]
    assert got[:3] == ["6.5", "3", "100000000000000000000"]
    assert got[7] == "NaN"
    for text, value in zip(got, values):
        assert "E" not in text and "e" not in text
        if not math.isnan(value):
            assert float(text) == value


FIXTURE_WKB = [
    ("0101000000000000000000F03F0000000000000440", "POINT (1 2.5)"),
    ("00000000013FF00000000000004004000000000000", "POINT (1 2.5)"),
    ("0101000020E6100000000000000000F03F0000000000000440", "POINT (1 2.5)"),
    ("01E9030000000000000000F03F00000000000000400000000000000840", "POINT Z (1 2 3)"),
    ("0101000000000000000000F87F000000000000F87F", "POINT EMPTY"),
    ("01020000000200000000000000000000000000000000000000000000000000F03F000000000000F03F",
     "LINESTRING (0 0, 1 1)"),
    ("0103000000010000000400000000000000000000000000000000000000000000000000F03F000000000000"
     "00000000000000000000000000000000F03F00000000000000000000000000000000",
     "POLYGON ((0 0, 1 0, 0 1, 0 0))"),
    ("0104000000020000000101000000000000000000F03F000000000000004001010000000000000000000840"
     "0000000000001040", "MULTIPOINT ((1 2), (3 4))"),
    ("0107000000010000000101000000000000000000F03F0000000000000040",
     "GEOMETRYCOLLECTION (POINT (1 2))"),
    ("0101000000", None),
    ("0163000000", None),
]


@pytest.mark.parametrize("hexed,wkt", FIXTURE_WKB)
def test_wkb_cases(hexed, wkt):
    assert wkb_to_wkt(bytes.fromhex(hexed)) == wkt


def test_wkb_random_bytes_never_raise():
    rng = random.Random(11)
    for _ in range(3000):
        blob = bytes(rng.randrange(256) for _ in range(rng.randrange(40)))
        result = wkb_to_wkt(blob)
        assert result is None or isinstance(result, str)


def test_wkb_fast_path_equals_decoder():
    rng = random.Random(5)
    import pandas as pd
    blobs = []
    for _ in range(500):
        x, y = rng.uniform(-180, 180), rng.uniform(-90, 90)
        order = rng.choice("<>")
        head = b"\x01" + struct.pack("<I", 1) if order == "<" else b"\x00" + struct.pack(">I", 1)
        blobs.append(head + struct.pack(f"{order}dd", x, y))
    fast = list(wkb_series_to_wkt(pd.Series(blobs)))
    assert fast == [wkb_to_wkt(b) for b in blobs]
    for text, blob in zip(fast, blobs):
        order = "<" if blob[0] == 1 else ">"
        x, y = struct.unpack_from(f"{order}dd", blob, 5)
        assert text == f"POINT ({format_number(x)} {format_number(y)})"


def test_geometry_column_in_spark(spark):
    rows = [(bytearray(bytes.fromhex(h)),) for h, _ in FIXTURE_WKB] + [(None,)]
    df = spark.createDataFrame(rows, "geometry binary")
    got = [r[0] for r in cleaning.geometry_to_wkt(df).collect()]
    assert got == [w for _, w in FIXTURE_WKB] + [None]


def test_numbers_with_huge_exponents_and_line_breaks(spark):
    from tidewater.functions import sqltext
    cases = {"1e2147483647": None, "1e-2147483648": None, "1.5e-2147483648": None, "1e999999999999": None,
             "1e-99999999999999999999": None, "0e99999999999": 0, "5\n": None, "3.0\n": None, "1e0000000000000002": 100,
             "1200e-2": 12, "-9223372036854775808": -9223372036854775808, "9223372036854775808": None, " 7 ": 7}
    rows = spark.createDataFrame([(x,) for x in cases], "x string").selectExpr("x", f"{sqltext.text_to_whole('x')} AS n")
    assert {r["x"]: r["n"] for r in rows.collect()} == cases


def test_timestamp_with_a_line_break_is_not_iso(spark):
    from tidewater.functions.stamps import parse_iso
    rows = spark.createDataFrame([("2025-07-01T10:00:00\n",), ("2025-07-01T10:00:00",)], "x string")
    assert [r[0] is None for r in rows.select(parse_iso(F.col("x"))).collect()] == [True, False]

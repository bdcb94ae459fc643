"""WKB geometry to WKT text, as an Arrow-batched pandas UDF.

Spark has no built-in that writes WKT, so this is the one Python step of the
cleaning. The decoder follows the OGC Simple Features binary encoding: seven
geometry types (point, linestring, polygon and their multi forms, and
collections), both byte orders, ISO and EWKB dimension codes (Z, M, ZM) and an
EWKB SRID, which is skipped. Counts are checked against the buffer: bytes that
are truncated, carry an unknown type or leave bytes unread give NULL rather
than an error, so the row survives. Plain 2-D points, by far the most common
value, are decoded with NumPy a whole batch at a time.

WKT spelling: ``POINT (1 2.5)``, ``POINT Z (1 2 3)``, ``POINT EMPTY`` (a point
whose coordinates are NaN), ``MULTIPOINT ((1 2), (3 4))``; numbers use the
shortest decimal that reads back to the same double, in plain notation,
without a trailing ``.0``.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_NAMES = {
    1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT",
    5: "MULTILINESTRING", 6: "MULTIPOLYGON", 7: "GEOMETRYCOLLECTION",
}
_EWKB_Z, _EWKB_M, _EWKB_SRID = 0x80000000, 0x40000000, 0x20000000
_MAX_DEPTH = 32


class _Invalid(Exception):
    pass


def format_number(value: float) -> str:
    """Shortest round-trip decimal in plain notation, no trailing '.0'."""
    text = repr(float(value))
    if "e" in text or "n" in text:
        if value != value:
            return "NaN"
        if value in (float("inf"), float("-inf")):
            return "Infinity" if value > 0 else "-Infinity"
        text = np.format_float_positional(value, unique=True, trim="-")
        return text
    if text.endswith(".0"):
        return text[:-2]
    return text


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def take(self, fmt: str) -> tuple:
        size = struct.calcsize(fmt)
        if self.pos + size > len(self.buf):
            raise _Invalid("truncated")
        out = struct.unpack_from(fmt, self.buf, self.pos)
        self.pos += size
        return out


def _coords_text(values: tuple) -> str:
    return " ".join(format_number(v) for v in values)


def _read_points(reader: _Reader, order: str, count: int, ndims: int) -> list[tuple]:
    if count < 0 or reader.pos + count * ndims * 8 > len(reader.buf):
        raise _Invalid("count beyond buffer")
    flat = reader.take(f"{order}{count * ndims}d")
    return [flat[i:i + ndims] for i in range(0, len(flat), ndims)]


def _read_geometry(reader: _Reader, depth: int = 0) -> tuple[int, str, str]:
    """Return (type code, dimension tag, body text) of the next geometry."""
    if depth > _MAX_DEPTH:
        raise _Invalid("nesting too deep")
    (byte_order,) = reader.take("B")
    if byte_order not in (0, 1):
        raise _Invalid("bad byte order")
    order = "<" if byte_order == 1 else ">"
    (code,) = reader.take(f"{order}I")
    has_z = bool(code & _EWKB_Z)
    has_m = bool(code & _EWKB_M)
    if code & _EWKB_SRID:
        reader.take(f"{order}I")
    code &= 0x0FFFFFFF
    base, dim_code = code % 1000, code // 1000
    if dim_code == 1:
        has_z = True
    elif dim_code == 2:
        has_m = True
    elif dim_code == 3:
        has_z = has_m = True
    elif dim_code != 0:
        raise _Invalid("bad dimension code")
    if base not in _TYPE_NAMES:
        raise _Invalid("unknown geometry type")
    ndims = 2 + has_z + has_m
    tag = "ZM" if has_z and has_m else "Z" if has_z else "M" if has_m else ""

    if base == 1:
        (point,) = _read_points(reader, order, 1, ndims)
        if all(v != v for v in point):
            return base, tag, "EMPTY"
        return base, tag, f"({_coords_text(point)})"
    if base == 2:
        (count,) = reader.take(f"{order}I")
        points = _read_points(reader, order, count, ndims)
        return base, tag, _sequence_text(points)
    if base == 3:
        (rings,) = reader.take(f"{order}I")
        if rings * 4 > len(reader.buf) - reader.pos:
            raise _Invalid("count beyond buffer")
        parts = []
        for _ in range(rings):
            (count,) = reader.take(f"{order}I")
            parts.append(_sequence_text(_read_points(reader, order, count, ndims)))
        return base, tag, "(" + ", ".join(parts) + ")" if parts else "EMPTY"
    (count,) = reader.take(f"{order}I")
    if count * 5 > len(reader.buf) - reader.pos:
        raise _Invalid("count beyond buffer")
    members = [_read_geometry(reader, depth + 1) for _ in range(count)]
    if not members:
        return base, tag, "EMPTY"
    if base == 7:
        body = ", ".join(_wkt(*member) for member in members)
    else:
        expected = base - 3
        if any(member[0] != expected for member in members):
            raise _Invalid("wrong member type")
        body = ", ".join(member[2] for member in members)
    return base, tag, f"({body})"


def _sequence_text(points: list[tuple]) -> str:
    if not points:
        return "EMPTY"
    return "(" + ", ".join(_coords_text(p) for p in points) + ")"


def _wkt(base: int, tag: str, body: str) -> str:
    name = _TYPE_NAMES[base]
    return f"{name} {tag} {body}" if tag else f"{name} {body}"


def wkb_to_wkt(data: bytes | None) -> str | None:
    """Decode one WKB value; NULL for NULL or undecodable input."""
    if data is None:
        return None
    buf = bytes(data)
    reader = _Reader(buf)
    try:
        geometry = _read_geometry(reader)
    except (_Invalid, struct.error):
        return None
    if reader.pos != len(buf):
        return None
    return _wkt(*geometry)


_LE_POINT = b"\x01\x01\x00\x00\x00"
_BE_POINT = b"\x00\x00\x00\x00\x01"


def wkb_series_to_wkt(values: pd.Series) -> pd.Series:
    """Vectorized decode of a batch: NumPy for 21-byte 2-D points, the decoder otherwise."""
    out = np.full(len(values), None, dtype=object)
    raw = values.to_numpy(dtype=object)
    simple_le, simple_be, others = [], [], []
    for i, value in enumerate(raw):
        if value is None:
            continue
        if len(value) == 21:
            head = bytes(value[:5])
            if head == _LE_POINT:
                simple_le.append(i)
                continue
            if head == _BE_POINT:
                simple_be.append(i)
                continue
        others.append(i)
    for index, dtype in ((simple_le, "<f8"), (simple_be, ">f8")):
        if not index:
            continue
        block = np.frombuffer(b"".join(bytes(raw[i]) for i in index), dtype=np.uint8)
        coords = block.reshape(len(index), 21)[:, 5:].copy().view(dtype).reshape(len(index), 2)
        for row, (x, y) in zip(index, coords.tolist()):
            if x != x and y != y:
                out[row] = "POINT EMPTY"
            else:
                out[row] = f"POINT ({format_number(x)} {format_number(y)})"
    for i in others:
        out[i] = wkb_to_wkt(raw[i])
    return pd.Series(out, index=values.index, dtype=object)


@F.pandas_udf(T.StringType())
def _wkb_to_wkt_udf(values: pd.Series) -> pd.Series:
    return wkb_series_to_wkt(values)


def geometry_wkt(col: Column) -> Column:
    """Column expression: WKB bytes to WKT text (NULL when undecodable)."""
    return _wkb_to_wkt_udf(col)


def _ship_by_value() -> None:
    # Executors need not have this package installed: the decoder travels with the UDF.
    try:
        from pyspark import cloudpickle
        import sys
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()

"""WKB encoded here from generated geometries decodes to the matching WKT."""

from __future__ import annotations

import re
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.geometry import wkb_to_wkt

_coord = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


def _header(order: str, code: int, z: bool, srid: int | None) -> bytes:
    flags = code | (0x80000000 if z else 0) | (0x20000000 if srid is not None else 0)
    out = (b"\x01" if order == "<" else b"\x00") + struct.pack(f"{order}I", flags)
    return out + (struct.pack(f"{order}I", srid) if srid is not None else b"")


def _points(order, pts):
    return b"".join(struct.pack(f"{order}{len(p)}d", *p) for p in pts)


def _text(pts):
    return "(" + ", ".join(" ".join(repr(v) for v in p) for p in pts) + ")"


@st.composite
def geometries(draw, depth=0):
    order = draw(st.sampled_from("<>"))
    z = draw(st.booleans())
    dims = 3 if z else 2
    srid = draw(st.one_of(st.none(), st.integers(0, 2 ** 31))) if depth == 0 else None
    point = st.tuples(*[_coord] * dims)
    kind = draw(st.sampled_from([1, 2, 3, 4, 7] if depth == 0 else [1, 2]))
    tag = " Z" if z else ""
    if kind == 1:
        p = draw(point)
        return _header(order, 1, z, srid) + _points(order, [p]), ("POINT", tag, _text([p])[1:-1])
    if kind == 2:
        pts = draw(st.lists(point, min_size=1, max_size=5))
        wkb = _header(order, 2, z, srid) + struct.pack(f"{order}I", len(pts)) + _points(order, pts)
        return wkb, ("LINESTRING", tag, _text(pts)[1:-1])
    if kind == 3:
        rings = draw(st.lists(st.lists(point, min_size=1, max_size=4), min_size=1, max_size=3))
        body = b"".join(struct.pack(f"{order}I", len(r)) + _points(order, r) for r in rings)
        wkb = _header(order, 3, z, srid) + struct.pack(f"{order}I", len(rings)) + body
        return wkb, ("POLYGON", tag, ", ".join(_text(r) for r in rings))
    if kind == 4:
        pts = draw(st.lists(point, min_size=1, max_size=4))
        members = b"".join(_header(order, 1, z, None) + _points(order, [p]) for p in pts)
        wkb = _header(order, 4, z, srid) + struct.pack(f"{order}I", len(pts)) + members
        return wkb, ("MULTIPOINT", tag, ", ".join(_text([p]) for p in pts))
    parts = draw(st.lists(geometries(depth=1), min_size=1, max_size=3))
    wkb = _header(order, 7, False, srid) + struct.pack(f"{order}I", len(parts)) \
        + b"".join(p[0] for p in parts)
    return wkb, ("GEOMETRYCOLLECTION", "", ", ".join(f"{n}{t} ({b})" for _, (n, t, b) in parts))


def _numbers(text: str) -> list[float]:
    cleaned = text
    for ch in "(),":
        cleaned = cleaned.replace(ch, " ")
    return [float(tok) for tok in cleaned.split() if tok[0] in "-0123456789"]


@settings(max_examples=300, deadline=None)
@given(geometries())
def test_decoded_wkt_matches_generated_geometry(case):
    wkb, (name, tag, body) = case
    got = wkb_to_wkt(wkb)
    assert got is not None
    assert got.startswith(f"{name}{tag} (")
    assert _numbers(got) == _numbers(body)
    assert ".0 " not in got + " " and ".0," not in got and ".0)" not in got
    assert re.search(r"[0-9][eE][-+]?[0-9]", got) is None


@settings(max_examples=200, deadline=None)
@given(geometries(), st.integers(min_value=1, max_value=8))
def test_truncated_or_padded_bytes_are_rejected(case, cut):
    wkb, _ = case
    assert wkb_to_wkt(wkb[:-cut]) is None
    assert wkb_to_wkt(wkb + b"\x00" * cut) is None

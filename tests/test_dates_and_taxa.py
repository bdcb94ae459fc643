"""Dates and taxon ids of occurrence records against plain versions over the test tables, and on rows made here."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from tidewater import jobs
from tidewater.operators import dates, taxa

SIDE = re.compile(r"([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(T.*)?)?)?", re.S)


def span(year, month, day):
    try:
        month, day = (month, day) if month is not None else (None, None)
        first = dt.date(year, 1 if month is None else month, 1 if day is None else day)
    except (ValueError, OverflowError):
        return None
    if month is None:
        return first, dt.date(year, 12, 31)
    return first, first.replace(day=calendar.monthrange(year, month)[1]) if day is None else first


def plain_dates(event, year, month, day):
    sides = [SIDE.fullmatch(x) for x in event.strip().split("/")] if event is not None else [None]
    spans = [span(*(int(x) if x else None for x in m.groups()[:3])) if m else None for m in sides]
    if len(spans) <= 2 and all(spans) and spans[0][0] <= spans[-1][1]:
        return spans[0][0], spans[-1][1], "eventDate"
    own = span(year, month, day) if year is not None else None
    return (*own, "parts") if own else (None, None, "none")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dates_match_a_plain_version(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    whole = jobs.coerce_integers(spark, tables).select("source_file", "file_row", "eventDate", "year", "month", "day").collect()
    want = {(r.source_file, r.file_row): plain_dates(*r[2:]) for r in whole}
    got = {(r.source_file, r.file_row): tuple(r)[3:] for r in jobs.occurrence_dates(spark, tables).collect()}
    assert len(want) > 100 and {x[2] for x in want.values()} >= {"eventDate", "parts"}
    assert {k: (got.get(k), w) for k, w in want.items() if got.get(k) != w} == {} and len(got) == len(want)


def test_odd_dates(spark):
    events = ["2019", " 2020-02 ", "2019/2020-02", "2020-02-30", "2020-05-01T23:59-10:00/2020-05-02T00:10Z", "2020-05/2020-04", "2020-05/2020", "0000", "2020-1-1",
              "2019/2020/2021", "", None, " 2001-02-03\n", "2020-05-01 12:00", "9999-12-31", "2020/", "2020-13"]
    parts = [(None, None, None), ("2018", 2.0, None), ("2018.0", None, 5), ("0", 1.0, 1), ("12345", None, None), ("2019", 2.0, 29), ("2019", 6.5, 3), ("7", 1.0, 31)]
    rows = [("f", i, None, e, *p) for i, (e, p) in enumerate((e, p) for e in events for p in parts)]
    df = spark.createDataFrame(rows + rows[:9], "source_file string, file_row bigint, id string, eventDate string, year string, month double, day int")
    got = {r.file_row: tuple(r)[3:] for r in dates.occurrence_dates(df).collect()}
    number = lambda x: None if x is None or float(x) % 1 else int(float(x))
    assert got == {i: plain_dates(e, *map(number, p)) for _, i, _, e, *p in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taxon_ids_match_a_plain_version(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = taxa.coerce_integers(jobs.upsert_occurrences_by_id(spark, tables), ["aphiaid"]).select("id", "dataset_id", "scientificName", "aphiaid").collect()
    key = lambda name: " ".join((name or "").lower().split())
    ids = defaultdict(set)
    for r in rows:
        if r.aphiaid is not None and key(r.scientificName):
            ids[key(r.scientificName)].add(r.aphiaid)
    want = {r.id: (r.dataset_id, r.scientificName, next(iter(found)) if len(found) == 1 else None, sorted(found))
            for r in rows if r.aphiaid is None for found in [ids.get(key(r.scientificName), set())]}
    assert want and {r.id: tuple(r)[1:] for r in jobs.restore_taxon_ids(spark, tables).collect()} == want

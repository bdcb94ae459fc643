"""Isolated records against the distances between all pairs of a taxon's records."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.cleaning import coerce_integers
from tidewater.operators.dedupe import latest_version_per_key
from tidewater.operators.isolation import isolated_records
from tidewater.schema import OCCURRENCE_SCHEMA


def every_pair(occ, distance_km):
    taxa = defaultdict(list)
    for r in coerce_integers(latest_version_per_key(occ), ["aphiaid"]).select("id", "aphiaid", "decimalLatitude", "decimalLongitude", "absence").collect():
        if r.aphiaid is not None and not r.absence and abs(r.decimalLatitude or 0) <= 90 and abs(r.decimalLongitude or 0) <= 180 and None not in r[2:4]:
            taxa[r.aphiaid].append(r)
    found = {}
    for rows in taxa.values():
        lat, lon = np.radians([[r.decimalLatitude for r in rows], [r.decimalLongitude for r in rows]])
        for k, r in enumerate(rows):
            half = np.sin((lat - lat[k]) / 2) ** 2 + np.cos(lat) * np.cos(lat[k]) * np.sin((lon - lon[k]) / 2) ** 2
            km = np.delete(2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1))), k)
            if len(km) and km.min() > distance_km:
                found[r.id] = km.min()
    return found


def check(occ, distance_km):
    got = isolated_records(occ, distance_km).collect()
    expected = every_pair(occ, distance_km)
    assert len(got) == len(expected) and {r.id: r.nearest_km for r in got} == pytest.approx(expected, abs=0.01)
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    check(spark.read.parquet(f"{data_root}/{folder}/occurrence.parquet"), 1000.0)


def test_poles_the_date_line_and_repeated_places(spark):
    rng = random.Random(4)
    rows = [(f"r{k}", float(rng.randint(1, 12)), rng.uniform(-90, 90), rng.uniform(-180, 180), None) for k in range(150)]
    rows += [("pole a", 50.0, 90.0, 10.0, None), ("pole b", 50.0, 90.0, -170.0, None), ("line a", 51.0, 0.0, 179.9, None), ("line b", 51.0, 0.0, -179.9, False),
             ("far a", 52.0, 10.0, 20.0, None), ("far b", 52.0, -10.0, -160.0, None), ("only", 53.0, 0.0, 0.0, None), ("not found", 53.0, 60.0, 0.0, True),
             ("nan", 52.0, float("nan"), 0.0, None), ("no id", None, 1.0, 1.0, None), ("off", 52.0, 999.0, 0.0, None), ("same a", 54.0, 5.0, 5.0, None),
             ("same b", 54.0, 5.0, 5.0, None), ("apart", 54.0, 50.0, 5.0, None)]
    given = ["id", "aphiaid", "decimalLatitude", "decimalLongitude", "absence"]
    occ = spark.createDataFrame(rows, "id string, aphiaid double, decimalLatitude double, decimalLongitude double, absence boolean").select(
        *given, *(F.lit(None).cast(f.dataType).alias(f.name) for f in OCCURRENCE_SCHEMA if f.name not in given))
    for distance_km in (300.0, 1000.0, 5000.0):
        found = check(occ, distance_km)
        assert {"far a", "far b"} <= set(found) and not {"pole a", "line a", "only", "same a"} & set(found)
    assert isolated_records(occ.limit(0)).count() == 0

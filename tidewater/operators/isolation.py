"""Records that lie far from every other record of their taxon."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cleaning import coerce_integers
from tidewater.operators.dedupe import VERSION_ORDER, latest_version_per_key
from tidewater.session import checkpoint_root

EARTH_KM = 6371.0


def _norm(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _km(a: str, b: str) -> Column:
    """Distance over the sphere between the unit vectors in the structs ``a`` and ``b``, exact for near and for opposite points."""
    both = [(F.col(f"{a}.{k}"), F.col(f"{b}.{k}")) for k in "xyz"]
    return 2 * EARTH_KM * F.atan2(_norm([p - q for p, q in both]), _norm([p + q for p, q in both]))


def isolated_records(occ: DataFrame, distance_km: float = 1000.0) -> DataFrame:
    """Current records with ``nearest_km``, the distance to the nearest other record of their taxon, where that is above ``distance_km``.

    Records without a taxon id or with coordinates that are missing or out of
    range don't count, nor do those that say that a taxon is absent. A taxon's only
    record has no other to be far from and doesn't appear.

    Space is cut into cubes so small that two records in one of them are near
    each other. So only records alone in their cube can be isolated, and a taxon
    has few cubes however many records it has. One record of each cube bounds the
    distance from above; what is still isolated then looks into those cubes that
    may hold a nearer record. The work grows with the square of a taxon's cubes,
    of which there are at most a few thousand at the default distance.
    """
    checkpoint_root(occ.sparkSession)
    limit = 2 * math.sin(min(distance_km / EARTH_KM, math.pi) / 2)
    side = max(limit, 1e-6) / math.sqrt(3) * 0.999
    latest = coerce_integers(latest_version_per_key(
        occ.select("id", *VERSION_ORDER, "dataset_id", "aphiaid", "decimalLatitude", "decimalLongitude", "absence")), ["aphiaid"])
    lat, lon = F.radians("decimalLatitude"), F.radians("decimalLongitude")
    located = (latest.where("aphiaid IS NOT NULL AND decimalLatitude BETWEEN -90 AND 90 AND decimalLongitude BETWEEN -180 AND 180 AND absence IS NOT TRUE")
               .select("id", "dataset_id", "aphiaid", "decimalLatitude", "decimalLongitude",
                       F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")).alias("at"))
               .withColumn("cube", F.struct(*(F.floor(F.col(f"at.{k}") / side).alias(k) for k in "xyz"))).checkpoint())
    cubes = (located.groupBy("aphiaid", "cube").agg(F.count("*").alias("n"), F.min(F.struct("id", "dataset_id", "decimalLatitude", "decimalLongitude", "at")).alias("one"))
             .checkpoint())

    alone = cubes.where("n = 1").select("aphiaid", F.col("cube").alias("own"), "one.*")
    others = cubes.select("aphiaid", "cube", "n", F.col("one.at").alias("there"))
    bounded = (alone.join(others, "aphiaid").where("own <> cube").groupBy("id").agg(F.min(_km("at", "there")).alias("most_km"))
               .where(F.col("most_km") > distance_km).join(alone, "id").checkpoint())

    centre = [F.col(f"at.{k}") - (F.col(f"cube.{k}") + 0.5) * side for k in "xyz"]
    reach = 2 * F.sin(F.col("most_km") / (2 * EARTH_KM)) + side * math.sqrt(3) / 2 + 1e-9
    looked_into = bounded.join(others.where("n > 1"), "aphiaid").where(_norm(centre) <= reach).select("id", "aphiaid", "cube", "at")
    nearer = (looked_into.join(located.select("aphiaid", "cube", F.col("at").alias("there")).distinct(), ["aphiaid", "cube"])
              .groupBy("id").agg(F.min(_km("at", "there")).alias("least_km")))
    return (bounded.join(nearer, "id", "left").withColumn("nearest_km", F.least("most_km", "least_km")).where(F.col("nearest_km") > distance_km)
            .select("id", "dataset_id", "aphiaid", "decimalLatitude", "decimalLongitude", "nearest_km"))

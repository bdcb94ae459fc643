"""Taxon ids of records that lack one, from other records with the same scientific name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cleaning import coerce_integers
from tidewater.operators.dedupe import VERSION_ORDER, latest_version_per_key


def name_key(name: str) -> Column:
    """A scientific name in lower case with single spaces; NULL if it is blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " ")), F.lit(""))


def restore_taxon_ids(occ: DataFrame) -> DataFrame:
    """For each record whose current version has no taxon id, the ids that other records have for its name.

    ``candidate_ids`` is in ascending order, and empty for an unknown or blank
    name. ``restored_id`` is the only candidate, NULL if there are none or
    several. Ids are made distinct for each name before names meet records, so a
    very common name adds one row to the join.
    """
    latest = coerce_integers(latest_version_per_key(occ.select("id", *VERSION_ORDER, "dataset_id", "scientificName", "aphiaid")), ["aphiaid"]) \
        .select("id", "dataset_id", "scientificName", "aphiaid", name_key("scientificName").alias("name"))
    known = (latest.where("aphiaid IS NOT NULL AND name IS NOT NULL").groupBy("name")
             .agg(F.array_sort(F.collect_set("aphiaid")).alias("known_ids")))
    ids = F.coalesce("known_ids", F.array().cast("array<bigint>"))
    return (latest.where("aphiaid IS NULL").join(known, "name", "left")
            .select("id", "dataset_id", "scientificName", F.when(F.size(ids) == 1, F.get(ids, F.lit(0))).alias("restored_id"), ids.alias("candidate_ids")))

"""Connected components of a link table, as joins and aggregates over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``links`` (``a``, ``b``: bigint).

    Alternates two star steps: each node hands its larger neighbours, then its
    smaller ones, to the smallest node that it knows. The links end as stars
    around the roots, after rounds that grow with the logarithm of the longest
    chain. Each round is checkpointed, so no lineage builds up and a lost
    executor costs one round. Links with a null end and links of a node to
    itself are ignored; an empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())

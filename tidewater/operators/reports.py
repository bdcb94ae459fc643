"""Reports on what the landing data holds that the load lets through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cleaning import coerce_integers, coordinates_present
from tidewater.operators.dedupe import VERSION_ORDER, latest_version_per_key


def out_of_range() -> Column:
    """Whether the coordinates of a located record lie beyond WGS84."""
    return ~F.col("decimalLatitude").between(-90, 90) | ~F.col("decimalLongitude").between(-180, 180)


def at_zero() -> Column:
    """Whether the coordinates are the (0, 0) placeholder."""
    return (F.col("decimalLatitude") == 0) & (F.col("decimalLongitude") == 0)


def located_records(occ: DataFrame) -> DataFrame:
    """Records with both coordinates, with flags for values beyond WGS84 and for the (0, 0) placeholder."""
    return (occ.where(coordinates_present(occ))
            .select("dataset_id", "source_file", "file_row", "decimalLatitude", "decimalLongitude",
                    out_of_range().alias("out_of_range"), at_zero().alias("at_zero")))


def flagged_records(located: DataFrame) -> DataFrame:
    """The flagged records themselves, in order of dataset, file and row."""
    return located.where("out_of_range OR at_zero").orderBy("dataset_id", "source_file", "file_row")


def coordinate_range_report(located: DataFrame) -> DataFrame:
    """Per dataset: located records, those out of range, those at (0, 0), and the share of both."""
    per = located.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows_located"), F.count_if("out_of_range").alias("rows_out_of_range"),
        F.count_if("at_zero").alias("rows_at_zero"))
    return per.withColumn("flagged_share", (F.col("rows_out_of_range") + F.col("rows_at_zero"))
                          / F.col("rows_located"))


def landing_freshness(occ: DataFrame) -> DataFrame:
    """Per landing file: seconds from the latest change among its records to its landing."""
    return (occ.groupBy("source_file")
            .agg(F.max("landed_at").alias("landed_at"), F.max("modified").alias("latest_modified"))
            .withColumn("delay_seconds", F.expr(
                "CAST(CAST(CAST(landed_at - latest_modified AS INTERVAL SECOND) AS DECIMAL(18, 6)) AS DOUBLE)")))


def taxon_richness_grid(occ: DataFrame) -> DataFrame:
    """Records and distinct taxa per one-degree cell, from the current version of each record.

    A cell is named by its south-west corner. The north pole belongs to the cell
    below it, and longitude 180 is the meridian -180. Records of an absence and
    coordinates beyond WGS84 don't count.
    """
    latest = latest_version_per_key(occ.select(
        "id", *VERSION_ORDER, "decimalLatitude", "decimalLongitude", "aphiaid", "absence"))
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    present = latest.where(lat.between(-90, 90) & lon.between(-180, 180)
                           & ~F.coalesce(F.col("absence"), F.lit(False)))
    return (coerce_integers(present, ["aphiaid"])
            .groupBy(F.least(F.floor(lat), F.lit(89)).cast("int").alias("cell_latitude"),
                     F.when(lon == 180, -180).otherwise(F.floor(lon)).cast("int").alias("cell_longitude"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("aphiaid").alias("taxa")))

"""An analysis-ready dataset kept up to date while landing files arrive.

Every record that arrives is judged on its own: is it located, identified and
dated? The verdict travels with the record into a table that keeps the current
version of each id. The dataset is the part of that table without faults, and
the records set aside are the rest, so an id is always in exactly one of them.
A correction that makes a record unusable replaces the usable version and so
withdraws it; a later correction can bring it back.

Merging a record twice changes nothing, so a micro-batch that Spark replays
after a stop, or a file that is delivered again, leaves the dataset as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning, dates, reports
from tidewater.operators.dedupe import VERSION_ORDER
from tidewater.schema import OCCURRENCE_SCHEMA
from tidewater.sinks import merge
from tidewater.streaming.incremental import occurrence_stream

COLUMNS = ("id", "dataset_id", "aphiaid", "scientificName", "decimalLatitude", "decimalLongitude",
           "minimumDepthInMeters", "start_date", "end_date", "individualCount", "basisOfRecord", "absence")
_DATE_PARTS = ("eventDate", "year", "month", "day")
_READ = tuple(dict.fromkeys([c for c in COLUMNS if c not in ("start_date", "end_date")] + [*_DATE_PARTS, *VERSION_ORDER]))


def judged_records(occ: DataFrame) -> DataFrame:
    """Each row of ``occ`` with repaired numbers, its dates and ``faults``: every reason why it can't be used.

    The reasons are ``not_located``, ``out_of_range``, ``at_zero``, ``no_taxon``
    and ``no_date``. Text stays as it is, as versions are compared by it.
    """
    located = cleaning.coordinates_present(occ)
    rows = occ.select(*_READ, located.alias("__located"))
    rows = dates.with_dates(cleaning.coerce_integers(rows))
    faults = {"not_located": ~F.col("__located"), "out_of_range": F.col("__located") & reports.out_of_range(),
              "at_zero": F.col("__located") & reports.at_zero(), "no_taxon": F.col("aphiaid").isNull(),
              "no_date": F.col("start_date").isNull()}
    found = F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()]))
    return rows.withColumn("faults", found).drop("__located", "date_source", *_DATE_PARTS)


@dataclass(frozen=True)
class ResearchDataset:
    """The dataset below ``folder``, which holds its records and the progress of its stream."""

    spark: SparkSession
    folder: str

    def merge(self, occ: DataFrame) -> None:
        """Take in landing rows: newer versions replace older ones, older ones change nothing."""
        judged = judged_records(occ).persist()
        try:
            merge.add_by_key(occ.sparkSession, judged, f"{self.folder}/records")
        finally:
            judged.unpersist()

    def _records(self) -> DataFrame:
        held = merge.current(self.spark, f"{self.folder}/records")
        if held is None:
            held = judged_records(self.spark.createDataFrame([], OCCURRENCE_SCHEMA))
        return held

    def usable(self) -> DataFrame:
        """One row per record whose current version is located, identified and dated."""
        return cleaning.flatten_newlines(self._records().where(F.size("faults") == 0).select(*COLUMNS))

    def set_aside(self) -> DataFrame:
        """One row per record whose current version can't be used, with all its ``faults`` and where it came from."""
        return self._records().where(F.size("faults") > 0).select(*COLUMNS, "faults", *VERSION_ORDER)

    def follow(self, landing_dir: str, max_files_per_trigger: int = 8, trigger: dict | None = None) -> ResearchDataset:
        """Take in the files of ``landing_dir`` that no earlier call has, as a stream.

        Progress is kept in a checkpoint below ``folder``. By default this ends once
        all files are read; ``trigger``, e.g. ``{"processingTime": "1 minute"}``,
        keeps it running.
        """
        query = (occurrence_stream(self.spark, landing_dir, max_files_per_trigger).select(*_READ)
                 .writeStream.foreachBatch(lambda rows, _: self.merge(rows))
                 .option("checkpointLocation", f"{self.folder}/checkpoint")
                 .trigger(**(trigger or {"availableNow": True})).start())
        query.awaitTermination()
        return self

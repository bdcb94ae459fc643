"""ISO timestamps of the metrics log and the names derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-ddTHH:mm:ss' with an optional fraction of up to six digits, no zone.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_iso(col: Column) -> Column:
    """ISO text to timestamp_ntz; NULL for NULL or for text that is not ISO."""
    return F.when(col.rlike(ISO_PATTERN), col.try_cast("timestamp_ntz"))


def parse_iso_strict(col: Column, what: str = "timestamp") -> Column:
    """Like :func:`parse_iso`, but text that does not parse fails the job."""
    parsed = parse_iso(col)
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), col)).cast("timestamp_ntz"))


def iso_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', plus '.' and six digits when the microseconds are not 0."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def quarantine_name(batch_id: Column, ts: Column) -> Column:
    """File name of a quarantined batch: failed_chunk_<batch>_<yyyyMMdd_HHmmss>.csv."""
    return F.concat(F.lit("failed_chunk_"), batch_id.cast("string"), F.lit("_"),
                    F.date_format(ts, "yyyyMMdd_HHmmss"), F.lit(".csv"))

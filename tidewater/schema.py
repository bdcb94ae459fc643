"""Column lists and fixed schemas of the occurrence landing data and the metrics log."""

from __future__ import annotations

from pyspark.sql import types as T

# Coordinate columns a record must carry to be loadable.
REQUIRED_COLUMNS = ("decimalLatitude", "decimalLongitude")

# Occurrence columns that hold whole numbers (taxon and lineage ids, date parts, counts)
# and are repaired into nullable 64-bit integers.
INTEGER_COLUMNS = (
    "aphiaid", "classid", "familyid", "genusid", "infraorderid",
    "kingdomid", "orderid", "phylumid", "speciesid", "subclassid",
    "subfamilyid", "suborderid", "subphylumid", "subsectionid",
    "superclassid", "superfamilyid", "superorderid", "year", "day", "month",
    "individualCount",
)

# Column holding WKB geometry that is rewritten as WKT text.
GEOMETRY_COLUMN = "geometry"

# Rows-per-batch and sparse-column cut used when no other value is given.
DEFAULT_BATCH_ROWS = 10_000
DEFAULT_NULL_THRESHOLD = 0.95

OCCURRENCE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("occurrenceID", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("file_row", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("modified", T.TimestampNTZType()),
    T.StructField("decimalLatitude", T.DoubleType()),
    T.StructField("decimalLongitude", T.DoubleType()),
    T.StructField("coordinateUncertaintyInMeters", T.DoubleType()),
    T.StructField("geometry", T.BinaryType()),
    T.StructField("scientificName", T.StringType()),
    T.StructField("scientificNameAuthorship", T.StringType()),
    T.StructField("aphiaid", T.DoubleType()),
    T.StructField("kingdomid", T.DoubleType()),
    T.StructField("phylumid", T.DoubleType()),
    T.StructField("subphylumid", T.DoubleType()),
    T.StructField("superclassid", T.DoubleType()),
    T.StructField("classid", T.DoubleType()),
    T.StructField("subclassid", T.DoubleType()),
    T.StructField("superorderid", T.DoubleType()),
    T.StructField("orderid", T.DoubleType()),
    T.StructField("suborderid", T.DoubleType()),
    T.StructField("infraorderid", T.DoubleType()),
    T.StructField("superfamilyid", T.DoubleType()),
    T.StructField("familyid", T.DoubleType()),
    T.StructField("subfamilyid", T.DoubleType()),
    T.StructField("genusid", T.DoubleType()),
    T.StructField("subsectionid", T.DoubleType()),
    T.StructField("speciesid", T.DoubleType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.DoubleType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("eventDate", T.StringType()),
    T.StructField("individualCount", T.StringType()),
    T.StructField("basisOfRecord", T.StringType()),
    T.StructField("recordedBy", T.StringType()),
    T.StructField("minimumDepthInMeters", T.DoubleType()),
    T.StructField("occurrenceRemarks", T.StringType()),
    T.StructField("flags", T.ArrayType(T.StringType())),
    T.StructField("absence", T.BooleanType()),
    T.StructField("sex", T.StringType()),
    T.StructField("lifeStage", T.StringType()),
    T.StructField("verbatim", T.BinaryType()),
])

# The per-batch metrics log: the seven measured columns, then run, batch, outcome and
# an append sequence number.
METRICS_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("processing_time", T.DoubleType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("rows_per_second", T.DoubleType()),
    T.StructField("cpu_usage", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("memory_mb", T.DoubleType()),
])

# Batch outcomes recorded in the metrics log and the accounting report.
STATUS_LOADED = "loaded"
STATUS_FAILED = "failed"
STATUS_MISALIGNED = "misaligned"
STATUS_EMPTY = "empty"


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))

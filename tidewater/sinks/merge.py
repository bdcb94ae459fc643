"""Merging records into a Parquet target by key, one current version per key.

Parquet has no in-place update, so a target is cut into parts by a hash of the
key, and a merge writes anew only the parts that receive rows. A small table of
parts, written last, names the folder of every part: readers see a merge as a
whole or not at all, and a merge that was cut off leaves the target as it was.
The choice of version is an associative maximum (see
``operators.dedupe.latest_version_per_key``), so merging in any order, in
several passes or twice gives the same target.

Rows that arrive in many small portions can wait beside the parts
(:func:`add_by_key`) until they outnumber the merged ones. So the rows written
in all grow with those that arrive, and not with their number times the target.

Folders of earlier versions stay, so that running readers can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedupe import VERSION_ORDER, upsert_by_key
from tidewater.sinks.files import exists
from tidewater.sources.landing import _hadoop_path

_VERSION = "parts-"
_WAITING = "waiting-"
#: A target is cut into more parts once they hold twice as many rows on average.
ROWS_PER_PART = 2_000_000


def _version_folders(spark: SparkSession, target: str) -> dict[str, bool]:
    """The tables of parts of ``target``, oldest first, and whether each is complete."""
    if not exists(spark, target):
        return {}
    hpath, fs = _hadoop_path(spark, target)
    found = {s.getPath().getName(): fs.exists(s.getPath().suffix("/_SUCCESS"))
             for s in fs.listStatus(hpath) if s.getPath().getName().startswith(_VERSION)}
    return dict(sorted(found.items()))


def versions(spark: SparkSession, target: str) -> list[str]:
    """Complete versions of ``target``, oldest first."""
    return [name for name, complete in _version_folders(spark, target).items() if complete]


def _parts(spark: SparkSession, target: str) -> list[Row]:
    """Number, folder and rows of each part of the newest version, and how many parts the keys are dealt out to."""
    found = versions(spark, target)
    return spark.read.parquet(f"{target}/{found[-1]}").collect() if found else []


def _read(spark: SparkSession, target: str, parts: list[Row]) -> DataFrame | None:
    return spark.read.parquet(*[f"{target}/{p.folder}/__part={p.part}" for p in parts]) if parts else None


def _waiting(spark: SparkSession, target: str) -> dict[str, int]:
    """Folders with rows that wait to be merged into the newest version, and their rows."""
    found = versions(spark, target)
    folder = f"{target}/{_WAITING}{found[-1].removeprefix(_VERSION)}" if found else target
    if not found or not exists(spark, folder):
        return {}
    hpath, fs = _hadoop_path(spark, folder)
    return {f"{folder}/{s.getPath().getName()}": int(s.getPath().getName().split("-")[0])
            for s in fs.listStatus(hpath) if fs.exists(s.getPath().suffix("/_SUCCESS"))}


def current(spark: SparkSession, target: str, key: str = "id", order: Sequence[str] = VERSION_ORDER) -> DataFrame | None:
    """The current version of each key in ``target``, or None while it holds no rows."""
    merged, waiting = _read(spark, target, _parts(spark, target)), _waiting(spark, target)
    return upsert_by_key(merged, spark.read.parquet(*waiting), key, order) if waiting else merged


def _part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def merge_by_key(spark: SparkSession, incoming: DataFrame, target: str, key: str = "id",
                 order: Sequence[str] = VERSION_ORDER, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Merge ``incoming`` into ``target``, replacing older versions of each key; return it.

    Only parts with keys of ``incoming`` are read and written. Of two merges at
    the same time, the later one fails.
    """
    number = 1 + max([int(v.removeprefix(_VERSION)) for v in _version_folders(spark, target)], default=0)
    held, waiting = _parts(spark, target), _waiting(spark, target)
    if waiting:
        incoming = incoming.unionByName(spark.read.parquet(*waiting))
    parts = held[0].parts if held else 1
    arriving = dict(incoming.groupBy(_part_of(key, parts)).count().collect())
    if not arriving:
        return _read(spark, target, held) if held else incoming.limit(0)
    rows = sum(p.rows for p in held) + sum(arriving.values())
    if rows > 2 * parts * rows_per_part:
        parts, touched, kept = 1 + rows // rows_per_part, held, []
    else:
        touched, kept = [p for p in held if p.part in arriving], [p for p in held if p.part not in arriving]

    folder = f"data-{uuid.uuid4().hex}"
    merged = upsert_by_key(_read(spark, target, touched), incoming, key, order)
    (merged.withColumn("__part", _part_of(key, parts)).hint("rebalance", "__part")
     .write.partitionBy("__part").parquet(f"{target}/{folder}"))
    written = spark.read.parquet(f"{target}/{folder}").groupBy("__part").count().collect()
    now = [(p.part, p.folder, p.rows, parts) for p in kept] + [(part, folder, n, parts) for part, n in written]
    (spark.createDataFrame(now, "part int, folder string, rows bigint, parts int").coalesce(1)
     .write.mode("errorifexists").parquet(f"{target}/{_VERSION}{number:09d}"))
    return current(spark, target)


def add_by_key(spark: SparkSession, incoming: DataFrame, target: str, key: str = "id",
               order: Sequence[str] = VERSION_ORDER, rows_per_part: int = ROWS_PER_PART) -> None:
    """Take ``incoming`` into ``target`` as :func:`merge_by_key` does, but let its rows wait while the target holds more.

    :func:`current` sees them at once. Adding rows again changes nothing.
    """
    rows, waiting = incoming.count(), _waiting(spark, target)
    if rows + sum(waiting.values()) >= sum(p.rows for p in _parts(spark, target)):
        merge_by_key(spark, incoming, target, key, order, rows_per_part)
    elif rows:
        newest = versions(spark, target)[-1].removeprefix(_VERSION)
        incoming.write.parquet(f"{target}/{_WAITING}{newest}/{rows}-{uuid.uuid4().hex}")

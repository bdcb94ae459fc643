"""Writing occurrence records back into landing files, e.g. to replay a table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.batches import batch_facts
from tidewater.schema import DEFAULT_BATCH_ROWS
from tidewater.sources.landing import _hadoop_path

#: Size of the row groups in landing files, so that several tasks can read one file.
ROW_GROUP_BYTES = 8 << 20


def _shared_files(occ: DataFrame, folder: str, batch_rows: int, batches_per_file: int, least_files: int) -> DataFrame:
    """``occ`` with ``__millis`` and ``__part``: landing time and number of the file that a row's batch shares with its neighbours."""
    source, row = F.to_json(F.struct("source_file")), F.coalesce("file_row", F.lit(0))
    batches = f"{folder}/batches"
    batch_facts(occ.select(source.alias("source_file"), row.alias("file_row"), "landed_at"), batch_rows, []).write.parquet(batches)
    found = occ.sparkSession.read.parquet(batches)
    per_file = max(1, min(batches_per_file, -(-found.count() // least_files)))
    part = F.floor(F.col("batch_id") / per_file)
    files = found.groupBy(part.alias("__part")).agg(F.max(_millis()).alias("__millis"))
    dealt = found.select(F.col("source_file").alias("__source"), F.col("file_batch").alias("__batch"), part.alias("__part")).join(files, "__part")
    return (occ.withColumn("__source", source).withColumn("__batch", F.floor(row / batch_rows))
            .join(F.broadcast(dealt), ["__source", "__batch"]).drop("__source", "__batch"))


def _millis():
    return F.coalesce(F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01', landed_at)"), F.lit(0))


def write_landing_files(occ: DataFrame, folder: str, batch_rows: int = DEFAULT_BATCH_ROWS,
                        batches_per_file: int = 20, least_files: int | None = None) -> str:
    """Write ``occ`` into the new folder ``folder`` and return the landing folder inside it.

    A long landing file is cut into several that hold whole batches, so no task
    writes more than ``batches_per_file`` batches and each batch is still judged as
    one. Files are named by landing time and a digest of ``source_file`` and part,
    so any source name will do. Each file's modification time becomes its landing
    time, which file streams order by. Only Spark and the file system of ``folder``
    are used; it must be one that can set modification times, as HDFS and local
    disks can.

    With ``least_files``, short files that landed one after another are put together
    up to ``batches_per_file`` batches, as long as about that many files remain. Their
    landing time is that of the last one. A stream then has no more micro-batches
    than its rows call for, however many files they came in.
    """
    spark = occ.sparkSession
    if least_files:
        occ = _shared_files(occ, folder, batch_rows, batches_per_file, least_files)
        millis, key = F.col("__millis"), F.struct("__part")
    else:
        part = F.floor(F.col("file_row") / (batch_rows * batches_per_file))
        millis, key = _millis(), F.struct("source_file", part.alias("part"))
    name = F.concat_ws("-", F.lit("landed"), millis.cast("string"), F.sha2(F.to_json(key), 256))
    (occ.withColumn("__file", name).drop("__millis", "__part")
     .repartition("__file").sortWithinPartitions("__file", "source_file", "file_row")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("__file").parquet(f"{folder}/written"))

    landing = f"{folder}/landing"
    target, fs = _hadoop_path(spark, landing)
    fs.mkdirs(target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for group in fs.listStatus(path(f"{folder}/written")):
        if not group.isDirectory():
            continue
        label = group.getPath().getName().removeprefix("__file=")
        for k, file in enumerate(fs.listStatus(group.getPath())):
            moved = path(f"{landing}/{label}-{k}.parquet")
            if not fs.rename(file.getPath(), moved):
                raise OSError(f"could not move {file.getPath()} to {moved}")
            fs.setTimes(moved, int(label.split("-")[1]), -1)
    return landing

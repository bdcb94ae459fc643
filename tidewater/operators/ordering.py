"""Ordered computations that never put a whole series into one task.

A window with ``orderBy`` and no partition (or a partition holding a large
share of the rows) makes Spark sort that series in a single task. The
functions here give the same results as such windows but work on fixed-size
blocks of the order:

* :func:`global_position` numbers rows 0, 1, 2, ... in a total order. The rows
  are range-partitioned and sorted inside each partition; the row count of
  each partition (one number per partition) gives its offset.
* :func:`rolling_mean` cuts positions into blocks of ``block_rows`` and copies
  the last ``window - 1`` rows of every block into the next one, so each
  block computes its windows on its own; the copies are dropped afterwards.
* :func:`running_sum` and :func:`previous_value` compute per block and add
  what the earlier blocks of the same series contribute, from a table with
  one row per block.
* :func:`exact_median` finds the exact median per group from an approximate
  quantile sketch plus an exact rank among the few values near it.

``partition_by`` keys lead the order, so one series may span several blocks
and one block may hold several series; windows run per (block, series).
Rows whose partition key is NULL form no series and should be removed first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

DEFAULT_BLOCK_ROWS = 100_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def global_position(df: DataFrame, order: Sequence[str | Column], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    Ties take an arbitrary but consistent order. The range-partitioned, sorted
    rows are checkpointed (to ``spark.checkpoint.dir``) so the per-partition
    counts and the positions are taken from the same materialized rows.
    """
    spark = df.sparkSession
    order_cols = _cols(order)
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = dict(tagged.groupBy("__pid").count().collect())
    offsets, running = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop("__pid", "__mid")
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          F.col("__pid") + 1)
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), _LOCAL_BITS)
    return tagged.withColumn(name, (offset + local).cast("bigint")).drop("__pid", "__mid")


def _positioned(df: DataFrame, partition_by: Sequence[str], order: Sequence[str | Column],
                block_rows: int) -> DataFrame:
    ordered = [*_cols(partition_by), *_cols(order)]
    return _in_blocks(global_position(df, ordered, "__pos"), block_rows)


def _in_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    return df.withColumn("__blk", F.floor(F.col("__pos") / F.lit(block_rows)).cast("bigint"))


def renumbered(df: DataFrame, position: str, name: str,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in order of ``position``, whose numbers have gaps, such as after a filter.

    ``position`` already says which rows stand near each other, so blocks of it
    are numbered on their own and nothing is range-sorted again.
    """
    rows = df.withColumn("__blk", F.floor(F.col(position) / F.lit(block_rows)).cast("bigint"))
    earlier = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block
    offsets = (rows.groupBy("__blk").agg(F.count(F.lit(1)).alias("__n"))
               .select("__blk", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off")))
    inside = F.row_number().over(Window.partitionBy("__blk").orderBy(position))
    return (rows.join(offsets, "__blk").withColumn(name, (F.col("__off") + inside - 1).cast("bigint"))
            .drop("__blk", "__off"))


def rolling_mean(df: DataFrame, value: str, order: Sequence[str | Column], window: int,
                 min_periods: int | None = None, partition_by: Sequence[str] = (),
                 out: str = "smoothed", block_rows: int = DEFAULT_BLOCK_ROWS,
                 position: str | None = None, numbered: str | None = None) -> DataFrame:
    """Mean of ``value`` over each row and up to ``window - 1`` rows before it.

    Like ``rolling(window, min_periods).mean()`` in order ``order`` within each
    ``partition_by`` series: NULL unless at least ``min_periods`` (default
    ``window``) non-NULL values are in the window. ``position`` keeps the
    row's 0-based position in the whole order under that name. ``numbered``
    names a column that already holds that position; rows aren't sorted again then.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    min_periods = window if min_periods is None else min_periods
    block_rows = max(block_rows, window)
    pos = _in_blocks(df.withColumn("__pos", F.col(numbered)), block_rows) if numbered \
        else _positioned(df, partition_by, order, block_rows)
    carry = F.col("__pos") % block_rows >= block_rows - (window - 1)
    expanded = (pos.withColumn("__home", F.col("__blk"))
                .withColumn("__blk", F.explode(
                    F.when(carry & F.lit(window > 1),
                           F.array(F.col("__blk"), F.col("__blk") + 1))
                    .otherwise(F.array(F.col("__blk"))))))
    w = (Window.partitionBy("__blk", *partition_by).orderBy("__pos")
         .rowsBetween(-(window - 1), 0))
    mean = F.when(F.count(value).over(w) >= min_periods, F.avg(value).over(w))
    result = (expanded.withColumn(out, mean.cast("double"))
              .where(F.col("__blk") == F.col("__home")))
    if position:
        result = result.withColumn(position, F.col("__pos"))
    return result.drop("__blk", "__home", "__pos")


def running_sum(df: DataFrame, value: str, order: Sequence[str | Column],
                partition_by: Sequence[str] = (), out: str = "running_total",
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sum of ``value`` over each row and all earlier rows of its series."""
    pos = _positioned(df, partition_by, order, block_rows)
    keys = [*partition_by, "__blk"]
    earlier = Window.partitionBy(*partition_by).orderBy("__blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pos.groupBy(*keys).agg(F.sum(value).alias("__s"))
               .withColumn("__off", F.coalesce(F.sum("__s").over(earlier), F.lit(0)))
               .drop("__s"))
    inside = Window.partitionBy(*keys).orderBy("__pos") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (pos.join(offsets, keys)
            .withColumn(out, F.col("__off") + F.sum(value).over(inside))
            .drop("__off", "__blk", "__pos"))


def previous_value(df: DataFrame, value: str, order: Sequence[str | Column],
                   partition_by: Sequence[str] = (), out: str = "previous",
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The nearest earlier non-NULL ``value`` of the same series (NULL if none)."""
    pos = _positioned(df, partition_by, order, block_rows)
    keys = [*partition_by, "__blk"]
    inside = Window.partitionBy(*keys).orderBy("__pos") \
        .rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*partition_by).orderBy("__blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    block_last = (pos.where(F.col(value).isNotNull()).groupBy(*keys)
                  .agg(F.max_by(value, "__pos").alias("__last")))
    carried = (pos.select(*keys).distinct().join(block_last, keys, "left")
               .withColumn("__carry", F.last("__last", ignorenulls=True).over(earlier))
               .drop("__last"))
    return (pos.join(carried, keys)
            .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(inside),
                                        F.col("__carry")))
            .drop("__carry", "__blk", "__pos"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                 accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    An approximate sketch (mergeable, computed map-side) brackets the middle
    ranks; only values inside the bracket are ranked exactly, so a group
    holding a large share of all rows is never sorted in one task. NULL values
    are ignored.
    """
    keys = list(keys)
    eps = 2.0 / accuracy
    present = df.where(F.col(value).isNotNull()).select(*keys, value)
    bounds = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)
        .alias("__b"))
    bounds = bounds.select(*keys, "__n", F.col("__b")[0].alias("__lo"),
                           F.col("__b")[1].alias("__hi"))
    with_bounds = present.join(bounds, keys)
    below = (with_bounds.groupBy(*keys)
             .agg(F.count_if(F.col(value) < F.col("__lo")).alias("__below")))
    # distinct values inside the bracket with their multiplicity, so ties cost one row
    inside = (with_bounds.where((F.col(value) >= F.col("__lo"))
                                & (F.col(value) <= F.col("__hi")))
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"),
                                         F.first("__n").alias("__n")))
    before = Window.partitionBy(*keys).orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = (inside.join(below, keys)
              .withColumn("__first", F.col("__below")
                          + F.coalesce(F.sum("__c").over(before), F.lit(0)))
              .withColumn("__last", F.col("__first") + F.col("__c") - 1))
    low = F.floor((F.col("__n") - 1) / 2)
    high = F.ceil((F.col("__n") - 1) / 2)

    def holds(rank: Column) -> Column:
        return (F.col("__first") <= rank) & (rank <= F.col("__last"))

    picked = ranked.select(*keys, F.when(holds(low), F.col(value)).alias("__lo_v"),
                           F.when(holds(high), F.col(value)).alias("__hi_v"))
    return picked.groupBy(*keys).agg(
        ((F.max("__lo_v") + F.max("__hi_v")) / 2).alias(out))

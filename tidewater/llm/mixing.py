"""Mixing sources to target weights along a low-discrepancy schedule.

The documents of a source, in a shuffled order, form a line of words. The mix
takes as many words of that line as the source's target says, and begins anew
after the last, so every source reaches its target to the word.

The mix is a row of slots of ``SLOT_WORDS`` words. Slot i belongs to the source
in whose share of [0, 1) the point frac(i * golden ratio) falls, so any stretch
of the mix holds each source in nearly its share. The k-th slot of a source has
the k-th stretch of its line. Words that a source has no slot for, such as those
of a source smaller than a slot, come after the last slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

GOLDEN = 0.6180339887498949
#: Words of a slot at every input size: a larger mix has more slots.
SLOT_WORDS = 1000
MOST_REPEATS = 2
#: Ranges of [0, 1) that points and shares are matched by.
_CELLS = 4096
#: Documents that are put in order together.
_ORDERED = 2000
#: Slots that are numbered together.
_NUMBERED = 10_000


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``; one row for each source) with ``target``: the words that the mix takes.

    Sources in code-point order, null last, have ``weights``, repeating. They
    share ``total_share`` of all words by weight, but none gets more than
    ``MOST_REPEATS`` times its size; what it can't take goes to the others by
    weight. So each gets the smaller of its limit and its weight times one
    common level, which is found from the limits in order of limit over weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("place", (F.row_number().over(order) - 1) % len(weights)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") + 1).cast("int"))).withColumn("most", F.col("source_size") * float(MOST_REPEATS))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.greatest(F.lit(0.0), F.least("most", F.col("level") * F.col("weight"))).alias("target")))


def schedule(shares: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source`` and ``turn`` (which of the source's slots it is, from 0) for ``shares`` (``source``, ``target``)."""
    end = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()))
    total = F.sum("target").over(Window.partitionBy())
    ranges = (shares.where("target > 0").select("source", ((end - F.col("target")) / total).alias("low"), F.when(end >= total, 1.0).otherwise(end / total).alias("high"))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1))))))
    points = shares.sparkSession.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point")).withColumn("cell", F.floor(F.col("point") * _CELLS))
    owned = points.join(ranges, "cell").where("point >= low and point < high").select("slot", _key(), "source", F.floor(F.col("slot") / _NUMBERED).alias("part"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = owned.groupBy("key", "part").agg(F.count("*").alias("n")).select("key", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return owned.join(parts, ["key", "part"]).select(
        "slot", "source", (F.col("base") + F.row_number().over(Window.partitionBy("key", "part").orderBy("slot")) - 1).alias("turn"))


def _key() -> Column:
    """The source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _takings(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with ``begin``, their place in their source's line, and ``taken``; and the targets of the sources."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size")).withColumn(
        "mark", F.xxhash64("doc_id", F.lit(seed))).checkpoint()
    goals = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share).checkpoint()

    cell = F.floor((F.shiftright("mark", 33) + (1 << 30)) / (1 << 31) * (1 + rows.count() // _ORDERED))
    rows = rows.withColumn("cell", cell).withColumn("key", _key())
    line = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("key", "cell").agg(F.sum("size").alias("n")).select("key", "cell", F.coalesce(F.sum("n").over(line), F.lit(0)).alias("base"))
    within = Window.partitionBy("key", "cell").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("begin", F.coalesce(F.sum("size").over(within), F.lit(0))).join(cells, ["key", "cell"])
              .withColumn("begin", F.col("begin") + F.col("base")))

    whole, length = F.round("target").cast("bigint"), F.greatest(F.col("source_size"), F.lit(1))
    keyed = goals.select(_key(), "source_size", "target", F.floor(whole / length).alias("rounds"), (whole % length).alias("rest"))
    last = F.least(F.col("size"), F.greatest(F.col("rest") - F.col("begin"), F.lit(0)))
    return placed.join(keyed, "key").withColumn("taken", (F.col("rounds") * F.col("size") + last).cast("bigint")), goals


def _slots(goals: DataFrame, slot_words: int) -> int:
    """Whole slots of the mix."""
    return int(goals.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0] // slot_words)


def mix(docs: DataFrame, slot_words: int = SLOT_WORDS, **settings) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (its source's words in the mix), ``taken`` (the row's words in the mix,
    repeats counted, at most ``MOST_REPEATS`` times ``size``) and ``slot``, where
    the row first begins in the mix; null if nothing of it is taken. ``settings``
    are ``weights`` and ``total_share``, as in ``targets``, and ``seed``. A null source is a
    source of its own. Null and empty texts have size 0. Rows with equal ids are
    separate documents. The order depends on ``seed`` and the ids only, so reruns
    agree. An empty table gives an empty result; other columns are ignored.
    """
    rows, goals = _takings(docs, **settings)
    slots = _slots(goals, slot_words)
    turns = schedule(goals, slots).select(_key(), "turn", "slot")
    return (rows.withColumn("turn", F.floor(F.col("begin") / slot_words)).join(turns, ["key", "turn"], "left")
            .select("doc_id", "source", "size", "source_size", "target", "taken", F.when(F.col("taken") > 0, F.coalesce("slot", F.lit(slots))).alias("slot")))


def mixed_documents(docs: DataFrame, slot_words: int = SLOT_WORDS, **settings) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it, to the nearest whole number, in the order of the schedule.

    So any stretch of the result, and of files written from it, holds each
    source in nearly its share; the copies of a row are a whole round of its
    source apart. Rows without words, and rows with a null id, of which the mix
    can't tell one from another, stay once and come last.
    """
    rows, goals = _takings(docs, **settings)
    slots = _slots(goals, slot_words)
    turns = schedule(goals, slots).select(_key(), "turn", "slot")
    copies = (rows.where("doc_id is not null and size > 0")
              .groupBy("doc_id").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"), F.min(F.struct("begin", "key", "source_size")).alias("place"))
              .select("doc_id", "place.*", F.explode_outer(F.when(F.col("times") > 0, F.sequence(F.lit(0), F.col("times") - 1))).alias("copy"))
              .withColumn("turn", F.floor((F.col("begin") + F.col("copy") * F.col("source_size")) / slot_words)))
    places = (copies.join(turns, ["key", "turn"], "left")
              .groupBy("doc_id").agg(F.collect_list(F.when(F.col("copy").isNotNull(), F.coalesce("slot", F.lit(slots)))).alias("slots")))
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), F.struct("*").alias("row")).join(places, "doc_id", "left")
            .select("row", "mark", F.explode(F.coalesce("slots", F.array(F.lit(slots + 1).cast("bigint")))).alias("slot"))
            .repartitionByRange("slot", "mark").sortWithinPartitions("slot", "mark").select("row.*"))

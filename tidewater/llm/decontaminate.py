"""Benchmark decontamination by SimHash windows.

A leaked benchmark item shows up in a document as a window of as many words as
the item has. Such a window is cut wherever a document shares a run of five
words with an item, so that item and window line up; a window that shares none
has a similarity of 0. Then:

1. Each window and each item gets a 64-bit SimHash of its shingles.
2. A multi-index finds all items within ``RADIUS`` bits of a window. The 64 bits
   are cut into ``BLOCKS`` blocks. Two fingerprints that differ in at most
   ``RADIUS`` bits differ in at most ``NEAR`` bits in one block at least, so items
   are filed under all values that close to each of their blocks.
3. The exact weighted similarity of the shingles decides: the sum of the smaller
   counts over the sum of the larger ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.expressions import let
from tidewater.llm.joins import broadcast_if_small
from tidewater.session import checkpoint_root

WORDS = 5
SIMILARITY = 0.75
BLOCKS, NEAR = 5, 3
BITS = 13  # of a block; the last has 12
RADIUS = BLOCKS * (NEAR + 1) - 1
#: Bytes up to which a table derived from the benchmark goes to all executors.
MOST_BROADCAST = 64 << 20
#: The same for what is known of single documents, which grows with their number.
MOST_STARTS = 16 << 20


def shingle_hashes(text: str = "text") -> Column:
    """Hashes of all runs of ``WORDS`` words in order, letters without case; a shorter text is one run of all its words, a null or blank one has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"\s+"), "")
    return let(words, lambda w: F.when(F.size(w).between(1, WORDS - 1), F.array(F.xxhash64(w))).otherwise(F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (WORDS - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WORDS))))))


def simhash(shingles: Column) -> Column:
    """Bit b is set if more than half of the hashes have it."""
    ones = lambda b: F.aggregate(shingles, F.lit(0), lambda s, h: s + F.shiftrightunsigned(h, b).bitwiseAND(F.lit(1)).cast("int"))
    bits = [F.when(2 * ones(b) > F.size(shingles), F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("bigint")).otherwise(F.lit(0).cast("bigint")) for b in range(64)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _blocks(print_: str) -> Column:
    """Number and value of each block of a fingerprint."""
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.col(print_), k * BITS).bitwiseAND(F.lit((1 << BITS) - 1)).alias("value")) for k in range(BLOCKS)))


def similarity(a: str, b: str) -> Column:
    """Of two lists of hashes: the sum of the smaller counts over the sum of the larger ones."""
    count = lambda xs, h: F.size(F.filter(xs, lambda x: x == h))
    common = let(F.array_intersect(a, b), lambda xs: F.aggregate(xs, F.lit(0), lambda s, h: s + F.least(count(F.col(a), h), count(F.col(b), h))))
    return common / (F.size(a) + F.size(b) - common)


def _small(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table``, stored, and sent to all executors if it is small enough."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() * row_bytes <= MOST_BROADCAST else table


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``position`` (the window's first word, from 0) of each item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Of several windows with the same item the most similar counts, then the first.
    An item of fewer than five words is found where it is a whole document; inside
    a longer text it says too little to tell a leak from common speech. Null and empty texts have no windows. Rows with a null
    ``doc_id`` or ``item_id`` are ignored, as nothing could name them. Rows with the
    same id count as one document. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    items = (benchmark.where("item_id is not null").select("item_id", shingle_hashes().alias("item"))
             .where(F.size("item") > 0).withColumn("print", simhash(F.col("item"))).checkpoint())
    known = _small(items.select(F.posexplode("item").alias("at", "shingle"), F.size("item").alias("n")).distinct(), 32)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    hits = docs.select("doc_id", F.posexplode(shingle_hashes()).alias("pos", "shingle")).join(known, "shingle")
    starts = hits.select("doc_id", F.struct(F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("position"), "n").alias("window")).groupBy("doc_id").agg(
        F.collect_set("window").alias("windows"))

    # Few documents share anything with an item, so their windows go to the texts instead of all texts being moved and sorted.
    windows = (docs.join(broadcast_if_small(starts, MOST_STARTS), "doc_id").select("doc_id", shingle_hashes().alias("shingles"), "windows")
               .select("doc_id", F.explode(F.transform("windows", lambda w: F.struct(
                   w["position"].alias("position"), F.slice("shingles", w["position"] + 1, w["n"]).alias("window")))).alias("w"))
               .select("doc_id", "w.*").withColumn("print", simhash(F.col("window"))).checkpoint())
    masks = F.lit([m for m in range(1 << BITS) if m.bit_count() <= NEAR])
    index = _small(items.select("item_id", F.col("print").alias("item_print"), F.explode(_blocks("print")).alias("b")).select(
        "item_id", "item_print", "b.block", F.explode(F.transform(masks, lambda m: F.col("b.value").bitwiseXOR(m))).alias("value")), 48)
    near = windows.select("*", F.explode(_blocks("print")).alias("b")).select("doc_id", "position", "window", "print", "b.*").join(index, ["block", "value"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    found = (near.join(_small(items.select("item_id", "item"), 1024), "item_id").select("doc_id", "item_id", "position", similarity("window", "item").alias("similarity"))
             .where(F.col("similarity") >= least))
    return (found.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("position")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("position")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds an item."""
    leaked = broadcast_if_small(find_leaks(docs, benchmark, least).select("doc_id").distinct(), MOST_STARTS)
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)

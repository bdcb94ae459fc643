"""Reversible removal of lines that many documents share.

A ``LineIndex`` keeps two things about the documents added to it:

* the reference table: one row for each line key and document that holds it,
  so that every key's number of documents is exact and a document can be taken
  out again;
* for each shard of keys a cuckoo filter of the keys that are common, i.e.
  found in at least ``min_docs`` documents. Unlike a Bloom filter it supports
  deletion, so adding or removing documents updates it in place.

Cleaning sends line keys through the filters first. Only the few that a filter
knows are checked against the exact table, which removes its false positives.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

BLANK = " \t\n\x0b\x0c\r"
_SLOTS = 4
_SPREAD = 8  # pieces that the lines of one shard are dealt out to


def line_key(line: str) -> str:
    """The line without blanks at both ends, A-Z as a-z."""
    return line.strip(BLANK).encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _hash(key: str) -> int:
    return xxhash.xxh3_64_intdigest(key.encode("utf-8", "surrogatepass")) - (1 << 63)


class CuckooFilter:
    """A set of 64-bit integers as 16-bit fingerprints, four to a bucket, each in one of two buckets."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(n, 1) / (_SLOTS * 0.8)))) if n > _SLOTS else 1)
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys, np.int64).view(np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.int64)
        prints = np.where(prints == 0, 1, prints)
        # The lowest bits are alike in all keys of a shard.
        one = (keys >> np.uint64(16) & np.uint64(0xFFFFFFFF)).astype(np.int64) & (len(self.table) - 1)
        return prints, one, self._other(one, prints)

    def _other(self, bucket, prints):
        return bucket ^ ((prints * 0x5BD1E995) & (len(self.table) - 1))

    def has(self, keys: np.ndarray) -> np.ndarray:
        prints, one, two = self._places(keys)
        return ((self.table[one] == prints[:, None]) | (self.table[two] == prints[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Adds keys that it doesn't hold yet; false if it is too full, and then has to be built anew."""
        for p, a, b in zip(*(x.tolist() for x in self._places(keys))):
            for turn in range(500):
                free = next(((x, s) for x in (a, b) for s in range(_SLOTS) if not self.table[x, s]), None)
                if free:
                    self.table[free] = p
                    break
                slot = turn % _SLOTS
                self.table[b, slot], p = p, int(self.table[b, slot])
                a, b = b, int(self._other(b, p))
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Takes out keys that it holds."""
        for p, a, b in zip(*(x.tolist() for x in self._places(keys))):
            found = next(((x, s) for x in (a, b) for s in range(_SLOTS) if self.table[x, s] == p), None)
            if found:
                self.table[found] = 0


def _keys(min_chars: int):
    """Each document's distinct keys of at least ``min_chars`` code points."""
    def run(batches):
        for batch in batches:
            docs, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {_hash(k) for k in map(line_key, (text or "").split("\n")) if len(k) >= min_chars}
                docs += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "key"])
    return run


def _update(table: pa.Table) -> pa.Table:
    """One shard's filter after keys became common (change 1) or stopped being so (-1); change 0 stands for all common keys."""
    shard, old = table.column("shard")[0].as_py(), [x for x in table.column("filter").to_pylist() if x]
    change, keys = table.column("change").fill_null(9).to_numpy(), table.column("key").fill_null(0).to_numpy()
    new = keys[change == 1]
    if old:
        held = CuckooFilter(np.frombuffer(old[0], np.uint16).reshape(-1, _SLOTS).copy())
        held.remove(keys[change == -1])
        done = held.add(new)
    if not old or not done:
        every, size = np.r_[keys[change == 0], new], 0
        done = False
        while not done:
            size = max(2 * size, len(every))
            held = CuckooFilter.sized(size)
            done = held.add(every)
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([held.table.tobytes()], pa.binary())})


def _probe(batches):
    """Rows of keys that the filter before them holds; each piece's filter comes first."""
    held, at = None, None
    for batch in batches:
        piece = batch.column("piece").to_numpy()
        is_filter = batch.column("is_key").to_numpy(zero_copy_only=False) == 0
        cuts = np.unique(np.r_[0, np.flatnonzero(is_filter), np.flatnonzero(np.diff(piece)) + 1, len(piece)])
        for a, b in zip(cuts, cuts[1:]):
            if is_filter[a]:
                held, at = CuckooFilter(np.frombuffer(batch.column("filter")[int(a)].as_py(), np.uint16).reshape(-1, _SLOTS)), piece[a]
                a += 1
            if a < b and held is not None and piece[a] == at:
                rows = batch.slice(int(a), int(b - a)).select(["doc_id", "key"])
                yield rows.filter(pa.array(held.has(rows.column("key").to_numpy())))


def _drop(batches):
    for batch in batches:
        out = []
        for text, keys in zip(batch.column("text").to_pylist(), batch.column("_dropped").to_pylist()):
            lines = (text or "").split("\n")
            if keys:
                keys = set(keys)
                kept = [x for x in lines if _hash(line_key(x)) not in keys]
            else:
                kept = lines
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        new = [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c not in ("text", "_dropped")), *new],
                                         [*(c for c in batch.schema.names if c not in ("text", "_dropped")), "text", "n_lines", "n_dropped"])


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines. Methods return a new index and leave the old one as it was."""

    references: DataFrame
    filters: DataFrame
    min_docs: int = 3
    min_chars: int = 20
    shards: int = 64

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 3, min_chars: int = 20, shards: int = 64) -> LineIndex:
        checkpoint_root(spark)
        return cls(spark.createDataFrame([], "doc_id bigint, key bigint"), spark.createDataFrame([], "shard int, filter binary"), min_docs, min_chars, shards)

    def _shard(self):
        return F.pmod(F.col("key"), F.lit(self.shards)).cast("int")

    def keys(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``key`` of the long enough lines of each row of ``docs``, each key once."""
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_keys(self.min_chars), "doc_id bigint, key bigint")

    def counts(self) -> DataFrame:
        """Exact number of documents and largest ``doc_id`` of each common key."""
        return (self.references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
                .where(F.col("n_docs") >= self.min_docs))

    def _changed(self, references: DataFrame) -> LineIndex:
        new = replace(self, references=references.checkpoint())
        old, now = self.counts().select("key"), new.counts().select("key")
        changes = (now.withColumn("is_new", F.lit(1)).join(old.withColumn("was", F.lit(1)), "key", "full_outer")
                   .select(self._shard().alias("shard"), "key", F.expr("case when was is null then 1 when is_new is null then -1 else 0 end").alias("change"), F.lit(None).cast("binary").alias("filter")))
        held = self.filters.select("shard", F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("int").alias("change"), "filter")
        return replace(new, filters=changes.union(held).groupBy("shard").applyInArrow(_update, "shard int, filter binary").checkpoint())

    def add(self, docs: DataFrame) -> LineIndex:
        """With the rows of ``docs``; each row is a document."""
        return self._changed(self.references.union(self.keys(docs)))

    def remove(self, docs: DataFrame) -> LineIndex:
        """Without the documents whose ``doc_id`` is in ``docs``."""
        return self._changed(self.references.join(docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct(), "doc_id", "left_anti"))

    def dropped(self) -> DataFrame:
        """``doc_id`` and ``key`` of all lines to drop: common ones, in all documents but the one with the largest id."""
        pieces = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))
        rows = self.references.select((self._shard() * _SPREAD + F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD)).cast("int")).alias("piece"), F.lit(1).alias("is_key"), "doc_id", "key", F.lit(None).cast("binary").alias("filter"))
        held = (self.filters.select("shard", "filter", pieces.alias("k"))
                .select((F.col("shard") * _SPREAD + F.col("k")).alias("piece"), F.lit(0).alias("is_key"), F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("bigint").alias("key"), "filter"))
        maybe = held.union(rows).repartition("piece").sortWithinPartitions("piece", "is_key").mapInArrow(_probe, "doc_id bigint, key bigint")
        return maybe.join(self.counts(), "key").where("keeper is not null and not (doc_id <=> keeper)").select("doc_id", "key")

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs``, all of which were added, without the lines to drop, plus ``n_lines`` (before) and ``n_dropped``.

        Lines are cut at \\n; a null or empty text is one empty line, and its text
        becomes empty. A line is compared by its key (``line_key``). Keys shorter
        than ``min_chars`` or found in fewer than ``min_docs`` documents keep their
        lines. Rows with the same ``doc_id`` lose the same lines; a common line in
        documents with null ids only stays. Other columns stay as they are.
        """
        lost = self.dropped().groupBy("doc_id").agg(F.collect_set("key").alias("_dropped")).withColumnRenamed("doc_id", "_doc")
        others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
        joined = docs.join(lost, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(*others, F.col("text").cast("string").alias("text"), "_dropped")
        schema = joined.select(*others, "text", F.lit(0).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_dropped")).schema
        return joined.mapInArrow(_drop, schema)

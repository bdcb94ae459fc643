"""Jaccard similarity join on word shingles by T-occurrence search.

Two texts link when their sets of shingles overlap enough. A text that is to
link with one of n shingles must find at least T = threshold * n of them again
in a single other text, so the join works on inverted lists (shingle -> texts):

1. Shingle hashes are dealt out to buckets, which count in how many different
   sets each occurs. Only shingles found in two sets or more go back to their
   text; the rest can't match anything. A text left with fewer than T shingles
   has no partner.
2. Of the m shingles left, the m - T + 1 with the shortest lists must hit any
   partner at least once. These short lists tie texts into families; all links
   lie within a family.
3. Inside a family, each text merges its short lists and counts the texts that
   come up, then looks up those that can still reach T in its long lists by
   binary search (DivideSkip). Large families are cut into blocks, and each
   pair of blocks is one piece of work.

Equal sets are joined by their signature beforehand and searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.wordhash import WordHasher, mix, releasing, text_slices
from tidewater.session import checkpoint_root

WORDS = 5
PERCENT = 75
#: Shingles that one task holds at a time.
BUCKET_SHINGLES = 3_000_000
#: Bytes of text that are hashed together; each takes about 50 bytes of memory.
HASHED_BYTES = 1 << 19


def _sets(column: pa.Array, hasher: WordHasher, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, cut to 48 bits."""
    for _, data, ends in text_slices(column, HASHED_BYTES):
        words, at = hasher.words(data, ends)
        for i in range(len(ends) - 1):
            yield np.unique(hasher.shingles(words[at[i]:at[i + 1]], width) >> np.uint64(16))


def _signature(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(0x1234567)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def _signatures(width: int):
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            sets = [(len(s), _signature(s)) for s in _sets(batch.column(1), hasher, width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.int64())],
                ["doc_id", "n_shingles", "signature"])
    return run


def _pack(shingles: np.ndarray) -> bytes:
    """48-bit integers as bytes: all high halves, then all low ones."""
    return (shingles >> np.uint64(16)).astype("<u4").tobytes() + shingles.astype("<u2").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // 6
    return (np.frombuffer(data, "<u4", n).astype(np.uint64) << np.uint64(16)) | np.frombuffer(data, "<u2", n, 4 * n)


def _deal(width: int, buckets: int):
    """Per bucket and run of texts: which sets have how many shingles there, and these."""
    def flush(held):
        sizes = np.array([len(s) for _, s in held])
        every = np.concatenate([s for _, s in held])
        owner = np.repeat(np.arange(len(held)), sizes)
        bucket = (every % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        names = np.array([k for k, _ in held], np.int64)
        rows = []
        for b in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[b]:cuts[b + 1]]
            mine, n = np.unique(owner[part], return_counts=True)
            rows.append((int(b), names[mine].tobytes(), sizes[mine].astype("<u4").tobytes(), n.astype("<u4").tobytes(), _pack(every[part])))
        for at in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 64]), [pa.int32()] + [pa.binary()] * 4)],
                ["bucket", "sets", "sizes", "counts", "shingles"])

    def run(batches):
        hasher, seen, held, n = WordHasher(), set(), [], 0
        for batch in batches:
            for s in _sets(batch.column(0), hasher, width):
                name = _signature(s)
                if len(s) and name not in seen:
                    seen.add(name)
                    held.append((name, s))
                    n += len(s)
                if n > BUCKET_SHINGLES:
                    yield from flush(held)
                    held, n = [], 0
        if held:
            yield from flush(held)
    return run


def _dealt(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Sets and sizes of all rows of ``_deal`` or ``_shared``, and each shingle with the place of its set."""
    sets, sizes, counts = (np.concatenate([np.frombuffer(x, t) for x in table.column(k).to_pylist()])
                           for k, t in (("sets", np.int64), ("sizes", "<u4"), ("counts", "<u4")))
    return sets, sizes, np.repeat(np.arange(len(sets), dtype=np.int32), counts), np.concatenate([_unpack(x) for x in table.column("shingles").to_pylist()])


def _shared(parts: int):
    """Of one bucket, the shingles that occur in two sets or more, with a class of how many, dealt out by set."""
    @releasing
    def run(table: pa.Table) -> pa.Table:
        sets, sizes, owner, shingles = _dealt(table)
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        same = shingles[1:] == shingles[:-1]
        keep = np.r_[same, False] | np.r_[False, same]
        shingles, owner = shingles[keep], owner[keep]
        names, first, place = np.unique(sets, return_index=True, return_inverse=True)
        sizes, owner = sizes[first], place[owner]
        order = np.lexsort((owner, shingles))  # a set that several tasks sent counts once
        shingles, owner = shingles[order], owner[order]
        once = np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])][:len(shingles)]
        shingles, owner = shingles[once], owner[once]
        _, group, count = np.unique(shingles, return_inverse=True, return_counts=True)
        length = np.minimum(np.round(8 * np.log2(np.maximum(count, 1))), 255).astype(np.uint8)[group]
        keep = count[group] > 1
        shingles, owner, length = shingles[keep], owner[keep], length[keep]
        part = names[owner] % parts
        order = np.lexsort((owner, part))
        shingles, owner, length, part = shingles[order], owner[order], length[order], part[order]
        rows = []
        for k in np.unique(part):
            a, b = np.searchsorted(part, [k, k + 1])
            mine, n = np.unique(owner[a:b], return_counts=True)
            rows.append((int(k), names[mine].tobytes(), sizes[mine].astype("<u4").tobytes(), n.astype("<u4").tobytes(), _pack(shingles[a:b]), length[a:b].tobytes()))
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int32()] + [pa.binary()] * 5)],
                        ["part", "sets", "sizes", "counts", "shingles", "lengths"])
    return run


def _needed(n: np.ndarray | int, percent: int):
    """The least overlap with which a text of n shingles can link with any other."""
    return -(-percent * n // 100)


def _short_lists(percent: int):
    """Texts that can still have a partner: their shared shingles, shortest lists first, and those whose lists are short."""
    @releasing
    def run(table: pa.Table) -> pa.Table:
        sets, sizes, owner, shingles = _dealt(table)
        lengths = np.frombuffer(b"".join(table.column("lengths").to_pylist()), np.uint8)
        names, first, place = np.unique(sets, return_index=True, return_inverse=True)
        owner = place[owner]
        order = np.lexsort((shingles, lengths, owner))
        shingles, cuts = shingles[order], np.searchsorted(owner[order], np.arange(len(names) + 1))
        short = np.diff(cuts) - _needed(sizes[first].astype(np.int64), percent) + 1
        kept = np.flatnonzero(short > 0)
        return pa.table([
            pa.array(names[kept]), pa.array(sizes[first][kept].astype(np.int64)),
            pa.array([_pack(shingles[cuts[i]:cuts[i + 1]]) for i in kept], pa.binary()),
            pa.array([shingles[cuts[i]:cuts[i] + short[i]].astype(np.int64) for i in kept], pa.list_(pa.int64()))], ["signature", "n", "shingles", "short"])
    return run


def _tally(hits: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``hits``, all from ``low`` to below ``high``, and how often each comes up, in time that grows with the hits."""
    if len(hits) < high - low:
        return np.unique(hits, return_counts=True)
    count = np.bincount(hits - low)
    found = np.flatnonzero(count)
    return found + low, count[found]


def _search(percent: int):
    """Links between the texts of one piece of work: enough of them to connect all that are connected by links."""
    @releasing
    def run(table: pa.Table) -> pa.Table:
        names, sizes = table.column("signature").to_numpy(), table.column("n").to_numpy()
        sets = [_unpack(x) for x in table.column("shingles").to_pylist()]
        order = np.argsort(sizes, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))  # texts by size: partners that are no larger come before a text
        owner = np.repeat(place, [len(s) for s in sets])
        every = np.concatenate(sets)
        by = np.lexsort((owner, every))
        every, owner = every[by], owner[by].astype(np.int32)
        lists, first = np.unique(every, return_index=True)
        first = np.r_[first, len(every)]
        root = np.arange(len(order))
        members: dict[int, list[int]] = {}
        found = []
        sizes = sizes[order]
        for i in range(1, len(order)):
            mine = np.searchsorted(lists, sets[order[i]])
            need = int(_needed(int(sizes[i]), percent))
            length = first[mine + 1] - first[mine]
            mine = mine[np.argsort(length, kind="stable")]
            long = min(need - 1, len(mine) - 1)  # lists that are only probed
            short = mine[:len(mine) - long]
            hits = np.concatenate([owner[first[k]:first[k + 1]] for k in short])
            least = int(np.searchsorted(sizes, need))  # texts before it are too short to link
            maybe, count = _tally(hits[(hits >= least) & (hits < i)], least, i)
            likely = (count >= need - long) & (root[maybe] != root[i])
            maybe, count = maybe[likely], count[likely]
            for left, k in zip(range(long, 0, -1), mine[len(short):]):
                alive = count + left >= need
                maybe, count = maybe[alive], count[alive]
                if not len(maybe):
                    break
                part = owner[first[k]:first[k + 1]]
                at = np.searchsorted(part, maybe)
                count = count + (part[np.minimum(at, len(part) - 1)] == maybe)
            linked = maybe[100 * count >= percent * (sizes[maybe] + sizes[i] - count)]
            for r in np.unique(root[linked]):
                j = linked[root[linked] == r][0]
                found.append((int(names[order[i]]), int(names[order[j]])))
                a, b = int(root[i]), int(r)
                if len(members.get(a, [a])) < len(members.get(b, [b])):
                    a, b = b, a
                moved = members.pop(b, [b])
                root[moved] = a
                members.setdefault(a, [a]).extend(moved)
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def jaccard_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``.

    Rows link when 100 * intersection >= ``percent`` * union of their shingle
    sets; ``component_id`` is the smallest ``doc_id`` that links reach, the row's
    own included. A text with fewer than ``words`` words is one shingle. A null
    text, or one without words, has no shingles and links with nothing. Rows
    with the same text, or the same ``doc_id``, stay separate rows; null ids stay
    null and never name a component unless all its ids are null. Other columns
    are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = docs.mapInArrow(_signatures(words), "doc_id bigint, n_shingles bigint, signature bigint").checkpoint()
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // BUCKET_SHINGLES

    shared = (docs.select("text").mapInArrow(_deal(words, buckets), "bucket int, sets binary, sizes binary, counts binary, shingles binary")
              .groupBy("bucket").applyInArrow(_shared(buckets), "part int, sets binary, sizes binary, counts binary, shingles binary, lengths binary"))
    texts = shared.groupBy("part").applyInArrow(_short_lists(percent), "signature bigint, n bigint, shingles binary, short array<bigint>").checkpoint()

    lists = texts.select("signature", F.explode("short").alias("shingle"))
    heads = lists.groupBy("shingle").agg(F.min("signature").alias("head"), F.max("signature").alias("tail")).where("head < tail")
    ties = lists.join(heads, "shingle").where("signature <> head").select(F.col("signature").alias("a"), F.col("head").alias("b"))
    families = connected_components(ties)

    held = (families.join(texts.drop("short"), families.node == texts.signature)
            .select("root", "signature", "n", "shingles", (F.length("shingles") / 6).cast("bigint").alias("m")))
    blocks = held.groupBy("root").agg((F.floor(F.sum("m") / BUCKET_SHINGLES) + 1).cast("int").alias("blocks"), F.sum("m").alias("weight"))
    bins = 1 + (blocks.agg(F.sum("weight")).first()[0] or 0) // (BUCKET_SHINGLES // 4)
    held = held.join(blocks, "root").withColumn("side", F.pmod(F.xxhash64("signature"), F.col("blocks")).cast("int"))
    work = held.select(
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bins))).alias("piece"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
            F.least(k, F.col("side")).alias("low"), F.greatest(k, F.col("side")).alias("high")))).alias("pair"),
        "blocks", "side", "signature", "n", "shingles")
    links = (work.groupBy("piece", "blocks", "pair.low", "pair.high")
             .applyInArrow(_search(percent), "a bigint, b bigint"))
    joined = connected_components(links)

    ids = rows.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("least_id"))
    named = ids.join(joined, ids.signature == joined.node, "left").select("signature", F.coalesce("root", "signature").alias("root"), "least_id")
    component = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(component, "root").select("signature", "component_id")
    return rows.join(named, "signature", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the rows that ``jaccard_components`` puts in a component named by another row's id.

    Of rows that share both id and text, all stay. Rows whose id is null stay.
    """
    named = jaccard_components(docs, words, percent)
    dropped = named.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

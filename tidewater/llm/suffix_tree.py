"""Language-model scores of documents from a probabilistic suffix tree over words.

A state of the tree is a run of up to ``DEPTH`` preceding words. A longer
context becomes a state only if the words that follow it diverge from what its
suffix, the context without its oldest word, predicts: over all places where it
occurs, the longer context must give the next word a higher probability, each
place being left out of its own counts. A word is scored by the longest state
that ends where the word begins. Its distribution is smoothed with that of the
next shorter state, down to single-word counts.

Texts stay where they are, hashed and packed into parts of about a million
words. What a part needs to know of the whole corpus are sums over all parts,
such as how often a word occurs. It asks for them by key: the keys are dealt to
buckets, summed there and answered to the parts. A key travels once for each
part, so a very common word burdens no task, and the model grows with the
corpus while no task or driver ever holds it whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.wordhash import SLICE_BYTES, WordHasher, mix, text_slices
from tidewater.session import new_run_folder

#: The longest context, in words.
DEPTH = 2
#: How often a context must occur before its following words are looked at.
LEAST = 2
#: Weight of the shorter state's distribution, in words.
SHORTER = 200.0
#: Words that a part, and keys that a bucket, hold.
PART_WORDS, BUCKET_KEYS = 1_500_000, 2_000_000
_END, _START = np.uint64(1), np.uint64(2)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Log-likelihoods are summed in these units, so that the order of the parts doesn't matter.
_UNITS = 1 << 10
#: Runs of words are known by the high 48 bits of their hash; zeros take no space on the way.
_HIGH = np.uint64((1 << 64) - (1 << 16))

_PART = "part bigint, rows array<bigint>, ids array<bigint>, learned array<boolean>, size array<bigint>, lead array<bigint>, words binary, places binary"
_ASKED = "bucket int, part bigint, keys binary, numbers binary"
_SUMS = "part bigint, round int, bucket int, sums binary, n_keys bigint, total bigint"
_SCORES = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """Slices of a text column; a text longer than a slice comes in several, cut at white space, all but its last marked True."""
    for at, data, ends in text_slices(column):
        begin = 0
        while len(ends) == 2 and len(data) - begin > SLICE_BYTES:
            blanks = np.flatnonzero(np.isin(data[begin + SLICE_BYTES:begin + 2 * SLICE_BYTES], (32, 9, 10, 11, 12, 13)))
            if not len(blanks):
                break  # one word of megabytes: the rest is hashed at once
            cut = begin + SLICE_BYTES + int(blanks[0])
            yield at, data[begin:cut], np.array([0, cut - begin]), True
            begin = cut
        yield at, data[begin:], ends if not begin else np.array([0, len(data) - begin]), False


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed by byte plane: equal bytes stand together. High planes of zeros are left out."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    n = max(1, -(-int(numbers.view(np.uint64).max(initial=0)).bit_length() // 8))
    return bytes([n]) + planes[0].nbytes.to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes[:n]).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, dtype=np.int64) -> np.ndarray:
    n, size = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], n * size, "zstd"), np.uint8).reshape(n, size)
    numbers = np.zeros((size, 8), np.uint8)
    for k in range(n):
        numbers[:, k] = planes[k]
    return numbers.view(dtype).ravel()


def _order(keys: np.ndarray) -> np.ndarray:
    """Where the keys stand in rising order. Plain integers sort fastest, so each place stands in the low bits of its key."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).view(np.int64)
    ranked = keys[order]
    return order if (ranked[1:] >= ranked[:-1]).all() else np.argsort(keys)  # some differ in their low bits alone


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in rising order, and the place of each key among them."""
    order = _order(keys)
    ranked, place = keys[order], np.empty(len(keys), np.int64)
    is_new = np.r_[True, ranked[1:] != ranked[:-1]][:len(keys)]
    place[order] = np.cumsum(is_new) - 1
    return ranked[is_new], place


def _parts(depth: int):
    """Packs rows (id, whether to learn from the text, text) into parts; a long text may go on in the next part, after its last words."""
    def run(batches):
        hasher, held, n, k, row, tail = WordHasher(), [], 0, 0, 0, np.zeros(0, np.uint64)
        task = TaskContext.get().partitionId()

        def part():
            rows, ids, learned, lead, words = zip(*held)
            names, places = _distinct(np.concatenate(words))
            columns = {"part": [task << 32 | k], "rows": [rows], "ids": [ids], "learned": [learned], "size": [[len(w) for w in words]],
                       "lead": [lead], "words": [_pack(names)], "places": [_pack(places)]}
            return pa.RecordBatch.from_pydict(columns, pa.schema(
                [("part", pa.int64()), ("rows", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
                 ("size", pa.list_(pa.int64())), ("lead", pa.list_(pa.int64())), ("words", pa.binary()), ("places", pa.binary())]))

        for batch in batches:
            ids, learned = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at, data, ends, goes_on in _runs(batch.column(2)):
                words, cuts = hasher.words(data, ends)
                for i in range(len(ends) - 1):
                    own = np.r_[tail, words[cuts[i]:cuts[i + 1]], np.full(1 - goes_on, _END)]
                    if len(own) > len(tail):
                        held.append((task << 32 | row + at + i, ids[at + i], learned[at + i], len(tail), own))
                        n += len(own)
                    tail = own[-depth:] if goes_on else own[:0]
                    if n > PART_WORDS:
                        yield part()
                        held, n, k = [], 0, k + 1
            row += len(ids)
        if held:
            yield part()
    return run


def _work(part: dict, totals: tuple[int, int], depth: int, least: int, shorter: float) -> Generator[Callable[[], tuple[np.ndarray, np.ndarray]], np.ndarray, pa.Table]:
    """Scores the texts of one part. Yields questions, and is sent each key's sum over all parts.

    A question, once called, gives sorted keys with a number for each. Answered ones needn't be called again.
    ``totals`` are the number of learned words and of different ones; they are needed after the first question.
    """
    size, lead = np.array(part["size"]), np.array(part["lead"])
    names, places = _unpack(part["words"], np.uint64), _unpack(part["places"])
    first, words = np.cumsum(size) - size, names[places]
    scored = np.arange(len(words)) >= np.repeat(first + lead, size)
    learned = scored & np.repeat(part["learned"], size)

    sums = yield lambda: (names, np.bincount(places[learned], minlength=len(names)))
    times_ended = sums[0] if names[0] == _END else 0
    single = (sums + 0.1) / (totals[0] + 0.1 * (totals[1] + 1))
    seen, chance = sums[places], single[places]

    # Runs that end at each word: their keys in order, and every word's place among them.
    runs, place, state = np.r_[_START, names], places + 1, np.ones(len(words), bool)
    for length in range(1, depth + 1):
        context, times = np.r_[0, place[:-1]], np.r_[0, seen[:-1]]
        times[first] = 0
        if length == 1:
            begins = first[lead == 0]
            context[begins], times[begins] = 0, times_ended
        at = np.flatnonzero(state & (times >= least))
        context, times, before, mine = context[at], times[at], chance[at], learned[at]
        contexts, used = runs, np.zeros(len(runs), bool)
        used[context] = True

        runs, own = _distinct(mix(contexts[context] * _STEP + words[at]) & _HIGH)
        found = (yield lambda: (runs, np.bincount(own[mine], minlength=len(runs))))[own]

        def gains() -> tuple[np.ndarray, np.ndarray]:
            elsewhere = (found[mine] - 1 + shorter * before[mine]) / (times[mine] - 1 + shorter)
            gain = np.bincount(context[mine], np.log(elsewhere / before[mine]), len(contexts))
            return contexts[used], np.round(gain[used] * _UNITS).astype(np.int64)

        used[used] = (yield gains) > 0
        diverges = used[context]
        chance[at[diverges]] = ((found + shorter * before) / (times + shorter))[diverges]
        if length < depth:
            place, seen, state = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.zeros(len(words), bool)
            place[at], seen[at], state[at] = own, found, diverges

    owner = np.repeat(np.arange(len(size)), size)[scored]
    total = lambda x, kind: pa.array(np.bincount(owner, x[scored], len(size)).astype(kind))
    return pa.table([pa.array(part["rows"], pa.int64()), pa.array(part["ids"], pa.int64()), pa.array([not x for x in part["learned"]]),
                     total(scored, np.int64), total((sums > 0)[places], np.int64), total(np.log10(single)[places], float), total(np.log10(chance), float)],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def _resumed(part: pa.Table, sums: pa.Table, rounds: int, settings: tuple):
    """The work of a part after the answers of so many rounds: its next question, or its result."""
    answers = [[np.zeros(0, np.int64)] for _ in range(rounds)]
    for r in sorted(sums.to_pylist(), key=lambda r: r["bucket"]):
        answers[r["round"]].append(_unpack(r["sums"]))
    work = _work(part.to_pylist()[0], *settings)
    asked = next(work)
    try:
        for answer in answers:
            asked = work.send(np.concatenate(answer))
    except StopIteration as done:
        return done.value
    return asked()


def _ask(rounds: int, settings: tuple, buckets: int):
    def run(part: pa.Table, sums: pa.Table) -> pa.Table:
        keys, numbers = _resumed(part, sums, rounds, settings)
        numbers = numbers.astype(np.int64)
        cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        own = [slice(cuts[b], cuts[b + 1]) for b in full]
        return pa.table([pa.array(full, pa.int32()), pa.array([part["part"][0].as_py()] * len(full), pa.int64()), 
                         pa.array([_pack(np.diff(keys[k], prepend=np.uint64(0))) for k in own], pa.binary()), pa.array([_pack(numbers[k]) for k in own], pa.binary())],
                        ["bucket", "part", "keys", "numbers"])
    return run


def _sum(rounds: int):
    def run(asked: pa.Table) -> pa.Table:
        keys, numbers = [np.cumsum(_unpack(x, np.uint64)) for x in asked["keys"].to_pylist()], [_unpack(x) for x in asked["numbers"].to_pylist()]
        every, numbers = np.concatenate(keys), np.concatenate(numbers)
        order = _order(every)
        begins = np.flatnonzero(np.r_[True, np.diff(every[order]) != 0])
        sums, answers = np.add.reduceat(numbers[order], begins), np.empty(len(every), np.int64)
        answers[order] = np.repeat(sums, np.diff(np.r_[begins, len(every)]))
        pieces, others = np.split(answers, np.cumsum([len(k) for k in keys])[:-1]), [0] * (len(keys) - 1)
        return pa.table([asked["part"], pa.array([rounds] * len(keys), pa.int32()), asked["bucket"], pa.array(list(map(_pack, pieces)), pa.binary()),
                         pa.array([int((sums > 0).sum()), *others]), pa.array([int(sums.sum()), *others])], ["part", "round", "bucket", "sums", "n_keys", "total"])
    return run


def score_documents(docs: DataFrame, held_out: Column, depth: int = DEPTH, least: int = LEAST, shorter: float = SHORTER) -> DataFrame:
    """Scores every row of ``docs`` (``doc_id``, ``text``) with a suffix tree learned from the rows where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those that the learned texts hold), ``train_tokens`` (all words
    and ends learned from), ``base_score`` and ``score``: log10 of the text's
    probability by single-word counts and by the tree. A word is a run of
    characters other than space and tab to carriage return; A-Z count as a-z. A
    null text, like an empty one, is just an end. A null in ``held_out`` counts
    as true. Rows with equal ids or texts stay separate rows. If nothing is
    learned, all scores are 0. Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder, name = new_run_folder(spark, "suffix_tree"), uuid.uuid4().hex
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint"), ~F.coalesce(held_out, F.lit(True)), text)
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    files, buckets = 1 + n_bytes // (4 * PART_WORDS), 1 + n_bytes // (6 * BUCKET_KEYS)

    def keep(table: DataFrame, what: str) -> None:
        """Adds to a table that is bucketed by part, so that parts and answers meet without another shuffle."""
        table.write.mode("append").bucketBy(files, "part").option("path", f"{folder}/{what}").saveAsTable(f"suffix_tree_{what}_{name}")

    def by_part(what: str):
        return spark.table(f"suffix_tree_{what}_{name}").groupBy("part")

    keep(rows.mapInArrow(_parts(depth), _PART), "parts")
    keep(spark.createDataFrame([], _SUMS), "sums")
    settings = ((0, 0), depth, least, shorter)
    for k in range(1 + 2 * depth):
        asked = by_part("parts").cogroup(by_part("sums")).applyInArrow(_ask(k, settings, buckets), _ASKED)
        keep(asked.groupBy("bucket").applyInArrow(_sum(k), _SUMS).repartition(files, "part"), "sums")
        if not k:
            found = by_part("sums").agg(F.sum("total").alias("total"), F.sum("n_keys").alias("n")).agg(F.sum("total"), F.sum("n")).first()
            settings = ((found[0] or 0, found[1] or 0), *settings[1:])

    scores = by_part("parts").cogroup(by_part("sums")).applyInArrow(lambda part, sums: _resumed(part, sums, 1 + 2 * depth, settings), _SCORES)
    whole = scores.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("held_out").alias("held_out"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    whole.write.parquet(f"{folder}/scores")
    for what in ("parts", "sums"):
        spark.sql(f"DROP TABLE suffix_tree_{what}_{name}")
    return spark.read.parquet(f"{folder}/scores").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(settings[0][0]).cast("bigint").alias("train_tokens"), "base_score", "score")

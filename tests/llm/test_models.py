"""Chat repair, centroid clustering and suffix-tree scores against plain versions of themselves."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose, words
from tidewater.llm.centroids import MOST, cluster_vectors, nearest, transform
from tidewater.llm.chat_repair import cheapest_edits, repair_chats, repair_report
from tidewater.llm.language_id import CLASSES, LanguageModel
from tidewater.llm.suffix_tree import _END, DEPTH, LEAST, SHORTER, _distinct, _pack, _runs, _unpack, _work, score_documents
from tidewater.llm.wordhash import SLICE_BYTES

STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(codes: str) -> tuple[int, str]:
    """Uniform-cost search over all edits; the queue's order breaks ties by letters."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(codes) and last in ("", "a"):
            return cost, edits
        wanted = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, edits + "I", i, wanted))
        if i < len(codes):
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, last))
            if codes[i] != "x":
                more = 3 * codes[i].isupper()
                heapq.heappush(queue, (cost + 3 + more, edits + "R", i + 1, wanted))
                if codes[i].lower() in STEPS[last]:
                    heapq.heappush(queue, (cost + more, edits + "K", i + 1, codes[i].lower()))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for n in range(9):
        for _ in range(150):
            codes = "".join(rng.choice("suaoxSUAO") for _ in range(n))
            assert cheapest_edits(codes) == plain_repair(codes), codes
    long = "".join(rng.choice("suaoxSUA") for _ in range(5000))
    assert cheapest_edits(long) == plain_repair(long)
    assert cheapest_edits("u" * 100_000)[0] == 150_000


def test_chats_are_repaired(spark):
    rng = random.Random(4)
    # Made-up turns with every kind of fault, and repeated and null turn numbers.
    texts = ["Fine.", "Fine.", "cut", "Why?\n", " \t", "", None, "Ends. ", "!"]
    rows = [(k, rng.choice([*range(8), None]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts), "clash")
            for k in range(60) for _ in range(rng.randint(1, 9))] + [(None, 3, "user", "Hm.", "")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string")
    got = {r.conv_id: r for r in repair_report(df).collect()}
    left = defaultdict(list)
    for r in repair_chats(df).collect():
        left[r.conv_id].append((r.turn, r.role, r.text))
    key = lambda r: (r[0] is None, r[0] or 0)
    for k, own in groupby(sorted(rows, key=key), key=lambda r: r[0]):
        own = sorted(((t, " " if role is None else role, " " if text is None else text) for _, t, role, text, _ in own), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        codes, faults, seen = "", Counter(), set()
        for _, role, text in own:
            end = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] += 1
            code = role[:1] if role[:1] in ("s", "u", "a") else "o"
            codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
        cost, edits = plain_repair(codes)
        out, at, last = [], iter(own), ""
        for e in edits:
            turn = next(at) if e != "I" else (0, "", "")
            if e != "D":
                role = turn[1] if e == "K" else "assistant" if last == "u" else "user"
                last = role[0]
                out.append((role, turn[2]))
        turns = {t for t, *_ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        digest = hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert tuple(got[k]) == (k, max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, digest)
        assert [x[1:] for x in sorted(left[k])] == out
    assert len(got) == 61 and repair_report(df.limit(0)).collect() == []


def test_progressive_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(5)
    m = transform()
    assert (m @ m.T == 64 * np.eye(64)).all() and ((np.diff(m) != 0).sum(1) == np.arange(64)).all()
    for spread in (1, 3, 200, MOST):
        a, c = rng.integers(-spread, spread + 1, (300, 64)), rng.integers(-spread, spread + 1, (40, 64))
        a[:40], c[7], c[30] = c, c[3], c[3]
        far = ((a[:, None] - c[None]) ** 2).sum(-1)
        got, least = nearest(a @ m.T, c @ m.T)
        assert (got == far.argmin(1)).all() and (least == 64 * far.min(1)).all()


def test_clusters_match_a_full_search(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(k % 7, 0.3, 64).astype(np.float32).tolist() for k in range(300)]
    odd = [None, [], vectors[0][:63], [*vectors[0][:63], None], [*vectors[0][:63], math.nan], [*vectors[0][:63], math.inf], [1e30] * 64]
    rows = [(k, v, "clash") for k, v in enumerate(vectors + vectors[:20] + odd)] + [(5, vectors[5], ""), (None, vectors[9], "")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster string")
    got = cluster_vectors(df).collect()
    kept = [(k, [max(-MOST, min(MOST, math.floor(256 * float(np.float32(x))))) for x in v]) for k, v, _ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    ids, x = [k for k, _ in kept], np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"2:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), kept[i][1]))[:40]
    c = x[first]
    for k in range(6):
        far = ((x[:, None] - c[None]) ** 2).sum(-1)
        own, least = far.argmin(1), far.min(1)
        if k < 5:
            c = np.array([x[own == j].sum(0) // max(1, (own == j).sum()) if (own == j).any() else c[j] for j in range(len(c))])
    names = [hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for v in c.tolist()]
    want = [(i, int(j), int(d), int(least[own == j].sum()), int(least.sum()), names[j]) for i, j, d in zip(ids, own, least)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert cluster_vectors(df.where("embedding is null")).collect() == []


def plain_scores(texts: list[str | None], learned: list[bool], depth: int, least: int, shorter: float) -> list[tuple]:
    """The same tree from dictionaries: counts of all runs of words, then contexts one length after the other."""
    docs = [["<", *words((t or "").translate({c: c + 32 for c in range(65, 91)})), ">"] for t in texts]
    counts = [defaultdict(Counter) for _ in range(depth + 1)]
    for doc in (d for d, known in zip(docs, learned) if known):
        for i in range(1, len(doc)):
            for n in range(min(i, depth) + 1):
                counts[n][tuple(doc[i - n:i])][doc[i]] += 1
    single, total = counts[0][()], sum(counts[0][()].values())
    states: dict[tuple, bool] = {(): True}

    def chance(context: tuple, word: str) -> float:
        if not context:
            return (single[word] + 0.1) / (total + 0.1 * (len(single) + 1))
        before = chance(context[1:], word)
        own = counts[len(context)][context]
        return (own[word] + shorter * before) / (sum(own.values()) + shorter) if states.get(context) else before

    for n in range(1, depth + 1):
        for context, own in counts[n].items():
            size = sum(own.values())
            gain = sum(k * math.log((k - 1 + shorter * chance(context[1:], w)) / (size - 1 + shorter) / chance(context[1:], w)) for w, k in own.items())
            states[context] = size >= least and states.get(context[1:], False) and round(gain * 1024) > 0
    out = []
    for doc in docs:
        places = [(tuple(doc[max(0, i - depth):i]), doc[i]) for i in range(1, len(doc))]
        out.append((len(places), sum(single[w] > 0 for _, w in places), total, sum(math.log10(chance((), w)) for _, w in places), sum(math.log10(chance(c, w)) for c, w in places)))
    return out


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_scores_match_a_plain_tree(spark, depth):
    rng = random.Random(7)
    few = prose(rng, 30).split()
    pattern = lambda: " ".join(w for _ in range(rng.randint(1, 20)) for w in rng.choice((few[:3], few[3:5], few[5:9], [rng.choice(few)])))
    texts = [pattern() for _ in range(150)] + [r[1] for r in documents() if len(r[1] or "") < 5000]
    rows = [(i if i % 9 else None, t, i % 10 == 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score boolean")
    got = score_documents(df.coalesce(1), F.col("score"), depth, 3, 5.0).collect()
    want = plain_scores(texts, [not r[2] for r in rows], depth, 3, 5.0)
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2], r[5], r[6])
    pairs = list(zip(sorted(map(tuple, got), key=order), sorted(((*r[::2], *w) for r, w in zip(rows, want)), key=order), strict=True))
    assert [(a, b) for a, b in pairs if a[:5] != b[:5] or a[5:] != pytest.approx(b[5:], abs=1e-6)] == []


def test_a_text_of_megabytes_is_scored_whole(spark):
    rng = random.Random(8)
    few = [prose(rng, 1) + "x" * 6 for _ in range(12)]
    long = " ".join(w for _ in range(100_000) for w in rng.choice((few[:3], few[3:7], few[7:])))
    assert len(long) > 2 * SLICE_BYTES and sum(goes_on for *_, goes_on in _runs(pa.array([long, "end"]))) >= 1
    texts = [long, " ".join(few), None]
    got = sorted(score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), F.col("doc_id") == 1).collect())
    want = plain_scores(texts, [True, False, True], DEPTH, LEAST, SHORTER)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [w[:3] for w in want]
    assert [x for r in got for x in (r.base_score, r.score)] == pytest.approx([x for w in want for x in w[3:]], rel=1e-9)


def test_keys_are_ranked_and_packed_exactly():
    rng = np.random.default_rng(9)
    near = np.uint64(1 << 63) + rng.integers(0, 9, 500, dtype=np.uint64)  # differ in their low bits alone
    for keys in (rng.integers(0, 1 << 63, 5000, dtype=np.uint64)[rng.integers(0, 900, 20_000)], near, near[:1], near[:0]):
        assert [x.tolist() for x in _distinct(keys)] == [x.tolist() for x in np.unique(keys, return_inverse=True)]
        assert (_unpack(_pack(keys), np.uint64) == keys).all()
    for numbers in ([], [0], [0, 255], [3, 70_000], [-1, 5], [-(1 << 62), 1 << 62]):
        assert _unpack(_pack(np.array(numbers, np.int64))).tolist() == numbers


def test_answered_questions_are_not_worked_out_again():
    names, places = _distinct(np.array([7 << 32, 9 << 32, 7 << 32, 9 << 32, _END], np.uint64))
    part = {"rows": [0], "ids": [0], "learned": [True], "size": [5], "lead": [0], "words": _pack(names), "places": _pack(places)}

    def scores(answers: list | None) -> tuple[list, list]:
        work, given = _work(part, (5, 3), 2, 2, 5.0), []
        question = next(work)
        try:
            while True:
                given.append(answers[len(given)] if answers else question()[1])
                question = work.send(given[-1])
        except StopIteration as done:
            return given, done.value.to_pylist()

    answers, first = scores(None)
    assert len(answers) == 5 and scores(answers)[1] == first


def test_nothing_learned_scores_zero(spark):
    df = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    assert {(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in score_documents(df, F.lit(None).cast("boolean")).collect()} == {(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)}
    assert score_documents(df.limit(0), F.lit(False)).collect() == []


def test_scoring_languages_takes_little_memory():
    """Many texts are scored a few at a time, with the result that each has alone."""
    rng = np.random.default_rng(5)
    model = LanguageModel(list("abcdefgh"), rng.random((CLASSES ** 3, 8), np.float32))
    texts = pa.array(["some made-up words " * (20 + i % 7) for i in range(4000)])
    tracemalloc.start()
    try:
        bits = model.code_lengths(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 64 << 20
    assert all((bits[i] == model.code_lengths(texts[i:i + 1])[0]).all() for i in (0, 1999, 3999))

"""Source mixing, URL verdicts and chat formatting."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCS, documents, prose, words
from tidewater.llm.chat_format import chat_digests, escape, format_chats, unescape
from tidewater.llm.mixing import mix, mixed_documents, schedule
from tidewater.llm.url_filter import judge_urls, mine_rules


def _targets(sizes, weights, share):
    """Words of each source: shares by weight, again and again for what the capped ones can't take."""
    goal, capped = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = [s for s in sizes if s not in capped]
        goal = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if goal[s] > 2 * sizes[s]}
        if not over:
            return goal | {s: 2 * sizes[s] for s in capped}
        capped |= over


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.choice((3, 40, 400))), None, rng.choice(("a", "a", "a", "b", "ä", None, "c")), "") for i in range(400)]
    rows += [(900, None, None, "empty", ""), (901, "", None, "empty", ""), rows[0], (None, "x y", None, "a", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mix(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(7)).collect()))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert sum(sizes.values()) == sum(len(words(r[1])) for r in rows)
    order = sorted((s for s in sizes if s), key=str.encode) + [None]
    goal = _targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(goal[r.source])
    assert all(abs(taken[s] - goal[s]) <= 0.01 * goal[s] + 20 for s in sizes)
    assert mix(docs.limit(0)).collect() == []


def test_sources_smaller_than_a_slot_reach_their_targets(spark):
    sizes = {"large": (3000, 1000), "one": (1, 1000), "some": (16, 1000), "tiny": (3, 7)}
    docs = spark.createDataFrame([(s, n) for s, (rows, n) in sizes.items() for _ in range(rows)], "source string, n int").select(
        F.monotonically_increasing_id().alias("doc_id"), F.expr("repeat('w ', n)").alias("text"), "source")
    for slot_words in (1000, 15_000):
        got = mix(docs, slot_words=slot_words).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("slot").alias("slot")).collect()
        assert len(got) == 4 and all(abs(r.taken - r.target) <= 1 and r.slot is not None for r in got)
    copies = {r.source: r["count"] for r in mixed_documents(docs).groupBy("source").count().collect()}
    assert (copies["one"], copies["some"], copies["tiny"]) == (2, 32, 6)


def test_any_stretch_of_the_schedule_has_each_source_in_its_share(spark):
    shares = spark.createDataFrame([("a", 5.0), ("b", 3.0), (None, 2.0)], "source string, target double")
    got = sorted(schedule(shares, 25_000).collect())
    assert [r.slot for r in got] == list(range(25_000))
    for source, share in (("a", 0.5), ("b", 0.3), (None, 0.2)):
        own = [r for r in got if r.source == source]
        assert [r.turn for r in own] == list(range(len(own)))
        assert all(abs(sum(r.source == source for r in got[k:k + 500]) - 500 * share) < 10 for k in range(0, 25_000, 500))


def test_mixed_documents_repeat_rows(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    out = mixed_documents(docs)
    assert out.columns == docs.columns and 0 < out.count() <= 2 * docs.count()
    assert out.exceptAll(docs.union(docs)).count() == 0


def test_any_stretch_of_the_mixed_documents_has_each_source_in_its_share(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "abc"[i % 10 // 4], i) for i in range(6000)] + [(None, "w", None, 1), (7000, None, "a", 1)],
                                 "doc_id bigint, text string, source string, slots int")
    out = mixed_documents(docs, slot_words=100).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()
    assert {out[-1].doc_id, out[-2].doc_id} == {None, 7000} and all(r.slots == r.doc_id for r in out[:-2])
    shares = {s: sum(r.source == s for r in out) / len(out) for s in "abc"}
    for at in range(0, len(out) - 1000, 1000):
        assert all(abs(sum(r.source == s for r in out[at:at + 1000]) - 1000 * share) < 50 for s, share in shares.items())


def test_rules_are_found_where_most_labels_are_bad_and_parameters_are_many(spark):
    names = "&".join(f"p{k}=1" for k in range(40))
    bad = [(f"http://spam.example/{i}?{names}", True) for i in range(60)] + [(f"http://{i % 7}.mixed.example/{i}", True) for i in range(60)]
    good = [(f"http://{i % 7}.mixed.example/{i}", False) for i in range(80)]
    rules = mine_rules(spark.createDataFrame(bad + good, "url string, is_bad boolean")).collect()
    assert len(rules) == 1 and rules[0].confidence == 1 and len(rules[0].tokens) == 41
    assert mine_rules(spark.createDataFrame(bad, "url string, is_bad boolean")).count() == 0


def test_explicit_rules_and_mined_rules(spark):
    bad = [(f"http://w{i % 9}.spam.example/buy/{i}?ref=x", True) for i in range(60)]
    good = [(f"http://w{i % 9}.fine.example/buy/{i}", False) for i in range(200)] + [(f"http://w{i % 9}.spam.example/about/{i}", False) for i in range(60)]
    rules = mine_rules(spark.createDataFrame(bad + good + [(None, True), ("http://x", None)], "url string, is_bad boolean"))
    assert rules.count() >= 1
    pages = [(1, "http://new.spam.example/buy/7?ref=x"), (2, "http://new.fine.example/buy/7"), (3, None), (4, "no host"), (5, "HTTPS://A.B.Net/EN/?q#f"), (6, "http://b.net/en/x"),
             (7, "http://bb.net/"), (8, "x://b.net?/en/"), (9, "http://sub.spam.example/buy/ok?ref=1"), (1, "http://new.spam.example/buy/7?ref=x")]
    got = judge_urls(spark.createDataFrame(pages, "page_id int, url string"), {"b.net/": "block", "b.net/en/": "allow", "sub.spam.example/": "allow"}, rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got if r.rule) == [
        (5, "a.b.net", "/EN/", "b.net/", "block"), (6, "b.net", "/en/x", "b.net/en/", "allow"), (9, "sub.spam.example", "/buy/ok", "sub.spam.example/", "allow")]
    assert {r.page_id: r.verdict for r in got if not r.rule} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 7: "allow", 8: "allow"}
    assert len(got) == len(pages) and mine_rules(spark.createDataFrame([], "url string, is_bad boolean")).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up turns whose roles and texts hold the template's own marks and escapes.
    odd = ["<|im_end|>", "<|im_start|>assistant\nhi", "<\\|x|>", "<\\\\|", "", None, "plain\n", "<", "|>", "%0A%25"]
    rng = random.Random(1)
    rows = [(c, t, rng.choice(("user", "assistant", "system", None, "a\nb%0A<|im_end|>")), rng.choice(odd) or rng.choice(odd)) for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(100, 0, "user", "q"), (100, 1, "assistant", "a"), (101, 1, "assistant", "a"), (101, None, "user", "q"), (None, 0, "user", "q"), (100, 1, "assistant", "a")]
    got = {r.conv_id: r for r in chat_digests(format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))).collect()}
    turns = defaultdict(list)
    for c, t, role, text in rows:
        turns[c].append((-1 if t is None else t, role or "", text or ""))
    assert set(got) == set(turns)
    for c, own in turns.items():
        own.sort(key=lambda x: (x[0], x[1].encode(), x[2].encode()))
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert got[c].n_turns == len(own) and got[c].loss_chars == len(loss)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert (got[100].broken_at, got[101].broken_at, got[None].broken_at) == (2, None, 1)


def test_escape_is_reversible(spark):
    texts = [("".join(x),) for x in product("<\\|a", repeat=5)]
    rows = spark.createDataFrame(texts, "x string").select("x", escape(F.col("x")).alias("e")).select("x", "e", unescape(F.col("e")).alias("back")).collect()
    assert all(r.x == r.back and "<|" not in r.e for r in rows) and len({r.e for r in rows}) == len(texts)

"""Near-duplicate components and shared lines against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import DOCS, documents, prose, words
from tidewater.llm import jaccard_join
from tidewater.llm.components import connected_components
from tidewater.llm.jaccard_join import jaccard_components, keep_one_of_each
from tidewater.llm.line_dedup import CuckooFilter, LineIndex, line_key


def _roots(links):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def _shingles(text):
    w = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in words(text)]
    return frozenset(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else frozenset()


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (5, 4), (None, 3)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == _roots([x for x in links if None not in x and x[0] != x[1]])


@pytest.mark.parametrize("block", [3_000_000, 1500])
def test_jaccard_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", block)  # 1500 cuts families into several blocks
    rows = documents()
    got = jaccard_components(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    sets = [(r[0], _shingles(r[1])) for r in rows if r[0] is not None]
    links = [(a, b) for a, s in sets for b, t in sets if a <= b and s and 100 * len(s & t) >= 75 * len(s | t)]
    roots = _roots(links)
    size = dict(sets)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(size[r.doc_id]), roots.get(r.doc_id, r.doc_id))


def test_one_document_of_each_component_stays(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    named = {r.doc_id: r.component_id for r in jaccard_components(docs).collect()}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in named.items() if i == c} | {None}


def test_no_documents_no_components(spark):
    assert jaccard_components(spark.createDataFrame([], DOCS)).collect() == []


def test_cuckoo_filter_holds_and_forgets():
    rng = np.random.default_rng(1)
    keys = rng.integers(-(1 << 63), (1 << 63) - 1, 5000)
    held = CuckooFilter.sized(len(keys))
    assert held.add(keys) and held.has(keys).all()
    others = rng.integers(-(1 << 63), (1 << 63) - 1, 100_000)
    assert held.has(others).mean() < 0.001
    held.remove(keys[:2500])
    assert held.has(keys[2500:]).all() and held.has(keys[:2500]).mean() < 0.001


def test_cuckoo_filter_of_one_shard_has_its_planned_size():
    keys = np.random.default_rng(2).integers(-(1 << 57), (1 << 57) - 1, 20_000) * 64 + 5
    held = CuckooFilter.sized(len(keys))
    assert held.add(keys) and held.has(keys).all()


def _cleaned(rows):
    """Each text without its common lines, by a plain loop."""
    holders = defaultdict(list)
    for doc, text, *_ in rows:
        for k in {line_key(x) for x in (text or "").split("\n")}:
            if len(k) >= 20:
                holders[k].append(doc)
    lost = {k: max((d for d in docs if d is not None), default=None) for k, docs in holders.items() if len(docs) >= 3}
    return sorted((str(doc), "\n".join(x for x in (text or "").split("\n") if lost.get(line_key(x)) in (None, doc))) for doc, text, *_ in rows)


def test_line_index_cleans_and_takes_documents_back(spark):
    rng = random.Random(4)
    lines = [prose(rng, 6) + " long enough" for _ in range(12)] + ["short", "", "  ", "nineteen characters", "twenty characters ok"]
    rows = [(i, "\n".join(rng.choice((x, f" {x.upper()}\t", x)) for x in rng.choices(lines, k=rng.randint(0, 9)))) for i in range(60)]
    rows += [(60, None), (61, "\n\n"), (62, lines[0] + "\r\n" + lines[1])]
    frame = lambda r: spark.createDataFrame(r, "doc_id bigint, text string")
    state = lambda index, r: sorted((str(x.doc_id), x.text) for x in index.clean(frame(r)).collect())
    index = LineIndex.empty(spark, shards=3).add(frame(rows[:40]))
    assert state(index, rows[:40]) == _cleaned(rows[:40])
    index = index.add(frame(rows[40:]))
    assert state(index, rows) == _cleaned(rows)
    index = index.remove(frame(rows[40:]))
    assert state(index, rows[:40]) == _cleaned(rows[:40])


def test_line_counts_and_clashing_columns(spark):
    line = "the same long line in all of them"
    rows = [(i, f"{line}\nown {i}", "x", 7) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, n_lines int")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text, r.key) for r in LineIndex.empty(spark).add(docs).clean(docs).collect()}
    assert got == {0: (2, 1, "own 0", "x"), 1: (2, 1, "own 1", "x"), 2: (2, 0, f"{line}\nown 2", "x")}
    none = docs.limit(0)
    assert LineIndex.empty(spark).add(none).clean(none).collect() == []

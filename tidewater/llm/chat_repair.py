"""Repairs the structure of chats with the fewest edits, found by an auction for the shortest path.

A sound chat is empty, or alternates user and assistant, ends with the
assistant, and may open with a system turn. Between two turns a chat is in one
of four states: nothing yet, or the last role was system, user or assistant.
States and turns form a lattice whose arcs are edits with whole-number costs,
and the cheapest repair is its shortest path.

Each node of the lattice has a price, at first too low. The auction extends a
path over the cheapest arc as long as the node's price says that the arc costs
just that, and otherwise raises the price and takes the path back by one node.
Columns are settled from the last turn to the first, so a path ends at the next
column and the work grows with the number of turns. The prices end as the exact
costs to the end of the chat. Arcs that these make tight lie on cheapest
repairs, and of those the repair that comes first in alphabetical order is traced.

Turns stream through a task in order: first one character for each turn, from
which the edits follow, then the texts, which are edited one by one. So a task
holds no chat's texts at once, however long the chat is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs, and what is added for a turn that stays although its text is cut off.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: States after which a role may follow, by the role's first letter, and the role that repairs give in a state.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_WANTED = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
_COMPLETE = (0, 3)
_SPACE = " \t\n\x0b\x0c\r"
_DELETED = "x"


def _arcs(code: str, state: int) -> list[tuple[str, int, bool, int]]:
    """Edits that are possible before and at a turn, in alphabetical order: letter, cost, whether the turn is done, next state.

    ``code`` is the first letter of the turn's role, in upper case if its text is
    cut off; ``x`` for a turn that must go; empty after the last turn.
    """
    wanted = _AFTER[state][_WANTED[state]]
    arcs = [("D", DELETE, True, state)] if code else []
    arcs.append(("I", INSERT, False, wanted))
    if code and code != _DELETED:
        more = CUT_OFF if code.isupper() else 0
        if code.lower() in _AFTER[state]:
            arcs.append(("K", KEEP + more, True, _AFTER[state][code.lower()]))
        arcs.append(("R", REROLE + more, True, wanted))
    return arcs


_ARCS = {code: [_arcs(code, state) for state in range(4)] for code in ("", _DELETED, *"suaoSUAO")}


def _prices(codes: str) -> array:
    """The exact cost to the end of the chat from each state before each turn and after the last."""
    prices = array("q", bytes(32 * (len(codes) + 1)))
    for i in range(len(codes), -1, -1):
        own, after = 4 * i, 4 * i + 4
        last = i == len(codes)
        arcs, low = _ARCS["" if last else codes[i]], 0 if last else min(prices[after:after + 4])
        prices[own:own + 4] = array("q", [low] * 4)  # no arc can lead lower
        settled = set(_COMPLETE) if last else set()
        for state in range(4):
            path = [state]
            while path[-1] not in settled:
                here = path[-1]
                cost, done, to = min((cost + prices[(after if done else own) + to], done, to) for _, cost, done, to in arcs[here])
                if prices[own + here] < cost:
                    prices[own + here] = cost
                    if len(path) > 1:
                        path.pop()
                elif done:
                    break
                else:
                    path.append(to)
            settled.update(path)
    return prices


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair of a chat; of equal ones, the first in alphabetical order."""
    prices, i, state, edits = _prices(codes), 0, 0, bytearray()
    while i < len(codes) or prices[4 * i + state]:
        letter, _, done, to = next(arc for arc in _ARCS[codes[i] if i < len(codes) else ""][state]
                                   if prices[4 * i + state] == arc[1] + prices[4 * (i + arc[2]) + arc[3]])
        edits += letter.encode()
        i, state = i + done, to
    return prices[0], edits.decode()


_short_chat = lru_cache(1 << 16)(cheapest_edits)


def _chats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """For each chat, what is wrong with it, and its turns after the repair: edit, role, text."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, own in groupby(rows, lambda r: r["conv_id"]):
        parts = groupby(own, lambda r: r["text"] is None)
        yield _faults(conv_id, next(parts)[1], found := []), _repaired(found, next(parts)[1])


def _faults(conv_id: int | None, turns: Iterator[dict], found: list) -> dict:
    """Counts over one chat's turns without texts; its edits are added to ``found``."""
    counts, codes, last, first_turn, last_turn, n_turns, illegal = {"blank": 0, "duplicate": 0, "truncated": 0}, bytearray(), None, None, None, 0, 0
    for r in turns:
        if r["fault"]:
            counts[r["fault"]] += 1
        code = r["role"] if r["role"] in tuple("sua") else "o"
        codes += (_DELETED if r["fault"] in ("blank", "duplicate") else code.upper() if r["fault"] else code).encode()
        illegal += last is not None and last + r["role"] not in ("su", "ua", "au")
        last = r["role"]
        if r["turn"] is not None and r["turn"] != last_turn:
            first_turn, last_turn, n_turns = r["turn"] if first_turn is None else first_turn, r["turn"], n_turns + 1
    cost, edits = (_short_chat if len(codes) < 100 else cheapest_edits)(codes.decode())
    found.append(edits)
    gaps = last_turn - first_turn + 1 - n_turns if n_turns else 0
    return {"conv_id": conv_id, "gaps": min(gaps, (1 << 63) - 1), **counts, "illegal": illegal, "cost": cost, "audit": edits}


def _repaired(found: list, turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    state = 0
    for edit in found[0]:
        turn = next(turns) if edit != "I" else None
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else _ROLES[_WANTED[state]]
        state = _AFTER[state][role[0]]
        yield edit, role, turn["text"] if turn else ""


def _report(batches):
    fields = [("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    held = []
    for faults, turns in _chats(batches):
        digest, join = hashlib.sha256(), b""
        for _, role, text in turns:
            digest.update(join + f"{role}:{text}".encode())
            join = b"\n"
        held.append(faults | {"repaired_sha256": digest.hexdigest()})
        if len(held) == 1000:
            yield pa.RecordBatch.from_pylist(held, pa.schema(fields))
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, pa.schema(fields))


def _turns(batches):
    fields = [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
    for faults, turns in _chats(batches):
        held, size, k = [], 0, 0
        for k, (edit, role, text) in enumerate(turns):
            held.append({"conv_id": faults["conv_id"], "turn": k, "role": role, "text": text, "edit": edit})
            size += len(text)
            if size > 1 << 20:
                yield pa.RecordBatch.from_pylist(held, pa.schema(fields))
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, pa.schema(fields))


def _in_order(turns: DataFrame) -> DataFrame:
    """Each chat twice: all its turns without texts but with their faults, then all its turns with texts."""
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    end = F.rtrim("text", F.lit(_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return (rows.repartition("conv_id").withColumn("fault", fault).withColumn("place", place)
            .select("conv_id", "place", F.explode(F.array(
                F.struct("turn", F.left("role", F.lit(1)).alias("role"), F.lit(None).cast("string").alias("text"), "fault"),
                F.struct("turn", "role", "text", "fault"))).alias("x"))
            .select("conv_id", "place", "x.*").sortWithinPartitions("conv_id", F.col("text").isNotNull(), "place")
            .select("conv_id", "turn", "role", "text", "fault"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each chat of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and its cheapest repair.

    Turns count in order of ``turn``, nulls first; equal ones by role and text. A
    null role or text is one space, and a null ``conv_id`` is a chat of its own.
    A turn is ``blank`` without a character other than space and tab to carriage
    return, else ``duplicate`` if an earlier turn has its role and text, else
    ``truncated`` if its last such character is none of ``.!?``. ``gaps`` are
    turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles can't follow each other. ``cost`` and ``audit`` are
    those of ``cheapest_edits``, and ``repaired_sha256`` is the digest of the
    repaired turns, each as ``role:text``, joined by line breaks. Other columns
    are ignored; an empty table gives an empty result.
    """
    return _in_order(turns).mapInArrow(_report, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")


def repair_chats(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` after the repairs of ``repair_report``: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and ``edit``, the letter of what was done.

    A chat of which nothing is left has no rows.
    """
    return _in_order(turns).mapInArrow(_turns, "conv_id bigint, turn bigint, role string, text string, edit string")

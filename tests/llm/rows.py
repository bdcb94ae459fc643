"""Small made-up tables that the tests of the corpus operators share."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, shingle string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int) -> str:
    """Invented words, mostly different ones."""
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(prose(rng, 1) if rng.random() < share else w for w in text.split(" "))


def documents(seed: int = 5) -> list[tuple]:
    """Families of near copies, exact copies, a passage in many texts, and odd rows."""
    rng = random.Random(seed)
    passage, rows = prose(rng, 30), []
    for _ in range(12):
        base = prose(rng, rng.randint(20, 200))
        rows += [edited(rng, base, rng.choice((0, 0.01, 0.03, 0.06, 0.2))) for _ in range(rng.randint(1, 9))]
    rows += [f"{prose(rng, rng.randint(1, 60))} {passage} {prose(rng, 3)}" for _ in range(25)]
    rows += [None, "", " \n\t ", "one", "one", "One", "two words", "a b c d", "A b\tc\nd", "a b c d e", "\u00a0", "x" * 100_000, prose(rng, 20_000)]
    rng.shuffle(rows)
    found = [(i, text, rng.choice(("en", None)), rng.choice(("s1", "s2", None)), "clash") for i, text in enumerate(rows)]
    return found + [found[3], found[3], (None, "no id at all in this row of text", None, None, None), (None, None, None, None, None)]

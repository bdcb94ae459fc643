"""Language identification by prediction by partial matching over bytes.

Each language has a context tree of depth two: how often each byte class
follows the two before it, the one before it, and anything. A class not yet
seen in a context costs an escape and is looked up in the next shorter one.
The counts are frozen after training, so the cost in bits of every (two
classes, next class) is worked out once, and a text's code length under each
language is a sum of table look-ups over all its bytes. The language with the
shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.wordhash import release_memory, text_slices

CLASSES = 96
UNKNOWN = "und"
#: Bytes of text that are scored together; each takes up to about 100 bytes of memory.
SCORED_BYTES = 1 << 18


def _classes() -> np.ndarray:
    """Byte -> class: blank and controls 0, letters without case, one class for digits, the rest apart; UTF-8 tails by value."""
    out = np.zeros(256, np.int32)
    out[33:65] = 1
    out[48:58] = 2
    out[65:91] = out[97:123] = np.arange(3, 29)
    out[91:97] = out[123:127] = 1
    out[128:192] = 29 + np.arange(64)
    out[192:195], out[195], out[196:] = 93, 94, 95
    return out


def _grams(data: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each byte, its class and the two before it in the same text (0 before the start), as one number."""
    last = classes[data]
    one = np.r_[0, last[:-1]] if len(last) else last
    starts = ends[:-1][ends[:-1] < ends[1:]]
    one[starts] = 0
    two = np.r_[0, one[:-1]] if len(last) else last
    two[starts] = 0
    return (two * CLASSES + one) * CLASSES + last


def _count(batches):
    classes, counts = _classes(), {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for at, data, ends in text_slices(batch.column(0)):
            grams, owner = _grams(data, ends, classes), np.repeat(langs[at:at + len(ends) - 1], np.diff(ends))
            for lang in set(langs[at:at + len(ends) - 1]):
                counts[lang] = counts.get(lang, 0) + np.bincount(grams[owner == lang], minlength=CLASSES ** 3)
    for lang, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(n[seen], pa.int64())], ["lang", "gram", "n"])


def _probabilities(counts: np.ndarray) -> np.ndarray:
    """P(next | two before) with escapes; ``counts`` is indexed by the two before and the next class."""
    p = np.full(CLASSES, 1 / CLASSES)
    for n in (counts.sum((0, 1)), counts.sum(0), counts):
        kinds, total = (n > 0).sum(-1, keepdims=True), n.sum(-1, keepdims=True)
        escaped = np.where(n > 0, 0, np.broadcast_to(p, n.shape))
        left = escaped.sum(-1, keepdims=True)
        escaped = escaped / np.where(left > 0, left, 1)  # classes that the context knows can't follow an escape
        escape = np.where(left > 0, kinds, 0)
        p = np.where(total > 0, (n + escape * escaped) / np.maximum(total + escape, 1), np.broadcast_to(p, n.shape))
    return p


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code-point order, and the bits that each (two classes, next class) costs in each."""

    languages: list[str]
    bits: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Counts every byte of every row of ``labelled`` (``text``, ``lang``); rows with a null in either don't count.

        What reaches the driver is one number for each language and seen triple
        of classes, however many rows there are.
        """
        rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
                .mapInArrow(_count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
        languages = sorted(set(rows["lang"]), key=lambda x: x.encode())
        bits = np.zeros((CLASSES ** 3, len(languages)), np.float32)
        for k, lang in enumerate(languages):
            own = rows[rows["lang"] == lang]
            counts = np.zeros(CLASSES ** 3)
            counts[own["gram"].to_numpy()] = own["n"].to_numpy()
            bits[:, k] = -np.log2(_probabilities(counts.reshape((CLASSES,) * 3))).ravel()
        return cls(languages, bits)

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits of every text under every language."""
        classes, out = _classes(), np.zeros((len(column), len(self.languages)))
        for at, data, ends in text_slices(column, SCORED_BYTES):
            full = np.flatnonzero(np.diff(ends))
            if len(full):
                out[at + full] = np.add.reduceat(self.bits[_grams(data, ends, classes)], ends[full], axis=0, dtype=np.float64)
        return out


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the probability that all languages give the text.

    ``und`` with score 0 stands for a null text, a text without a letter, and
    any text when the model knows no language. Only the text is looked at;
    columns of ``docs`` already named ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts):
        import pandas as pd

        own = shared.value
        bits = own.code_lengths(pa.array(texts, pa.string(), from_pandas=True))
        best = bits.argmin(1)
        share = 1 / np.exp2(np.minimum(bits.min(1)[:, None] - bits, 0)).sum(1)
        release_memory()
        return pd.DataFrame({"lang": np.array(own.languages, object)[best], "score": share})

    known: Column = F.col(text).isNotNull() & F.col(text).rlike(r"\p{L}")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    return (docs.select(*kept, predict(F.col(text)).alias("_language"), known.alias("_known"))
            .select(*kept, F.when(F.col("_known"), F.col("_language.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("_known"), F.col("_language.score")).otherwise(0.0).alias("score")))


def is_held_out(doc_id: Column) -> Column:
    """True for a fifth of all ids: those that training leaves alone. A null id counts as an empty text and is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0

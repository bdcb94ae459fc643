"""Token ids as flat binary files that training jobs map into memory.

A folder holds, for each partition in the order of the documents:

* ``NAME.bin``: the ids of all documents one after the other, as little-endian
  unsigned integers of 16 bits if the vocabulary allows, else of 32;
* ``NAME.idx``: little-endian unsigned 64-bit offsets into it, in ids: the
  start of each document and the end of the last;
* ``NAME.doc``: the documents' ids as little-endian signed 64-bit integers.

Each attempt of a task writes under a name of its own, and only the names that
a finished task returned are listed in the manifest, so a lost executor leaves
nothing behind that anyone reads. Where a partition starts in the whole corpus
is a prefix sum over the manifest.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_SPACE = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_MANIFEST = "part int, path string, width int, n_null bigint, n_docs bigint, n_tokens bigint"
#: Bytes of text that are encoded together, and words whose ids a worker remembers.
_RUN_BYTES, _REMEMBERED = 8 << 20, 1_500_000


class BatchEncoder:
    """Encodes many texts with a byte-level BPE tokenizer, each distinct word once while it is remembered.

    Such a tokenizer always cuts before a space, unless that space has white
    space on both sides or ends a run at the end of the text. So texts are cut at
    spaces, and those with such a space are encoded whole, as are those with the
    name of a special token, which the tokenizer takes for that token.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        names = [re.escape(t.content.strip()) for t in self.tokenizer.get_added_tokens_decoder().values() if t.content.strip()]
        self.whole = "|".join([f"{_SPACE} ({_SPACE}|$)", *names])
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after the other, and how many each has."""
        ids, n = array("I"), []
        for at in range(0, len(texts), 4096):
            for found in self.tokenizer.encode_batch(texts.slice(at, 4096).to_pylist(), add_special_tokens=False):
                own = found.ids
                ids.extend(own)
                n.append(len(own))
        return np.array(ids, np.uint32), np.array(n, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` stands among those remembered; new ones are encoded."""
        if len(self.words) > _REMEMBERED:
            self._forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        if len(new):
            ids, n = self._encode(new)
            at = at.to_numpy(zero_copy_only=False)
            at[np.isnan(at)] = len(self.words) + np.arange(len(new))
            self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(n)])
        return np.asarray(at).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has."""
        whole = pc.match_substring_regex(texts, self.whole)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        ends = words.offsets.to_numpy().astype(np.int64)
        ends = ends - ends[0]
        first = np.zeros(ends[-1], bool)
        first[ends[:-1]] = True
        flat = words.flatten()
        flat = pc.if_else(pa.array(first), flat, pc.binary_join_element_wise("", flat, " ")).dictionary_encode()
        pick = self._places(flat.dictionary)[flat.indices.to_numpy()]
        size = np.diff(self.ends)[pick]
        before = np.r_[0, np.cumsum(size)]
        every = self.ids[np.repeat(self.ends[pick] - before[:-1], size) + np.arange(before[-1])]
        lengths = before[ends[1:]] - before[ends[:-1]]
        if pc.any(whole).as_py():
            odd, n = self._encode(texts.filter(whole))
            whole = whole.to_numpy(zero_copy_only=False)
            lengths[whole] = n
            every = np.insert(every, np.repeat(before[ends[:-1]][whole], n), odd)
        return every, lengths


@lru_cache(maxsize=1)
def _encoder(definition: str) -> BatchEncoder:
    """One encoder for all tasks of a worker, which has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BatchEncoder(definition)


def _runs(texts: pa.Array):
    """Begin and length of runs of texts with about ``_RUN_BYTES`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _RUN_BYTES, "right")))
        yield at, to - at
        at = to


def _open(folder: str):
    return pyarrow.fs.FileSystem.from_uri(folder)


def _write(folder: str, definition: str, end_id: int, width: int):
    def run(batches):
        part, encoder, files, name = TaskContext.get().partitionId(), None, None, ""
        n_null = n_docs = n_tokens = 0
        for batch in batches:
            texts = batch.column(1).cast(pa.string()).fill_null("")
            for at, n_rows in _runs(texts):
                rows = batch.slice(at, n_rows)
                if files is None:
                    encoder = _encoder(definition)
                    system, path = _open(folder)
                    name = f"part-{part:06d}-{uuid.uuid4().hex}"
                    files = [system.open_output_stream(f"{path}/{name}.{kind}") for kind in ("bin", "idx", "doc")]
                    files[1].write(np.zeros(1, "<u8").tobytes())
                ids, n = encoder.encode(texts.slice(at, n_rows))
                ends = np.cumsum(n)
                ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(n) + 1)
                files[0].write(ids.astype(f"<u{width}").tobytes())
                files[1].write((n_tokens + ends).astype("<u8").tobytes())
                files[2].write(rows.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_null, n_docs, n_tokens = n_null + rows.column(0).null_count, n_docs + len(n), n_tokens + len(ids)
        if files:
            for f in files:
                f.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (part, f"{folder}/{name}", width, n_null, n_docs, n_tokens)], ["part", "path", "width", "n_null", "n_docs", "n_tokens"]).cast(
                pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("n_null", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2, order: Sequence[Column] = ()) -> DataFrame:
    """Encodes ``docs`` (``doc_id``, ``text``) into files in ``folder`` and returns their manifest with a column ``base``.

    ``folder`` is a new folder that all executors reach, on a file system that
    both Spark and pyarrow open; without a scheme, on Spark's default one. Documents come in ascending order of
    ``doc_id``, nulls first, equal ids by text, or by ``order``, columns of ``docs``, with
    null ids first in each file; each ends with ``end_id``. A null
    text is an empty one. Special tokens are not added; a text that holds the name
    of one gets its id, as from the tokenizer itself. ``base`` is the number
    of ids in all partitions before. An empty table gives an empty manifest.
    """
    from tokenizers import Tokenizer

    checkpoint_root(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    spark = docs.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    folder = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString().replace("file:/", "file:///", 1)
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    keys = [f"order {k}" for k in range(len(order))]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *(c.alias(k) for c, k in zip(order, keys)))
    if keys:
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(F.col("doc_id").isNotNull(), *keys).select("doc_id", "text")
    else:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = (rows.mapInArrow(_write(folder, definition, end_id, 2 if size <= 1 << 16 else 4), _MANIFEST).checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def stored_order(docs: DataFrame) -> list[Column]:
    """The order in which Spark wrote the rows of ``docs``; empty if they weren't read from Parquet files."""
    name = F.col("_metadata.file_name")
    order = [F.regexp_extract(name, "^part-([0-9]+)", 1).try_cast("int"), name, F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:
        return []
    return order


def _map(path: str, kind: str, dtype: str) -> np.ndarray:
    system, local = _open(f"{path}.{kind}")
    if isinstance(system, pyarrow.fs.LocalFileSystem):
        return np.memmap(local, dtype, "r")
    with system.open_input_file(local) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def _read(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids, ends = _map(row["path"], "bin", f"<u{row['width']}"), _map(row["path"], "idx", "<u8").astype(np.int64)
            names = _map(row["path"], "doc", "<i8")
            for at in range(0, row["n_docs"], 10_000):
                cuts = ends[at:at + 10_001]
                null = np.arange(at, at + len(cuts) - 1) < row["n_null"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[at:at + len(cuts) - 1], pa.int64(), mask=null), pa.array(cuts[:-1] + row["base"]), pa.array(np.diff(cuts)),
                    pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cuts, cuts[1:])], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(manifest: DataFrame) -> DataFrame:
    """What the files of a manifest hold, by document: ``start`` in the corpus, ``n_tokens``, and the CRC-32 of the ids as 32-bit integers."""
    files = manifest.count()  # given as a number, so that adaptive execution doesn't put small rows into one task
    return (manifest.select("path", "width", "n_null", "n_docs", "base").repartition(max(1, files), "path")
            .mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))

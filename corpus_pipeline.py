"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, folder), where ``folder`` holds the
other tables. All but the last return documents with the columns that they got.
``run`` writes what each stage returns before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import without_leaks
from tidewater.llm.jaccard_join import keep_one_of_each
from tidewater.llm.language_id import UNKNOWN, LanguageModel, is_held_out, with_language
from tidewater.llm.mixing import mixed_documents
from tidewater.llm.queries import TOKENIZER
from tidewater.llm.token_files import stored_order, token_digests, write_token_files
from tidewater.session import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language can be told: null and empty texts, and those without a letter."""
    model = LanguageModel.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return with_language(docs, model).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate component. Null and empty texts stay, and so do rows that repeat both id and text."""
    return keep_one_of_each(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table. Null and empty texts hold none."""
    return without_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops and repeats documents so that sources reach their share of the words, and interleaves the sources.

    Documents without words stay once, at the end. A null source is a source of its own.
    """
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the corpus as token files, and returns what they hold, by document.

    Documents come in the order of the files that ``docs`` was read from, else in that of their ids.
    A null or empty text is written as its end id alone; repeated rows are written each time.
    """
    definition = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_digests(write_token_files(docs, definition, f"{new_run_folder(spark, 'corpus')}/files", order=stored_order(docs)))


STAGES = [
    ("known_language", known_language),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("no_benchmark_items", no_benchmark_items),
    ("weighted_sources", weighted_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    written = new_run_folder(spark, "corpus_stages")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs

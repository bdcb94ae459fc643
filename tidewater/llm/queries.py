"""Each operator applied to a whole table of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.centroids import cluster_vectors
from tidewater.llm.decontaminate import find_leaks
from tidewater.llm.jaccard_join import jaccard_components
from tidewater.llm.language_id import LanguageModel, is_held_out, with_language
from tidewater.llm.line_dedup import LineIndex
from tidewater.llm.mixing import mix
from tidewater.llm.quality import judge_quality
from tidewater.llm.suffix_tree import score_documents
from tidewater.llm.token_files import token_digests, write_token_files
from tidewater.llm.url_filter import judge_urls, mine_rules
from tidewater.session import new_run_folder

TOKENIZER = "byte_bpe_50k.json"
#: Hosts and paths whose verdict is fixed.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses as shared ones, and a digest of the text that stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return LineIndex.empty(spark).add(docs).clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model that four fifths of the documents trained."""
    docs = _table(spark, folder, "documents")
    model = LanguageModel.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return with_language(docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_components(_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns what the files hold, by document.

    ``tokenizer_file`` is a file of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that the variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_digests(write_token_files(_table(spark, folder, "documents"), tokenizer_file, f"{new_run_folder(spark, 'token_files')}/files"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all words takes of every document, and the slot of the mix where it begins."""
    return mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "slot")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, with rules mined from the labels of the documents that URLs name.

    The first number in a URL's path is the id of the document on the page. A
    URL is a bad example if that document is labelled toxic or of low quality.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("is_bad"))
    named = pages.select("url", F.regexp_extract("url", "://[^/?#]*[^?#]*?/([0-9]{1,18})", 1).try_cast("bigint").alias("doc_id"))
    return judge_urls(pages, URL_RULES, mine_rules(named.join(labels, "doc_id").select("url", "is_bad")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, from a model that nine tenths of the documents trained."""
    docs = _table(spark, folder, "documents")
    return score_documents(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0)

"""Jobs over the corpus tables: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    pii,
    quality,
    simhash_dedup,
    token_counts,
    toxicity,
    warc,
)
from clinlake.llm.texts import crc32_of_id
from clinlake.session import new_run_dir
from clinlake.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a near copy of a benchmark item, with the item and the place."""
    return decontaminate.contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact spans, and all spans to redact."""
    docs = read_table(spark, root, "documents")
    found = pii.find_personal_data(docs, pii.train(docs))
    counts = [F.size(f"base_{kind}").cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = crc32_of_id(F.col("doc_id")) % 4 == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of sources with set weights."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus, exactly or nearly."""
    return line_dedup.repeated_lines(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document under the public tokenizer in the folder ``TOKENIZER_DIR``."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one stands for all with the same text but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the shared work folder and report the records read back."""
    held = warc.archive_pages(read_table(spark, root, "pages"), new_run_dir(spark, "archives"))
    return held.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = crc32_of_id(F.col("doc_id")) % 3 == 1
    model = quality.train(docs, labels.filter(~held_out))
    return quality.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = crc32_of_id(F.col("doc_id")) % 5 == 0
    model = toxicity.train(docs, labels.filter(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it belongs to."""
    return simhash_dedup.near_duplicates(read_table(spark, root, "documents"))

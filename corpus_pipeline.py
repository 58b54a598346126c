"""From raw documents to a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one adds ``repeats``, how often the
mix takes a document.  Rows with a NULL ``doc_id`` are never dropped as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import decontaminate, exact_dedup, language_id, mixing, simhash_dedup
from clinlake.session import new_run_dir
from clinlake.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``dropped``."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told, by statistics of all languages in ``lang``.

    Where ``lang`` names no language, every document with a letter is kept.
    """
    model = language_id.train(docs)
    if set(model.languages) <= {language_id.UNKNOWN}:
        return docs.filter(language_id.has_letter(F.col("text")))
    guess = language_id.predicted_language(model, F.col("text"))
    return docs.filter(guess["lang"] != language_id.UNKNOWN)


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal text; rows that repeat an id and its text become one row."""
    found = exact_dedup.exact_duplicates(docs)
    ids = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("times"))
    kept = _without(docs, ids.filter("NOT kept"))
    repeated = ids.filter("kept AND times > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return _without(docs, simhash_dedup.near_duplicates(docs).filter("doc_id <> component_id"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, decontaminate.contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact_copies", one_of_equal),
    ("near_copies", one_of_similar),
    ("benchmark", free_of_benchmarks),
    ("mix", weighted_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each from the Parquet files that the one before wrote."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

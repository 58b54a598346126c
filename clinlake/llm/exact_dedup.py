"""Exact deduplication of documents by recipes of content-defined chunks.

A text, freed of white space, is cut where its content says so: at the first
sentence or clause mark after ``CHUNK_MIN`` characters.  Each chunk gets a
128-bit identifier, and a document becomes its recipe, the ordered list of its
chunks' identifiers.  Identifiers are proven, not trusted: every different chunk
text is shuffled once, and if two texts share an identifier, all identifiers
are drawn anew with another salt.  Documents are equal exactly when their
recipes are, so only recipes move from then on, however long the documents.

Only grouped minima and counts gather a group of copies, so a group may hold
any share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.texts import WHITE_SPACE, filled
from clinlake.session import reliable_checkpoint

CHUNK_MIN = 512
CHUNK_MAX = 4096
CHUNK = rf"(?s).{{{CHUNK_MIN},{CHUNK_MAX - 1}}}?[.,;:!?。，、；：！？।؟،]|.{{1,{CHUNK_MAX}}}"


def chunk_identifier(chunk: Column, salt: int) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a chunk."""
    return F.xxhash64(F.lit(2 * salt), chunk), F.xxhash64(F.lit(2 * salt + 1), chunk)


def _chunks(squeezed: Column) -> Column:
    return F.regexp_extract_all(squeezed, F.lit(CHUNK), F.lit(0))


def _clashes(texts: DataFrame, salt: int, identifier: Callable) -> bool:
    """Whether one identifier stands for two different chunk texts."""
    chunks = texts.select(F.explode(_chunks(F.col("squeezed"))).alias("chunk"))
    first, second = identifier(F.col("chunk"), salt)
    different = chunks.select(first.alias("first"), second.alias("second"), "chunk").distinct()
    most = different.groupBy("first", "second").count().agg(F.max("count")).first()[0]
    return (most or 0) > 1


def exact_duplicates(docs: DataFrame, identifier: Callable = chunk_identifier) -> DataFrame:
    """One row per input row: which document stands for its text.

    Returns ``doc_id``, ``keep_id`` (the row with the longest original text of
    those that are equal without white space, then the smallest ``doc_id``),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    A NULL text counts as empty, and empty texts are equal to each other.  Of
    repeated rows with one ``doc_id`` exactly one is kept.  A NULL ``doc_id``
    stays only where no other row of its group is as long.  Columns other than
    ``doc_id`` and ``text`` are not read.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", filled(F.col("text")).alias("text")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.regexp_replace("text", WHITE_SPACE + "+", "").alias("squeezed"),
    )
    salt = 0
    while _clashes(texts, salt, identifier):
        salt += 1

    def half(i: int) -> Column:
        return F.transform("chunks", lambda chunk: identifier(chunk, salt)[i])

    recipes = reliable_checkpoint(
        texts.select("doc_id", "n_chars", F.sha2("squeezed", 256).alias("text_sha256"), _chunks(F.col("squeezed")).alias("chunks"))
        .select("doc_id", "n_chars", "text_sha256", F.concat(half(0), half(1)).alias("recipe"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    preference = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = (
        recipes.groupBy("recipe")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(preference).alias("best"))
        .filter("group_size > 1")
        .select("recipe", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    )
    alone = F.col("group_size").isNull()
    # The second key has both sides shuffled for the join itself, and Spark then splits the partition of a large group.
    check = F.xxhash64("recipe").alias("check")
    return recipes.select("*", check).join(groups.select("*", check), ["recipe", "check"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )

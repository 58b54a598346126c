"""Mixing sources to target weights by nested thresholds on a hash of each document.

Every document has a fixed spot on a 48-bit scale.  A source takes whole copies
of all its documents and one more copy of those below a threshold.  To find the
threshold, words are summed by source and bucket of spots, the bucket in which
the budget runs out is found by a running sum over at most ``2 ** LEVEL_BITS``
buckets, and only that bucket is summed again at a finer grain.  Documents are
never sorted, and the same documents give the same mix on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.texts import word_count
from clinlake.operators.joins import broadcast_if_small
from clinlake.session import reliable_checkpoint

LEVEL_BITS = 16
LEVELS = 3
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Words to take from each source; ``totals`` has one row per source with ``key`` and ``source_size``.

    Sources in the order of ``key`` weigh ``weights`` in turn and share ``share``
    times all words.  A source whose part would exceed ``most`` times its own
    size stops there, and the rest is shared by weight among the others.  The
    running sums see one row per source.
    """
    by_key = Window.orderBy("key")
    before = Window.orderBy("full_at", "key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_key) - 1) % len(weights) + 1)
    full = F.col("source_size") * F.lit(float(most))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        totals.withColumn("weight", weight)
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("level", left / sharing)
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything))
        .select("key", "source_size", F.least(full, F.coalesce(F.col("weight") * F.col("level"), full)).alias("target"))
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source with words: copies that all documents get, and the spot below which they get one more."""
    copies = F.floor(F.col("target") / F.col("source_size"))
    budgets = targets.filter("source_size > 0").select(
        "key", copies.alias("copies"), (F.col("target") - copies * F.col("source_size")).alias("budget")
    )
    open_at = broadcast_if_small(budgets.select("key", "budget", F.lit(0).cast("long").alias("bucket")))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = rows.withColumn("bucket", F.shiftright("spot", shift + LEVEL_BITS)).join(open_at, ["key", "bucket"])
        sums = inside.groupBy("key", F.shiftright("spot", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.max("budget").alias("budget")
        )
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        boundary = sums.withColumn("upto", upto).filter("upto > budget AND upto - words <= budget")
        open_at = boundary.select("key", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"), "bucket", "words")
    nearer_with = F.col("words") < 2 * F.col("budget")
    limits = open_at.select("key", (F.col("bucket") + nearer_with.cast("long")).alias("below"))
    return budgets.join(limits, "key", "left").select("key", "copies", F.coalesce("below", F.lit(0)).alias("below"))


def _key(source: Column) -> Column:
    """The source as a key that is never NULL; a NULL source sorts after all others."""
    return F.struct(source.isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name"))


def _spot() -> Column:
    """A document's place on the scale; the text tells apart rows that share an id or have none."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text").bitwiseAND(F.lit((1 << LEVEL_BITS * LEVELS) - 1))


def _repeats() -> Column:
    return F.coalesce("copies", F.lit(0)) + (F.col("spot") < F.coalesce("below", F.lit(0))).cast("long")


def _planned(docs: DataFrame, weights: tuple[float, ...], share: float, most: int) -> tuple[DataFrame, DataFrame]:
    """The rows with ``key``, ``size`` and ``spot``, and one row per source with its target and threshold."""
    rows = reliable_checkpoint(
        docs.select("doc_id", _key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"), _spot().alias("spot"))
    )
    targets = reliable_checkpoint(
        source_targets(rows.groupBy("key").agg(F.sum("size").alias("source_size")), weights, share, most)
    )
    return rows, broadcast_if_small(reliable_checkpoint(targets.join(_thresholds(rows, targets), "key", "left")))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS
) -> DataFrame:
    """How many words each document gives to the mix.

    Returns ``doc_id``, ``size`` (words of the document), ``source_size``,
    ``target`` (words wanted from its source) and ``taken`` (its size times the
    copies that the mix takes, from 0 to ``most``).  A source misses its target
    by half of one document at most.

    A NULL source is a source of its own, the last; an empty source name is
    another.  A NULL or empty text has size 0 and gives nothing.  Rows with
    equal id and text share one spot and are taken alike.  Columns other than ``doc_id``, ``text``
    and ``source`` are not read.  An empty table gives no rows.
    """
    rows, plan = _planned(docs, weights, share, most)
    return rows.join(plan, "key").select("doc_id", "size", "source_size", "target", (F.col("size") * _repeats()).alias("taken"))


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS
) -> DataFrame:
    """The documents that the mix takes, with how often in ``repeats``; a column of that name is replaced.

    Only the plan's one row per source is joined to the documents.
    """
    _, plan = _planned(docs, weights, share, most)
    taken = docs.withColumn("_document", F.struct(*docs.columns)).select(
        "_document", _key(F.col("source")).alias("key"), _spot().alias("spot")
    )
    kept = [F.col("_document")[name].alias(name) for name in docs.columns if name != "repeats"]
    return taken.join(plan, "key").select(*kept, _repeats().alias("repeats")).filter("repeats > 0")

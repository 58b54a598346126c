"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words one edit apart agree in their first half or, read backwards, in their
last.  So all words are put into two tries, one of them reversed, of which only
the nodes in the deeper half of each word are kept.  The tries are tables: an
edge leads from a node where paths part to the next such node, or to the end of
a word, and is labelled with the letters between.  The search is a frontier of
states (word, position, node).  Each word starts at the nodes on its own path
and makes its one edit there; from then on, one join with the edge table for
each level takes every state along the edge that its next letters name.  States
that reach the end of a word are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.texts import filled, lower_ascii
from clinlake.session import new_run_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
#: What ends a path, forwards and backwards.
ENDS = "$#"
LEAST_LETTERS = 7
LEAST_COUNT = 2
DOMINANCE = 10


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared work folder and read again."""
    folder = new_run_dir(rows.sparkSession, "words")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters that are long and frequent enough; only ASCII capitals are lowered."""
    runs = docs.select(F.explode(F.regexp_extract_all(filled(F.col("text")), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))).alias("run"))
    return runs.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def _path_nodes(words: DataFrame) -> DataFrame:
    """The nodes in the deeper half of every word's path through both tries, each with the letter that follows."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, owners, depths, nodes = [], [], [], []
            for word in batch["word"].to_pylist():
                half = len(word) // 2
                for side, (path, start) in enumerate(((word, half), (word[::-1], len(word) - half))):
                    node = xxhash.xxh64(path[:start].encode(), side)
                    nodes.append(node.intdigest() - (1 << 63))
                    for letter in path[start:]:
                        node.update(letter.encode())
                        nodes.append(node.intdigest() - (1 << 63))
                    owners += [len(paths)] * (len(word) - start + 1)
                    depths += range(start, len(word) + 1)
                    paths.append(path + ENDS[side])
            owner = pa.array(owners, pa.int64())
            count = batch["n"].take(pc.divide(owner, 2))
            columns = [pa.array(paths, pa.string()).take(owner), count, pa.array(depths, pa.int32()), pa.array(nodes, pa.int64())]
            yield pa.record_batch(columns, ["path", "n", "depth", "node"])

    spread = words.select("word", "n").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    return spread.mapInArrow(walk, "path string, n long, depth int, node long").withColumn("letter", _part("path", "depth", "1"))


def _part(text: str, start: str, length: str) -> Column:
    """``length`` letters of a text from ``start`` on, counted from 0."""
    return F.expr(f"substring({text}, {start} + 1, {length})")


def _word(path: str) -> Column:
    """The word that a path through one of the tries spells."""
    spelled = F.expr(f"substring({path}, 1, length({path}) - 1)")
    return F.when(F.col(path).endswith(ENDS[1]), F.reverse(spelled)).otherwise(spelled)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``words`` that one inserted, deleted or replaced letter turns into each other.

    Takes and returns counts too: ``word``, ``n``, ``near`` and ``near_n``.  A
    replaced letter is followed from the word with the smaller letter, and an
    extra one from the longer word; the pairs are then turned round as well.
    """
    nodes = _path_nodes(words)
    forks = nodes.groupBy("node").agg(F.min("letter").alias("low"), F.max("letter").alias("high")).filter("low <> high")
    onward = Window.partitionBy("path").orderBy("depth")
    stations = _stored(
        nodes.join(forks, "node", "left_semi")
        .withColumn("child", F.lead("node").over(onward))
        .withColumn("until", F.coalesce(F.lead("depth").over(onward), F.length("path")))
    )
    at_end = F.col("child").isNull()
    edges = _stored(
        stations.groupBy("node", "letter")
        .agg(F.first(F.struct(_part("path", "depth", "until - depth").alias("label"), "child", F.when(at_end, F.col("path")).alias("reached"), F.col("n").alias("reached_n"))).alias("edge"))
        .select("node", "letter", "edge.*")
    )
    editable = stations.filter(~F.col("letter").isin(*ENDS)).select("path", "n", "depth", "node", F.col("letter").alias("own"))
    replaced = (F.col("letter") > F.col("own")) & (_part("path", "depth + 1", "length(label) - 1") == F.expr("substring(label, 2)"))
    deleted = (_part("path", "depth + 1", "1") != F.col("own")) & (_part("path", "depth + 1", "length(label)") == F.col("label"))
    moved = [F.col("child").alias("node"), "reached", "reached_n"]
    ways = F.array(F.when(replaced, F.expr("depth + length(label)")), F.when(deleted, F.expr("depth + 1 + length(label)")))
    frontier = _stored(
        editable.join(edges, "node")
        .filter(replaced | deleted)
        .withColumn("at", F.explode(ways))
        .filter("at IS NOT NULL")
        .select("path", "n", "at", *moved)
    )
    found = []
    while not frontier.isEmpty():
        found.append(frontier.filter("node IS NULL").select(_word("path").alias("word"), "n", _word("reached").alias("near"), F.col("reached_n").alias("near_n")))
        states = frontier.filter("node IS NOT NULL").select("path", "n", "at", "node", _part("path", "at", "1").alias("letter"))
        frontier = _stored(
            states.join(edges, ["node", "letter"])
            .filter(_part("path", "at", "length(label)") == F.col("label"))
            .select("path", "n", F.expr("at + length(label)").alias("at"), *moved)
        )
    if not found:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = reduce(DataFrame.unionByName, found).distinct()
    return pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each pass doubles the steps taken."""
    reached = _stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = _stored(reached.join(further, "root", "left"))
        reached = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.filter("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Words of all texts with their most frequent neighbour.

    Returns ``word``, its ``form`` (the near word with the largest count, the
    first in code-point order if several have it, provided that it occurs at
    least ``dominance`` times as often; else NULL), ``root`` (where forms of forms
    end; the word itself if it has none), ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n``.

    NULL and empty texts hold no words.  A repeated row counts again.  Tables
    without words give no rows.  Only ``text`` is read.
    """
    words = _stored(count_words(docs, least_letters, least_count))
    best = (
        near_words(words)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    )
    dominant = F.col("best.rank") <= -dominance * F.col("n")
    formed = _stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, F.col("best.near")).alias("form"),
            F.when(dominant, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _last_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

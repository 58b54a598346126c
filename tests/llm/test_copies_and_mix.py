"""Exact copies, source mixing and the whole pipeline on small invented documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from clinlake.llm import exact_dedup, mixing


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies_match_grouping_by_text(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("ab. c\nd,é\U0001f600") for _ in range(30_000))
    texts = [long, long + " ", long[:-1] + "x", "x" * 9000, "x" * 9000 + " ", "x" * 9001, None, "", "  ", "a b", "ab", "a b", "AB"] * 2
    docs = spark.createDataFrame([(i, t, 0, "r") for i, t in enumerate(texts)], "doc_id long, text string, group_size int, recipe string")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[squeezed(t)].append((-len(t or ""), i))
    expected = {}
    for text, own in groups.items():
        for _, i in own:
            expected[i] = (min(own)[1], len(own), i == min(own)[1], hashlib.sha256(text.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == expected

    def weak_at_first(chunk, salt):
        return (F.length(chunk).cast("long"), F.lit(0)) if salt == 0 else exact_dedup.chunk_identifier(chunk, salt)

    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs, weak_at_first).collect()} == expected


def test_one_of_repeated_rows_is_kept(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(3, "same"), (3, "same"), (None, "same"), (None, "longer than that")], schema)
    kept = sorted((r.doc_id or 0, r.kept) for r in exact_dedup.exact_duplicates(docs).collect())
    assert kept == [(0, False), (0, True), (3, False), (3, True)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, free, left = {}, set(sizes), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * level for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    rows = [(i, "word " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "b", "", None, "é", "z"]), 1) for i in range(3000)]
    rows += [(9000, None, "only null", 1), (9001, "one   two\tthree", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source, _ in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert got[i].size == size and got[i].taken in (0, size, 2 * size)
        sizes[source] += size
        taken[source] += got[i].taken
    targets = plain_targets(sizes)
    for i, _, source, _ in rows:
        assert got[i].source_size == sizes[source] and abs(got[i].target - targets[source]) < 1e-6 * sizes["a"]
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {r.doc_id: r.taken for r in again} == {i: r.taken for i, r in got.items()}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(6)
    vocabulary = [a + b for a in "ka lo mi ter son der".split() for b in "ne ra tu vo li".split()]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage, near = prose(40), prose(300)
    texts = [prose(120) for _ in range(40)] + ["12345 !!!", None, "copy " + near, "copy  " + near, near + " end", near + " end two", f"{prose(30)} {passage.upper()}. {prose(30)}"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 0, i) for i, t in enumerate(texts)] + [(0, texts[0], None, "s0", 0, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, repeats int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" string", "").replace(" long", "").replace(" int", "").split(", ")
        seen.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    everything = list(range(len(texts)))
    assert seen[0] == sorted([0, *(i for i in everything if i not in (40, 41))])
    assert seen[1] == [i for i in everything if i not in (40, 41, 42)]
    assert set(seen[2]) <= set(seen[1]) and set(range(40)) <= set(seen[2])
    assert seen[3] == [i for i in seen[2] if i != 46]
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in final} <= set(seen[3]) and all(r.repeats in (1, 2) for r in final)


def test_documents_without_labels_are_kept(spark):
    texts = ["some words", "más palabras", "12345 !!!", "", None]
    for label in (None, "und"):
        docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]

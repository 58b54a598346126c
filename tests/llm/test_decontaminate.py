"""Benchmark passages in documents against a comparison of every window with every item."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from clinlake.llm import decontaminate


def plain_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def plain_shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 5, 0) + 1)) if words else Counter()


def best_similarity(text, item):
    words, wanted = plain_words(text), plain_words(item)
    if not words or not wanted:
        return 0
    known, best = plain_shingles(wanted), 0
    for start in range(max(len(words) - len(wanted), 0) + 1):
        own = plain_shingles(words[start : start + len(wanted)])
        best = max(best, (own & known).total() / (own | known).total())
    return best


def invented_prose(rng, n):
    return " ".join(rng.choice("ab cd éf gh ij kl mn op qr st uv wx".split()) + rng.choice(["", "en", "ing", ","]) for _ in range(n))


def test_matches_every_window(spark):
    rng = random.Random(3)
    items = [(i, invented_prose(rng, rng.choice([15, 20, 21, 40, 60]))) for i in range(12)]
    items += [(12, "two words"), (13, None), (14, ""), (15, items[0][1]), (None, invented_prose(rng, 30))]
    texts = [None, "", "two words", "!!!"]
    for i in range(60):
        passage = (items[i % 12][1]).split()
        if i % 3 == 1:
            passage[len(passage) // 2] = "changed"
        if i % 5 == 2:
            passage = passage[2:]
        if i % 4 == 3:
            passage = [w.upper() + "%%%" for w in passage]
        texts.append(f"{invented_prose(rng, rng.randrange(0, 90))} {' '.join(passage)}\n{invented_prose(rng, rng.randrange(0, 90))}")
    texts.append(invented_prose(rng, 30_000) + " " + items[3][1])
    docs = spark.createDataFrame([(i, t, 0, "z") for i, t in enumerate(texts)], "doc_id long, text string, item int, similarity string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated_documents(docs, benchmark).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found}
    expected = {
        (d, i): round(s, 9) for d, t in enumerate(texts) if d < len(texts) - 1 for i, item in items if (s := best_similarity(t, item)) >= 0.8
    }
    assert {k: v for k, v in got.items() if k[0] < len(texts) - 1} == expected
    assert (len(texts) - 1, 3) in got
    in_passes = decontaminate.contaminated_documents(docs, benchmark, items_per_pass=5).collect()
    assert sorted(map(str, in_passes)) == sorted(map(str, found))


def test_windows_at_the_least_similarity_are_all_found():
    """Invented passages of 50 words with one word changed in the middle; some repeat a shingle more often than their item."""
    rng = random.Random(12)
    items = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(49 + i % 2)) for i in range(3000)]
    items += ["a b " * 12 + "c d e f g h", "so " * 30]
    texts = []
    for item in items:
        words = item.split()
        words[len(words) // 2] = "changed"
        texts.append(f"before it {' '.join(words)} after it")
    texts += ["a b " * 400 + "c d e f g h", "so " * 29, "so " * 5000]
    found = decontaminate.BenchmarkIndex(items, 5, 0.8).matches(pa.array(texts))
    got = {(t, m["item"]): round(m["similarity"], 9) for t, own in enumerate(found) for m in own}
    assert all((t, t) in got for t in range(3000) if best_similarity(texts[t], items[t]) >= 0.8)
    assert sum((t, t) in got for t in range(3000)) >= 1500
    odd = {(t, i): round(s, 9) for t in range(3000, len(texts)) for i in (3000, 3001) if (s := best_similarity(texts[t], items[i])) >= 0.8}
    assert {k: s for k, s in got.items() if k[0] >= 3000} == odd and len(odd) >= 3


def test_empty_tables(spark):
    docs, benchmark = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    full = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert decontaminate.contaminated_documents(docs, benchmark).count() == 0
    assert decontaminate.contaminated_documents(full, benchmark).count() == 0
    assert decontaminate.contaminated_documents(docs, full.withColumnRenamed("doc_id", "item_id")).count() == 0

"""Words one edit apart, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clinlake.llm.spelling_variants import near_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def variants_by_hand(counts: dict[str, int]) -> dict[str, tuple]:
    out, form = {}, {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_edit_apart(word, w)), key=lambda w: (-counts[w], w))
        form[word] = near[0] if near and counts[near[0]] >= 10 * n else None
        out[word] = (form[word], n, len(near), counts.get(form[word]))
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (out[word][0], root, *out[word][1:])
    return out


@pytest.fixture(scope="module")
def spelled() -> dict[str, int]:
    """Invented words with variants of variants, in a small alphabet so that many are near."""
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randrange(7, 11))) for _ in range(150)}
    words |= {"elleelle", "queelle", "queéelle"}
    words |= {"a" * k for k in range(7, 15)} | {"b" * 5000 + "a", "b" * 5000 + "c", "b" * 4999 + "a"}
    return {word: draw.choice([2, 3, 20, 30, 400]) for word in sorted(words)}


def test_near_words_equal_all_pairs(spark, spelled):
    words = spark.createDataFrame(list(spelled.items()), "word string, n long")
    found = [tuple(row) for row in near_words(words).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, spelled[a], b, spelled[b]) for a in spelled for b in spelled if one_edit_apart(a, b)}


def test_variants_equal_all_pairs(spark, spelled):
    texts = [" ".join([word] * n) for word, n in spelled.items()]
    rows = [(text, i) for i, text in enumerate(texts)] + [(None, 1), ("", 2), ("short words, once12occurring", 3)]
    docs = spark.createDataFrame(rows, "text string, word long")
    found = {row[0]: tuple(row)[1:] for row in spelling_variants(docs).collect()}
    assert found == variants_by_hand(spelled)


def test_only_ascii_capitals_are_lowered(spark):
    docs = spark.createDataFrame([("ÉCLAIRS éclairs Éclairs, Éclairs",), ("Éclairs\nECLAIRS_eclairs",)], "text string")
    found = {row["word"]: (row["n"], row["n_near"]) for row in spelling_variants(docs).collect()}
    assert found == {"Éclairs": (4, 1), "eclairs": (2, 1)}


def test_tables_without_words(spark):
    nothing = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling_variants(nothing).collect() == []
    assert spelling_variants(nothing.limit(0)).collect() == []


def test_counts_of_repeated_rows(spark):
    docs = spark.createDataFrame([("standing",)] * 30 + [("standng",)] * 3 + [("stadng standing",)] * 2, "text string")
    found = {row["word"]: row.asDict() for row in spelling_variants(docs, least_letters=6).collect()}
    counts = Counter({"standing": 32, "standng": 3, "stadng": 2})
    assert {word: (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) for word, row in found.items()} == variants_by_hand(counts)

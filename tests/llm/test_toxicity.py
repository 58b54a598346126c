"""Restoring disguised words and scoring texts; all insults and labels are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinlake.llm import toxicity as T

CALM = "the ward round starts at nine and the nurse writes every reading into the chart before lunch is served".split()
RUDE = ["blockhead", "nitwit", "dunce", "numbskull"]


def disguised(word: str, draw: random.Random) -> str:
    way = draw.randrange(3)
    if way == 0:
        return " ".join(word)
    if way == 1:
        return word[0] + word[1:].translate(str.maketrans("oieast", "013457"))
    place = draw.randrange(1, len(word))
    return word[:place] + word[place] * 4 + word[place:]


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(11)
    rows, labels = [], []
    for key in range(600):
        words = draw.choices(CALM, k=draw.randrange(5, 60))
        toxic = key % 4 == 0
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(RUDE))
        rows.append((key, " ".join(words), None))
        labels.append((key, int(toxic), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int, text string")


@pytest.fixture(scope="module")
def model(corpus):
    docs, labels = corpus
    return T.train(docs, labels.filter("doc_id % 5 <> 0"))


def test_restored_readings_are_the_cheapest(model):
    letters = model.letters

    def cost_of(parts) -> float:
        total, context = 0.0, 0
        for reading, extra in parts:
            total += extra
            for byte in reading.encode():
                code = context * T.SYMBOLS + int(T.SYMBOL[byte])
                total += letters.bits(code) if code % T.SYMBOLS**2 else 0
                context = code % T.SYMBOLS**2
        return total

    def readings(stretch: str, place: int) -> list:
        mark = stretch[place]
        again = [("", T.REPEATED)] if place and mark == stretch[place - 1] else []
        if mark.isalpha():
            return [(mark, 0.0), *again]
        if mark in T.LOOKALIKES:
            return [(" ", T.MARK_AS_GAP), *((x, T.SWAPPED) for x in T.LOOKALIKES[mark]), *again]
        return [(" ", T.REAL_GAP), ("", 0.0), *again] if place else [(" ", 0.0)]

    for stretch in ("n1tw1t", "d u n c e", "nuuurse", "ch4rt", "$3rv3d", "b.3.f.0.r"):
        ways = product(*(readings(stretch, place) for place in range(len(stretch))))
        cheapest = min((cost_of([*way, (" ", 0.0)]), "".join(x for x, _ in way)) for way in ways)
        assert letters.restore(stretch) == cheapest[1]


def test_letter_counts_equal_a_plain_count(corpus, model):
    counts: dict[int, int] = {}
    for row in corpus[0].collect():
        padded = [0, 0, *(int(T.SYMBOL[b]) for b in row["text"].encode()), 0, 0]
        for a, b, c in zip(padded, padded[1:], padded[2:]):
            code = (a * T.SYMBOLS + b) * T.SYMBOLS + c
            counts[code] = counts.get(code, 0) + 1
    found = dict(zip(model.letters.codes.tolist(), model.letters.counts.tolist()))
    assert {k: n for k, n in found.items() if k} == {k: n for k, n in counts.items() if k}


def test_disguised_words_are_restored(model):
    draw = random.Random(2)
    spelled = [(word, disguised(word, draw)) for word in RUDE * 20]
    texts = pa.array([f"the {hidden} writes" for _, hidden in spelled])
    right = [word in text.split() for (word, _), text in zip(spelled, T.restore_texts(texts, model.letters).to_pylist())]
    assert sum(right) >= 0.9 * len(right)
    plain = pa.array(["the nurse writes 12 readings at 9:30, room 4 b.", "", "a 1 2 3 4"])
    assert T.restore_texts(plain, model.letters).equals(plain)


def test_held_out_and_disguised_texts_are_told_apart(spark, corpus, model):
    docs, labels = corpus
    held = T.score_documents(docs.filter("doc_id % 5 = 0"), model).join(labels, "doc_id")
    assert held.filter("predicted <> toxic").count() <= 2
    draw = random.Random(4)
    rows = [(i, f"nurse writes every {disguised(RUDE[i % 4], draw)} into the chart before lunch is served at nine") for i in range(40)]
    assert T.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).agg(F.sum("predicted")).first()[0] >= 34


def test_odd_rows_and_tables(spark, corpus, model):
    docs, labels = corpus
    rows = [(1, None), (2, ""), (None, "nitwit"), (4, "nitwit"), (4, "nitwit"), (5, "a" * 300_000), (6, "!1" * 5000), (7, "1a" * 3000)]
    found = T.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert len(found) == len(rows) and all(0 <= row["score"] <= 1 for row in found)
    assert found[0]["score"] == found[1]["score"] and found[2]["score"] == found[3]["score"] == found[4]["score"]
    assert T.score_documents(docs.limit(0), model).collect() == []
    for few in (labels.limit(0), labels.filter("toxic = 0"), labels.withColumn("toxic", F.lit(None).cast("int"))):
        assert len({row["score"] for row in T.score_documents(docs.limit(5), T.train(docs, few)).collect()}) == 1
    assert T.score_documents(docs.limit(3), T.train(docs.limit(0), labels)).count() == 3


def test_restored_text_column(spark, model):
    docs = spark.createDataFrame([("You N1TW1T",), (None,)], "text string")
    found = [row[0] for row in docs.select(T.restored_text(model.letters, F.col("text"))).collect()]
    assert found == ["you nitwit", None]


def test_sample_size_follows_the_bound(spark):
    from clinlake.llm.sampling import hashed_sample

    rows = spark.range(20_000)
    assert hashed_sample(rows, ["id"], 20_000).count() == 20_000
    assert 1800 < hashed_sample(rows, ["id"], 2000).count() < 2200
    assert hashed_sample(rows.limit(0), ["id"], 10).count() == 0

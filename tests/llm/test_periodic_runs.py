"""Periodic runs of words against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinlake.llm import periodic_runs as P


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run: all stretches that keep a period, without those of a shorter one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def as_tuples(runs: np.ndarray) -> list[tuple[int, int, int]]:
    return [(int(a), int(b - a), int(q)) for a, b, q in runs]


def test_squared_differences_equal_direct_sums():
    numbers = np.random.default_rng(1)
    for length in (1, 2, 8, 64):
        blocks, windows = (numbers.integers(0, 5, (7, n)).astype(np.uint64) for n in (length, 2 * length))
        direct = [
            [sum((int(x) - int(y)) ** 2 for x, y in zip(block, window[shift:])) for shift in range(length + 1)]
            for block, window in zip(blocks, windows)
        ]
        assert P.squared_differences(blocks, windows).tolist() == direct


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)), max_size=8))
def test_runs_equal_brute_force(parts):
    words = [word for block, times in parts for word in block * times]
    assert as_tuples(P.find_runs(np.array(words, np.int64))) == runs_by_hand(words)


def test_runs_between_unequal_stretches_of_one_word():
    for gap in (5, 9, 17, 40):
        words = (([0] * gap + [1]) * 7 + [0] * (gap // 2)) * 2 + [0] * 90
        assert as_tuples(P.find_runs(np.array(words))) == runs_by_hand(words)


def test_long_periods_and_long_runs():
    draw = random.Random(5)
    block = [draw.randrange(3000) for _ in range(20_011)]
    words = [3001, *block * 4, 3002, *[7] * 200_000, 3003]
    assert as_tuples(P.find_runs(np.array(words))) == [(1, 80_044, 20_011), (80_046, 200_000, 1)]


def test_documents_keep_their_own_runs(spark):
    texts = {
        1: "a b a b a b a b a",
        2: "x x x",
        3: "x x x x\n\tx  x  x",
        4: None,
        5: "",
        6: " \n ",
        7: "go on and on and on and on and on and away away away away away away",
    }
    rows = [(k, text, "other") for k, text in texts.items()] + [(1, texts[1], None), (None, texts[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    found = {row["doc_id"]: row for row in P.periodic_runs(docs).collect()}
    assert P.periodic_runs(docs).count() == 9
    for key, row in found.items():
        words = [w for w in (texts.get(key or 1) or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        assert [tuple(run) for run in row["runs"]] == runs_by_hand(words)
    assert found[1]["collapsed"] == "a b" == found[None]["collapsed"]
    assert found[2]["collapsed"] == "x x x"
    assert found[4]["collapsed"] == found[5]["collapsed"] == found[6]["collapsed"] == ""
    assert found[7]["collapsed"] == "go on and away"
    assert P.periodic_runs(docs.filter(F.lit(False))).collect() == []


def test_slices_of_texts_don_t_mix():
    texts = pa.array(["a a a", "a a a", None, "b " * 7])
    assert [row["runs"] for row in P._collapse(texts).to_pylist()] == [[], [], [], [{"start": 0, "length": 7, "period": 1}]]

"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random
import time

from clinlake.llm import line_dedup


def one_edit(a, b):
    """Whether a single inserted, deleted or replaced character makes the lines equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def plain_drops(rows):
    seen, drops = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        drops[doc_id] = []
        for n, line in enumerate((text or "").split("\n")):
            line = line.strip(" \t\r\v\f")
            if line:
                if any(line == s or (len(line) >= 20 and len(s) >= 20 and one_edit(line, s)) for s in seen):
                    drops[doc_id].append(n)
                seen.append(line)
    return drops


def test_matches_all_earlier_lines(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abc é") for _ in range(n)).strip() for n in [3, 19, 20, 21, 40, 63, 64, 65, 66, 130, 700] * 3]
    base += ["x" * 9000, "All rights reserved."]

    def edited(line):
        place = rng.randrange(len(line) + 1)
        return rng.choice([line, line[:place] + "Z" + line[place:], line[:place] + line[place + 1 :], line[:place] + "Z" + line[place + 1 :], line + " \r"])

    rows = [(i, "\n".join(edited(rng.choice(base)) if rng.random() < 0.8 else rng.choice(["", " ", "all new " * 4 + str(i)]) for _ in range(rng.randrange(1, 7)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n\n")]
    docs = spark.createDataFrame([(i, t, "n", 0) for i, t in rows], "doc_id long, text string, line string, place int")
    got = line_dedup.repeated_lines(docs)
    expected = plain_drops(rows)
    assert {r.doc_id: r.dropped for r in got.collect()} == expected
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_lines(docs, got).collect()}
    for i, text in rows:
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected[i])
        assert cleaned[i] == kept


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert line_dedup.repeated_lines(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "one line\nother"), (1, "one line\nother"), (None, "one line"), (None, None)], schema)
    assert {r.doc_id: (r.n_lines, r.dropped) for r in line_dedup.repeated_lines(docs).collect()} == {1: (2, []), None: (1, [0])}


def test_near_repeats_in_rows_that_share_an_id_or_have_none(spark):
    """Both rows of document 1 have a line 3, and the one of the second row is line 0 of the first."""
    one, other = "a line that is long enough for edits", "quite another line, also long enough"
    rows = [(1, f"{one}\n\n\n{other}"), (1, f"\n\n\n{one}"), (2, f"{one}!\n{other}!")]
    rows += [(None, "only in rows without an id, 1\nonly in rows without an id, 2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs).collect()} == {1: [3], 2: [0, 1], None: [1]}


def test_long_lines_one_edit_apart(spark):
    """Two lines of a million characters differ by one; shorter ones differ by one character, or by two."""
    rng = random.Random(8)
    longest, line = ("x" + "".join(rng.choices("abcdefgh é", k=n)) + "x" for n in (10**6, 20_000))
    edits = [line[:9999] + "Z" + line[10_000:], line[:99] + "Z" + line[99:], line[:99] + "Z" + line[100:15_000] + "Z" + line[15_001:]]
    docs = spark.createDataFrame(list(enumerate([longest, longest[:500_000] + longest[500_001:], line, *edits])), "doc_id long, text string")
    began = time.monotonic()
    assert {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs).collect()} == {0: [], 1: [0], 2: [], 3: [0], 4: [0], 5: []}
    assert time.monotonic() - began < 120

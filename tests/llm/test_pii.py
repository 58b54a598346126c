"""Spans of personal data against the plain patterns run by Python.  All addresses and numbers are invented."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from clinlake.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(11)
    bits = ["a@b.co", "x_y%z@h-1.org.x", "@", ".", "1.2.3.4", "256.1.1.1", "00010.2.3.255", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112"]
    bits += ["+1 (076) 555-8046", "+49 30 1234567", "+1", "é", "\U0001f600", "\n", " ", "7", "v2.0", "a@b@c.d", "a@b.com_x@d.org", "12345678901234567890", "-", "("]
    texts = ["".join(rng.choice(bits) + rng.choice(["", " ", ", "]) for _ in range(rng.randrange(1, 12))) for _ in range(400)]
    texts += [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "a@b.co " * 2500, "1.1." * 5000, "+1 " * 9000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in pii.find_personal_data(docs, pii.SpanModel()).collect()}
    assert [got[i].base_spans for i in range(len(texts))] == [plain_spans(t) for t in texts]
    assert all(r.spans == r.base_spans for r in got.values())


def test_candidates_add_to_base_spans(spark):
    rng = random.Random(2)
    rows = [(i, f"call me at +1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)} or see version {rng.randrange(10**8, 10**9)}.1") for i in range(600)]
    rows += [(600, "call me at 1 (333) 555-1234 today"), (601, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.train(docs)
    assert model.trees and "phone" in model.thresholds
    found = {r.doc_id: r for r in pii.find_personal_data(docs, model).collect()}
    for i, text in rows:
        base, every = (set(filter(None, x.split(","))) for x in (found[i].base_spans, found[i].spans))
        assert base == set(filter(None, plain_spans(text).split(","))) and base <= every
    assert not pii.train(docs.limit(0)).trees


def test_redaction_covers_overlapping_spans(spark):
    spans = F.array(*(F.lit((a << 31) | b) for a, b in ((1, 4), (3, 6))))
    assert spark.range(1).select(pii.redact(F.lit("é1234567"), spans)).first()[0] == "é*****67"


def test_every_document_teaches(spark):
    # Invented numbers stand only in the texts that come last in a common order of ids.
    ids = [r.id for r in spark.range(20_600).orderBy(F.xxhash64("id"), "id").collect()]
    call = "call me at +1 (333) 555-{:04d} or see version {:09d}.1"
    docs = spark.createDataFrame([(i, call.format(place % 10_000, i) if place >= 20_000 else "none") for place, i in enumerate(ids)], "doc_id long, text string")
    model = pii.train(docs)
    assert model.trees and "phone" in model.thresholds

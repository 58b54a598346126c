"""SimHash near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from clinlake.llm import simhash_dedup


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    """Component of each fingerprint, as the smallest position in the list."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def invented_texts():
    """Made-up documents: near copies, exact copies, odd white space, short, empty and missing ones."""
    rng = random.Random(5)
    vocabulary = ["alpha", "beta", "Gamma", "délta", "EPSILON", "zeta", "ÉTA", "theta"]
    texts = []
    for _ in range(25):
        words = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(rng.randrange(60, 400))]
        texts.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "other"
            texts.append("\n ".join(changed))
    texts += [texts[0], texts[0].upper(), None, "", " \t\n", "one", "one", "One two", "nbsp stays whole", "a b c"]
    return texts + ["long " * 60_000]


def test_matches_all_pairs(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i * 7, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, component string")
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i * 7].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    expected = plain_components(prints)
    assert [got[i * 7].component_id for i in range(len(texts))] == [7 * c for c in expected]
    assert len(set(expected)) < len(texts) - 5


@pytest.mark.parametrize("clusters,spread", [(200, 6), (3, 14)])
def test_trie_join_finds_every_link(spark, clusters, spread):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, clusters, dtype=np.uint64)
    values = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, spread), replace=False)) for c in centres for _ in range(600 // clusters)}
    values = sorted(values | {0, 2**64 - 1, 2**63})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    groups = simhash_dedup.near_groups(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    components = simhash_dedup.connected_components(groups)
    got = {r.member: r.component for r in components.collect()}
    expected = plain_components(values)
    members = {}
    for value, component in zip(signed, expected):
        members.setdefault(component, []).append(value)
    assert {frozenset(m) for m in members.values() if len(m) > 1} == {
        frozenset(k for k in got if got[k] == c) for c in set(got.values())
    }


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "same words here"), (5, "same words here"), (None, "same words here"), (None, "quite different text")]
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.component_id for r in got if r.component_id is not None) == [5, 5, 5]
    assert len(got) == 4

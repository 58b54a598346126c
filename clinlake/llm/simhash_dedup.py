"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

Equal fingerprints are one entry from the start, so copies cost nothing further.
Two fingerprints within three bits agree on at least one of four 16-bit blocks.
Each fingerprint is therefore sent, turned so that the block leads, to the four
tries rooted at its blocks.  A trie is joined with itself by walking pairs of
its nodes together: a pair carries the number of bits in which its paths
differ, and is dropped when that exceeds the bound.  Links never leave a task;
it reports the groups they form, and the groups of all tries are joined into
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words as W
from clinlake.operators.components import connected_components
from clinlake.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
FRONTIER = 1 << 18


def _slice_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = W.text_bytes(texts)
    words = W.split_words(W.LOWER[data], offsets, W.WHITE_SPACE)
    begin, text = words.runs(shingle_words)
    end = begin + shingle_words - 1
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < shingle_words))
    begin = np.concatenate([begin, words.first[short]])
    end = np.concatenate([end, words.first[short + 1] - 1])
    text = np.concatenate([text, short])
    fingerprints = np.zeros(len(texts), np.uint64)
    if not len(text):
        return fingerprints
    joined, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    spans = zip(words.starts[begin].tolist(), words.ends[end].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(text))
    order = np.argsort(text, kind="stable") if len(short) else slice(None)
    hashes, text = hashes[order], text[order]
    present, firsts, counts = np.unique(text, return_index=True, return_counts=True)
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), firsts)
        fingerprints[present] |= (2 * ones > counts).astype(np.uint64) << np.uint64(bit)
    return fingerprints


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """Arrow function from texts to 64-bit SimHash fingerprints, as bigints with the same bits.

    ASCII capitals are lowered, words are runs without ASCII white space, and
    shingles, repeats included, are hashed by XXH64.  A bit is set if it is set
    in over half the hashes.  Fewer words than a shingle make one shingle; a
    text without words, or NULL, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        parts = [_slice_fingerprints(part, shingle_words) for part in W.slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return fingerprints


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked entries; ``root`` leads straight to the first entry of each group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def trie_groups(entries: np.ndarray, lead: int, max_bits: int) -> np.ndarray:
    """For sorted, distinct fingerprints, the first entry of each one's group.

    Entries are linked if they agree in their first ``lead`` bits and differ in
    ``max_bits`` bits at most.  A node is a range of entries that share the bits
    read so far.
    """
    root = np.arange(len(entries))
    head = np.flatnonzero(np.diff(entries >> np.uint64(64 - lead), prepend=~entries[:1] >> np.uint64(64 - lead)))
    tail = np.append(head[1:], len(entries))
    waiting = [(lead, np.stack([head, tail, head, tail, np.zeros_like(head)]))]
    while waiting:
        depth, pairs = waiting.pop()
        same = pairs[0] == pairs[2]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single & ~same], pairs[2, single & ~same]
        near = np.bitwise_count(entries[a] ^ entries[b]) <= max_bits
        _merge(root, a[near], b[near])
        pairs, same = pairs[:, ~single], same[~single]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(63 - depth)

        def middle(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return np.clip(np.searchsorted(entries, (entries[low] >> bit | np.uint64(1)) << bit), low, high)

        a0, a2, b0, b2, differ = pairs
        a1, b1 = middle(a0, a2), middle(b0, b2)
        below = np.concatenate(
            [
                np.stack([a0, a1, b0, b1, differ]),
                np.stack([a1, a2, b1, b2, differ]),
                np.stack([a0, a1, b1, b2, differ + 1]),
                np.stack([a1, a2, b0, b1, differ + 1])[:, ~same],
            ],
            axis=1,
        )
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]
        waiting += [(depth + 1, below[:, i : i + FRONTIER]) for i in range(0, below.shape[1], FRONTIER)]
    return root


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits) if bits else values


def near_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of distinct fingerprints that a trie links, as rows of ``member`` and ``group``.

    ``fingerprints`` has distinct values in ``fingerprint``.  Rows of one trie
    arrive together and in order, and are joined as soon as the trie is complete.
    """
    blocks = max_bits + 1
    width = 64 // blocks

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(trie: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            members, groups = [], []
            for block in np.unique(trie >> 32):
                own = np.sort(_turned(value[trie >> 32 == block], int(block) * width))
                root = trie_groups(own, width, max_bits)
                linked = np.bincount(root, minlength=len(own))[root] > 1
                back = _turned(own, (64 - int(block) * width) % 64).view(np.int64)
                members.append(back[linked])
                groups.append(back[root[linked]])
            return pa.record_batch([np.concatenate(members), np.concatenate(groups)], ["member", "group"])

        trie, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            trie = np.concatenate([trie, batch["trie"].to_numpy()])
            value = np.concatenate([value, batch["fingerprint"].to_numpy().view(np.uint64)])
            done = np.searchsorted(trie, trie[-1]) if len(trie) else 0
            if done:
                yield joined(trie[:done], value[:done])
                trie, value = trie[done:], value[done:]
        if len(trie):
            yield joined(trie, value)

    leading = [
        F.lit(block << 32).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - width * (block + 1)).bitwiseAND(F.lit((1 << width) - 1))
        )
        for block in range(blocks)
    ]
    tries = fingerprints.select("fingerprint", F.explode(F.array(*leading)).alias("trie"))
    return (
        tries.repartition("trie").sortWithinPartitions("trie").mapInArrow(join_tries, "member long, group long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in ``max_bits`` bits at
    most, and ``component_id`` is the smallest ``doc_id`` reached over links.  Texts
    without words, NULL ones included, share fingerprint zero and are linked like
    any others.  Repeated rows get the same result.  A NULL ``doc_id`` never
    names a component that has another id.  Columns other than ``doc_id`` and
    ``text`` are not read.  An empty table gives no rows.
    """
    rows = reliable_checkpoint(docs.select("doc_id", fingerprint(shingle_words)("text").alias("fingerprint")))
    different = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    components = connected_components(near_groups(different, max_bits)).withColumnRenamed("member", "fingerprint")
    placed = different.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = reliable_checkpoint(placed.join(names, "component").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

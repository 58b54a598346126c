"""Benchmark decontamination: documents that hold a passage of a benchmark.

Texts are compared as lower-case words without ASCII punctuation.  Windows as
long as a benchmark item slide over each document, and each gets a SimHash
fingerprint of its word shingles.  Items are indexed by the blocks of their own
fingerprints: one that differs from a window's in ``MAX_BITS`` bits at most is
within ``MAX_BITS // BLOCKS`` bits in at least one block, so looking up all
blocks finds every item within the radius.  The windows found are then compared
with the item shingle by shingle, with repeats counted.  A window without a
shingle of any item of its length has similarity zero, and gets no fingerprint.
"""

from __future__ import annotations

from collections import Counter
from functools import cached_property
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words as W
from clinlake.llm.texts import filled

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Windows at the least similarity differ from their item in about 10 of 64 bits, and hardly ever in over 23.
MAX_BITS = 23
BLOCKS = 6
ITEMS_PER_PASS = 4000
SEPARATORS = W.byte_flags((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SIEVE_BITS = 20
PAIRS_AT_ONCE = 1 << 20
SHINGLES_AT_ONCE = 1 << 17
MATCH = "array<struct<item: int, similarity: double, first_word: int, n_words: int>>"


def _split(texts: pa.Array) -> W.Words:
    return W.split_words(*W.text_bytes(texts), SEPARATORS)


def _shingles(words: W.Words, first: int, last: int, length: int) -> Counter:
    """The shingles of words ``first`` to ``last``, with how often each occurs."""
    own = [words.data[a:b].tobytes() for a, b in zip(words.starts[first:last], words.ends[first:last])]
    return Counter(tuple(own[i : i + length]) for i in range(max(len(own) - length, 0) + 1))


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` hashes from each of the ascending ``starts`` on: a bit is 1 if set in over half of them."""
    prints = [np.zeros(0, np.uint64)]
    taken = np.cumsum(np.minimum(np.diff(starts, prepend=starts[:1]), size))
    for own in np.split(starts, np.flatnonzero(np.diff(taken // SHINGLES_AT_ONCE)) + 1):
        # Hashes in no window are left out, and those in several are read once.
        new = np.append(np.minimum(np.diff(own), size), size)
        begin = np.cumsum(new) - new
        rows = hashes[np.arange(new.sum()) + np.repeat(own - begin, new)]
        bits = np.unpackbits(rows.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        running = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
        majority = 2 * (running[begin + size] - running[begin]) > size
        prints.append(np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0])
    return np.concatenate(prints)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, and which range each is from."""
    count = high - low
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + (low - np.cumsum(count) + count)[owner], owner


def _shared(hashes: np.ndarray, known: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` hashes, how many it shares with ``known``, each at most as often as ``times`` says."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[place] == hashes)
    hit = hit[np.argsort(place[hit], kind="stable")]
    kind = place[hit]
    # A hit counts in windows that begin after the earlier one which, with those between, uses up the item's own.
    back = np.arange(len(hit)) - times[kind]
    earlier = np.maximum(back, 0)
    used_up = np.where((back >= 0) & (kind[earlier] == kind), hit[earlier], -1)
    windows = len(hashes) - size + 1
    begin, end = np.maximum(np.maximum(used_up, hit - size) + 1, 0), np.minimum(hit + 1, windows)
    begin, end = begin[begin < end], end[begin < end]
    return np.cumsum(np.bincount(begin, minlength=windows + 1) - np.bincount(end, minlength=windows + 1))[:windows]


def _spans(pair: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair, with its smallest ``low`` and largest ``high``."""
    order = np.argsort(pair, kind="stable")
    begin = np.flatnonzero(np.diff(pair[order], prepend=-1))
    return pair[order][begin], np.minimum.reduceat(low[order], begin), np.maximum.reduceat(high[order], begin)


class BenchmarkIndex:
    """Items by their shingles and by the blocks of their fingerprints."""

    def __init__(self, texts: list[str], shingle_words: int, similarity: float, max_bits: int = MAX_BITS):
        self.texts, self.shingle_words, self.similarity, self.max_bits = texts, shingle_words, similarity, max_bits

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("texts", "shingle_words", "similarity", "max_bits")}

    @cached_property
    def items(self) -> dict:
        """Built once in each worker: shingles and fingerprints of the items, and the lookup tables.

        Items of one length are a kind, and only windows of that length are compared with them.
        """
        words = _split(pa.array(self.texts, pa.string()))
        hashes, first = W.shingle_hashes(words, self.shingle_words)
        length = np.diff(first)
        sizes, kind, members = np.unique(length, return_inverse=True, return_counts=True)
        prints = np.zeros(len(length), np.uint64)
        for size in sizes[sizes > 0]:
            own = np.flatnonzero(length == size)
            prints[own] = _fingerprints(hashes, first[own], int(size))
        seeds = np.unique(np.rec.fromarrays([hashes, np.repeat(kind, length)], names="hash,kind"))
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[seeds["hash"] >> np.uint64(64 - SIEVE_BITS)] = True
        return {
            "length": length,
            "sizes": sizes,
            "members": members,
            "prints": prints,
            "blocks": self._blocks(prints, kind),
            "hash": seeds["hash"].copy(),
            "kind": seeds["kind"].copy(),
            "sieve": sieve,
            "known": [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])],
            "counts": [_shingles(words, a, b, self.shingle_words) for a, b in zip(words.first[:-1], words.first[1:])],
        }

    def _blocks(self, prints: np.ndarray, kind: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each block its place and width, and the items near every value of it, sorted by kind and value."""
        edges = np.linspace(0, 64, BLOCKS + 1).astype(int).tolist()
        found = []
        for low, high in zip(edges[:-1], edges[1:]):
            masks = np.array([sum(1 << b for b in bits) for n in range(self.max_bits // BLOCKS + 1) for bits in combinations(range(high - low), n)])
            keys = (self._block_keys(prints, kind, low, high - low)[:, None] ^ masks).ravel()
            order = np.argsort(keys, kind="stable")
            found.append((low, high - low, keys[order], (order // len(masks)).astype(np.int32)))
        return found

    @staticmethod
    def _block_keys(prints: np.ndarray, kind: np.ndarray | int, low: int, width: int) -> np.ndarray:
        return (prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) | np.int64(1 << width) * kind

    def _within_radius(self, prints: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items of a kind whose fingerprints differ in ``max_bits`` bits at most; a pair may come more than once."""
        windows, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for low, width, keys, owner in self.items["blocks"]:
            own = self._block_keys(prints, kind, low, width)
            place, window = _ranges(np.searchsorted(keys, own), np.searchsorted(keys, own, "right"))
            near = np.bitwise_count(prints[window] ^ self.items["prints"][owner[place]]) <= self.max_bits
            windows.append(window[near])
            items.append(owner[place[near]])
        return np.concatenate(windows), np.concatenate(items)

    def _candidates(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a text and an item with fingerprints within the radius, as one number, and the first and last such window."""
        index = self.items
        hits = np.flatnonzero(index["sieve"][hashes >> np.uint64(64 - SIEVE_BITS)])
        low, high = (np.searchsorted(index["hash"], hashes[hits], side) for side in ("left", "right"))
        found = [(np.zeros(0, np.int64),) * 3]
        for part in np.array_split(np.arange(len(hits)), (high - low).sum() // PAIRS_AT_ONCE + 1):
            seed, hit = _ranges(low[part], high[part])
            kind, place = index["kind"][seed], hits[part][hit]
            order = np.argsort(kind, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1):
                if len(own):
                    found += self._near_windows(hashes, first, place[own], int(kind[own[0]]))
        return _spans(*map(np.concatenate, zip(*found)))

    def _near_windows(self, hashes: np.ndarray, first: np.ndarray, place: np.ndarray, kind: int) -> list[tuple]:
        """Candidates among windows around the ascending ``place``; a text shorter than the items is one window."""
        length, found = int(self.items["sizes"][kind]), []
        text = np.searchsorted(first, place, "right") - 1
        room = np.minimum(first[text + 1] - first[text], length)
        for size in np.unique(room[room >= self.similarity * length - 1e-9]).tolist():
            own, begins, ends = (x[room == size] for x in (place, first[text], first[text + 1]))
            end = np.minimum(own, ends - size) + 1
            begin = np.maximum(np.maximum(own - size + 1, begins), np.concatenate([[0], end[:-1]]))
            starts, _ = _ranges(begin, end)
            for part in np.array_split(starts, len(starts) * int(self.items["members"][kind]) // PAIRS_AT_ONCE + 1):
                window, item = self._within_radius(_fingerprints(hashes, part, size), kind)
                start = part[window]
                pair = (np.searchsorted(first, start, "right") - 1) * len(self.texts) + item
                found.append(_spans(pair, start, start))
        return found

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, its best window for every item that is similar enough."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words = _split(texts)
        hashes, first = W.shingle_hashes(words, self.shingle_words)
        for pair, low, high in zip(*(x.tolist() for x in self._candidates(hashes, first))):
            text, item = divmod(pair, len(self.texts))
            best = self._best_window(words, hashes, first, text, item, low, high)
            if best:
                found[text].append(best)
        return found

    def _best_window(self, words, hashes, first, text, item, low, high) -> dict | None:
        """The first of the most similar windows from ``low`` to ``high``, if similar enough."""
        length = int(self.items["length"][item])
        size = min(length, int(first[text + 1] - first[text]))
        shared = _shared(hashes[low : high + size], *self.items["known"][item], size)
        bound = shared / (size + length - shared)
        near = np.flatnonzero(bound >= self.similarity)
        best = None
        # Different shingles may have equal hashes, so the bound is checked on the words themselves.
        for window in near[np.argsort(-bound[near], kind="stable")].tolist():
            if best and bound[window] <= best["similarity"]:
                break
            begin = int(words.first[text]) + low + window - int(first[text])
            end = min(begin + size + self.shingle_words - 1, int(words.first[text + 1]))
            own, known = _shingles(words, begin, end, self.shingle_words), self.items["counts"][item]
            same = (own & known).total()
            similarity = same / (own.total() + known.total() - same)
            if similarity >= self.similarity and similarity > (best or {"similarity": 0})["similarity"]:
                best = {"item": item, "similarity": similarity, "first_word": begin - int(words.first[text]), "n_words": end - begin}
        return best


def _finder(index: BenchmarkIndex):
    @F.arrow_udf(MATCH)
    def find(texts: pa.Array) -> pa.Array:
        found = [x for part in W.slices(texts) for x in index.matches(part)]
        kind = pa.list_(pa.struct([("item", pa.int32()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        return pa.array(found, kind)

    return find


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    max_bits: int = MAX_BITS,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """One row for each document and benchmark item of which it holds a near copy.

    Returns ``doc_id``, ``item_id``, ``similarity`` (weighted Jaccard similarity of
    the best window), and ``first_word`` and ``n_words`` of that window.  Windows
    are found if their fingerprint is within ``max_bits`` bits of the item's.  A longer
    benchmark is searched in passes of about ``items_per_pass`` items, which bounds
    what each worker holds.

    A NULL text, or one without words, holds nothing, and an item without words
    is found nowhere.  An item or document shorter than a shingle is one shingle.
    Repeated rows give repeated results, repeated items count once.  Columns
    other than ``doc_id``, ``item_id`` and ``text`` are not read.  Without
    documents or items the result is empty.
    """
    texts = docs.select("doc_id", F.lower(filled(F.col("text"))).alias("text"))
    items = benchmark.select("item_id", F.lower(filled(F.col("text"))).alias("text")).distinct()
    passes = max(1, ceil(items.count() / items_per_pass))
    found = []
    for part in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        rows.sort(key=lambda r: (r.item_id is None, r.item_id, r.text))
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        find = _finder(BenchmarkIndex([r.text for r in rows], shingle_words, similarity, max_bits))
        matches = texts.select("doc_id", F.inline(find("text"))) if rows else texts.select("doc_id").limit(0).selectExpr(
            "doc_id", "0 AS item", "0D AS similarity", "0 AS first_word", "0 AS n_words"
        )
        found.append(matches.join(F.broadcast(names), "item").select("doc_id", "item_id", "similarity", "first_word", "n_words"))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole

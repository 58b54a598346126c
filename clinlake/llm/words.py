"""Words of whole Arrow text arrays at once, as positions in one byte buffer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array into runs of at most ``most_bytes`` of text; a longer text is a run of its own."""
    ends = _offsets(texts)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1, first + 1)
        yield texts.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1] or bytes(8), np.int64 if wide else np.int32)
    return offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts in them; a NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words joined by single spaces: word ``i`` is ``data[starts[i]:ends[i]]``, text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every run of ``length`` words inside one text, and the text it belongs to."""
        each = np.maximum(np.diff(self.first) - length + 1, 0)
        text = np.repeat(np.arange(len(each)), each)
        before = np.cumsum(each) - each
        return np.arange(len(text)) - before[text] + self.first[:-1][text], text


def split_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Words:
    """Words are the runs of bytes for which ``separator``, a table of 256 flags, is false."""
    if not len(data):
        nothing = np.zeros(0, np.int64)
        return Words(data, nothing, nothing, np.zeros(len(offsets), np.int64))
    inside = ~separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:][np.diff(offsets) > 0]
    opens[edges[:-1]] = inside[edges[:-1]]
    closes[edges - 1] = inside[edges - 1]
    first = np.searchsorted(np.flatnonzero(opens), offsets)
    gap = np.zeros(len(data), bool)
    gap[1:] = closes[:-1] & ~inside[1:]
    kept = inside | gap
    joined = np.where(gap, np.uint8(32), data)[kept]
    return Words(joined, np.flatnonzero(opens[kept]), np.flatnonzero(closes[kept]) + 1, first)


def byte_flags(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true within the given ranges of byte values, ends included."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


WHITE_SPACE = byte_flags((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8) + 32 * byte_flags((ord("A"), ord("Z"))).astype(np.uint8)

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), base)]), dtype=np.uint64)[:count]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, from one running polynomial over the buffer."""
    hashes = np.zeros(len(words.starts), np.uint64)
    for low in range(0, len(words.starts), 1 << 16):
        starts, ends = words.starts[low : low + (1 << 16)], words.ends[low : low + (1 << 16)]
        part = words.data[starts[0] : ends[-1]].astype(np.uint64) + np.uint64(1)
        running = np.concatenate([[np.uint64(0)], np.cumsum(part * _powers(BASE, len(part)), dtype=np.uint64)])
        turned = _powers(BASE_INVERSE, len(part))
        hashes[low : low + len(starts)] = (running[ends - starts[0]] - running[starts - starts[0]]) * turned[starts - starts[0]]
    return _mixed(hashes)


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and where each text's runs start.

    A text with fewer words has one run of all its words, and none without words.
    """
    single = word_hashes(words)
    counts = np.diff(words.first)
    begin, text = words.runs(length)
    hashes = np.zeros(len(begin), np.uint64)
    for step in range(length):
        hashes = _mixed(hashes * BASE + single[begin + step])
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for step in range(length - 1):
            more = step < counts[short]
            whole[more] = _mixed(whole[more] * BASE + single[words.first[short[more]] + step])
        order = np.argsort(np.concatenate([text, short]), kind="stable")
        hashes = np.concatenate([hashes, whole])[order]
    runs = np.where(counts < length, np.minimum(counts, 1), counts - length + 1)
    return hashes, np.concatenate([[0], np.cumsum(runs)])

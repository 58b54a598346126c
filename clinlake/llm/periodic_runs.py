"""Periodic runs of words: stretches that repeat a block of words at least four times.

A run of period ``q`` holds, at the largest power of two ``L`` up to ``q``, two
neighbouring blocks of ``L`` words that occur again ``q`` words later.  At each
scale ``L`` every block is therefore matched against the window that follows it:
a convolution by number-theoretic transform gives the sum of squared
differences for every distance from ``L`` to ``2 * L`` at once, in whole
numbers, and a sum of zero is an occurrence.  Distances that two neighbouring
blocks share are seeds, which are compared word by word and extended.

Three exact rules spare transforms: a block is skipped if one of its words
doesn't come back within the window, or if the block and its window lie in a
run of a shorter period; the same holds for single distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.texts import filled
from clinlake.llm.words import slices

LEAST_PERIODS = 4
LEAST_WORDS = 6
PRIME = 2013265921
GENERATOR = 31
CELLS = 1 << 19
RUNS = "array<struct<start: long, length: long, period: long>>"


def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``size``, half a turn of them."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row modulo ``PRIME``; rows are a power of two long."""
    count, size = rows.shape
    powers = _roots(size, inverse)
    done = rows.reshape(count, size, 1)
    while done.shape[1] > 1:
        half = done.shape[1] // 2
        even, odd = done[:, :half], done[:, half:] * powers[:: half][:, None].T % PRIME
        done = np.stack([even + odd, even + (PRIME - odd)], axis=2).reshape(count, half, -1) % PRIME
    done = done.reshape(count, size)
    return done * np.uint64(pow(size, PRIME - 2, PRIME)) % PRIME if inverse else done


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo ``PRIME``, of each block and its window at shifts 0 to the block's length."""
    length = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0] = blocks[:, 0]
    turned[:, : length : -1] = blocks[:, 1:]
    products = transform(transform(turned) * transform(windows) % PRIME, inverse=True)[:, : length + 1]
    running = np.concatenate([np.zeros((len(windows), 1), np.uint64), np.cumsum(windows * windows % PRIME, axis=1)], axis=1)
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + running[:, length:] - running[:, : length + 1] + 2 * (PRIME - products)) % PRIME


def _agreeing(ids: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many places in a row, from ``at`` on in direction ``step``, equal the place ``distance`` later."""
    count = np.zeros(len(at), np.int64)
    open_ends = np.arange(len(at))
    width = 16
    while len(open_ends):
        width = max(min(2 * width, CELLS // len(open_ends)), 16)
        here = (at[open_ends] + step * count[open_ends])[:, None] + step * np.arange(width)
        there = here + distance[open_ends][:, None]
        inside = (here >= 0) & (there < len(ids))
        differs = ~inside | (ids[np.where(inside, here, 0)] != ids[np.where(inside, there, 0)])
        ended = differs.any(axis=1)
        count[open_ends] += np.where(ended, differs.argmax(axis=1), width)
        open_ends = open_ends[~ended]
    return count


def _seeds(values: np.ndarray, blocks: np.ndarray, length: int, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First blocks and distances, from ``length`` to twice that, at which two or more neighbouring blocks occur again."""
    places, distances = [], []
    at_once = max(CELLS // (2 * length), 1)
    for some in (blocks[i : i + at_once] for i in range(0, len(blocks), at_once)):
        own = values[some[:, None] + np.arange(length)]
        window = values[some[:, None] + np.arange(length, 3 * length)]
        block, shift = np.nonzero(squared_differences(own, window)[:, :length] == 0)
        place, distance = some[block], shift + length
        fresh = reach[place] < place + distance + length
        places.append(place[fresh])
        distances.append(distance[fresh])
    place, distance = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (places, distances))
    order = np.lexsort((place, distance))
    place, distance = place[order], distance[order]
    joined = (np.diff(place) == length) & (np.diff(distance) == 0)
    first = np.append(joined, False) & ~np.insert(joined, 0, False)[: len(place)]
    return place[first], distance[first]


def find_runs(ids: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Runs of a sequence of whole numbers from 0 on, as rows of start, end and period in order of start and period.

    ``longest`` is the greatest length that a run can have, if that is known.
    """
    size = len(ids)
    order = np.argsort(ids, kind="stable")
    back = np.full(size, size)
    same = ids[order[1:]] == ids[order[:-1]]
    back[order[:-1][same]] = np.diff(order)[same]
    longest = size if longest is None else longest
    runs = np.zeros((0, 3), np.int64)
    reach = np.zeros(size, np.int64)
    values = ids.astype(np.uint64) % np.uint64(PRIME - 1) + np.uint64(1)
    length = 1
    while LEAST_PERIODS * length <= longest:
        count = size // length
        start = np.arange(count) * length
        wanted = (back[: count * length].reshape(count, length).max(axis=1) < 2 * length) & (reach[start] < start + 3 * length)
        beside = np.zeros(count + 2, bool)
        beside[:-2] |= wanted
        beside[2:] |= wanted
        blocks = start[wanted & beside[1:-1]]
        if len(blocks):
            padded = np.concatenate([values, np.zeros(3 * length, np.uint64)])
            place, period = _seeds(padded, blocks, length, reach)
            begin = place - _agreeing(ids, place - 1, period, -1)
            end = place + _agreeing(ids, place, period, 1) + period
            long_enough = end - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            runs = np.concatenate([runs, np.stack([begin, end, period], axis=1)[long_enough]])
            runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
            runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
            np.maximum.at(reach, runs[:, 0], runs[:, 1])
            reach = np.maximum.accumulate(reach)
        length *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> pa.StructArray:
    """Runs and collapsed text of each text.  All texts are one sequence, each ended by a number that occurs once."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    text, word = pc.list_parent_indices(split), pc.list_flatten(split)
    full = pc.greater(pc.binary_length(word), 0)
    text, word = text.filter(full).to_numpy(), word.filter(full)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    known = word.dictionary_encode()
    place = np.arange(len(word)) + text
    ids = np.arange(len(word) + len(texts)) + len(known.dictionary)
    ids[place] = known.indices.to_numpy()
    begin, end, period = find_runs(ids, int(np.diff(first).max(initial=0))).T
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, begin + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[place] == 0
    bounds = np.searchsorted(text[kept], np.arange(len(texts) + 1)).astype(np.int32)
    owner = np.searchsorted(first[1:] + np.arange(len(texts)), begin)
    found = pa.StructArray.from_arrays([pa.array(begin - first[owner] - owner), pa.array(end - begin), pa.array(period)], ["start", "length", "period"])
    of_text = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    words = pa.ListArray.from_arrays(pa.array(bounds), word.filter(pa.array(kept)))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(of_text), found), pc.binary_join(words, " ")], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch with smallest period ``q``, at least ``LEAST_PERIODS * q`` and
    ``LEAST_WORDS`` words long, that can't be extended.  ``runs`` has the start,
    length and period of each, by start and then period.  ``collapsed`` is the
    text with only the first ``q`` words of each run, joined by single spaces.

    A NULL text is empty: no runs and an empty collapsed text.  Repeated rows
    get the same result, an empty table gives no rows, and columns other than
    ``doc_id`` and ``text`` are not read.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def runs_of(texts: pa.Array) -> pa.Array:
        parts = [_collapse(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else _collapse(texts)

    return docs.select("doc_id", runs_of(filled(F.col("text"))).alias("found")).select("doc_id", "found.runs", "found.collapsed")

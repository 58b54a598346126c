"""Document quality by an additive model with pairwise interactions.

Features of the text's form are cut into bins.  Shallow trees, each on a single
feature, are boosted in turns, and their sum is one lookup table per feature;
then trees on pairs of features refine what is left.  A score is the sum of the
entries that a document's bins select, so the model can be read as plots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words as W
from clinlake.llm.sampling import hashed_sample
from clinlake.llm.texts import filled

TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
ROUNDS = 120
RATE = 0.15
PAIRS = 6
LEAST_ROWS = 5

BYTE_KINDS = {
    "capitals": W.byte_flags((ord("A"), ord("Z"))),
    "digits": W.byte_flags((ord("0"), ord("9"))),
    "sentence_marks": np.isin(np.arange(256), list(b".!?")),
    "clause_marks": np.isin(np.arange(256), list(b",;:")),
    "symbols": np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "beyond_ascii": W.byte_flags((0x80, 0xFF)),
    "line_ends": np.isin(np.arange(256), [10]),
}
FEATURES = ["bytes", "words", "bytes_per_word", *BYTE_KINDS, "different_words", "different_runs", "capitalised_words", "marked_words"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; shares are of bytes or words, and all are 0 for an empty text."""
    data, offsets = W.text_bytes(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    size = np.diff(offsets)
    present = np.flatnonzero(size)
    if not len(present):
        return out
    words = W.split_words(data, offsets, W.WHITE_SPACE)
    n_words = np.diff(words.first)
    values = {"bytes": np.log1p(size), "words": np.log1p(n_words), "bytes_per_word": size / np.maximum(n_words, 1)}
    for name, flags in BYTE_KINDS.items():
        values[name] = np.zeros(len(texts))
        values[name][present] = np.add.reduceat(flags[data], offsets[present], dtype=np.int64) / size[present]

    def different(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
        kept = np.unique(hashes >> np.uint64(24) | text << np.uint64(40)) >> np.uint64(40)
        return np.bincount(kept.astype(np.int64), minlength=len(texts)) / np.maximum(np.diff(first), 1)

    def share_of_words(flags: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(flags)])
        return (running[words.first[1:]] - running[words.first[:-1]]) / np.maximum(n_words, 1)

    values["different_words"] = different(W.word_hashes(words), words.first)
    values["different_runs"] = different(*W.shingle_hashes(words, 3))
    values["capitalised_words"] = share_of_words(BYTE_KINDS["capitals"][words.data[words.starts]])
    values["marked_words"] = share_of_words(BYTE_KINDS["symbols"][words.data[words.ends - 1]])
    return np.column_stack([values[name] for name in FEATURES])


def _best_cut(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two, or a gain of 0."""
    s, w, n = np.cumsum(slope), np.cumsum(weight) + 1e-9, np.cumsum(rows)
    right = np.maximum(w[-1] - w, 0) + 1e-9
    gain = s**2 / w + (s[-1] - s) ** 2 / right - s[-1] ** 2 / w[-1]
    gain[(n < LEAST_ROWS) | (n[-1] - n < LEAST_ROWS)] = 0
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over ordered bins, written out as one step for each bin."""
    gain, cut = _best_cut(slope, weight, rows) if depth and len(slope) > 1 else (0.0, 0)
    if gain <= 0:
        return np.full(len(slope), slope.sum() / (weight.sum() + 1.0))
    return np.concatenate([_tree(slope[a], weight[a], rows[a], depth - 1) for a in (slice(0, cut), slice(cut, None))])


def _tree_of_two(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The better of two trees over a grid: cut one way first, then each part the other way."""
    best, gain = np.zeros_like(slope), 0.0
    for turned in (False, True):
        s, w, n = (x.T if turned else x for x in (slope, weight, rows))
        cut = _best_cut(s.sum(1), w.sum(1), n.sum(1))[1]
        steps = np.concatenate(
            [np.tile(_tree(s[a].sum(0), w[a].sum(0), n[a].sum(0), 1), (len(s[a]), 1)) for a in (slice(0, cut), slice(cut, None)) if len(s[a])]
        )
        own = float((steps * s - steps**2 * w / 2).sum())
        if own > gain:
            best, gain = steps.T if turned else steps, own
    return best


@dataclass
class QualityModel:
    """Bin edges and lookup tables; ``pairs`` holds a table for each pair of features."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)])

    def coarse(self, bins: np.ndarray, i: int) -> np.ndarray:
        return bins[:, i] * PAIR_BINS // (len(self.edges[i]) + 1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        bins = self.bins(features)
        total = self.start + sum(table[bins[:, i]] for i, table in enumerate(self.tables))
        for (i, j), table in self.pairs.items():
            total = total + table[self.coarse(bins, i), self.coarse(bins, j)]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the lookup tables on labels 0 and 1; with labels of one kind or none, every score is their smoothed mean."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T]
    model = QualityModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.start)

    def sums(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        parts = (np.bincount(cell, w, size) for w in (labels - chance, chance * (1 - chance), None))
        return tuple(x.reshape(shape) for x in parts)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*sums(bins[:, i], table.shape))
            table += step
            total += step[bins[:, i]]
    grid = (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): model.coarse(bins, i) * PAIR_BINS + model.coarse(bins, j) for i, j in combinations(range(len(edges)), 2)}

    def promise(pair: tuple[int, int]) -> float:
        slope, weight, _ = sums(cells[pair], grid)
        return float((slope**2 / (weight + 1)).sum())

    chosen = sorted(cells, key=promise, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros(grid) for pair in chosen}
    for _ in range(ROUNDS // 2):
        for pair, table in model.pairs.items():
            step = RATE * _tree_of_two(*sums(cells[pair], grid))
            table += step
            total += step.ravel()[cells[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on whole texts of about ``training_rows`` labels, chosen by a hash of their id; ``quality`` must be 0 or 1.

    A label that is repeated counts once.  Without labels every score is 0.5.
    """
    usable = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    chosen = hashed_sample(usable, ["doc_id"], training_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.concatenate([np.zeros((0, len(FEATURES))), *map(text_features, W.slices(batch["text"]))])
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "quality", "features"])

    sample = docs.select("doc_id", filled(F.col("text")).alias("text")).join(F.broadcast(chosen), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sample.select("doc_id", "quality", "text").mapInArrow(features, f"doc_id {kind}, quality int, features array<double>").toPandas()
    rows = rows.sort_values(["doc_id", "quality"])
    matrix = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(matrix, rows["quality"].to_numpy(float))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Chance, from 0 to 1, that a text would be labelled 1; a NULL text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(text_features(part)) for part in W.slices(texts))]))

    return score(filled(text))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5 on) of every row; only ``doc_id`` and ``text`` are read."""
    return docs.select("doc_id", quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )

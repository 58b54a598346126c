"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, none to three bytes long.  A byte that
a context has not seen costs an escape to the next shorter context.  A text's
language is the one whose frozen statistics give it the shortest code.  Letters
are compared in lower case, and every run of other ASCII characters is space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words as W
from clinlake.llm.sampling import hashed_sample_by
from clinlake.llm.texts import filled

ORDER = 3
ROWS_PER_LANGUAGE = 1000
MAX_CONTEXTS = 4096
UNKNOWN = "und"
LETTERS = W.byte_flags((ord("a"), ord("z")), (0x80, 0xFF))
SYMBOL = np.where(LETTERS, np.cumsum(LETTERS), 0).astype(np.uint8)
SYMBOLS = int(LETTERS.sum()) + 1


def _with_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol, the number made of the ``ORDER`` symbols before it, and where texts start; before a text is space."""
    data, offsets = W.text_bytes(texts)
    symbols = SYMBOL[data]
    context = np.zeros(len(symbols), np.int32)
    lengths = np.diff(offsets)
    for back in range(ORDER, 0, -1):
        before = np.zeros(len(symbols), np.int32)
        before[back:] = symbols[:-back]
        for place in range(back):
            before[offsets[:-1][lengths > place] + place] = 0
        context = context * SYMBOLS + before
    return symbols, context, offsets


@dataclass
class LanguageModel:
    """Counts of (language, context, symbol); the code lengths are worked out once in each worker."""

    languages: list[str]
    language: np.ndarray
    context: np.ndarray
    symbol: np.ndarray
    count: np.ndarray
    max_contexts: int = MAX_CONTEXTS

    @cached_property
    def _codes(self) -> tuple[np.ndarray, np.ndarray]:
        """The tree node of every possible context, and the bits of each symbol at each node, by language."""
        n = len(self.languages)
        bits = [np.full((1, SYMBOLS, n), 1 / SYMBOLS)]
        node_of = np.zeros(SYMBOLS**ORDER, np.int32)
        last = np.zeros(1, np.int64)
        total = 1
        for length in range(ORDER + 1):
            own = self.context % SYMBOLS**length
            # A context weighs its largest share in any language, so that a language with few texts keeps its own.
            weight = np.zeros(SYMBOLS**length)
            for i in range(n):
                mine = self.language == i
                np.maximum(weight, np.bincount(own[mine], self.count[mine] / self.count[mine].sum(), SYMBOLS**length), out=weight)
            known = np.flatnonzero(weight)
            kept = np.sort(known[np.argsort(-weight[known], kind="stable")][: self.max_contexts // ORDER if length else 1])
            place = np.full(SYMBOLS**length, -1, np.int64)
            place[kept] = np.arange(len(kept))
            inside = place[own] >= 0
            cell = (place[own[inside]] * SYMBOLS + self.symbol[inside]) * n + self.language[inside]
            seen = np.bincount(cell, self.count[inside], len(kept) * SYMBOLS * n).reshape(-1, SYMBOLS, n)
            shorter = np.concatenate(bits)[last[kept % len(last)]]
            distinct = (seen > 0).sum(axis=1, keepdims=True)
            everything = seen.sum(axis=1, keepdims=True) + distinct
            chance = np.where(seen > 0, seen, distinct * shorter) / np.maximum(everything, 1)
            bits.append(np.where(everything > 0, chance, shorter))
            last = np.where(place >= 0, place + total, last[np.arange(len(place)) % len(last)])
            total += len(kept)
        node_of[:] = last
        return node_of, -np.log2(np.concatenate(bits)).astype(np.float32).transpose(2, 0, 1).reshape(n, -1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_codes"}

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        node_of, bits = self._codes
        symbols, context, offsets = _with_contexts(texts)
        out = np.zeros((len(texts), len(self.languages)))
        present = np.flatnonzero(np.diff(offsets))
        if len(present):
            cell = node_of[context] * SYMBOLS + symbols
            for i, own in enumerate(bits):
                out[present, i] = np.add.reduceat(own[cell], offsets[present], dtype=np.float64)
        return out


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, max_contexts: int = MAX_CONTEXTS) -> LanguageModel:
    """Learn from whole texts with a known ``lang``: about ``rows_per_language`` of each, chosen by a hash of their id.

    The trees hold ``max_contexts`` contexts at most, a third of them of each length:
    those with the largest share in the bytes of a language.  Repeated rows count
    as often as they occur.  Without labelled texts the model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sample = hashed_sample_by(labelled, "lang", ["doc_id"], rows_per_language).select("lang", F.lower("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                for part in W.slices(batch["text"].filter(pa.array(langs.indices.to_numpy() == i))):
                    symbols, context, _ = _with_contexts(part)
                    cell, times = np.unique(context.astype(np.int64) * SYMBOLS + symbols, return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(cell), pa.string()), cell, times], ["lang", "cell", "times"])

    counted = sample.mapInArrow(count, "lang string, cell long, times long")
    rows = counted.groupBy("lang", "cell").agg(F.sum("times").alias("times")).toPandas().sort_values(["lang", "cell"])
    languages = sorted(rows["lang"].unique())
    cell = rows["cell"].to_numpy(np.int64)
    return LanguageModel(
        languages, np.searchsorted(languages, rows["lang"].to_numpy(str)) if languages else cell, cell // SYMBOLS, cell % SYMBOLS, rows["times"].to_numpy(np.int64), max_contexts
    )


def has_letter(text: Column) -> Column:
    return filled(text).rlike(r"\p{L}")


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the share of the language in the chances of all.

    A text that is NULL or has no letter is ``und``, with score 0, as is any text
    under a model without languages.  Equal chances go to the first name.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        lengths = np.concatenate([np.zeros((0, len(model.languages))), *map(model.code_lengths, W.slices(texts))])
        best = lengths.argmin(axis=1)
        chances = np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000.0))
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(1 / chances.sum(axis=1))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(has_letter(text), predict(F.lower(filled(text)))).otherwise(unknown)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row; only ``doc_id`` and ``text`` are read."""
    guess = docs.select("doc_id", predicted_language(model, F.col("text")).alias("guess"))
    return guess.select("doc_id", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))

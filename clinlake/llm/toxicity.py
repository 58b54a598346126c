"""Toxicity of texts whose words may be disguised.

Disguised words are read as the output of a noisy channel: letters swapped for
look-alike marks, set apart, or repeated.  Each such stretch becomes a lattice of
the letters it may stand for, and a Viterbi search finds the reading that is
most likely under a character model of the whole corpus.  The restored text is
then scored by the words in it that labelled toxic texts use far more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words as W
from clinlake.llm.sampling import hashed_sample
from clinlake.llm.texts import filled

TRAINING_ROWS = 20_000

#: Letters that a mark may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Costs in bits: a look-alike for its letter, a look-alike that is none, a gap between letters that is one, a letter too many.
SWAPPED, MARK_AS_GAP, REAL_GAP, REPEATED = 2.0, 8.0, 2.0, 2.0
GAP = " .*_-"

LETTERS = W.byte_flags((ord("a"), ord("z")), (0x80, 0xFF))
GAPS = np.isin(np.arange(256), list(GAP.encode()))
MARKS = np.isin(np.arange(256), list("".join(LOOKALIKES).encode()))
EITHER = LETTERS | MARKS
SYMBOL = np.where(LETTERS, np.cumsum(LETTERS), 0)
SYMBOLS = int(LETTERS.sum()) + 1
MARK = f"[{re.escape(''.join(LOOKALIKES))}]"
LETTER = r"[^\W\d_]"
DISGUISED = re.compile(
    rf"""(?<![^\W_]){LETTER}(?:[{GAP}](?:{LETTER}|{MARK})){{3,}}(?![^\W_])
    | (?<!\S)(?=\S*?(?:{MARK}{LETTER}|({LETTER})\1\1))\S+""",
    re.VERBOSE,
)


@dataclass
class LetterModel:
    """Counts of three bytes in a row; all bytes but letters are a gap."""

    codes: np.ndarray
    counts: np.ndarray

    @cached_property
    def _tables(self) -> list[dict[int, float]]:
        """Counts of contexts of one and two bytes, and of one to three bytes in a row."""
        tables = []
        for codes in (self.codes // SYMBOLS % SYMBOLS, self.codes // SYMBOLS, self.codes % SYMBOLS, self.codes % SYMBOLS**2, self.codes):
            known, place = np.unique(codes, return_inverse=True)
            tables.append(dict(zip(known.tolist(), np.bincount(place, self.counts, len(known)).tolist())))
        return [*tables, {}]

    def __getstate__(self) -> dict:
        return {"codes": self.codes, "counts": self.counts}

    def bits(self, code: int) -> float:
        """Code length of the last of three symbols after the other two."""
        after_one, after_two, single, pair, triple, known = self._tables
        if code not in known:
            chance = (single.get(code % SYMBOLS, 0) + 1) / (sum(single.values()) + SYMBOLS)
            chance = (pair.get(code % SYMBOLS**2, 0) + 5 * chance) / (after_one.get(code // SYMBOLS % SYMBOLS, 0) + 5)
            chance = (triple.get(code, 0) + 5 * chance) / (after_two.get(code // SYMBOLS, 0) + 5)
            known[code] = -float(np.log2(chance))
        return known[code]

    def restore(self, stretch: str) -> str:
        """The likeliest reading of a stretch of lower-case text."""
        best = {0: (0.0, "")}
        for place, mark in enumerate(stretch + " "):
            inside = 0 < place < len(stretch)
            if mark.isalpha():
                readings = [(mark, 0.0)]
            elif mark in LOOKALIKES:
                readings = [(" ", MARK_AS_GAP), *((letter, SWAPPED) for letter in LOOKALIKES[mark])]
            elif mark in GAP and inside:
                readings = [(" ", REAL_GAP), ("", 0.0)]
            else:
                readings = [(" ", 0.0)]
            if inside and mark == stretch[place - 1]:
                readings.append(("", REPEATED))
            following: dict[int, tuple[float, str]] = {}
            for context, (cost, text) in best.items():
                for letter, extra in readings:
                    total, after = cost + extra, context
                    for byte in letter.encode():
                        code = after * SYMBOLS + int(SYMBOL[byte])
                        if code % SYMBOLS**2:
                            total += self.bits(code)
                        after = code % SYMBOLS**2
                    if after not in following or (total, text + letter) < following[after]:
                        following[after] = (total, text + letter)
            best = following
        return min(best.values())[1][:-1]


def learn_letters(docs: DataFrame) -> LetterModel:
    """Count three letters in a row over all texts; the result is bounded by the number of letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for part in W.slices(batch["text"]):
                symbols = SYMBOL[W.text_bytes(part)[0]]
                total += np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["code", "times"])

    apart = docs.select(F.concat(F.lit("  "), F.lower(filled(F.col("text"))), F.lit("  ")).alias("text"))
    rows = apart.mapInArrow(count, "code long, times long").groupBy("code").agg(F.sum("times").alias("times")).toPandas()
    rows = rows.sort_values("code")
    return LetterModel(rows["code"].to_numpy(np.int64), rows["times"].to_numpy(np.int64))


def _maybe_disguised(texts: pa.Array) -> np.ndarray:
    """Which texts have a look-alike before a letter, a letter three times in a row, or four letters or look-alikes set apart."""
    data, offsets = W.text_bytes(texts)
    padded = np.concatenate([data, np.zeros(6, np.uint8)])
    letter, gap, either = LETTERS[padded], GAPS[padded], EITHER[padded]
    at = slice(0, len(data))
    found = MARKS[data] & letter[1:-5] | (letter[at] & (padded[at] == padded[1:-5]) & (padded[at] == padded[2:-4]))
    found |= letter[at] & gap[1:-5] & either[2:-4] & gap[3:-3] & either[4:-2] & gap[5:-1] & either[6:]
    text = np.searchsorted(offsets, np.flatnonzero(found), "right") - 1
    return np.bincount(text, minlength=len(texts)) > 0


def restore_texts(texts: pa.Array, letters: LetterModel) -> pa.Array:
    """Lower-case texts with every disguised stretch replaced by its likeliest reading."""
    known: dict[str, str] = {}

    def restored(found: re.Match) -> str:
        stretch = found.group()
        if stretch not in known:
            known[stretch] = letters.restore(stretch)
        return known[stretch]

    chosen = _maybe_disguised(texts)
    if not chosen.any():
        return texts
    mended = [DISGUISED.sub(restored, text) for text in texts.filter(pa.array(chosen)).to_pylist()]
    return pc.replace_with_mask(texts, pa.array(chosen), pa.array(mended, texts.type))


#: Words longer than this also count by their first bytes, for endings not seen before.
STEM_BYTES = 6
LEAST_TEXTS = 2
PRIOR_TEXTS = 3.0
TELLING = 1.5
SUMMARY = 5


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different words and stems of each text, as hashes, and the text each belongs to."""
    data, offsets = W.text_bytes(texts)
    words = W.split_words(data, offsets, ~LETTERS)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    long = words.ends - words.starts > STEM_BYTES
    stems = W.word_hashes(replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES)))[long] ^ np.uint64(1)
    terms = np.concatenate([W.word_hashes(words), stems]).view(np.int64)
    owner = np.concatenate([text, text[long]])
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.append(True, (np.diff(terms) != 0) | (np.diff(owner) != 0))
    return terms[new], owner[new]


@dataclass
class ToxicityModel:
    """Telling terms with the number of toxic and clean texts that hold them, and the weights of their summary."""

    letters: LetterModel
    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float
    weights: np.ndarray

    def evidence(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Log-odds that a term adds to those of any text, drawn to none for rare terms; 0 unless telling."""
        odds = np.log((toxic + PRIOR_TEXTS * self.share) / (clean + PRIOR_TEXTS * (1 - self.share)))
        found = odds - np.log(self.share / (1 - self.share))
        return np.where((toxic >= LEAST_TEXTS) & (found > TELLING), found, 0.0)

    def summaries(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """``SUMMARY`` numbers for each restored text; with ``labels``, a text's own share in the counts is taken out."""
        terms, owner = _terms(texts)
        size = np.bincount(owner, minlength=len(texts))
        place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), bool)
        place, owner = place[known], owner[known]
        own = np.zeros(len(owner)) if labels is None else labels[owner]
        besides = 0 if labels is None else 1
        evidence = self.evidence(self.toxic[place] - own * besides, self.clean[place] - (1 - own) * besides)
        place, owner, evidence = place[evidence > 0], owner[evidence > 0], evidence[evidence > 0]
        order = np.lexsort((-evidence, owner))
        owner, evidence = owner[order], evidence[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        count = np.bincount(owner, minlength=len(texts))
        top, next_two = (np.bincount(owner[of], evidence[of], len(texts)) for of in (rank == 0, (rank == 1) | (rank == 2)))
        return np.column_stack([top, next_two, np.log1p(count), 10 * count / np.maximum(size, 1), np.log1p(size)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance that each lower-case text is toxic."""
        rows = self.summaries(restore_texts(texts, self.letters))
        return 1 / (1 + np.exp(-(self.weights[0] + rows @ self.weights[1:])))


def fit_weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a constant first and weights held near zero."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    held = np.diag([1e-3, *np.ones(rows.shape[1] - 1)])
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + held @ weights
        weights = weights - np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + held, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn letters from all of ``docs``, and toxic words from about ``training_rows`` of the ``labels`` (``toxic`` 0 or 1).

    Without labels of both kinds every score is the smoothed share of toxic ones.
    """
    letters = learn_letters(docs)
    usable = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = hashed_sample(usable, ["doc_id"], training_rows)
    sample = docs.select("doc_id", F.lower(filled(F.col("text"))).alias("text")).join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            terms, owner = _terms(restore_texts(batch["text"], letters))
            known, place = np.unique(terms, return_inverse=True)
            sums = [np.bincount(place, toxic[owner] == kind, len(known)) for kind in (1, 0)]
            yield pa.record_batch([pa.array(known), *map(pa.array, sums)], ["term", "toxic", "clean"])

    kinds = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    share = (kinds.get(1.0, 0) + 0.5) / (sum(kinds.values()) + 1)
    counted = sample.mapInArrow(count, "term long, toxic double, clean double").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = counted.filter((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * (1 - share) > F.col("clean") * share)).toPandas().sort_values("term")
    start = np.append(np.log(share / (1 - share)), np.zeros(SUMMARY))
    model = ToxicityModel(letters, rows["term"].to_numpy(np.int64), rows["toxic"].to_numpy(float), rows["clean"].to_numpy(float), share, start)
    if len(kinds) < 2:
        return model

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            found = model.summaries(restore_texts(batch["text"], letters), toxic)
            yield pa.record_batch([pa.array(toxic), pa.array(list(found), pa.list_(pa.float64()))], ["toxic", "summary"])

    rows = sample.mapInArrow(summarise, "toxic double, summary array<double>").toPandas()
    return replace(model, weights=fit_weights(np.array(rows["summary"].tolist()), rows["toxic"].to_numpy(float)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Chance, from 0 to 1, that a text would be labelled toxic; a NULL text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.scores, W.slices(texts))]))

    return score(F.lower(filled(text)))


def restored_text(letters: LetterModel, text: Column) -> Column:
    """The text in lower case, with disguised words restored."""

    @F.arrow_udf("string")
    def restored(texts: pa.Array) -> pa.Array:
        return restore_texts(texts, letters)

    return restored(F.lower(text))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5 on) of every row.

    NULL and empty texts get the score of a text without words.  Repeated rows
    get equal scores, an empty table gives no rows, and columns other than
    ``doc_id`` and ``text`` are not read.
    """
    scored = docs.select("doc_id", toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

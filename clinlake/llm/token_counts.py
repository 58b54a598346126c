"""Token counts of whole texts under a public tokenizer.

Texts are encoded in Arrow batches that give back lengths only.  Batches are cut
by bytes, and a long text is cut at single spaces between two word characters.
No token reaches over such a space: it can only begin one.  The parts' counts
therefore add up to the text's.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words as W
from clinlake.llm.texts import filled

PART_CHARS = 4096
BATCH_BYTES = 1 << 20
CONTEXT_TOKENS = 4096
BOUNDARY = re.compile(r"(?<=\w) (?=\w)")


@lru_cache(maxsize=2)
def _encoder(kind: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether a part keeps the space that begins it."""
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)], False
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], True


def split_long(text: str, keep_space: bool, part_chars: int = PART_CHARS) -> list[str]:
    """Cut a text at the first safe boundary after every ``part_chars`` characters."""
    parts, start = [], 0
    while len(text) - start > part_chars and (cut := BOUNDARY.search(text, start + part_chars)):
        parts.append(text[start : cut.start()])
        start = cut.start() if keep_space else cut.end()
    return [*parts, text[start:]]


def token_count(tokenizer_file: str):
    """Arrow function from texts to token counts.

    ``tokenizer_file`` is a ``.model`` file of sentencepiece or a ``.json`` file of
    tokenizers.  It is read here and sent along, so executors need no copy.
    """
    kind = tokenizer_file.rsplit(".", 1)[-1]
    with open(tokenizer_file, "rb") as file:
        content = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode, keep_space = _encoder(kind, content)
        counts = [np.zeros(0, np.int64)]
        for batch in W.slices(texts, BATCH_BYTES):
            parts = [split_long(text or "", keep_space) for text in batch.to_pylist()]
            lengths = np.array(encode([part for own in parts for part in own]), np.int64)
            counts.append(np.add.reduceat(lengths, np.cumsum([0, *map(len, parts[:-1])])))
        return pa.array(np.concatenate(counts))

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``context_tokens``) of every row.

    No begin, end or other special tokens are added, and nothing is cut off.  A
    NULL text counts as empty, with no tokens.  Repeated rows are counted each.
    Columns other than ``doc_id`` and ``text`` are not read.  An empty table
    gives no rows.
    """
    return docs.select("doc_id", filled(F.col("text")).alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count(tokenizer_file)("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > context_tokens)

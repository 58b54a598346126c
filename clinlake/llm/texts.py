"""Column expressions on texts that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 1000
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def filled(text: Column) -> Column:
    """The text, with a NULL taken as empty."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space, as a bigint."""
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")


def crc32_of_id(doc_id: Column) -> Column:
    """CRC-32 of an id written as text; the fixed key by which rows are held out of training."""
    return F.crc32(doc_id.cast("string"))


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and every other letter as it is."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running_starts(lengths: Column) -> Column:
    """The sum of all lengths before each one; in blocks, so that long arrays aren't copied once per entry.

    ``lengths`` should be a bound variable or a column, since it is read for each block.
    """

    def starts(values: Column, first: Column) -> Column:
        begin = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(
            values, begin, lambda s, v: F.struct((s["at"] + v).alias("at"), F.array_append(s["all"], s["at"]).alias("all")), lambda s: s["all"]
        )

    zero = F.lit(0).cast("bigint")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int")), lambda b: F.slice(lengths, b * BLOCK + 1, BLOCK))

    def sums(own: Column) -> Column:
        return F.transform(own, lambda block: F.aggregate(block, zero, lambda s, v: s + v))

    return once(blocks, lambda own: F.flatten(F.zip_with(own, starts(sums(own), zero), starts)))

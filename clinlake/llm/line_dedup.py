"""Removal of lines that repeat an earlier line of the corpus, exactly or but for one character.

Two lines are one edit apart exactly when they become equal by deleting one
character from one of them or from each, at the same place.  So every line emits
its variants with one character deleted, hashed, and lines that meet in a
variant are linked to the earliest one there.

Variants are made for few lines only.  Equal lines are one entry before that.
And as an edit leaves one half of a line as it was, lines that share neither
half with another line of fitting length are set aside first.  Lines are cut
in segments of equal size, and what is before and after each one is hashed in
one go, so the work grows with the length of a line, not its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.texts import filled, once, running_starts
from clinlake.session import reliable_checkpoint

LEAST_EDIT_CHARS = 20
FILTER_WORDS = 1 << 19
SEGMENT_CHARS = 64
#: Keeps 40 bits of a segment's hash, so that the sum over a line's segments is a bigint.
HASH_SHIFT = 24
ID = ["id", "id2"]


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` from 0 and ``line`` without white space at its ends; a text without lines has one NULL row."""
    lines = F.split(filled(F.col("text")), "\n", -1)
    rows = docs.select("doc_id", F.posexplode(lines).alias("line_no", "line"))
    return rows.select("doc_id", "line_no", F.nullif(F.trim("line", F.lit(" \t\r\v\f")), F.lit("")).alias("line"))


def _hashes(line: str) -> dict[str, Column]:
    return {"id": F.xxhash64(line), "id2": F.xxhash64(F.lit("second"), line)}


def _place() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "line_no")


def _halves(line: Column) -> Column:
    """Hashed halves of a line, as the longer or the equally long one of two lines."""

    def half_keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        first, rest = F.substring(line, F.lit(1), half), F.substring(line, half - shorter, shorter - half)
        return [F.xxhash64(F.lit("first"), shorter, first), F.xxhash64(F.lit("rest"), shorter, rest)]

    size = F.length(line)
    return F.when(size >= LEAST_EDIT_CHARS, F.array(*half_keys(size), *half_keys(size - 1)))


def _segments(text: Column) -> Column:
    """The text in pieces of ``SEGMENT_CHARS`` characters; the last may be shorter."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{SEGMENT_CHARS}}}"), F.lit(0))


def _cut(line: Column) -> Column:
    """The segments of a line, as the longer and as the equally long one of two lines.

    Structs of the segment's ``own`` text, a hash of everything ``around`` it, the
    character it starts ``after``, and whether the line is the ``longer`` one.
    """

    def of_length(extra: int) -> Column:
        size = F.length(line) - extra
        # What follows an edit is one character further on in the longer line.
        left, right = (_segments(F.substring(line, F.lit(1 + shift), size)) for shift in (0, extra))

        def hashed(parts: Column) -> Column:
            return F.transform(parts, lambda part, i: F.shiftrightunsigned(F.xxhash64(i, part), HASH_SHIFT))

        def segment(s: Column, i: Column) -> Column:
            own = F.concat(s["left"], F.right(s["right"], F.lit(1))) if extra else s["left"]
            around = F.xxhash64(s["size"], i, s["before"], s["behind"])
            return F.struct(own.alias("own"), around.alias("around"), (i * SEGMENT_CHARS).alias("after"), F.lit(bool(extra)).alias("longer"))

        def cut(p: Column) -> Column:
            before = once(hashed(p["left"]), running_starts)
            behind = F.reverse(once(F.reverse(hashed(p["right"])), running_starts))
            sizes = F.array_repeat(p["size"], F.size(p["left"]))
            parts = {"left": p["left"], "right": p["right"], "before": before, "behind": behind, "size": sizes}
            return F.transform(F.arrays_zip(*(part.alias(name) for name, part in parts.items())), segment)

        return once(F.struct(left.alias("left"), right.alias("right"), size.alias("size")), cut)

    return F.concat(of_length(0), of_length(1))


def _variants() -> Column:
    """Structs of a hashed ``variant`` of a segment and the place of the deleted character, 0 for the segment as it is."""

    def without(place: Column) -> Column:
        left = F.concat(F.substring("own", F.lit(1), place - 1), F.substring("own", place + 1, F.length("own")))
        kept = F.when(place == 0, F.col("own")).otherwise(left)
        return F.struct(F.xxhash64("around", kept).alias("variant"), F.when(place > 0, F.col("after") + place).otherwise(0).alias("place"))

    return F.transform(F.sequence(F.col("longer").cast("int"), F.length("own")), without)


def _one_edit_apart(line: Column, other: Column) -> Column:
    """Whether one inserted, deleted or replaced character makes two different lines equal.

    They are compared from their first different segment on: up to its end by edit distance, and then for equality.
    """
    same = F.zip_with(_segments(line), _segments(other), lambda a, b: a.eqNullSafe(b))
    longer = F.length(line) - F.length(other)

    def compare(start: Column) -> Column:
        sizes = [SEGMENT_CHARS + F.greatest(more, F.lit(0)) for more in (longer, -longer)]
        edited = (F.substring(text, start, size) for text, size in zip((line, other), sizes))
        rest = [F.substring(text, start + size, F.length(text)) for text, size in zip((line, other), sizes)]
        return F.levenshtein(*edited, 1).between(0, 1) & (rest[0] == rest[1])

    first = F.greatest(F.array_position(same, False).cast("int") - 1, F.lit(0))
    return once(first * SEGMENT_CHARS + 1, compare)


def _likely_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines of ``docs`` but for most of those whose hash isn't ``wanted``, dropped where they are read.

    The filter is a set of bits, 64 in a row, with ``FILTER_WORDS`` rows at most
    whatever the number of wanted lines; the more there are, the less it drops.
    """

    def word_and_bit(hashed: Column) -> tuple[Column, Column]:
        return F.pmod(hashed, F.lit(FILTER_WORDS)).alias("word"), F.expr("shiftleft(1L, int(pmod(id2, 64)))").alias("bit")

    bits = wanted.select(*word_and_bit(F.col("id"))).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    lines = corpus_lines(docs).filter("line IS NOT NULL")
    hashed = lines.withColumns(_hashes("line")).select(*lines.columns, *word_and_bit(F.col("id")))
    return hashed.join(F.broadcast(bits), "word").filter(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*lines.columns)


def _near_pairs(different: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids of lines that are one edit from an earlier one; ``different`` has one row per different line."""
    halves = different.select(*ID, F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 1").select("half")
    possible = halves.join(shared, "half", "left_semi").select(*ID).distinct()
    firsts = reliable_checkpoint(
        different.join(possible, ID, "left_semi").select(F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"), *ID)
    )
    # Rows may share a doc_id, or have none, so the place alone doesn't tell which line is meant.
    same_place = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("line_no") == F.col("first_line"))
    same_line = (_hashes("line")["id"] == F.col("id")) & (_hashes("line")["id2"] == F.col("id2"))
    texts = reliable_checkpoint(_likely_lines(docs, firsts).join(firsts, same_place & same_line).select(*ID, _place().alias("first"), "line").distinct())

    deleted = texts.select(F.struct("first", *ID).alias("line_id"), F.inline(_cut(F.col("line"))))
    deleted = deleted.select(F.col("line_id"), F.inline(_variants()))
    whole = F.col("place") == 0
    meeting = Window.partitionBy("variant")
    earliest = F.when(whole, F.min("line_id").over(meeting)).otherwise(
        F.least(F.min("line_id").over(Window.partitionBy("variant", "place")), F.min(F.when(whole, F.col("line_id"))).over(meeting))
    )
    pairs = deleted.withColumn("earliest", earliest).filter("earliest < line_id").select("line_id", "earliest").distinct()
    mine = pairs.select(F.col("line_id.id").alias("id"), F.col("line_id.id2").alias("id2"), "earliest")
    with_line = mine.join(texts.select(*ID, "line"), ID).select(
        F.struct(*ID).alias("mine"), "line", F.col("earliest.id").alias("id"), F.col("earliest.id2").alias("id2")
    )
    other = texts.select(*ID, F.col("line").alias("other"))
    verified = with_line.join(other, ID).filter(_one_edit_apart(F.col("line"), F.col("other")))
    return verified.select("mine.*").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of each document to drop: ``doc_id``, ``n_lines`` and ``dropped``, the sorted line numbers from 0.

    A line is dropped if an earlier line, by ``doc_id`` and line number, is equal
    or, from ``LEAST_EDIT_CHARS`` characters on, one edit away.  White space at the
    ends doesn't count.  Blank lines are always kept.

    A NULL text is an empty one, with a single blank line.  Rows that share a
    ``doc_id`` are taken as one document, and those with a NULL ``doc_id`` too, which
    comes last.  Columns other than ``doc_id`` and ``text`` are not read.  An
    empty table gives no rows.
    """
    lines = corpus_lines(docs).withColumns(_hashes("line")).select(
        "doc_id", "line_no", _place().alias("place"), F.col("line").isNull().alias("blank"), *ID, _halves(F.col("line")).alias("halves")
    )
    different = reliable_checkpoint(
        lines.filter("NOT blank").groupBy(*ID).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"), F.first("halves").alias("halves"))
    )
    near = _near_pairs(different, docs).withColumn("near", F.lit(True))
    marked = different.join(near, ID, "left").filter("near OR times > 1").select(*ID, "first", "near")
    again = F.coalesce(F.col("near") | (F.col("place") > F.col("first")), F.lit(False))
    judged = lines.drop("halves").join(reliable_checkpoint(marked), ID, "left").withColumn("again", again & ~F.col("blank"))
    return judged.groupBy("doc_id").agg(
        F.countDistinct("line_no").alias("n_lines"), F.sort_array(F.collect_set(F.when(F.col("again"), F.col("line_no")))).alias("dropped")
    )


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents with the ``dropped`` lines of ``repeated_lines`` taken out of ``text``, other columns as they are."""
    drops = repeated.filter(F.size("dropped") > 0).select(F.struct("doc_id", "dropped").alias("_drop"))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop.dropped"))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: lines[i]), "\n"))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_drop.doc_id")), "left")
    return joined.withColumn("text", text).select(*docs.columns)

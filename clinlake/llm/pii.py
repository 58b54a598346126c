"""Personal data in texts: exact patterns, and looser candidates judged by boosted trees.

Everything is worked out inside a document's own row with built-in functions, so
texts are never shuffled.  The base patterns always count.  Wider generators
propose further spans, which may overlap them, and boosted trees score these by
format and context.  The trees learn from candidates that the base patterns
confirm or refuse.  For each kind, a threshold is calibrated on candidates kept
apart: the lowest score above which enough of them are confirmed.

Spans count code points, the end excluded, and are held as one bigint each:
the start times 2**31, plus the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.texts import filled, once, running_starts
from clinlake.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")
TREES = 10
TREE_DEPTH = 3
PRECISION = 0.95
LEAST_CALIBRATION = 20
END_BITS = 31

LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms of the patterns; a match may begin inside a run of its own characters only where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Texts without a match of these have no span of the kind, and skip the slower search.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Generators: an address with any domain, and digits with up to two marks between them.
GENERATORS = {"address": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++", "number": r"(?:\+)?[0-9](?:[ ().-]{0,2}[0-9])++"}
GENERATOR_NEEDS = {"address": "@", "number": "[0-9](?:[ ().-]{0,2}[0-9]){7}"}
CONTEXT_CHARS = 24
MATCHES = "array<struct<start: bigint, end: bigint, value: string, before: string>>"
CUES = (
    "(?i)tel|phone|call|fax|mobile|contact",
    "(?i)card|visa|credit|account|iban|pay",
    r"(?i)\bip\b|host|server|addr|mail",
    "(?i)version|license|build|release|page|no\\.",
)


def find_matches(text: Column, pattern: str, needed: str) -> Column:
    """All matches, leftmost first and without overlap, as structs of ``start``, ``end``, ``value`` and the text ``before``."""
    search = F.lit(rf"(?s)\G(.*?)({pattern})")

    def match(m: Column) -> Column:
        start = m["at"] + F.length(m["gap"])
        return F.struct(
            start.alias("start"), (start + F.length(m["value"])).alias("end"), m["value"].alias("value"), F.substring(m["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before")
        )

    def placed(found: Column) -> Column:
        lengths = F.zip_with(found["gaps"], found["values"], lambda gap, value: (F.length(gap) + F.length(value)).cast("bigint"))
        starts = once(lengths, running_starts)
        return F.transform(F.arrays_zip(starts.alias("at"), found["gaps"].alias("gap"), found["values"].alias("value")), match)

    gaps, values = (F.regexp_extract_all(text, search, F.lit(i)) for i in (1, 2))
    found = once(F.struct(gaps.alias("gaps"), values.alias("values")), placed)
    return F.when(text.rlike(needed), found).otherwise(F.array().cast(MATCHES))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
    "card": lambda value: once(_digits(value), lambda digits: F.length(digits).between(16, 19) & _luhn(digits)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _code(match: Column) -> Column:
    return F.shiftleft(match["start"], END_BITS).bitwiseOR(match["end"])


def _start(code: Column) -> Column:
    return F.shiftright(code, END_BITS)


def _end(code: Column) -> Column:
    return code.bitwiseAND(F.lit((1 << END_BITS) - 1))


def base_spans(text: Column, kind: str) -> Column:
    """Spans of a kind's own pattern whose match is valid."""
    return F.transform(F.filter(find_matches(text, PATTERNS[kind], NEEDED[kind]), lambda m: VALID[kind](m["value"])), _code)


def _features(match: Column) -> Column:
    """Format and context of a candidate, as doubles."""
    value, before = match["value"], match["before"]

    def count(pattern: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))

    parts = [F.length(value), count("[0-9]"), count("[.]"), count("[ -]"), count("[()]"), count("[A-Za-z]"), value.startswith("+")]
    parts += [F.length(F.regexp_extract(value, "^[^0-9]*([0-9]*)", 1)), F.length(F.regexp_extract(value, "([0-9]*)[^0-9]*$", 1))]
    parts += [value.rlike(r"\.[A-Za-z]{2,}$"), before.rlike("[:=\"'#]\\s*$"), before.rlike("[A-Za-z]$"), *(before.rlike(cue) for cue in CUES)]
    return F.array(*(p.cast("double") for p in parts))


def candidates(text: Column) -> Column:
    """What the generators propose: structs of ``kind``, ``span`` and ``features``."""

    def candidate(m: Column) -> Column:
        digits = F.length(_digits(m["value"]))
        number = F.when(m["value"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip").when(digits > 15, "card").otherwise("phone")
        kind = F.when(F.contains(m["value"], F.lit("@")), "email").otherwise(number)
        return F.struct(kind.alias("kind"), _code(m).alias("span"), _features(m).alias("features"))

    addresses, numbers = (find_matches(text, GENERATORS[g], GENERATOR_NEEDS[g]) for g in ("address", "number"))
    long_enough = F.filter(numbers, lambda m: F.length(_digits(m["value"])) >= 8)
    return F.transform(F.concat(addresses, long_enough), candidate)


@dataclass
class SpanModel:
    """Trees as nested (feature, threshold, left, right) or a leaf's value, each with a weight; and a threshold per kind."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: Column) -> Column:
        """The summed margin of all trees, in the range from 0 to 1."""

        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + weight * value(tree)
        return 1 / (1 + F.exp(-2 * margin))


def _tree(node) -> object:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def train(docs: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Learn to judge candidates from the whole texts of all documents.

    Candidates with the same kind, features and label are counted together and
    weigh as many, so what the trees read grows with the forms that occur, not
    with the texts.  A kind without enough confirmed candidates gets no
    threshold, and then has only its base spans.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", filled(F.col("text")).alias("text"))
    held = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0
    base = F.create_map(*(x for kind in KINDS for x in (F.lit(kind), base_spans(F.col("text"), kind))))
    found = texts.select(held.alias("held"), base.alias("base"), F.explode(candidates(F.col("text"))).alias("c"))
    confirmed = F.array_contains(F.col("base")[F.col("c.kind")], F.col("c.span"))
    forms = found.select("held", F.col("c.kind").alias("kind"), F.col("c.features").alias("features"), confirmed.cast("double").alias("label"))
    rows = reliable_checkpoint(forms.groupBy(*forms.columns).agg(F.count(F.lit(1)).alias("n")))
    learning = rows.filter("NOT held")
    if learning.select("label").distinct().count() < 2:
        return SpanModel()
    boosting = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=7, maxMemoryInMB=64, weightCol="weight")
    fitted = boosting.fit(learning.select("label", array_to_vector("features").alias("features"), F.col("n").cast("double").alias("weight")))
    model = SpanModel([(w, _tree(tree._java_obj.rootNode())) for w, tree in zip(fitted.treeWeights, fitted.trees)])
    steps = rows.filter("held").select("kind", F.floor(model.score(F.col("features")) * 100).alias("step"), "label", "n")
    counts = steps.groupBy("kind", "step").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("confirmed")).collect()
    for kind in KINDS:
        n = good = 0
        for row in sorted((r for r in counts if r.kind == kind), key=lambda r: -r.step):
            n, good = n + row.n, good + row.confirmed
            if n >= LEAST_CALIBRATION and good >= precision * n:
                model.thresholds[kind] = row.step / 100
    return model


def _written(spans: dict[str, Column]) -> Column:
    def write(kind: str, codes: Column) -> Column:
        return F.transform(codes, lambda c: F.concat_ws(":", F.lit(kind), _start(c).cast("string"), _end(c).cast("string")))

    return F.array_join(F.concat(*(write(kind, codes) for kind, codes in spans.items())), ",")


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of personal data in every row's text.

    Returns ``doc_id``; for each kind in ``KINDS`` a column ``base_<kind>`` with the
    base spans and ``all_<kind>`` with these and the accepted candidates, both
    sorted; and ``base_spans`` and ``spans``, the same written as
    ``kind:start:end`` with commas between.

    A NULL text counts as empty and has no spans.  Repeated rows get the same
    result.  Columns other than ``doc_id`` and ``text`` are not read.  An empty
    table gives no rows.
    """
    rows = docs.select("doc_id", filled(F.col("text")).alias("text"))
    rows = rows.select("doc_id", candidates(F.col("text")).alias("proposed"), *(base_spans(F.col("text"), kind).alias(f"base_{kind}") for kind in KINDS))

    def accepted(kind: str) -> Column:
        if kind not in model.thresholds:
            return F.array().cast("array<bigint>")
        own = F.filter("proposed", lambda c: (c["kind"] == kind) & (model.score(c["features"]) >= model.thresholds[kind]))
        return F.transform(own, lambda c: c["span"])

    rows = rows.select(
        "doc_id",
        *(f"base_{kind}" for kind in KINDS),
        *(F.array_sort(F.array_union(f"base_{kind}", accepted(kind))).alias(f"all_{kind}") for kind in KINDS),
    )
    return rows.select(
        "*", *(_written({kind: F.col(f"{prefix}_{kind}") for kind in KINDS}).alias(name) for prefix, name in (("base", "base_spans"), ("all", "spans")))
    )


def redact(text: Column, spans: Column, mask: str = "*") -> Column:
    """The text with every character inside the given spans replaced by ``mask``; spans may overlap."""
    return F.aggregate(
        spans, text, lambda t, c: F.overlay(t, F.repeat(F.lit(mask), (_end(c) - _start(c)).cast("int")), (_start(c) + 1).cast("int"))
    )

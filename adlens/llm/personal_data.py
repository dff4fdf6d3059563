"""Personal data in texts: fixed patterns, and boosted trees for looser candidates.

Four kinds are found by pattern and check: email, ip, card (16 to 19 digits
with a valid check digit) and phone (+ and 8 to 15 digits).  They always stay.
High-recall generators then propose further spans; trees trained on the candidates
of all documents, where the checked patterns are the positive examples, judge
them by format and context, and a threshold calibrated on held-out candidates
selects those to add.

Everything is a built-in expression evaluated within one row, so a document is
never split or shuffled.  Offsets count code points; ends are exclusive.
Matches of one kind do not overlap.  A NULL text has no spans.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm import trees
from adlens.llm.quality import let
from adlens.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
# Runs start where nothing of the run stands before them, or where the last match
# ended, and repeats are possessive: long runs cost linear time and no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "number": r"(?:\G|(?<![0-9]))[0-9](?:[\x20()./-]{0,2}[0-9]){7,18}+(?![0-9])",
}
CONTEXT = r"(?i)(mail|contact|phone|tel|call|mobile|fax|card|visa|pay|address|host)[^\n]{0,12}$"
FEATURES = ["chars", "digits", "marks", "valid", "plus", "written", "context"]
PRECISION = 0.95
SPAN = "struct<kind:string,start:int,end:int,body:string>"


class Judge(NamedTuple):
    """Scores candidates; those at or above the threshold are personal data."""

    score: trees.Scorer
    threshold: float


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _located(text: Column, kind: str, pattern: str, gate: Column) -> Column:
    """All matches with their places, from the lengths of what lies between them."""
    def place(parts: Column, found: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(parts, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), F.get(found, i).alias("body"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), zero, add)["spans"]

    none = F.array().cast(f"array<{SPAN}>")
    matches = let(F.split(text, pattern), lambda parts: F.when(F.size(parts) < 2, none).otherwise(
        let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: place(parts, found))))
    return F.when(gate, matches).otherwise(none)


def _checked(kind: str, body: Column) -> Column:
    digits = _digits(body)
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(body, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) \
            & F.forall(F.split(body, r"\."), lambda p: F.coalesce(F.right(p, F.lit(9)).cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15)


def base_spans(text: Column) -> Column:
    """Checked spans by kind as listed, then by start."""
    t = F.coalesce(text, F.lit(""))
    gates = {"email": F.contains(t, F.lit("@")), "phone": F.contains(t, F.lit("+"))}


    def checked(kind: str) -> Column:
        return F.filter(_located(t, kind, PATTERNS[kind], gates.get(kind, F.lit(True))), lambda s: _checked(kind, s["body"]))

    return F.concat(*[checked(kind) for kind in KINDS])


def _candidates(text: Column) -> Column:
    t = F.coalesce(text, F.lit(""))
    gate = F.contains(t, F.lit("@")) | t.rlike(r"[\[(]at[\])]")
    return F.concat(_located(t, "email", GENERATORS["email"], gate), _located(t, "number", GENERATORS["number"], F.lit(True)))


def _features(text: Column, span: Column) -> dict[str, Column]:
    digits = _digits(span["body"])
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    return {
        "chars": F.length(span["body"]), "digits": F.length(digits),
        "marks": F.length(span["body"]) - F.length(F.regexp_replace(span["body"], r"[\x20()./-]", "")),
        "valid": F.when(F.length(digits) > 0, F.call_function("luhn_check", digits)).otherwise(False).cast("int"),
        "plus": before.rlike(r"\+\(?$").cast("int"), "written": (span["kind"] == "email").cast("int"),
        "context": before.rlike(CONTEXT).cast("int")}


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def train(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> Judge:
    """Fit on the candidates of all documents.

    Candidates that look alike to the trees become one row with their number, so
    the table to learn from stays small however many documents there are.
    """
    checkpoint_root(docs.sparkSession)
    spans = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "id", "text", base_spans(F.col("text")).alias("base"), F.explode(_candidates(F.col("text"))).alias("c"))
    held_out = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
    seen = spans.select(held_out.alias("held_out"), *[v.alias(k) for k, v in _features(F.col("text"), F.col("c")).items()],
                        _overlaps(F.col("c"), F.col("base")).cast("int").alias("label"))
    rows = seen.groupBy("held_out", *FEATURES, "label").agg(F.count(F.lit(1)).alias("n")).coalesce(8).checkpoint()
    score = trees.fit(rows.filter("not held_out"), FEATURES, weight="n")
    p = score({c: F.col(c) for c in FEATURES})
    grid = [i / 20 for i in range(10, 20)]
    shares = rows.filter("held_out").agg(*[F.try_divide(F.sum(F.when(p >= t, F.col("label") * F.col("n"))), F.sum(F.when(p >= t, F.col("n"))))
                                           for t in grid]).first()
    good = [t for t, share in zip(grid, shares) if share is not None and share >= PRECISION]
    return Judge(score, good[0] if good else 1.01)


def find_both(text: Column, judge: Judge) -> Column:
    """Struct of ``base``, the checked spans, and ``spans``, these and the ones the judge adds, by kind and start."""
    t = F.coalesce(text, F.lit(""))

    def kind_of(c: Column) -> Column:
        return F.when(c["kind"] == "email", "email").when(F.length(_digits(c["body"])) >= 16, "card").otherwise("phone")

    def add(base: Column) -> Column:
        more = F.filter(_candidates(text), lambda c: ~_overlaps(c, base) & (judge.score(_features(t, c)) >= judge.threshold))
        named = F.transform(more, lambda c: F.struct(kind_of(c).alias("kind"), c["start"].alias("start"), c["end"].alias("end"),
                                                     c["body"].alias("body")))

        def of(both: Column, kind: str) -> Column:
            return F.array_sort(F.filter(both, lambda s: s["kind"] == kind))

        every = let(named, lambda m: F.when(F.size(m) == 0, base).otherwise(
            let(F.concat(base, m), lambda both: F.concat(*[of(both, kind) for kind in KINDS]))))
        return F.struct(base.alias("base"), every.alias("spans"))

    return let(base_spans(text), add)


def find(text: Column, judge: Judge) -> Column:
    """Array of all spans (kind, start, end, body) by kind and start."""
    return find_both(text, judge)["spans"]


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans merge into the first."""
    def cut(ordered: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            clear = F.substring(text, state["at"] + 1, s["start"] - state["at"])
            new = s["start"] >= state["at"]
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                            F.when(new, F.concat(state["out"], F.array(clear, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))
                            .otherwise(state["out"]).alias("out"))

        zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        done = lambda r: F.concat(F.array_join(r["out"], ""), F.substring(text, r["at"] + 1, F.length(text)))
        return F.aggregate(ordered, zero, step, done)

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(let(by_start, cut))

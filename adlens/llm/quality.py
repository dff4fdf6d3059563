"""Quality rules: a threshold table compiled into one projection.

Every measure and every rule is a built-in expression evaluated inside one
row; nothing shuffles and no user function runs.  Words are maximal runs of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.

A document fails the base rules when it has fewer than 20 words, or when more
than 30 % of its words lie in 8-word windows that occur twice or more in it.
The threshold table (:data:`RULES`) then judges the ratios of what is left.
A NULL text has no words and is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this", "or",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "auf", "für", "im", "dem",
    "le", "la", "les", "et", "des", "du", "est", "un", "une", "que", "pour", "dans", "qui", "par", "sur", "pas",
    "el", "los", "las", "y", "en", "del", "una", "por", "con", "para", "se", "no", "de", "su",
)


class Rule(NamedTuple):
    """Keep a document while ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: Ratios are per word, but for dup_line_ratio (per non-blank line) and vocabulary: distinct words over
#: the square root of all words, since a text's vocabulary grows about so; a plain share would fall with length.
RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.06, None),
    Rule("vocabulary", 2.0, None),
    Rule("shout_ratio", None, 0.3),
    Rule("dup_line_ratio", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, also where ``body`` uses it in lambdas."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    """One hash per 8-word window, built by pairing neighbours three times."""
    def paired(hashes: Column, step: int) -> Column:
        following = F.slice(hashes, F.lit(1 + step), F.greatest(F.size(hashes) - step, F.lit(0)))
        return F.zip_with(hashes, following, lambda a, b: F.xxhash64(a, b))

    def windows(hashes: Column) -> Column:
        full = let(let(let(hashes, lambda h: paired(h, 1)), lambda h: paired(h, 2)), lambda h: paired(h, 4))
        return let(full, lambda h: F.slice(h, F.lit(1), F.size(h) - (WINDOW - 1)))

    return F.when(F.size(words) >= WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), windows)) \
        .otherwise(F.array().cast("array<bigint>"))


def _covered_words(windows: Column) -> Column:
    """Number of words inside the windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        same = F.filter(rows, lambda r, k: F.get(rows, k - 1)["h"].eqNullSafe(r["h"])
                        | F.get(rows, k + 1)["h"].eqNullSafe(r["h"]))
        return F.array_sort(F.transform(same, lambda r: r["i"]))

    def total(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return let(let(placed, repeated), total)


def _measure_words(text: Column, words: Column) -> Column:
    def repeats(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")) \
            .otherwise(_covered_words(windows))

    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        let(_window_hashes(words), repeats).alias("n_repeat_words"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *(x.capitalize() for x in STOP_WORDS)))).alias("n_stop"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``quality`` with the counts and ratios of each whole text."""
    t = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(t, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.withColumn("quality", F.struct(
        let(words, lambda w: _measure_words(t, w)).alias("w"),
        (F.length(t) - F.regexp_count(t, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
        F.regexp_count(t, F.lit("[!?]{2}")).alias("shouts")))
    q, w = F.col("quality"), F.col("quality.w")
    per_word = lambda x: F.try_divide(x, w["n_words"])
    return counted.withColumn("quality", F.struct(
        w["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
        q["l"]["dup"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
        per_word(q["word_chars"]).alias("mean_word_chars"), per_word(q["n_symbols"]).alias("symbol_ratio"),
        per_word(w["n_stop"]).alias("stop_word_ratio"), F.try_divide(w["n_distinct"], F.sqrt(w["n_words"])).alias("vocabulary"),
        per_word(w["n_distinct"]).alias("distinct_ratio"),
        per_word(q["shouts"]).alias("shout_ratio"),
        F.try_divide(q["l"]["dup"], q["l"]["n"]).alias("dup_line_ratio")))


def failed_rule(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Name of the first rule that the measures break, else NULL; ratios of no words break none."""
    broken = [F.when((F.lit(False) if r.low is None else measures[r.measure] < r.low)
                     | (F.lit(False) if r.high is None else measures[r.measure] > r.high), F.lit(r.measure))
              for r in rules]
    return F.coalesce(*broken) if broken else F.lit(None).cast("string")


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``quality`` (counts and ratios), ``base_failed``, ``failed_rule`` and ``kept``."""
    q = F.col("quality")
    few = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])
    return (measure(docs, text)
            .withColumn("base_failed", few)
            .withColumn("failed_rule", failed_rule(q, rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()))

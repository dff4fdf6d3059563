"""Requirement text statistics: tokens, term and pair counts, top terms,
nouns, skill scores, and pooled keywords per role.

Per-snapshot statistics are computed row-locally with array expressions, so
they need no shuffle.  Pooled statistics per role shuffle only (role, term)
partial aggregates, whose size is bounded by the vocabulary, not by the
number of ads, so a role that holds a third of all ads is no hotter than
the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import text as tx


def stopwords_from(word_tags: DataFrame, extra: Sequence[str] = tx.DOMAIN_STOPWORDS) -> list[str]:
    """English stop words of the lexicon (tag 'STOP') plus the domain list."""
    return lexicon_sets(word_tags, extra)[0]


def add_tokens(df: DataFrame, stopwords: Sequence[str], items: str = "requirements") -> DataFrame:
    """requirements_clean, tokens and n_tokens of each row."""
    df = df.withColumn("requirements_clean", tx.normalized_requirements(F.col(items)))
    df = df.withColumn("tokens", tx.content_tokens(F.col("requirements_clean"), stopwords).cast("array<string>"))
    return df.withColumn("n_tokens", F.when(F.col("tokens").isNull(), 0).otherwise(F.size("tokens")).cast("int"))


def add_term_stats(df: DataFrame, k: int = 30) -> DataFrame:
    """term_stats, bigram_stats and their top-k lists per row."""
    df = df.withColumn("term_stats", tx.term_stats(F.col("tokens")))
    df = df.withColumn("bigram_stats", tx.bigram_stats(F.col("tokens")))
    df = df.withColumn("top_terms", tx.top_k(F.col("term_stats"), k))
    return df.withColumn("top_bigrams", tx.top_k(F.col("bigram_stats"), k))


def add_top_nouns(df: DataFrame, non_nouns: Sequence[str]) -> DataFrame:
    """top_nouns (top terms that are nouns, rank kept) and top_noun_bigrams
    (top pairs whose w1 is a top noun, or whose w2 is one and differs from w1)."""
    df = df.withColumn("top_nouns", F.filter("top_terms", lambda t: tx.is_noun(t["term"], non_nouns)))
    df = df.withColumn("_noun_terms", F.transform("top_nouns", lambda t: t["term"]))
    df = df.withColumn("top_noun_bigrams", tx.let(F.col("_noun_terms"), lambda nouns: F.filter(
        "top_bigrams", lambda p: F.array_contains(nouns, p["w1"])
        | (F.array_contains(nouns, p["w2"]) & (p["w1"] != p["w2"])))))
    return df


def add_skill_scores(df: DataFrame) -> DataFrame:
    """hard_skills and soft_skills from the top nouns and top noun pairs."""
    df = df.withColumn("hard_skills", tx.skill_score(
        F.col("_noun_terms"), F.col("top_noun_bigrams"), tx.HARD_SKILL_WORDS, tx.HARD_SKILL_PAIRS))
    return df.withColumn("soft_skills", tx.skill_score(
        F.col("_noun_terms"), F.col("top_noun_bigrams"), tx.SOFT_SKILL_WORDS, tx.SOFT_SKILL_PAIRS))


def lexicon_sets(word_tags: DataFrame, extra: Sequence[str] = tx.DOMAIN_STOPWORDS,
                 noun_tags: Sequence[str] = tx.NOUN_TAGS):
    """(stop words, non-noun words) from the lexicon (a fixed file, read whole)."""
    rows = word_tags.select("word", "tag").collect()
    stop = sorted({w for w, t in rows if t == "STOP" and w is not None} | set(extra))
    non_nouns = sorted({w for w, t in rows if w is not None and t not in set(noun_tags)})
    return stop, non_nouns


def requirement_text_features(history: DataFrame, lexicon: tuple[list[str], list[str]], k: int = 30) -> DataFrame:
    """Every per-row text statistic in one pass over the history; ``lexicon`` comes from :func:`lexicon_sets`."""
    stop, non_nouns = lexicon
    df = add_tokens(history, stop)
    df = add_term_stats(df, k)
    df = add_top_nouns(df, non_nouns)
    return add_skill_scores(df)


# -- shares of ads ------------------------------------------------------------------------

def term_ads(ads: DataFrame, by: Sequence[str]) -> DataFrame:
    """From one row per ad with its distinct ``terms``: the ads of each group that hold a term (``n``).

    The row of a group without a ``term`` counts all its ads, also those without
    terms.  One aggregate gives both, and ads are counted before the shuffle.
    """
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("terms", F.array().cast("array<string>")))
    return ads.select(*by, F.explode(marked).alias("term")).groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))


# -- pooled statistics per role ----------------------------------------------------------

ORDER_FIELDS = ["uniqueid", "postdate", "downloaddate", "tier"]


def top_per_role(slotted: DataFrame, k: int, pairs: bool = False) -> DataFrame:
    """The ``k`` most frequent pooled tokens (``kind`` 'term') and, with ``pairs``,
    adjacent token pairs ('pair') of each role: (role, kind, w1, w2, n, first, rank).

    Roles are those that some row names first; a row counts for each of them
    that it names in any of its three slots, once.  Ties go to the first
    occurrence by (uniqueid, postdate, downloaddate, tier, position);
    'archive' sorts before 'live', and no pair spans two rows.

    One pass: every row emits its own counts and an entry without words that
    tells whether it names the role first.
    """
    none = F.lit(None).cast("string")

    def entry(kind, w1, w2, n, pos):
        return F.struct(F.lit(kind).alias("kind"), w1.alias("w1"), w2.alias("w2"), n.cast("long").alias("n"),
                        pos.cast("int").alias("pos"))

    parts = [F.array(entry("role", none, none, F.lit(1), F.lit(0))),
             F.transform(tx.term_stats(F.col("tokens")), lambda t: entry("term", t["term"], none, t["n"], t["first_pos"]))]
    if pairs:
        parts.append(F.transform(tx.bigram_stats(F.col("tokens")),
                                 lambda p: entry("pair", p["w1"], p["w2"], p["n"], p["first_pos"])))
    # NULL tokens have no statistics, but the row still names its roles.
    parts = [parts[0], *[F.coalesce(p, F.slice(parts[0], 1, 0)) for p in parts[1:]]]
    roles = F.array_distinct(F.filter(F.array("role1", "role2", "role3"), lambda r: r.isNotNull()))
    rows = slotted.select(*ORDER_FIELDS, "role1", roles.alias("_roles"), F.concat(*parts).alias("_entries"))
    members = rows.select(*ORDER_FIELDS, "role1", "_entries", F.explode_outer("_roles").alias("role"))
    entries = members.select(*ORDER_FIELDS, "role", F.col("role").eqNullSafe(F.col("role1")).alias("named"),
                             F.inline_outer("_entries")).filter(F.col("role").isNotNull())
    counts = entries.groupBy("role", "kind", "w1", "w2").agg(
        F.sum("n").alias("n"), F.min(F.struct(*ORDER_FIELDS, "pos")).alias("first"), F.max("named").alias("named"))
    by_count = Window.partitionBy("role", "kind").orderBy(F.desc("n"), F.asc("first"))
    top = counts.withColumn("rank", F.row_number().over(by_count).cast("int")).filter(F.col("rank") <= k)
    return (top.withColumn("named", F.max("named").over(Window.partitionBy("role")))
            .filter(F.col("named") & (F.col("kind") != "role")).drop("named"))


def role_label(role: F.Column) -> F.Column:
    """Display label: '/' becomes ' and '; any role naming Hospitality gets
    the combined hospitality label."""
    return (F.when(role.contains("Hospitality"), F.lit("Hospitality, Hotels, Food"))
            .otherwise(F.regexp_replace(role, "/", " and ")))

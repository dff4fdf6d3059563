"""Requirement text jobs over the job-board history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import text as tx
from adlens.operators import text as ops
from adlens.operators.recode import slot_columns
from adlens.schemas import HISTORY_KEY
from adlens.sources.tables import read_history, read_table

REQ_COLUMNS = ["uniqueid", "postdate", "downloaddate", "requirements"]


def _history(spark, root, extra=()):
    return read_history(spark, root, REQ_COLUMNS + list(extra))


def _features(spark, root, extra=()):
    return ops.requirement_text_features(_history(spark, root, extra),
                                         ops.lexicon_sets(read_table(spark, root, "word_tags")))


def _rows(df: DataFrame, array_col: str, first_field: str) -> DataFrame:
    """One row per element of a per-row array of structs.

    ``inline_outer`` plus a NULL filter rather than ``inline``: for a plain
    generator the optimizer adds a non-empty filter that repeats the whole
    array expression, which would compute the text statistics twice.
    """
    return (df.select(*HISTORY_KEY, F.inline_outer(array_col))
            .filter(F.col(first_field).isNotNull()))


def normalized_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Requirement items rewritten into one normalised text per history row."""
    h = _history(spark, root)
    return h.select(*HISTORY_KEY, tx.normalized_requirements(F.col("requirements")).alias("requirements_clean"))


def requirement_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Content tokens per history row, in order, without stop words."""
    words = ops.stopwords_from(read_table(spark, root, "word_tags"))
    df = ops.add_tokens(_history(spark, root), words)
    return df.select(*HISTORY_KEY, "tokens", "n_tokens")


def _stats(spark, root):
    words = ops.stopwords_from(read_table(spark, root, "word_tags"))
    return ops.add_term_stats(ops.add_tokens(_history(spark, root), words))


def requirement_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and first position of each token per history row."""
    return _rows(_stats(spark, root), "term_stats", "term")


def requirement_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and first position of each adjacent token pair per row."""
    return _rows(_stats(spark, root), "bigram_stats", "w1")


def top_terms_per_ad(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most frequent tokens per row, ties by first occurrence."""
    return _rows(_stats(spark, root), "top_terms", "term").select(
        *HISTORY_KEY, "term", "n", "rank")


def top_nouns_per_ad(spark: SparkSession, root: str) -> DataFrame:
    """Of each row's 30 most frequent tokens, the nouns (rank kept)."""
    return _rows(_features(spark, root), "top_nouns", "term").select(
        *HISTORY_KEY, "term", "n", "rank")


def top_noun_bigrams_per_ad(spark: SparkSession, root: str) -> DataFrame:
    """Of each row's 30 most frequent pairs, those anchored on a top noun."""
    return _rows(_features(spark, root), "top_noun_bigrams", "w1").select(
        *HISTORY_KEY, "w1", "w2", "n", "rank")


def job_skill_scores(spark: SparkSession, root: str) -> DataFrame:
    """Hard- and soft-skill term counts per history row."""
    return _features(spark, root).select(*HISTORY_KEY, "hard_skills", "soft_skills")


def role_term_weights(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Per first-slot role: its k most frequent pooled tokens, each weighted
    by its count over the role's largest count, for word-cloud displays."""
    stop = ops.stopwords_from(read_table(spark, root, "word_tags"))
    history = slot_columns(read_history(spark, root, REQ_COLUMNS + ["roles"]))
    top = ops.top_per_role(ops.add_tokens(history, stop), k)
    top = top.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy("role")))
    return top.select("role", ops.role_label(F.col("role")).alias("label"), F.col("w1").alias("term"), "n", "rank",
                      F.col("weight").cast("double").alias("weight"))


def role_keywords(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Per first-slot role: the top nouns and top noun pairs of the pooled
    requirements of all jobs naming the role in any slot.

    Rows are (role, kind, w1, w2, n, rank): kind 'noun' has w2 NULL; kind
    'bigram' holds a pair anchored on one of the role's top nouns.
    """
    stop, non_nouns = ops.lexicon_sets(read_table(spark, root, "word_tags"))
    history = slot_columns(read_history(spark, root, REQ_COLUMNS + ["roles"]))
    top = ops.top_per_role(ops.add_tokens(history, stop), k, pairs=True)
    noun = (F.col("kind") == "term") & tx.is_noun(F.col("w1"), non_nouns)
    top = top.withColumn("_nouns", F.collect_set(F.when(noun, F.col("w1"))).over(Window.partitionBy("role")))
    anchored = F.array_contains("_nouns", F.col("w1")) | F.array_contains("_nouns", F.col("w2"))
    return (top.filter(noun | ((F.col("kind") == "pair") & anchored))
            .select("role", F.when(noun, "noun").otherwise("bigram").alias("kind"), "w1", "w2", "n", "rank"))

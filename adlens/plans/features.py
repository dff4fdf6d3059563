"""The regression-ready job feature table and the applicant regression."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import (days_posted, list_count, parse_experience, parse_vacancies)
from adlens.functions.flags import CAREER_RULES, category_flags, job_text_flags
from adlens.operators import text as tops
from adlens.operators.recode import mapping_literals, recode_items, resolve_mapping, slot_columns
from adlens.operators.regression import fit_ols
from adlens.plans.jobboard import location_columns
from adlens.schemas import HISTORY_KEY
from adlens.session import side_by_side
from adlens.sources.tables import read_history, read_table


def _names(kind: str, category: str) -> tuple[str, str]:
    """The readable column name of a category, and the one that no other category can have."""
    plain = f"{kind}_" + re.sub(r"[^0-9A-Za-z]+", "_", category).strip("_")
    return plain, f"{plain.rstrip('_')}_{hashlib.md5(category.encode()).hexdigest()[:12]}"


def dummy_names(kind: str, vocabulary: list[str]) -> dict[str, str]:
    """Column name of each category.  Categories that differ only in punctuation,
    case or letters outside A to Z get names ending in a hash of the category."""
    shared = Counter(_names(kind, v)[0].lower() for v in vocabulary)
    return {v: plain if shared[plain.lower()] == 1 and plain != f"{kind}_" else exact
            for v in vocabulary for plain, exact in [_names(kind, v)]}


def dummy_columns(df: DataFrame, kind: str, vocabulary: list[str]) -> list:
    """One 0/1 column per vocabulary category, set when any of the row's
    three slots of that kind equals it."""
    slots = [F.col(f"{kind}{i}") for i in (1, 2, 3)]
    return [F.when(F.array_contains(F.array(*slots), v), 1).otherwise(0).cast("int").alias(name)
            for v, name in dummy_names(kind, vocabulary).items()]


def first_slot_counts(df: DataFrame) -> dict[str, dict[str, int]]:
    """Rows per first-slot category of each kind, categories in order, in one small
    collect (categories, not rows)."""
    firsts = df.select(F.explode(F.array(
        F.struct(F.lit("role").alias("kind"), F.col("role1").alias("category")),
        F.struct(F.lit("industry").alias("kind"), F.col("industry1").alias("category")))).alias("v"))
    rows = firsts.select("v.*").filter(F.col("category").isNotNull()).groupBy("kind", "category").count().collect()
    out: dict[str, dict[str, int]] = {"role": {}, "industry": {}}
    for kind, category, n in sorted(rows):
        out[kind][category] = n
    return out


def recoded_slots(history: DataFrame, category_map: DataFrame) -> DataFrame:
    """The history with its first three roles and industries, recoded through the category map."""
    maps = mapping_literals(resolve_mapping(category_map))
    empty = F.create_map().cast("map<string,string>")
    h = history.withColumn("roles", recode_items(F.col("roles"), maps.get("role", empty)))
    return slot_columns(h.withColumn("industries", recode_items(F.col("industries"), maps.get("industry", empty))))


def job_features(slotted: DataFrame, lexicon: tuple[list[str], list[str]], counts: dict[str, dict[str, int]]) -> DataFrame:
    """One row per history row: the label, ad, candidate, place and text
    features, skill scores, recoded first slots and multi-hot dummies of the
    categories in ``counts``."""
    h = tops.requirement_text_features(slotted, lexicon)
    exp = parse_experience("experience_needed")
    base = h.select(
        *HISTORY_KEY, "num_applicants",
        days_posted("postdate", "downloaddate").cast("int").alias("days_posted"),
        *job_text_flags(), *category_flags(CAREER_RULES),
        exp["min"].alias("experience_min"), exp["max"].alias("experience_max"),
        parse_vacancies("vacancies").alias("open_positions"),
        list_count("requirements").alias("requirements_num"),
        *location_columns(),
        "role1", "role2", "role3", "industry1", "industry2", "industry3",
        "hard_skills", "soft_skills")
    return base.select("*", *[c for kind in ("role", "industry") for c in dummy_columns(base, kind, list(counts[kind]))])


def _features(spark, root) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """The feature table and the counts of its first-slot categories.  The lexicon is
    fetched while the categories are counted."""
    def categories():
        slotted = recoded_slots(read_history(spark, root), read_table(spark, root, "category_map"))
        return slotted, first_slot_counts(slotted)

    (slotted, counts), lexicon = side_by_side(categories, lambda: tops.lexicon_sets(read_table(spark, root, "word_tags")))
    return job_features(slotted, lexicon, counts), counts


def job_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Regression-ready features, one row per live or archived snapshot.

    Columns: the history key (tier, uniqueid, postdate, downloaddate);
    num_applicants (the label); days_posted; the text flags
    (no_company_identity, fulltime, parttime, contract, min_bachelors,
    gender_female, gender_male, some_travel, language_english,
    language_arabic, requirement_bachelor); career_manager, career_entry;
    experience_min/max; open_positions; requirements_num; address, place and
    the cairo/giza/alexandria/other_region flags; role1..3 and industry1..3
    after recoding through the category map; hard_skills, soft_skills; and
    one 0/1 column role_<category> / industry_<category> per first-slot
    category, set when any of the three slots names it.
    """
    return _features(spark, root)[0]


BASE_FEATURES = ["days_posted", "no_company_identity", "parttime", "contract", "some_travel",
                 "career_entry", "career_manager", "min_bachelors", "gender_female", "gender_male",
                 "experience_min", "experience_max", "language_english", "giza", "alexandria",
                 "other_region", "requirements_num", "requirement_bachelor"]


def applicant_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS of applicant counts on ad, candidate, place and text features and
    role and industry dummies (baseline: each kind's most frequent first
    slot, ties by name).  Returns one row per term with coefficient, standard
    error, t, p and the fit's R squared.  The text features are computed once,
    in the pass that sums the moments."""
    feats, counts = _features(spark, root)
    design = list(BASE_FEATURES)
    for kind, of in counts.items():
        baseline = min(of, key=lambda c: (-of[c], c), default=None)
        design += [name for category, name in dummy_names(kind, list(of)).items() if category != baseline]
    return fit_ols(spark, feats, "num_applicants", design)

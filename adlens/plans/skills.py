"""What employers ask for: terms of job ads by month and occupation, and of vacancies by sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import text as tx
from adlens.operators.reports import enrich_snapshots, vacancies_only
from adlens.operators.text import add_tokens, lexicon_sets, stopwords_from, term_ads
from adlens.plans.classifieds import attach_translations
from adlens.plans.features import recoded_slots
from adlens.sources.tables import read_history, read_table


def skill_demand_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per month of posting and occupation, the share of job ads that ask for each
    noun, and its change against the calendar month before.

    An ad counts once per occupation, with its latest snapshot that has
    requirements.  A term that no ad asked for the month before had a share of 0
    then; without any ads then the change is NULL.
    """
    history = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "requirements", "roles", "industries"])
    latest = F.max_by(F.struct("requirements", "roles", "industries"), F.struct("downloaddate", F.col("tier") == "archive"))
    ads = (history.filter("requirements is not null").groupBy("uniqueid", "postdate").agg(latest.alias("r"))
           .select(F.trunc("postdate", "month").alias("month"), "r.*"))
    stop, non_nouns = lexicon_sets(read_table(spark, root, "word_tags"))
    told = add_tokens(recoded_slots(ads, read_table(spark, root, "category_map")), stop)
    roles = F.array_distinct(F.array_compact(F.array("role1", "role2", "role3")))
    terms = F.array_distinct(F.filter("tokens", lambda t: tx.is_noun(t, non_nouns)))
    counts = term_ads(told.select("month", terms.alias("terms"), F.explode(roles).alias("role")), ["month", "role"])

    before = F.add_months("month", -1)
    by_month = Window.partitionBy("role").orderBy("month")
    groups = counts.filter("term is null").select(
        "month", "role", F.col("n").alias("ads"), F.lag("month").over(by_month).eqNullSafe(before).alias("had_ads"))
    shares = counts.filter("term is not null").join(groups, ["month", "role"]).withColumn("share", F.col("n") / F.col("ads"))
    earlier = Window.partitionBy("role", "term").orderBy("month")
    last = F.when(F.lag("month").over(earlier) == before, F.lag("share").over(earlier)).otherwise(0.0)
    return shares.select("month", "role", "term", "ads", F.col("n").alias("ads_with_term"), "share",
                         F.when(F.col("had_ads"), F.col("share") - last).alias("change"))


def english_words(text: F.Column, stopwords: list[str], min_len: int = 4) -> F.Column:
    """The distinct words of ``min_len`` or more letters a to z, without stop words."""
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z]+"), lambda w: (F.length(w) >= min_len) & ~w.isin(stopwords)))


def classifieds_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per job sector, the share of vacancies whose English description holds each
    word, and its ratio to the word's share among all sectors' vacancies (``lift``).

    Snapshots that repeat an ad's description are merged before any text is translated.
    """
    snaps = read_table(spark, root, "ad_snapshots", ["uniqueadid", "postdate", "downloaddate", "employtype", "description", "textlanguage"])
    rows = vacancies_only(enrich_snapshots(snaps, read_table(spark, root, "ad_index"), ["jobsector"]))
    texts = (rows.filter("jobsector is not null and description is not null")
             .groupBy("uniqueadid", "postdate", "jobsector", "description", "textlanguage").agg(F.max("downloaddate").alias("seen")))
    english = attach_translations(texts, read_table(spark, root, "translations")).filter("english is not null")
    ads = english.groupBy("uniqueadid", "postdate", "jobsector").agg(F.max_by("english", F.struct("seen", "english")).alias("text"))
    stop = stopwords_from(read_table(spark, root, "word_tags"))
    counts = term_ads(ads.select("jobsector", english_words(F.col("text"), stop).alias("terms")), ["jobsector"])

    # Per term there is one row a sector; the rows without a term add up to all ads.
    counts = counts.withColumn("everywhere", F.sum("n").over(Window.partitionBy("term")))
    sectors = counts.filter("term is null").select("jobsector", F.col("n").alias("ads"), F.col("everywhere").alias("all_ads"))
    share = F.col("n") / F.col("ads")
    return counts.filter("term is not null").join(sectors, "jobsector").select(
        "jobsector", "term", "ads", F.col("n").alias("ads_with_term"), share.alias("share"),
        (share / (F.col("everywhere") / F.col("all_ads"))).alias("lift"))

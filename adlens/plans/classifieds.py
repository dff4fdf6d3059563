"""Classifieds-site reports: enriched snapshots, vacancies, flags, frequency
tables, daily profiles, translations and the per-sector report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.flags import AD_CATEGORY_RULES, category_flags
from adlens.operators.reports import (add_ad_flags, daily_profile, enrich_snapshots,
                                      sector_summary, vacancies_only, value_counts)
from adlens.session import new_work_dir
from adlens.sources.csv_io import read_csv_typed, write_csv
from adlens.sources.tables import read_table

SNAPSHOT_KEY = ["downloaddate", "uniqueadid", "postdate"]


def enriched_ad_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot with geography, sector and listing flags from the index."""
    snaps = read_table(spark, root, "ad_snapshots", SNAPSHOT_KEY + ["adstatus"])
    index = read_table(spark, root, "ad_index")
    out = enrich_snapshots(snaps, index)
    return out.select(*SNAPSHOT_KEY, "adstatus", "region", "subregion", "jobsector",
                      "i_photo", "i_featured", "matched")


def classifieds_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that are job offers: no job-seekers sector, no job-seeker poster."""
    snaps = read_table(spark, root, "ad_snapshots", SNAPSHOT_KEY + ["employtype"])
    index = read_table(spark, root, "ad_index")
    out = vacancies_only(enrich_snapshots(snaps, index, ["jobsector"]))
    return out.select(*SNAPSHOT_KEY, "jobsector", "employtype")


def ad_category_flags(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match degree, full-time, management and entry-level flags per snapshot."""
    cols = sorted({c for c, _ in AD_CATEGORY_RULES.values()})
    snaps = read_table(spark, root, "ad_snapshots", SNAPSHOT_KEY + cols)
    return snaps.select(*SNAPSHOT_KEY, *category_flags(AD_CATEGORY_RULES))


REPORT_COLUMNS = ["jobsector", "snapshots", "pageviews", "compensation", "userjoinyear",
                  "emailavail", "phoneavail", "i_photo", "i_featured", "bachelor_degree",
                  "fulltime", "exp_management", "exp_entrylevel"]


def sector_report_frame(spark: SparkSession, root: str) -> DataFrame:
    """The per-sector vacancy report as a lazy plan (one join, one aggregate)."""
    snaps = read_table(spark, root, "ad_snapshots",
                       ["uniqueadid", "postdate", "pageviews", "compensation", "userjoinyear",
                        "emailavail", "phoneavail", "educationlevel", "type", "experiencelevel",
                        "employtype"])
    index = read_table(spark, root, "ad_index")
    enriched = enrich_snapshots(snaps, index, ["jobsector", "i_photo", "i_featured"])
    report = sector_summary(vacancies_only(add_ad_flags(enriched)))
    return report.select(*REPORT_COLUMNS)


def classifieds_sector_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per job sector: vacancy snapshot count and means of the numeric fields
    and flags.  The report is written as CSV with a header and returned as
    read back from that file."""
    report = sector_report_frame(spark, root)
    path = out_dir or new_work_dir(spark, "sector_report")
    write_csv(report.coalesce(1), path)
    return read_csv_typed(spark, path, report.schema)


FREQUENCY_COLUMNS = ["region", "subregion", "jobsector", "experiencelevel", "educationlevel",
                     "type", "employtype", "adstatus", "textlanguage"]


def classifieds_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency tables of nine classifieds fields at snapshot grain."""
    snaps = read_table(spark, root, "ad_snapshots",
                       ["uniqueadid", "postdate", "experiencelevel", "educationlevel", "type",
                        "employtype", "adstatus", "textlanguage"])
    enriched = enrich_snapshots(snaps, read_table(spark, root, "ad_index"),
                                ["region", "subregion", "jobsector"])
    return value_counts(enriched, FREQUENCY_COLUMNS).select("column_name", "value", "n", "rank")


AD_MEAN_COLUMNS = ["pageviews", "compensation", "userjoinyear", "emailavail", "phoneavail"]


def ad_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per download date: non-NULL count of every snapshot column and the
    mean of the numeric measures (ids and dates get counts only)."""
    snaps = read_table(spark, root, "ad_snapshots")
    return daily_profile(snaps, "downloaddate", AD_MEAN_COLUMNS)


def attach_translations(snapshots: DataFrame, translations: DataFrame) -> DataFrame:
    """English text per snapshot description and its language tag.

    The translation table is first reduced to one English text per source
    text (the smallest), then joined on the text's SHA-256 alone, so the shuffle
    key stays short for descriptions of many kilobytes; the texts are compared
    after the join.  Snapshots without a description bypass the join.  A
    description repeated on very many snapshots meets one translation row, so
    adaptive execution can split its partition.
    """
    tr = (translations.filter(F.col("text").isNotNull())
          .groupBy("text").agg(F.min("english").alias("_english"))
          .select(F.sha2("text", 256).alias("_h"), F.col("text").alias("_text"), "_english"))
    described = snapshots.filter(F.col("description").isNotNull()).withColumn("_h", F.sha2("description", 256))
    known = F.when(F.col("description") == F.col("_text"), F.col("_english"))
    english = F.coalesce(known, F.when(F.col("textlanguage") == "EN", F.col("description")))
    joined = described.join(tr, "_h", "left").withColumn("english", english).drop("_h", "_text", "_english")
    bare = snapshots.filter(F.col("description").isNull()).withColumn("english", F.lit(None).cast("string"))
    return joined.unionByName(bare).withColumn("tag", F.when(F.col("english").isNotNull(), "EN").otherwise("AR"))


def description_translations(spark: SparkSession, root: str) -> DataFrame:
    """English text for each snapshot's description, tagged 'EN' or 'AR'."""
    snaps = read_table(spark, root, "ad_snapshots", SNAPSHOT_KEY + ["description", "textlanguage"])
    return attach_translations(snaps, read_table(spark, root, "translations")).select(*SNAPSHOT_KEY, "english", "tag")


def translation_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct Arabic descriptions without a translation, with how many
    snapshots and ads carry each."""
    texts = (read_table(spark, root, "ad_snapshots", ["uniqueadid", "description", "textlanguage"])
             .filter((F.col("textlanguage") == "AR") & F.col("description").isNotNull())
             .groupBy(F.col("description").alias("text"))
             .agg(F.count(F.lit(1)).alias("n_snapshots"), F.count_distinct("uniqueadid").alias("n_ads")))
    known = (read_table(spark, root, "translations", ["text"]).filter(F.col("text").isNotNull())
             .select(F.sha2("text", 256).alias("_h")))
    return texts.withColumn("_h", F.sha2("text", 256)).join(known, "_h", "left_anti").drop("_h")

"""Lifetime and trend reports over the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.schemas import JOB_KEY
from adlens.sources.tables import read_history, read_table


def ad_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Per classifieds posting (uniqueadid, postdate): snapshots taken, first
    and last download date, days from posting to the last download, whether
    any snapshot was closed, the status at the last download and the largest
    view count seen.  One partial aggregate per ad, no window."""
    s = read_table(spark, root, "ad_snapshots", ["uniqueadid", "postdate", "downloaddate", "adstatus",
                                                  "pageviews"])
    agg = s.groupBy("uniqueadid", "postdate").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("downloaddate").alias("first_seen"),
        F.max("downloaddate").alias("last_seen"),
        F.max(F.when(F.col("adstatus") == "CLOSED", True).otherwise(False)).alias("ever_closed"),
        F.max_by("adstatus", "downloaddate").alias("last_status"),
        F.max("pageviews").alias("max_pageviews"))
    return agg.select("uniqueadid", "postdate", "snapshots", "first_seen", "last_seen",
                      F.datediff("last_seen", "postdate").cast("int").alias("days_observed"),
                      "ever_closed", "last_status", "max_pageviews")


def job_applicant_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per job-board ad (uniqueid, postdate) over the live and archived
    history: snapshots (a key stored in both tiers counts once), first and
    last download, applicants at the first and at the last download where
    the count is known, and applicants gained per day between those two
    downloads (NULL when they fall on one day)."""
    h = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "num_applicants"])
    # One row per snapshot key: a key present in both tiers is the same snapshot.
    snaps = h.groupBy(*JOB_KEY).agg(F.max("num_applicants").alias("num_applicants"))
    known = F.when(F.col("num_applicants").isNotNull(), F.col("downloaddate"))
    agg = snaps.groupBy("uniqueid", "postdate").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("downloaddate").alias("first_download"),
        F.max("downloaddate").alias("last_download"),
        F.min(known).alias("_first_known"), F.max(known).alias("_last_known"),
        F.min_by("num_applicants", known).alias("applicants_first"),
        F.max_by("num_applicants", known).alias("applicants_last"))
    days = F.datediff("_last_known", "_first_known")
    return agg.select("uniqueid", "postdate", "snapshots", "first_download", "last_download",
                      "applicants_first", "applicants_last",
                      F.when(days > 0, (F.col("applicants_last") - F.col("applicants_first")) / days)
                      .cast("double").alias("applicants_per_day"))


def sector_daily_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per download date and sector: the sector's ad total summed over
    subregions, and its share of that date's total over all sectors (the
    job-seekers sector included).  Missing subregion-days simply add
    nothing; NULL totals are ignored."""
    c = read_table(spark, root, "sector_counts", ["downloaddate", "sector", "totalposts"])
    daily = c.groupBy("downloaddate", "sector").agg(F.sum("totalposts").alias("total"),
                                                    F.count(F.lit(1)).alias("subregions"))
    day_total = F.sum("total").over(Window.partitionBy("downloaddate"))
    return daily.select("downloaddate", "sector", "subregions", "total",
                        F.try_divide("total", day_total).cast("double").alias("share"))


def poster_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per poster (userhref): distinct ads, snapshots, distinct sectors of
    those ads and the first and last download date; ads without a poster
    are left out.  Aggregated partially before the shuffle, so the busiest
    poster costs one row per task."""
    s = read_table(spark, root, "ad_snapshots", ["uniqueadid", "postdate", "downloaddate", "userhref"])
    idx = read_table(spark, root, "ad_index", ["uniqueadid", "postdate", "jobsector"])
    e = s.filter(F.col("userhref").isNotNull()).join(idx, ["uniqueadid", "postdate"], "left")
    return e.groupBy("userhref").agg(
        F.count_distinct("uniqueadid").alias("ads"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("jobsector").alias("sectors"),
        F.min("downloaddate").alias("first_seen"),
        F.max("downloaddate").alias("last_seen"))


def regional_vacancy_share(spark: SparkSession, root: str, seekers: str = "Jobs Wanted") -> DataFrame:
    """Per download date and region: job-sector ads offering work (every
    sector but the job-seekers one), ads of people seeking work, all ads of
    the region (its total, read once, never summed over its subregions) and
    the share of all ads that offer work.  Both count tables aggregate
    partially before their shuffles; the join is on (date, region)."""
    sc = read_table(spark, root, "sector_counts", ["downloaddate", "region", "sector", "totalposts"])
    jobs = sc.groupBy("downloaddate", "region").agg(
        F.sum(F.when(~F.col("sector").eqNullSafe(seekers), F.col("totalposts")).otherwise(0)).alias("vacancy_ads"),
        F.sum(F.when(F.col("sector") == seekers, F.col("totalposts"))).alias("seeker_ads"))
    rc = read_table(spark, root, "region_counts", ["downloaddate", "region", "totalregposts"])
    totals = rc.groupBy("downloaddate", "region").agg(F.max("totalregposts").alias("region_ads"))
    out = jobs.join(totals, ["downloaddate", "region"], "left")
    return out.select("downloaddate", "region", "vacancy_ads", "seeker_ads", "region_ads",
                      F.try_divide("vacancy_ads", "region_ads").cast("double").alias("vacancy_share"))

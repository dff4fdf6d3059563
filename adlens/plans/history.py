"""What the stored snapshots tell about time: versions of ads, how long vacancies last,
the collection's coverage, competition at each snapshot and lasting shifts in demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.history import carry_forward, survival_curve, versions
from adlens.operators.reports import enrich_snapshots, vacancies_only
from adlens.operators.shifts import lasting_shifts
from adlens.sources.tables import read_table

POSTING = ["uniqueadid", "postdate"]
CONTENT = ["title", "description", "experiencelevel", "educationlevel", "type", "employtype", "compensation", "adstatus"]


def ad_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every classifieds posting: what its poster changed and when.
    Pages that were not found say nothing about an ad."""
    snaps = read_table(spark, root, "ad_snapshots", POSTING + ["downloaddate"] + CONTENT)
    return versions(snaps.filter(F.col("adstatus") != "NOT FOUND"), POSTING, "downloaddate", CONTENT)


def vacancy_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per job sector, the share of vacancies still open after so many days.

    A posting lasts until it is first seen closed; one never seen closed was
    open at least until its last open snapshot, and counts as at risk until then.
    """
    snaps = read_table(spark, root, "ad_snapshots", POSTING + ["downloaddate", "employtype", "adstatus"])
    rows = vacancies_only(enrich_snapshots(snaps, read_table(spark, root, "ad_index"), ["jobsector"]))
    age = F.datediff("downloaddate", "postdate")
    postings = (rows.filter(F.col("jobsector").isNotNull() & (age >= 0)).groupBy(*POSTING, "jobsector")
                .agg(F.min(F.when(F.col("adstatus") == "CLOSED", age)).alias("closed_at"),
                     F.max(F.when(F.col("adstatus") == "OPEN", age)).alias("open_at")))
    spans = postings.select("jobsector", F.coalesce("closed_at", "open_at").alias("age_days"),
                            F.col("closed_at").isNotNull().alias("ended")).filter("age_days is not null")
    return survival_curve(spans, "jobsector", "age_days", "ended")


def collection_coverage(spark: SparkSession, root: str, weeks: int = 15, oldest: int = 93) -> DataFrame:
    """Per calendar day, how many of the ads due for a revisit were seen, and how many places were counted.

    Every ad lists its own due days, one a week.  They end when an earlier
    snapshot showed any posting of its id closed or ``oldest`` days old, so each id needs only the
    first day from which it is left out, and no day is ever joined with all ads.
    """
    snaps = read_table(spark, root, "ad_snapshots", POSTING + ["downloaddate", "adstatus"])
    next_day = F.date_add("downloaddate", 1)
    left_out = snaps.groupBy("uniqueadid").agg(F.min(
        F.when(F.col("adstatus") == "CLOSED", next_day).otherwise(F.greatest(next_day, F.date_add("postdate", oldest)))).alias("left_out"))
    days = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.date_add("postdate", week * 7))
    due = (read_table(spark, root, "ad_index", POSTING).join(left_out, "uniqueadid", "left")
           .select(*POSTING, "left_out", F.explode(days).alias("day"))
           .filter(F.col("left_out").isNull() | (F.col("day") < F.col("left_out"))))
    seen = snaps.groupBy(*POSTING, F.col("downloaddate").alias("day")).agg(F.max(F.col("adstatus") == "NOT FOUND").alias("gone"))
    visits = (due.join(seen, [*POSTING, "day"], "left").groupBy("day")
              .agg(F.count(F.lit(1)).alias("due"), F.count("gone").alias("seen"), F.count(F.when(F.col("gone"), 1)).alias("not_found")))

    def counted(table: str, place: list[str], name: str) -> DataFrame:
        rows = read_table(spark, root, table, ["downloaddate", *place]).distinct()
        return rows.groupBy(F.col("downloaddate").alias("day")).agg(F.count(F.lit(1)).alias(name))

    calendar = snaps.agg(F.min("downloaddate").alias("a"), F.max("downloaddate").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    full = (calendar.join(visits, "day", "left")
            .join(counted("region_counts", ["region", "subregion"], "subregions_counted"), "day", "left")
            .join(counted("sector_counts", ["region", "subregion", "sector"], "groups_counted"), "day", "left")
            .fillna(0, ["due", "seen", "not_found", "subregions_counted", "groups_counted"]))
    return full.select("day", "due", "seen", "not_found", (F.col("due") - F.col("seen")).alias("missed"),
                       F.try_divide("seen", "due").alias("coverage"), "subregions_counted", "groups_counted")


def snapshot_competition(spark: SparkSession, root: str) -> DataFrame:
    """Each classifieds snapshot with the ads that its subregion and sector held by the latest count up to its day."""
    snaps = read_table(spark, root, "ad_snapshots", ["downloaddate", *POSTING, "pageviews"])
    placed = enrich_snapshots(snaps, read_table(spark, root, "ad_index"), ["region", "subregion", "jobsector"])
    group = ["region", "subregion", "jobsector"]
    counts = (read_table(spark, root, "sector_counts", ["downloaddate", "region", "subregion", "sector", "totalposts"])
              .filter("totalposts is not null").groupBy("downloaddate", "region", "subregion", F.col("sector").alias("jobsector"))
              .agg(F.max("totalposts").alias("competing_ads")))
    last_day = snaps.agg(F.max("downloaddate")).first()[0]
    known = carry_forward(counts, group, "downloaddate", F.lit(last_day).cast("date")).select(
        *group, F.col("day").alias("downloaddate"), "competing_ads", F.col("downloaddate").alias("counted_on"))
    # A small file of counts may hold a row for every group and day: too many to send to every task.
    return placed.join(known.hint("merge"), [*group, "downloaddate"], "left").select(
        "downloaddate", *POSTING, "pageviews", "competing_ads", "counted_on")


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The periods between lasting shifts in the number of job ads of each subregion and sector."""
    counts = read_table(spark, root, "sector_counts", ["downloaddate", "region", "subregion", "sector", "totalposts"])
    return lasting_shifts(counts, ["region", "subregion", "sector"], "downloaddate", "totalposts")

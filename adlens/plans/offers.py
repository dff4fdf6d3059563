"""What is on offer: pay by occupation, applicants to expect, vacancies without
their repeats, and vacancies that fit people who seek work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.reports import enrich_snapshots, vacancies_only
from adlens.operators.similar import alike_sets, best_matches, classes, phrases
from adlens.plans.features import recoded_slots
from adlens.sources.tables import read_history, read_table

POSTING = ["uniqueadid", "postdate"]


def monthly_pay(item: Column) -> Column:
    """The pay of 'a EGP Per Month', or the mean of 'a to b EGP Per Month'; NULL for anything else."""
    text = F.regexp_replace(F.trim(item), ",", "")
    pattern = r"^([0-9]+(?:\.[0-9]+)?)(?: to ([0-9]+(?:\.[0-9]+)?))? EGP Per Month$"
    low, high = (F.regexp_extract(text, pattern, i).try_cast("double") for i in (1, 2))
    return (low + F.coalesce(high, low)) / 2


def pay_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the monthly pay offered on both sites, per occupation and month of posting.

    Each ad counts once, with its latest open snapshot.  Quartiles are exact: they are taken from counts of
    each pay, which tasks add up before the shuffle.
    """
    history = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "stat", "salary", "roles", "industries"])
    latest = F.max_by(F.struct("salary", "roles", "industries"), F.struct("downloaddate", F.col("tier") == "archive"))
    jobs = history.filter("stat = 'OPEN'").groupBy("uniqueid", "postdate").agg(latest.alias("r")).select("postdate", "r.*")
    roles = F.array_distinct(F.array_compact(F.array("role1", "role2", "role3")))
    board = recoded_slots(jobs, read_table(spark, root, "category_map")).select(
        F.lit("job_board").alias("source"), "postdate", monthly_pay(F.get("salary", F.lit(0))).alias("pay"), F.explode(roles).alias("occupation"))

    snaps = read_table(spark, root, "ad_snapshots", POSTING + ["downloaddate", "adstatus", "employtype", "compensation"])
    ads = vacancies_only(enrich_snapshots(snaps, read_table(spark, root, "ad_index"), ["jobsector"]))
    site = (ads.filter("adstatus = 'OPEN' and jobsector is not null").groupBy(*POSTING, "jobsector")
            .agg(F.max_by("compensation", "downloaddate").cast("double").alias("pay"))
            .select(F.lit("classifieds").alias("source"), "postdate", "pay", F.col("jobsector").alias("occupation")))

    pay = F.when(F.col("pay") > 0, F.col("pay"))
    return board.unionByName(site).groupBy("source", "occupation", F.trunc("postdate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ads"), F.count(pay).alias("ads_with_pay"),
        *[F.percentile(pay, F.lit(q)).alias(name) for name, q in (("pay_low", 0.25), ("pay_median", 0.5), ("pay_high", 0.75))])


def applicant_forecast(spark: SparkSession, root: str, learn_until=dt.date(2017, 11, 1), week: int = 7, horizon: int = 28) -> DataFrame:
    """Applicants of each job ``horizon`` days after posting, from its first week.

    Applicants keep coming at a job's own pace: from earlier jobs, those downloaded before ``learn_until``, comes
    the growth from each age in the first week to the horizon.  The forecast is the job's latest
    count of its first week times the growth from that age.
    """
    history = read_history(spark, root, ["uniqueid", "postdate", "downloaddate", "num_applicants"])
    age = F.datediff("downloaddate", "postdate")
    rows = history.withColumn("age", age).filter((age == horizon) | (age.between(0, week) & F.col("num_applicants").isNotNull()))

    def per_job(snapshots: DataFrame) -> DataFrame:
        # At equal ages the archive's row counts.
        def last(kept: Column) -> Column:
            return F.max(F.when(kept, F.struct("age", F.col("tier") == "archive", "num_applicants")))
        jobs = snapshots.groupBy("uniqueid", "postdate").agg(last(F.col("age") <= week).alias("early"), last(F.col("age") == horizon).alias("late"))
        return jobs.filter("early is not null").select("uniqueid", "postdate", "early.age", F.col("early.num_applicants").alias("seen"),
                                                       F.col("late.num_applicants").alias("actual"))

    learned = (per_job(rows.filter(F.col("downloaddate") < F.lit(learn_until))).filter("actual is not null").groupBy("age")
               .agg(F.try_divide(F.sum("actual"), F.sum("seen")).alias("growth")).filter("growth is not null").collect())
    growth = {r.age: r.growth for r in learned}              # one number per day of the first week
    # An age never seen before takes the growth from the nearest one that was.
    factors = [growth[min(growth, key=lambda known: abs(known - a))] if growth else 1.0 for a in range(week + 1)]
    forecast = F.greatest(F.col("seen") * F.get(F.array(*[F.lit(f) for f in factors]), F.col("age")), F.lit(0.0))
    return per_job(rows.filter(F.col("postdate") >= F.lit(learn_until))).select("uniqueid", "postdate", forecast.alias("forecast"), "actual")


def distinct_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """The vacancy that every classifieds posting advertises, named by its first posting.

    Postings whose descriptions share at least 80 % of their phrases of three words are one vacancy, and so are chains
    of such postings.  Equal descriptions are merged first, so a text posted a million times is compared once.
    """
    snaps = read_table(spark, root, "ad_snapshots", POSTING + ["downloaddate", "employtype", "description"])
    rows = vacancies_only(enrich_snapshots(snaps, read_table(spark, root, "ad_index"), ["jobsector"]))
    latest = (rows.filter(F.col("description").rlike(r"[\p{L}\p{Nd}]")).groupBy(*POSTING)
              .agg(F.max_by("description", F.struct("downloaddate", "description")).alias("text")))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    told = latest.select(*POSTING, phrases(words).alias("items")).withColumn("id", F.md5(F.array_join("items", ","))).checkpoint()
    sets = told.groupBy("id").agg(F.any_value("items").alias("items"))
    roots = classes(alike_sets(sets))
    named = told.select(*POSTING, "id").join(roots, "id", "left").select(*POSTING, F.coalesce("root", "id").alias("vacancy"))
    vacancies = named.groupBy("vacancy").agg(F.min(F.struct("postdate", "uniqueadid")).alias("first"), F.count(F.lit(1)).alias("postings"))
    return named.join(vacancies, "vacancy").select(
        *POSTING, F.col("first.postdate").alias("first_postdate"), F.col("first.uniqueadid").alias("first_id"), "postings")


def seeker_vacancy_matches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each open ad of someone who seeks work, the ``k`` open vacancies of its region whose words fit best."""
    snaps = read_table(spark, root, "ad_snapshots", POSTING + ["downloaddate", "adstatus", "title", "description", "employtype"])
    latest = (snaps.filter("adstatus <> 'NOT FOUND'").groupBy(*POSTING)
              .agg(F.max_by(F.struct("adstatus", "title", "description", "employtype"), "downloaddate").alias("r")).select(*POSTING, "r.*"))
    placed = enrich_snapshots(latest.filter("adstatus = 'OPEN'"), read_table(spark, root, "ad_index"), ["region", "jobsector"])
    seeks = F.col("jobsector").eqNullSafe("Jobs Wanted") | F.col("employtype").eqNullSafe("Job Seeker")
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws(" ", "title", "description")), F.lit(r"\p{L}{3,}"), F.lit(0)))
    texts = placed.filter("region is not null").select(F.struct(*POSTING).alias("id"), seeks.alias("seeks"), "region", words.alias("words")).checkpoint()
    found = best_matches(texts, "region", [("postdate", "descending"), ("uniqueadid", "ascending")], k)
    return found.select(F.col("seeker.uniqueadid").alias("seeker_id"), F.col("seeker.postdate").alias("seeker_postdate"), "rank",
                        F.col("offer.uniqueadid").alias("vacancy_id"), F.col("offer.postdate").alias("vacancy_postdate"), "score")

"""Incremental collection logic: work lists, change detection, watermarks
and revisit cohorts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["region", "subregion", "sector"]


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def recent_regions(counts: DataFrame, run_date, days: int = 2,
                   jobs_url_base: str = "https://ads.example/en/jobs-services/") -> DataFrame:
    """Distinct subregions seen on or after ``run_date - days``, each with the
    URL of its jobs listing.  The date filter reaches the Parquet scan."""
    start = as_date(run_date) - dt.timedelta(days=days)
    return (counts.filter(F.col("downloaddate") >= F.lit(start))
            .select("region", "freg", "subregion", "fsubreg").distinct()
            .withColumn("jobs_url", F.concat(F.lit(jobs_url_base), F.col("fsubreg"), F.lit("/"))))


def latest_date(df: DataFrame, date_col: str = "downloaddate"):
    """The largest value of a date column (one scalar aggregate)."""
    return df.agg(F.max(date_col)).first()[0]


def changed_groups(counts: DataFrame, lag: int = 2, lookback: int = 5,
                   group: Sequence[str] = GROUP, value: str = "totalposts",
                   max_date: dt.date | None = None) -> DataFrame:
    """Groups whose total on a date at or after ``max_date - lookback``
    differs from their total exactly ``lag`` days earlier.

    A group without a row exactly ``lag`` days earlier is not chosen for that
    date.  The newest date is computed once as a scalar, so both sides of the
    self-join are date-filtered at the scan; the join is an equi-join on the
    group and the shifted date.
    """
    group = list(group)
    if max_date is None:
        max_date = latest_date(counts)
    if max_date is None:
        return counts.select(*group).limit(0)
    start = max_date - dt.timedelta(days=lookback)
    cur = (counts.filter(F.col("downloaddate") >= F.lit(start))
           .select(*group, F.date_sub("downloaddate", lag).alias("_prev"), F.col(value).alias("_now")))
    prev = (counts.filter(F.col("downloaddate") >= F.lit(start - dt.timedelta(days=lag)))
            .select(*group, F.col("downloaddate").alias("_prev"), F.col(value).alias("_then")))
    joined = cur.join(prev, group + ["_prev"], "inner")
    return joined.filter(F.col("_now") != F.col("_then")).select(*group).distinct()


def group_watermarks(groups: DataFrame, index: DataFrame, snapshots: DataFrame,
                     default: dt.date) -> DataFrame:
    """Latest snapshot download date among each listing group's ads.

    Snapshots are first reduced to one latest date per ad (partial
    aggregation before the shuffle), joined to the ads' groups, and reduced
    again per group; groups without history get ``default``.
    """
    per_ad = snapshots.groupBy("uniqueadid").agg(F.max("downloaddate").alias("_last"))
    ad_groups = index.select("uniqueadid", "region", "subregion",
                             F.col("jobsector").alias("sector")).distinct()
    per_group = (ad_groups.join(per_ad, "uniqueadid")
                 .groupBy(*GROUP).agg(F.max("_last").alias("_last")))
    g = groups.select(*GROUP).distinct()
    out = g.join(per_group, GROUP, "left")
    return out.select(*GROUP, F.coalesce("_last", F.lit(default)).alias("watermark"),
                      F.col("_last").isNotNull().alias("has_history"))


def due_for_revisit(index: DataFrame, run_date, weeks: int, post_col: str = "postdate") -> DataFrame:
    """Rows aged exactly 0, 7, ..., 7*(weeks-1) days at ``run_date``.

    The age window is also stated as a date range, so Parquet row groups
    outside it are skipped.
    """
    rd = as_date(run_date)
    age = F.datediff(F.lit(rd), F.col(post_col))
    oldest = rd - dt.timedelta(days=7 * (weeks - 1))
    return (index.filter(F.col(post_col).between(F.lit(oldest), F.lit(rd)))
            .withColumn("age_days", age.cast("int"))
            .filter((F.col("age_days") >= 0) & (F.pmod(F.col("age_days"), F.lit(7)) == 0)))


def exclude_finished(due: DataFrame, snapshots: DataFrame, run_date, age: int = 93,
                     closed: str = "CLOSED") -> DataFrame:
    """Drop ids with any snapshot that is closed or posted on or before
    ``run_date - age``; ids without snapshots stay."""
    cutoff = as_date(run_date) - dt.timedelta(days=age)
    finished = (snapshots.filter((F.col("adstatus") == closed) | (F.col("postdate") <= F.lit(cutoff)))
                .select("uniqueadid").distinct())
    return due.join(finished, "uniqueadid", "left_anti")


def table_watermark(df: DataFrame, date_col: str, run_date, default_days: int = 29) -> DataFrame:
    """Latest stored date, or ``run_date - default_days`` for an empty table."""
    fallback = as_date(run_date) - dt.timedelta(days=default_days)
    m = df.agg(F.max(date_col).alias("_m"))
    return m.select(F.coalesce("_m", F.lit(fallback)).alias("watermark"),
                    F.col("_m").isNull().alias("is_default"))

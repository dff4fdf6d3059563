"""Which result pages the outside fetcher must get next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.incremental import GROUP, changed_groups, group_watermarks, table_watermark
from adlens.operators.walks import group_urls, walk_listings, walk_search
from adlens.sources.tables import read_table

COLLECTION_DAY = dt.date(2018, 1, 1)
SEARCH_START = "https://jobs.example/search/jobs/?start=0"


def changed_group_urls(counts: DataFrame) -> DataFrame:
    """First result page of each listing group whose ad total changed lately."""
    return group_urls(counts).join(changed_groups(counts), GROUP, "left_semi")


def listing_walk_urls(spark: SparkSession, root: str, run_date=COLLECTION_DAY, lookback_days: int = 30) -> DataFrame:
    """Listing pages still to be fetched for the groups whose ad total changed,
    pages whose fetch failed included, down to each group's watermark."""
    groups = changed_group_urls(read_table(spark, root, "sector_counts"))
    index = read_table(spark, root, "ad_index", ["uniqueadid", "region", "subregion", "jobsector"])
    snaps = read_table(spark, root, "ad_snapshots", ["uniqueadid", "downloaddate"])
    marks = group_watermarks(groups, index, snaps, run_date - dt.timedelta(days=lookback_days))
    walk = walk_listings(groups, read_table(spark, root, "fetched_pages"), marks)
    return walk.filter("not is_read").drop("is_read")


def job_search_walk(spark: SparkSession, root: str, run_date=COLLECTION_DAY, start: str = SEARCH_START) -> DataFrame:
    """The job board's search pages from the first one until listings are
    already known; an unread last page is the one to fetch next."""
    mark = table_watermark(read_table(spark, root, "job_index", ["postdate"]), "postdate", run_date)
    return walk_search(read_table(spark, root, "fetched_pages"), start, mark.first()["watermark"])

"""Extraction jobs over the fetched-pages table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators import extract as X
from adlens.operators.incremental import group_watermarks
from adlens.sources.tables import read_table

COLLECTION_DAY = dt.date(2018, 1, 1)


def _pages(spark, root):
    return read_table(spark, root, "fetched_pages")


def sitemap_region_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sitemap pages to typed region count rows with slugs and local stamps."""
    return X.extract_region_counts(_pages(spark, root))


def subregion_sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Subregion pages to one row per listed job sector."""
    return X.extract_sector_counts(_pages(spark, root))


def listing_ad_cards(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages to ad index rows with resolved post dates."""
    return X.extract_ad_cards(_pages(spark, root))


def ad_page_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The five attribute columns of every fetched ad page."""
    return X.extract_ad_attributes(_pages(spark, root))


def ad_page_details(spark: SparkSession, root: str) -> DataFrame:
    """Ad pages to ad snapshot rows with a page status: url, fetched_at and
    the 21 snapshot columns (download date and time in Cairo time, ad id and
    post date from the request, post time and views from the header, title,
    four attributes, pay from the price label or the attribute, description
    with lines joined by '>', language, poster, join month and year, email
    and phone flags, and adstatus OPEN / CLOSED / NOT FOUND)."""
    return X.extract_ad_details(_pages(spark, root))


def job_search_cards(spark: SparkSession, root: str) -> DataFrame:
    """Search pages to job index rows."""
    return X.extract_job_cards(_pages(spark, root))


def job_page_details(spark: SparkSession, root: str) -> DataFrame:
    """Job pages to live snapshot rows with a page status: url, fetched_at
    and the 27 snapshot columns; counters default to 0, absent attributes
    are 'NA', lists are arrays, and a page without its main card is a
    NOT FOUND stub holding only keys, download stamp and status."""
    return X.extract_job_details(_pages(spark, root))


def page_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """OPEN, CLOSED or NOT FOUND for each fetched ad and job page."""
    return X.page_status(_pages(spark, root))


def listing_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """All result-page URLs of each first listing page."""
    return X.expand_page_urls(_pages(spark, root))


def search_next_links(spark: SparkSession, root: str) -> DataFrame:
    """The next-page link of each search page (NULL on the last)."""
    return X.next_search_links(_pages(spark, root))


def pages_until_watermark(cards: DataFrame, watermarks: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Per listing group, pages in order up to and including the first whose
    last dated card is older than the group's watermark.

    Each page number counts once, as first fetched (among fetches with
    html); a first fetch without dated cards is skipped.  The running count
    of earlier stopping pages is a window over each group's pages only (a
    group has a handful of pages, however many ads).
    """
    group = ["region", "subregion", "sector"]
    first = (listing_pages.groupBy(*group, "page_no")
             .agg(F.min_by("url", F.struct("fetched_at", "url")).alias("url"),
                  F.min("fetched_at").alias("fetched_at")))
    dated = (cards.filter(F.col("postdate").isNotNull()).withColumnRenamed("jobsector", "sector")
             .join(first, group + ["page_no", "url", "fetched_at"], "left_semi"))
    last = dated.groupBy(*group, "page_no").agg(F.max_by("postdate", "pos").alias("last_card_date"))
    pages = last.join(watermarks.select(*group, "watermark"), group, "inner")
    w = Window.partitionBy(*group).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    stops_before = F.coalesce(F.sum(F.when(F.col("last_card_date") < F.col("watermark"), 1).otherwise(0)).over(w),
                              F.lit(0))
    return pages.withColumn("_stops", stops_before).filter(F.col("_stops") == 0).drop("_stops")


def listing_fetches(pages_df: DataFrame) -> DataFrame:
    """(region, subregion, sector, page_no, url, fetched_at) of listing fetches with html."""
    return (pages_df.filter((F.col("kind") == "listing") & F.col("html").isNotNull())
            .select("region", "subregion", "sector", "page_no", "url", "fetched_at"))


def listing_pages_until_watermark(spark: SparkSession, root: str, run_date=COLLECTION_DAY,
                                  lookback_days: int = 30) -> DataFrame:
    """Listing pages to walk per group, stopping at the group's watermark."""
    cards = X.listing_cards(_pages(spark, root))
    fetches = listing_fetches(_pages(spark, root))
    groups = fetches.select("region", "subregion", "sector").distinct()
    index = read_table(spark, root, "ad_index", ["uniqueadid", "region", "subregion", "jobsector"])
    snaps = read_table(spark, root, "ad_snapshots", ["uniqueadid", "downloaddate"])
    wm = group_watermarks(groups, index, snaps, run_date - dt.timedelta(days=lookback_days))
    out = pages_until_watermark(cards, wm, fetches)
    return out.select("region", "subregion", "sector", "page_no", "last_card_date", "watermark")


def ingest_delta(before: DataFrame, added: DataFrame, group) -> DataFrame:
    """Rows before, after and added per group when ``added`` is appended."""
    tagged = (before.select(*group, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
              .unionByName(added.select(*group, F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    out = tagged.groupBy(*group).agg(F.sum("_b").cast("long").alias("rows_before"),
                                     F.sum("_a").cast("long").alias("rows_added"))
    return out.select(*group, "rows_before", (F.col("rows_before") + F.col("rows_added")).alias("rows_after"),
                      "rows_added")


def ingest_delta_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Per (region, subregion, sector), ad index rows before and after the
    day's listing cards are inserted (stored rows win)."""
    index = read_table(spark, root, "ad_index")
    cards = X.extract_ad_cards(_pages(spark, root))
    new = cards.join(index.select("uniqueadid", "postdate"), ["uniqueadid", "postdate"], "left_anti")
    return ingest_delta(index, new, ["region", "subregion", "jobsector"])

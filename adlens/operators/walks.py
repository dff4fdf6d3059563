"""Walks over result pages: which pages of a listing or a search are still to be fetched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators import extract as X
from adlens.operators.incremental import GROUP
from adlens.session import checkpoint_root


def group_urls(counts: DataFrame) -> DataFrame:
    """Per listing group, the URL of its first result page: the latest one counted."""
    return (counts.filter(F.col("urlregsector").isNotNull()).groupBy(*GROUP)
            .agg(F.max(F.struct("downloaddate", "urlregsector")).alias("latest"))
            .select(*GROUP, F.col("latest.urlregsector").alias("url")))


def started_groups(pages: DataFrame) -> DataFrame:
    """Listing groups with any fetched or failed result page, and their first page's URL."""
    return (pages.filter(F.col("kind") == "listing").groupBy(*GROUP)
            .agg(F.min(F.regexp_replace("url", r"\?page=[0-9]+$", "")).alias("url")))


def walk_listings(groups: DataFrame, pages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """The result pages of each group (``region, subregion, sector, url``) down to its watermark.

    A walk covers pages 1 to n, n being what page 1's pager says, or 1 while
    page 1 is unread.  It ends after the first page read whose last dated card
    is older than the watermark; unread pages and pages without dated cards
    never end it.  Returns each page's number, url, ``is_read`` and ``failed_fetches``.
    """
    seen = X.listing_outlines(pages)
    counts = seen.select("url", "n_pages")
    every = (groups.select(*GROUP, F.col("url").alias("first_url"))
             .join(counts.withColumnRenamed("url", "first_url"), "first_url", "left")
             .select(*GROUP, "first_url",
                     F.explode(F.sequence(F.lit(1), F.coalesce("n_pages", F.lit(1)))).alias("page_no"))
             .select(*GROUP, "page_no", X.result_page_url(F.col("first_url"), F.col("page_no")).alias("url")))
    known = (every.join(seen.drop("n_pages"), "url", "left")
             .join(watermarks.select(*GROUP, "watermark"), GROUP, "left"))
    before = Window.partitionBy(*GROUP).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.max(F.coalesce(F.col("last_card_date") < F.col("watermark"), F.lit(False))).over(before),
                       F.lit(False))
    return (known.withColumn("ended", ended).filter(~F.col("ended"))
            .select(*GROUP, "page_no", "url", F.col("read_at").isNotNull().alias("is_read"),
                    F.coalesce("failed_fetches", F.lit(0)).cast("long").alias("failed_fetches")))


def follow_links(links: DataFrame, start: str) -> DataFrame:
    """URLs reached from ``start`` over ``links`` (``url, next_url``, one row per url), with
    their distance from it; a link back into the walk ends it.

    Each round joins the links with themselves, so that they lead twice as
    far: a walk of n pages takes about log2(n) rounds.  Rounds are cut by
    checkpoints in the shared folder.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    jump = links.filter(F.col("next_url").isNotNull()).select("url", "next_url").checkpoint()
    walk = spark.createDataFrame([(start, 0)], "url string, distance int")
    length, reach = 1, 1
    while True:
        ahead = walk.join(jump, "url").select(F.col("next_url").alias("url"),
                                              (F.col("distance") + reach).alias("distance"))
        walk = walk.unionByName(ahead).groupBy("url").agg(F.min("distance").alias("distance")).checkpoint()
        reached = walk.count()
        if reached == length:
            return walk
        length, reach = reached, reach * 2
        onward = jump.select(F.col("url").alias("next_url"), F.col("next_url").alias("after"))
        jump = jump.join(onward, "next_url").select("url", F.col("after").alias("next_url")).checkpoint()


def walk_search(pages: DataFrame, start: str, watermark: dt.date) -> DataFrame:
    """The search pages from ``start`` on, in order, until listings are older than ``watermark``.

    Returns step (from 1), url, is_read and last_post_date.  An unread page
    ends the walk: it is the one to fetch next.
    """
    checkpoint_root(pages.sparkSession)
    seen = X.search_outlines(pages).checkpoint()
    known = F.coalesce(F.col("last_post_date") < F.lit(watermark), F.lit(False))
    walk = follow_links(seen.select("url", F.when(~known, F.col("next_url")).alias("next_url")), start)
    return walk.join(seen.withColumn("is_read", F.lit(True)), "url", "left").select(
        (F.col("distance") + 1).cast("int").alias("step"), "url",
        F.coalesce("is_read", F.lit(False)).alias("is_read"), "last_post_date")

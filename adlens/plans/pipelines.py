"""One day's collection runs: extract the fetched pages, insert new keys
into the stored tables, retire finished ads and list the URLs due next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.columns import download_date, slugify_region, slugify_subregion
from adlens.operators import extract as X
from adlens.operators.incremental import (GROUP, due_for_revisit, exclude_finished, group_watermarks,
                                          recent_regions, table_watermark)
from adlens.operators.maintenance import insert_if_absent, rollover_archive, value_range
from adlens.operators.walks import started_groups, walk_listings, walk_search
from adlens.plans.maintenance import AD_URL_BASE, Change, archive_and_purge, attach
from adlens.plans.walks import SEARCH_START, changed_group_urls
from adlens.schemas import KEYS, SCHEMAS
from adlens.session import side_by_side
from adlens.sources.store import TableStore
from adlens.sources.tables import read_table

RUN_DAY = dt.date(2018, 1, 1)

COUNTS = ["rows_before", "rows_added", "rows_removed", "rows_after"]
SUMMARY = T.StructType([T.StructField("table_name", T.StringType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])
CLASSIFIEDS_TABLES = ["region_counts", "sector_counts", "ad_index", "ad_snapshots"]
JOB_TABLES = ["job_index", "job_snapshots", "job_archive"]


def table_counts(store: TableStore, tables: list[str], run: Callable[[], list[Change]]) -> list[tuple]:
    """Rows of each table before a run, added and removed by it, and after it."""
    before = {name: store.read(name).count() for name in tables}
    changes = run()
    out = []
    for name in tables:
        added, removed = (sum(c[i] for c in changes if c[0] == name) for i in (1, 2))
        out.append((name, before[name], added, removed, before[name] + added - removed))
    return out


def fetch_days(pages: DataFrame) -> tuple:
    """First and last download date of the pages, read from their fetch times alone."""
    return value_range(pages.select(download_date("fetched_at").alias("day")), "day")


def _insert(store: TableStore, name: str, rows: DataFrame, order_by, also_in: tuple[str, ...] = (),
            prune_on: str = "downloaddate", days: tuple | None = None) -> Change:
    """Insert-if-absent of ``rows`` into table ``name`` (keys stored in the
    ``also_in`` tables count as present too).  ``days`` is the range of the rows'
    ``prune_on`` dates, which limits the stored keys read; without it the rows are
    extracted once, kept, and searched for it."""
    present = store.read(name).select(*KEYS[name])
    for other in also_in:
        present = present.unionByName(store.read(other).select(*KEYS[name]))
    if days is None:
        rows = rows.persist()
    new = insert_if_absent(present, rows, KEYS[name], order_by, prune_on=prune_on, prune_range=days)
    _, inserted = store.append_returning(name, new)
    if days is None:
        rows.unpersist()
    return name, inserted.count(), 0


def _summary(spark, rows) -> DataFrame:
    return spark.createDataFrame([r for r in rows], SUMMARY)


def classifieds_update(store: TableStore, pages: DataFrame) -> list[Change]:
    """Region counts, sector counts, listing cards and ad pages of one day,
    each inserted into its table (stored rows win; first fetch per new key)."""
    region = X.extract_region_counts(pages)
    sector = X.extract_sector_counts(pages).select(
        "*", slugify_region("region").alias("freg"), slugify_subregion("subregion").alias("fsubreg"))
    cards = X.extract_ad_cards(pages).select(
        "*", slugify_region("region").alias("freg"), slugify_subregion("subregion").alias("fsubreg"))
    details = X.extract_ad_details(pages).filter(F.col("uniqueadid").isNotNull() & F.col("postdate").isNotNull())
    days = fetch_days(pages)
    return side_by_side(
        lambda: _insert(store, "region_counts", region, KEYS["region_counts"], days=days),
        lambda: _insert(store, "sector_counts", sector, KEYS["sector_counts"], days=days),
        lambda: _insert(store, "ad_index", cards, KEYS["ad_index"], prune_on="postdate"),
        lambda: _insert(store, "ad_snapshots", details, ["fetched_at", "url"], days=days))


RUN_REPORT = ["record", "table_name", *COUNTS, "source", "id", "url"]


def _report(spark, summary_rows, urls: DataFrame) -> DataFrame:
    """The run's table counts ('table' records) followed by the URLs due
    next ('next_url' records), in one frame."""
    counts = _summary(spark, summary_rows).select(
        F.lit("table").alias("record"), "*", F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("url"))
    nxt = urls.select(F.lit("next_url").alias("record"), F.lit(None).cast("string").alias("table_name"),
                      *[F.lit(None).cast("long").alias(c) for c in COUNTS],
                      "source", "id", "url")
    return counts.unionByName(nxt).select(*RUN_REPORT)


def ad_revisits(index: DataFrame, snaps: DataFrame, day: dt.date) -> DataFrame:
    """Ads due for their weekly revisit, without closed or too old ones."""
    due = exclude_finished(due_for_revisit(index, day, weeks=15), snaps, day)
    return due.select(F.lit("ad_revisit").alias("source"), F.col("uniqueadid").alias("id"),
                      F.concat(F.lit(AD_URL_BASE), F.col("urllinkshort")).alias("url"))


def job_revisits(index: DataFrame, day: dt.date) -> DataFrame:
    """Job ads due for their weekly revisit."""
    return due_for_revisit(index, day, weeks=8).select(
        F.lit("job_revisit").alias("source"), F.col("uniqueid").alias("id"), F.col("urls").alias("url"))


def listing_pages_due(pages: DataFrame, counts: DataFrame, index: DataFrame, snaps: DataFrame,
                      run_date: dt.date, lookback_days: int = 30) -> DataFrame:
    """Result pages of the groups whose ad total changed and of those already
    being walked, each down to the group's watermark before ``run_date``;
    pages not fetched yet or whose fetch failed are among them."""
    changed = changed_group_urls(counts)
    started = started_groups(pages).join(changed, GROUP, "left_anti")
    groups = changed.unionByName(started)
    marks = group_watermarks(groups, index.select("uniqueadid", "region", "subregion", "jobsector"),
                             snaps.filter(F.col("downloaddate") < F.lit(run_date)).select("uniqueadid", "downloaddate"),
                             run_date - dt.timedelta(days=lookback_days))
    return walk_listings(groups, pages, marks).select(
        F.lit("listing_page").alias("source"), F.col("page_no").cast("long").alias("id"), "url")


def search_pages_due(pages: DataFrame, watermark: dt.date, start: str = SEARCH_START) -> DataFrame:
    """The first search page, and the page at which the walk over those fetched had to stop."""
    walk = walk_search(pages, start, watermark)
    return walk.filter((F.col("step") == 1) | ~F.col("is_read")).select(
        F.lit("search_page").alias("source"), F.col("step").cast("long").alias("id"), "url")


def classifieds_next_urls(store: TableStore, pages: DataFrame, next_day: dt.date,
                          lookback_days: int = 30) -> DataFrame:
    """What ``next_day`` must fetch, from the updated tables: ads due for
    their revisit, the listings of recently seen subregions and the result
    pages to walk."""
    index, snaps = store.read("ad_index"), store.read("ad_snapshots")
    regions = recent_regions(store.read("region_counts"), next_day).select(
        F.lit("subregion_page").alias("source"), F.lit(None).cast("long").alias("id"), F.col("jobs_url").alias("url"))
    walk = listing_pages_due(pages, store.read("sector_counts"), index, snaps,
                             next_day - dt.timedelta(days=1), lookback_days)
    return ad_revisits(index, snaps, next_day).unionByName(regions).unionByName(walk).distinct()


def classifieds_daily_update(spark: SparkSession, root: str, run_date=RUN_DAY,
                             store_root: str | None = None) -> DataFrame:
    """One classifieds collection day over the fetched pages: rows before, added,
    removed and after for each of the four tables, then the URLs due the
    next day."""
    store = attach(spark, root, CLASSIFIEDS_TABLES, store_root)
    pages = read_table(spark, root, "fetched_pages")
    counts = table_counts(store, CLASSIFIEDS_TABLES, lambda: classifieds_update(store, pages))
    urls = classifieds_next_urls(store, pages, run_date + dt.timedelta(days=1))
    return _report(spark, counts, urls)


def ad_snapshot_page_insert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Insert the day's extracted ad snapshots into the stored snapshot table
    (stored rows win; the first fetch of each new key); returns the rows inserted."""
    store = attach(spark, root, ["ad_snapshots"], store_root)
    pages = read_table(spark, root, "fetched_pages")
    details = X.extract_ad_details(pages)
    details = details.filter(F.col("uniqueadid").isNotNull() & F.col("postdate").isNotNull())
    cols = [f.name for f in SCHEMAS["ad_snapshots"].fields]
    new = insert_if_absent(store.read("ad_snapshots"), details, KEYS["ad_snapshots"], ["fetched_at", "url"],
                           prune_on="downloaddate", prune_range=fetch_days(pages))
    _, inserted = store.append_returning("ad_snapshots", new.select(*cols))
    return inserted


def job_board_update(store: TableStore, pages: DataFrame, run_date: dt.date) -> list[Change]:
    """New search cards (posted on or after the index watermark) and job
    pages inserted, then finished ads archived and purged.  A snapshot key
    already archived is not inserted into the live table again."""
    wm = table_watermark(store.read("job_index"), "postdate", run_date).first()["watermark"]
    cards = X.extract_job_cards(pages).filter(F.col("postdate") >= F.lit(wm))
    details = X.extract_job_details(pages).filter(F.col("uniqueid").isNotNull() & F.col("postdate").isNotNull())
    inserted = side_by_side(
        lambda: _insert(store, "job_index", cards, KEYS["job_index"], prune_on="postdate"),
        lambda: _insert(store, "job_snapshots", details, ["fetched_at", "url"], also_in=("job_archive",), days=fetch_days(pages)))
    return inserted + archive_and_purge(store, run_date)


def job_board_next_urls(store: TableStore, pages: DataFrame, next_day: dt.date,
                        watermark: dt.date | None = None) -> DataFrame:
    """Job ads due for their weekly revisit on ``next_day`` from the updated
    (purged) index, and the search pages to fetch.  ``watermark`` is the
    latest post date known before the day's pages were inserted."""
    index = store.read("job_index")
    if watermark is None:
        watermark = table_watermark(index, "postdate", next_day).first()["watermark"]
    return job_revisits(index, next_day).unionByName(search_pages_due(pages, watermark)).distinct()


ROLLOVERS = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("exported_rows", T.LongType()),
                          T.StructField("path", T.StringType())])


def roll_over_month(store: TableStore, run_date: dt.date, export_dir: str) -> list[Change]:
    """On the first day of a month, export and empty the job archive before the day's ads join it.

    The table ``archive_rollovers`` records each finished rollover, so a rerun
    of the day leaves the archive alone, and one that was interrupted after
    its export is done again.  Ads that an interrupted run had archived but
    not purged are purged first.
    """
    if run_date.day != 1:
        return []
    if not store.exists("archive_rollovers"):
        store.create_empty("archive_rollovers", ROLLOVERS)
    if not store.read("archive_rollovers").filter(F.col("run_date") == F.lit(run_date)).isEmpty():
        return []
    moved = archive_and_purge(store, run_date)
    done = rollover_archive(store, "job_archive", run_date, export_dir)
    if not done["emptied"]:
        raise RuntimeError(f"the export {done['path']} does not hold every archived row; the archive is unchanged")
    store.append("archive_rollovers", store.spark.createDataFrame(
        [(run_date, done["exported_rows"], done["path"])], ROLLOVERS))
    return [*moved, ("job_archive", 0, done["exported_rows"])]


def job_board_day(store: TableStore, pages: DataFrame, run_date: dt.date) -> list[Change]:
    """All table changes of one job-board day; the first of a month starts with
    the archive's rollover to CSV in the store's folder ``exports``."""
    return roll_over_month(store, run_date, f"{store.root}/exports") + job_board_update(store, pages, run_date)


def job_board_daily_update(spark: SparkSession, root: str, run_date=RUN_DAY,
                           store_root: str | None = None) -> DataFrame:
    """One job-board collection day: rows before, added, removed and after for each
    of the three tables, then the URLs due the next day."""
    store = attach(spark, root, JOB_TABLES, store_root)
    pages = read_table(spark, root, "fetched_pages")
    known = table_watermark(store.read("job_index"), "postdate", run_date).first()["watermark"]
    counts = table_counts(store, JOB_TABLES, lambda: job_board_day(store, pages, run_date))
    return _report(spark, counts, job_board_next_urls(store, pages, run_date + dt.timedelta(days=1), known))


def next_fetch_urls(spark: SparkSession, root: str, run_date=RUN_DAY, lookback_days: int = 30) -> DataFrame:
    """URLs the outside fetcher must get next: ads and job ads due for their
    weekly revisit, listing pages to walk down to each group's watermark and
    search pages.  Rows are (source, id, url)."""
    index = read_table(spark, root, "ad_index")
    snaps = read_table(spark, root, "ad_snapshots", ["uniqueadid", "postdate", "adstatus", "downloaddate"])
    jobs = read_table(spark, root, "job_index", ["uniqueid", "postdate", "urls"])
    pages = read_table(spark, root, "fetched_pages")
    known = table_watermark(jobs, "postdate", run_date).first()["watermark"]
    return (ad_revisits(index, snaps, run_date)
            .unionByName(job_revisits(jobs, run_date))
            .unionByName(listing_pages_due(pages, read_table(spark, root, "sector_counts"), index, snaps,
                                           run_date, lookback_days))
            .unionByName(search_pages_due(pages, known)).distinct())

"""Daily work lists: recent subregions, changed groups, watermarks, revisit
cohorts and run statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.incremental import (changed_groups, due_for_revisit, exclude_finished,
                                          group_watermarks, recent_regions, table_watermark)
from adlens.operators.reports import slice_rows, table_stats
from adlens.sources.tables import read_table

CLASSIFIEDS_RUN = dt.date(2017, 12, 31)
JOB_BOARD_RUN = dt.date(2017, 12, 17)
COLLECTION_DAY = dt.date(2018, 1, 1)


def recent_subregions(spark: SparkSession, root: str, run_date=CLASSIFIEDS_RUN) -> DataFrame:
    """Subregions seen in the last two days, with their jobs listing URL."""
    counts = read_table(spark, root, "region_counts", ["downloaddate", "region", "freg",
                                                       "subregion", "fsubreg"])
    return recent_regions(counts, run_date)


def changed_sector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose ad total changed against two days earlier, in the last days."""
    counts = read_table(spark, root, "sector_counts", ["downloaddate", "region", "subregion",
                                                       "sector", "totalposts"])
    return changed_groups(counts)


def sector_group_watermarks(spark: SparkSession, root: str, run_date=COLLECTION_DAY,
                            lookback_days: int = 30) -> DataFrame:
    """Per listing group, the latest download date of any of its ads."""
    groups = read_table(spark, root, "sector_counts", ["region", "subregion", "sector"])
    index = read_table(spark, root, "ad_index", ["uniqueadid", "region", "subregion", "jobsector"])
    snaps = read_table(spark, root, "ad_snapshots", ["uniqueadid", "downloaddate"])
    return group_watermarks(groups, index, snaps, run_date - dt.timedelta(days=lookback_days))


def classifieds_revisit_due(spark: SparkSession, root: str, run_date=CLASSIFIEDS_RUN) -> DataFrame:
    """Classifieds ads due for their weekly revisit (15 cohorts), without
    ads already closed or posted 93 or more days ago."""
    index = read_table(spark, root, "ad_index", ["uniqueadid", "postdate", "urllinkshort"])
    snaps = read_table(spark, root, "ad_snapshots", ["uniqueadid", "postdate", "adstatus"])
    due = due_for_revisit(index, run_date, weeks=15)
    return exclude_finished(due, snaps, run_date).select("uniqueadid", "postdate", "urllinkshort",
                                                         "age_days")


def job_revisit_due(spark: SparkSession, root: str, run_date=JOB_BOARD_RUN) -> DataFrame:
    """Job-board listings due for their weekly revisit (8 cohorts)."""
    index = read_table(spark, root, "job_index", ["uniqueid", "postdate", "urls"])
    return due_for_revisit(index, run_date, weeks=8).select("uniqueid", "postdate", "urls", "age_days")


def job_index_watermark(spark: SparkSession, root: str, run_date=COLLECTION_DAY) -> DataFrame:
    """The latest stored job post date, or the run date minus 29 days."""
    return table_watermark(read_table(spark, root, "job_index", ["postdate"]), "postdate", run_date)


def work_list_slice(spark: SparkSession, root: str, offset: int = 10, n: int = 25) -> DataFrame:
    """Rows offset+1 to offset+n of the changed-group work list in
    (region, subregion, sector) order, to resume an interrupted run."""
    groups = changed_sector_groups(spark, root)
    return slice_rows(groups, ["region", "subregion", "sector"], n, offset).select(
        "position", "region", "subregion", "sector")


RUN_STATS = {
    "region_counts": {"dates": ["downloaddate"], "subregions": ["region", "subregion"]},
    "sector_counts": {"dates": ["downloaddate"], "sectors": ["sector"],
                      "groups": ["region", "subregion", "sector"]},
    "ad_index": {"ads": ["uniqueadid"], "region_sectors": ["region", "subregion", "jobsector"]},
    "ad_snapshots": {"ads": ["uniqueadid"], "dates": ["downloaddate"]},
    "job_index": {"ads": ["uniqueid"]},
    "job_snapshots": {"ads": ["uniqueid"], "dates": ["downloaddate"]},
    "job_archive": {"ads": ["uniqueid"], "dates": ["downloaddate"]},
}


def collection_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and distinct counts of the seven stored tables."""
    tables = {}
    for name, stats in RUN_STATS.items():
        cols = sorted({c for cs in stats.values() for c in cs})
        tables[name] = read_table(spark, root, name, cols)
    return table_stats(tables, RUN_STATS)

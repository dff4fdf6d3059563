"""Replay of several days of fetched pages over the stored tables of both sites.

Each date is run as the daily updates would have run it, on the tables as the date
before left them.  The store's table ``replayed_days`` records the data
folders of all tables when a date begins and its row counts when it is finished.  A run
that stopped midway resumes at that date: the tables are first set back to where it began.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.columns import download_date
from adlens.plans.maintenance import attach
from adlens.plans.pipelines import CLASSIFIEDS_TABLES, COUNTS, JOB_TABLES, ROLLOVERS, classifieds_update, job_board_day, table_counts
from adlens.session import side_by_side
from adlens.sources.store import TableStore
from adlens.sources.tables import read_table

TABLES = CLASSIFIEDS_TABLES + JOB_TABLES
LOG = "replayed_days"
LOG_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("table_name", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("folders", T.ArrayType(T.StringType()))])


def _begin(store: TableStore, day: dt.date, log: list) -> None:
    """Record where the tables stand, or set them back to where an unfinished run of ``day`` began."""
    held = {r.table_name: r.folders for r in log if r.run_date == day}
    now = {name: store.manifest(name)["folders"] for name in [*TABLES, "archive_rollovers"]}
    if not held:
        rows = [(day, name, *[None] * len(COUNTS), folders) for name, folders in now.items()]
        store.append(LOG, store.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1))
    for name, folders in held.items():
        if folders != now[name]:
            store.register(name, folders, store.schema(name))


def replay(store: TableStore, pages: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Run every date that has ``pages``, in order and up to ``until``, unless it is finished already.

    Returns one row per finished date and table: ``rows_before``, ``rows_added``,
    ``rows_removed`` and ``rows_after``.
    """
    for name, schema in (("archive_rollovers", ROLLOVERS), (LOG, LOG_SCHEMA)):
        if not store.exists(name):
            store.create_empty(name, schema)
    dated = pages.withColumn("_day", download_date("fetched_at"))
    days = sorted(r[0] for r in dated.select("_day").distinct().collect() if r[0] is not None)
    for day in days:
        log = store.read(LOG).collect()              # a few rows a date
        if (until and day > until) or any(r.run_date == day and r.rows_after is not None for r in log):
            continue
        _begin(store, day, log)
        # Cairo's date of a page is at most a day from its UTC date: the range spares the scan other days.
        near = F.col("fetched_at").between(F.lit(day - dt.timedelta(days=1)).cast("timestamp"), F.lit(day + dt.timedelta(days=2)).cast("timestamp"))
        todays = dated.filter(near & (F.col("_day") == F.lit(day))).drop("_day")
        # The two sites share no table.
        ads, jobs = side_by_side(
            lambda: table_counts(store, CLASSIFIEDS_TABLES, lambda: classifieds_update(store, todays)),
            lambda: table_counts(store, JOB_TABLES, lambda: job_board_day(store, todays, day)))
        store.append(LOG, store.spark.createDataFrame([(day, *row, None) for row in ads + jobs], LOG_SCHEMA).coalesce(1))
    return store.read(LOG).filter("rows_after is not null").select("run_date", "table_name", *COUNTS)


def collection_backfill(spark: SparkSession, root: str, store_root: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Replay all fetched pages; ``store_root`` keeps the tables, the monthly archive exports and the finished dates."""
    store = attach(spark, root, TABLES, store_root)
    pages = read_table(spark, root, "fetched_pages").unionByName(read_table(spark, root, "later_pages"))
    return replay(store, pages, until)

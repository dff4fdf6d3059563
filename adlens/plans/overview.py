"""Distinct ads and posters by place and sector, from monthly summaries that can be combined."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.reports import enrich_snapshots
from adlens.session import new_work_dir
from adlens.sources.store import TableStore
from adlens.sources.tables import read_table

GROUP = ["region", "subregion", "jobsector"]
TABLE = "market_summaries"
SUMMARIES = T.StructType([T.StructField("month", T.DateType()), *[T.StructField(c, T.StringType()) for c in GROUP],
                          T.StructField("snapshots", T.LongType()), T.StructField("ads", T.BinaryType()),
                          T.StructField("posters", T.BinaryType())])
#: 2 ** 13 registers: a standard error of about 1.2 % at 8 KB for the largest groups; small ones take a few bytes.
SKETCH_BITS = 13
#: The columns that each level groups by.
LEVELS = {"all": [], "region": GROUP[:1], "subregion": GROUP[:2], "sector": GROUP[2:], "subregion sector": GROUP}


def summarise(enriched: DataFrame) -> DataFrame:
    """One mergeable summary per month and lowest group: exact snapshots, sketches of ads and posters."""
    return enriched.groupBy(F.trunc("downloaddate", "month").alias("month"), *GROUP).agg(
        F.count(F.lit(1)).alias("snapshots"), F.hll_sketch_agg("uniqueadid", SKETCH_BITS).alias("ads"),
        F.hll_sketch_agg("userhref", SKETCH_BITS).alias("posters"))


def add_months(store: TableStore, snapshots: DataFrame, index: DataFrame, since: dt.date | None = None) -> None:
    """Summarise the snapshots from the month of ``since`` on (by default all), each
    month in a folder of its own.  Stored summaries of those months are replaced;
    earlier months are neither read nor written."""
    if not store.exists(TABLE):
        store.create_empty(TABLE, SUMMARIES)
    first = since.replace(day=1) if since else dt.date.min
    if since:
        snapshots = snapshots.filter(F.col("downloaddate") >= F.lit(first))
    rows = summarise(enrich_snapshots(snapshots, index, GROUP))
    top = f"{store.root}/{TABLE}/data-{uuid.uuid4().hex}"
    rows.withColumn("_month", F.col("month")).repartition("_month").write.partitionBy("_month").parquet(top)
    folders = store.manifest(TABLE)["folders"]
    replaced = [f for f in folders if dt.date.fromisoformat(f.rsplit("=", 1)[1]) >= first]
    store.swap(TABLE, replaced, store.subfolders(top))


def overview(summaries: DataFrame) -> DataFrame:
    """Snapshots, ads and posters of every group at every level, from the summaries of any months."""
    sets = summaries.groupingSets(list(LEVELS.values()), *GROUP).agg(
        F.grouping_id().alias("left_out"), F.sum("snapshots").alias("snapshots"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("ads", "posters")])
    level = F.lit(None).cast("string")
    for name, columns in LEVELS.items():
        bits = sum(1 << i for i, c in enumerate(reversed(GROUP)) if c not in columns)
        level = F.when(F.col("left_out") == bits, name).otherwise(level)
    return sets.select(level.alias("level"), *GROUP, "snapshots", "ads", "posters")


def market_overview(spark: SparkSession, root: str, store_root: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Distinct ads and posters by region, subregion and sector with all subtotals.
    An ad or poster seen in several groups or months counts once in each total above them."""
    store = TableStore(spark, store_root or new_work_dir(spark, "market_overview"))
    snaps = read_table(spark, root, "ad_snapshots", ["downloaddate", "uniqueadid", "postdate", "userhref"])
    add_months(store, snaps, read_table(spark, root, "ad_index"), since)
    return overview(store.read(TABLE))

"""Typed scans of the stored tables.

Every read goes through an explicit schema, so a missing column reads as NULL
instead of changing the inferred type, and Catalyst can push projections and
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def read_history(spark: SparkSession, root: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Live and archived job-board snapshots stacked with a ``tier`` column.

    Rows present in both tables appear twice, once per tier.
    """
    live = read_table(spark, root, "job_snapshots", columns)
    archive = read_table(spark, root, "job_archive", columns)
    return union_tiers(live, archive)


def union_tiers(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Union-all of the live and archive tiers by column name, tagged by tier."""
    return (live.withColumn("tier", F.lit("live"))
            .unionByName(archive.withColumn("tier", F.lit("archive")),
                         allowMissingColumns=True))

"""Joins, filters and aggregates behind the classifieds and job-board reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.flags import AD_CATEGORY_RULES, category_flags

INDEX_ATTRIBUTES = ["region", "subregion", "jobsector", "i_photo", "i_featured"]


def enrich_snapshots(snapshots: DataFrame, index: DataFrame,
                     attributes: Sequence[str] = INDEX_ATTRIBUTES) -> DataFrame:
    """Left join of snapshots to the ad index on (uniqueadid, postdate).

    A reposted ad matches only its own posting.  ``matched`` tells whether an
    index row was found.  The index key is unique, so every snapshot appears
    once; both sides shuffle on the key (or the index is broadcast when the
    optimizer sees it is small).
    """
    idx = index.select("uniqueadid", "postdate", *attributes).withColumn("matched", F.lit(True))
    out = snapshots.join(idx, ["uniqueadid", "postdate"], "left")
    return out.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def vacancies_only(df: DataFrame, sector_col: str = "jobsector", poster_col: str = "employtype",
                   seeker_sector: str = "Jobs Wanted", seeker_poster: str = "Job Seeker") -> DataFrame:
    """Drop the job-seekers sector and job-seeker posters; NULLs are kept."""
    return df.filter(~F.col(sector_col).eqNullSafe(seeker_sector)
                     & ~F.col(poster_col).eqNullSafe(seeker_poster))


SECTOR_MEANS = ["pageviews", "compensation", "userjoinyear", "emailavail", "phoneavail",
                "i_photo", "i_featured", "bachelor_degree", "fulltime", "exp_management",
                "exp_entrylevel"]


def sector_summary(vacancies: DataFrame, by: str = "jobsector",
                   means: Sequence[str] = SECTOR_MEANS) -> DataFrame:
    """Per sector: snapshot count and the mean of each numeric column.

    Means run over non-NULL values, so 0/1 flags read as shares.  Rows with a
    NULL sector are dropped.  Partial aggregation runs before the shuffle, so
    a sector holding most rows costs no more than the others.
    """
    return (vacancies.filter(F.col(by).isNotNull())
            .groupBy(by)
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 *[F.avg(F.col(c).cast("double")).alias(c) for c in means]))


def add_ad_flags(df: DataFrame, rules=AD_CATEGORY_RULES) -> DataFrame:
    return df.select("*", *category_flags(rules))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-NULL value of each column, most frequent first.

    The columns are unpivoted into (column_name, value) pairs and counted in
    one aggregate; rank orders by count descending, then value.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = (F.row_number().over(_window("column_name", [F.desc("n"), F.asc("value")])))
    return counts.withColumn("rank", w.cast("int"))


def _window(by, order):
    from pyspark.sql import Window
    return Window.partitionBy(by).orderBy(*order)


NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType,
                 T.DecimalType)


def daily_profile(df: DataFrame, date_col: str = "downloaddate",
                  mean_columns: Sequence[str] | None = None) -> DataFrame:
    """Per day and column: non-NULL count and, for ``mean_columns``, the mean.

    One aggregate computes every count and mean; ``inline`` then turns the
    wide row into (date, column_name, non_null, mean) rows.
    """
    cols = [c for c in df.columns if c != date_col]
    if mean_columns is None:
        mean_columns = [f.name for f in df.schema.fields
                        if f.name != date_col and isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = []
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"nn__{c}"))
        if c in mean_columns:
            aggs.append(F.avg(F.col(c).cast("double")).alias(f"mean__{c}"))
    wide = df.groupBy(date_col).agg(*aggs)
    entries = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"nn__{c}").alias("non_null"),
        (F.col(f"mean__{c}") if c in mean_columns else F.lit(None).cast("double")).alias("mean"))
        for c in cols])
    return wide.select(date_col, F.inline(entries))


def non_null_counts(df: DataFrame, by: str = "downloaddate") -> DataFrame:
    """Per ``by`` value and column: the number of non-NULL values."""
    return daily_profile(df, by, mean_columns=[]).drop("mean")


def summary_stats(df: DataFrame, columns: Sequence[str], by: str = "downloaddate") -> DataFrame:
    """Per ``by`` value and column: mean and sample standard deviation."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m__{c}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"s__{c}")]
    wide = df.groupBy(by).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("mean"),
                                 F.col(f"s__{c}").alias("stddev")) for c in columns])
    return wide.select(by, F.inline(entries))


def slice_rows(df: DataFrame, order_by: Sequence[str], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1`` to ``offset+n`` of a total order, with their 1-based
    position.  Spark plans the sort and limit as one top-k step."""
    ordered = df.orderBy(*order_by).offset(offset).limit(n) if offset else df.orderBy(*order_by).limit(n)
    from pyspark.sql import Window
    pos = F.row_number().over(Window.orderBy(*order_by)) + F.lit(offset)
    return ordered.withColumn("position", pos.cast("long"))


def table_stats(tables: dict[str, DataFrame], distinct: dict[str, dict[str, Sequence[str]]]) -> DataFrame:
    """Row count and distinct counts per table, as (table_name, statistic, value).

    A NULL counts as one distinct value, and so do tuples holding NULLs: the
    distinct count runs over a struct, which is never NULL itself.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for stat, cols in distinct.get(name, {}).items():
            aggs.append(F.count_distinct(F.struct(*cols)).alias(stat))
        wide = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(a).alias("statistic"), F.col(a).cast("long").alias("value"))
                            for a in ["rows"] + list(distinct.get(name, {}).keys())])
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""What changed over time: versions of a record, values carried forward, and survival curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(snapshots: DataFrame, keys: Sequence[str], date: str, content: Sequence[str]) -> DataFrame:
    """Runs of snapshots of a record whose ``content`` stays the same.

    One row per run: the keys, ``version_no`` from 1, ``valid_from`` and ``valid_to``
    (the next run's first date, NULL for the last), ``snapshots`` in the run,
    ``changed`` (the content columns that differ from the run before) and the
    content.  Two NULLs are equal; a return to earlier content starts a new
    run.  Snapshots of one date are ordered by their content.  One shuffle on
    the keys serves every step.
    """
    order = Window.partitionBy(*keys).orderBy(date, *content)
    differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), c) for c in content])
    placed = snapshots.select(*keys, date, *content, F.row_number().over(order).alias("_place"),
                              F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_total"),
                              F.array_compact(differs).alias("changed"))
    starts = placed.filter((F.col("_place") == 1) | (F.size("changed") > 0))
    run = Window.partitionBy(*keys).orderBy("_place")
    after = F.coalesce(F.lead("_place").over(run), F.col("_total") + 1)
    return starts.select(
        *keys, F.row_number().over(run).alias("version_no"), F.col(date).alias("valid_from"),
        F.lead(date).over(run).alias("valid_to"), (after - F.col("_place")).cast("long").alias("snapshots"),
        F.when(F.col("_place") > 1, F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed"), *content)


def carry_forward(readings: DataFrame, by: Sequence[str], date: str, until: Column) -> DataFrame:
    """One row per group and day from each group's first reading to ``until``:
    the last reading on or before that day, dated ``day``.

    With it, a join for the latest earlier reading becomes a join on equal group
    and day, which spreads a large group over as many tasks as it has days.
    """
    after = F.lead(date).over(Window.partitionBy(*by).orderBy(date))
    last = F.coalesce(F.date_sub(after, 1), F.greatest(until, F.col(date)))
    return (readings.withColumn("_last", last).filter(F.col("_last") >= F.col(date))
            .withColumn("day", F.explode(F.sequence(F.col(date), F.col("_last")))).drop("_last"))


def survival_curve(spans: DataFrame, by: str, duration: str, ended: str) -> DataFrame:
    """Kaplan-Meier estimate per group from one row per subject: its ``duration``
    and whether it ``ended`` then or was last seen so.

    One row per group and duration at which a subject ended: ``at_risk``, the
    subjects whose duration is no shorter; ``closed``, those that ended then; and
    ``still_open``, the estimated share that lasts longer.  The subjects are counted
    per group and duration before any ordering, so a large group is no hotter than others.
    """
    counts = spans.groupBy(by, duration).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col(ended), 1)).alias("closed"))
    later = Window.partitionBy(by).orderBy(F.desc(duration))
    events = counts.withColumn("at_risk", F.sum("_n").over(later)).filter("closed > 0")
    so_far = Window.partitionBy(by).orderBy(duration).rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)
    return events.select(by, duration, "at_risk", "closed", share.alias("still_open"))

"""Lasting shifts in the level of short daily series, many series at a time."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# The search travels to the executors by value; the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def period_starts(values: Sequence[float], least: int, price: float) -> list[int]:
    """Where the cheapest periods of ``least`` or more values start.

    The cost is the squared distance of the values from their period's mean, plus
    ``price`` times that of the whole series from its mean for each period after the first.  Costs a
    billionth of the latter apart are equal; then fewer periods win, then the
    earlier start where starts first differ.
    """
    x = np.asarray(values, float)
    x = x - x.mean()
    n, spread = len(x), float(x @ x)
    # With so many periods the price alone exceeds the cost of a single one.
    most = min(n // least, int(1 / price) + 1)
    if most < 2 or spread == 0:
        return [0]
    sums, squares = np.concatenate(([0], np.cumsum(x))), np.concatenate(([0], np.cumsum(x * x)))

    def distance(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    # rest[k][i]: the least distance of the values from i on in k periods.
    rest = np.full((most + 1, n + 1), np.inf)
    rest[0, n] = 0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        rest[1:, i] = (distance(i, ends) + rest[:-1, ends]).min(axis=1)
    costs = rest[1:, 0] + price * spread * np.arange(most)
    even = 1e-9 * spread
    periods = int(np.flatnonzero(costs <= costs.min() + even)[0]) + 1
    allowed = costs.min() + even - price * spread * (periods - 1)
    starts, spent = [0], 0.0
    for left in range(periods - 1, 0, -1):
        ends = np.arange(starts[-1] + least, n + 1)
        so_far = spent + distance(starts[-1], ends)
        first = int(np.flatnonzero(so_far + rest[left, ends] <= allowed + 1e-12 * spread)[0])
        spent = float(so_far[first])
        starts.append(int(ends[first]))
    return starts


def lasting_shifts(counts: DataFrame, by: Sequence[str], date: str, value: str, least: int = 14, price: float = 0.1) -> DataFrame:
    """Periods of at least ``least`` days between which the level of a daily series shifted.

    One row per group and period: ``period_no`` from 1, ``starts``, ``ends``, ``days``,
    ``mean_total`` and its ``change`` against the period before.  Days without a value are
    left out.  A series holds one number a day, so a group stays small however many ads it counts.
    """
    def cut(series: pd.Series) -> pd.Series:
        return series.map(lambda values: period_starts(values, least, price))

    starts = F.pandas_udf(cut, ArrayType(IntegerType()))
    series = (counts.filter(F.col(value).isNotNull()).groupBy(*by)
              .agg(F.sort_array(F.collect_list(F.struct(F.col(date).alias("d"), F.col(value).alias("v")))).alias("s"))
              .withColumn("at", starts("s.v")))
    periods = series.select(*by, "s", "at", F.posexplode("at").alias("i", "start"))
    part = F.slice("s", F.col("start") + 1, F.coalesce(F.get("at", F.col("i") + 1), F.size("s")) - F.col("start"))
    cut_out = periods.select(*by, "i", part.alias("p"), F.when(F.col("i") > 0, F.slice(
        "s", F.get("at", F.col("i") - 1) + 1, F.col("start") - F.get("at", F.col("i") - 1))).alias("before"))

    def mean(days: str) -> F.Column:
        total = F.aggregate(F.transform(days, lambda e: e["v"].cast("double")), F.lit(0.0), lambda a, v: a + v)
        return total / F.size(days)

    return cut_out.select(*by, (F.col("i") + 1).alias("period_no"), F.get("p", F.lit(0))["d"].alias("starts"),
                          F.element_at("p", -1)["d"].alias("ends"), F.size("p").cast("long").alias("days"),
                          mean("p").alias("mean_total"), F.when(F.col("i") > 0, mean("p") - mean("before")).alias("change"))

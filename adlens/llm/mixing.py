"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to one exponent and normalised.
An exponent of 1 keeps the shares, 0 makes them equal; bisection finds the
flattest mixture that repeats no source too often, or the one with a wanted
entropy.  A source then fills its budget with whole permutations of its
documents and a part of one more.

A permutation orders documents by a hash of id and epoch.  The point where the
last one stops is found from token sums of blocks of that order, so no source
is ever sorted or gathered as a whole.  Documents without tokens (NULL, empty)
are in no mixture.  NULL is a source like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import checkpoint_root

STEPS = 16
SALTS = 64


def _place(id_column: Column, epoch: Column) -> Column:
    """Where a document stands in an epoch's permutation, from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(id_column, epoch), 11) / F.lit(2.0 ** 53)


def _join_source(rows: DataFrame, plan: DataFrame, id_column: Column) -> DataFrame:
    """Rows with the plan of their ``origin``; a large source is spread over :data:`SALTS` keys."""
    salted = plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.hash(id_column), F.lit(SALTS))).join(salted, ["origin", "salt"]).drop("salt")


def find_exponent(shares: DataFrame, size: float | None = 1.0, max_repeats: float | None = None,
                  entropy: float | None = None) -> float:
    """The exponent in [0, 1] for ``shares`` (column ``share``), by bisection in parallel steps.

    ``size`` is the budget over all tokens; None stands for the smallest that
    holds every source whole, with the largest source once.  The smallest exponent is taken that
    repeats no source more than ``max_repeats`` times and whose mixture has at
    most ``entropy`` nats.  If none does, the answer is 1.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        grid = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        p = F.col("share")
        row = shares.agg(*[F.struct(F.sum(F.pow(p, F.lit(x))), F.sum(F.pow(p, F.lit(x)) * F.log(p)),
                                    F.max(F.pow(p, F.lit(x - 1))), F.min(F.pow(p, F.lit(x - 1)))) for x in grid]).first()
        fits = []
        for x, (total, logs, steepest, flattest) in zip(grid, row):
            ok = total is not None
            if ok and max_repeats is not None:
                repeats = steepest / flattest if size is None else size * steepest / total
                ok = repeats <= max_repeats * (1 + 1e-9)
            if ok and entropy is not None:
                ok = math.log(total) - x * logs / total <= entropy + 1e-9
            fits.append(ok)
        if fits[0]:
            return low
        if not any(fits):
            return 1.0
        first = fits.index(True)
        low, high = grid[first - 1], grid[first]
    return high


def mix(docs: DataFrame, size: float | None = 1.0, max_repeats: float | None = 2.0, entropy: float | None = None,
        id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with their ``epoch`` (from 1) and ``place`` in it.

    The mixture holds ``size`` times as many tokens (words) as ``docs``, less at
    most one document per source.  With ``size`` None it is as large as needed
    to hold every document once: small sources are repeated and none is cut.
    Ids must be unique.
    """
    checkpoint_root(docs.sparkSession)
    ids, origin = F.col(id_column), F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))
    counted = docs.select(ids.alias("id"), origin.alias("origin"), words.alias("tokens")).filter("tokens > 0").checkpoint()
    sources = counted.groupBy("origin").agg(F.sum("tokens").alias("held"), F.count("*").alias("n")).checkpoint()
    total = sources.agg(F.sum("held")).first()[0] or 0
    shares = sources.withColumn("share", F.col("held") / F.lit(float(total or 1)))
    power = F.pow("share", F.lit(find_exponent(shares, size, max_repeats, entropy)))
    norm, flattest = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    if size is None:
        size = (norm or 1.0) / (flattest or 1.0)
    budget = shares.withColumn("budget", power / F.lit(norm or 1.0) * F.lit(float(total) * size))
    full = F.floor(F.col("budget") / F.col("held") + 1e-9)
    plan = budget.select("origin", "n", full.alias("full"),
                         F.greatest(F.col("budget") - full * F.col("held"), F.lit(0.0)).alias("rest")).checkpoint()

    placed = _join_source(counted, plan, F.col("id")).withColumn("place", _place(F.col("id"), F.col("full") + 1))
    placed = placed.withColumn("block", F.floor(F.col("place") * F.ceil(F.sqrt("n"))))
    running = Window.partitionBy("origin").orderBy("block")
    blocks = (placed.groupBy("origin", "block").agg(F.sum("tokens").alias("in_block"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("in_block").over(running) - F.col("in_block"))
              .filter("before <= rest and before + in_block > rest").select("origin", "block", "before"))
    inside = Window.partitionBy("origin").orderBy("place", "id")
    stops = (placed.join(blocks, ["origin", "block"])
             .withColumn("reached", F.col("before") + F.sum("tokens").over(inside))
             .filter("reached > rest").groupBy("origin").agg(F.min("place").alias("stop")))
    plan = plan.join(stops, "origin", "left").select("origin", "full", F.coalesce("stop", F.lit(0.0)).alias("stop"))

    # The columns of docs travel in a struct, so none can clash with the names used here.
    rows = docs.filter(words > 0).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                         ids.alias("id"), origin.alias("origin"))
    rows = _join_source(rows, plan, F.col("id"))
    last = F.col("full") + F.when(_place(F.col("id"), F.col("full") + 1) < F.col("stop"), 1).otherwise(0)
    return (rows.withColumn("epoch", F.explode(F.when(last > 0, F.sequence(F.lit(1).cast("long"), last))))
            .select("row.*", "epoch", _place(F.col("id"), F.col("epoch")).alias("place")))

"""Texts that are alike: links by shared phrases, the classes they form, and best matches by weighted words."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import let

BLOCK = 32_000         # texts of either side that meet in one task


def phrases(words: Column, width: int = 3) -> Column:
    """Hashes of the distinct runs of ``width`` successive words, sorted; a shorter text is one phrase."""
    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - width, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.array_join(F.slice(w, i + 1, width), " ")))
    return let(words, lambda w: F.array_sort(F.array_distinct(runs(w))))


def alike_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (``a`` < ``b``) of ``sets`` (``id``, ``items``: distinct longs) that share at least ``percent`` of all their items.

    Two such sets share one of their rarest items: with items in order of rarity, one of the first
    ``n - percent * n + 1``.  Only these meet, so that an item which most sets hold brings no
    sets together unless they hold little else.  Every pair found is then compared in full.
    """
    sized = sets.withColumn("n", F.size("items"))
    items = sized.select("id", "n", F.explode("items").alias("item"))
    often = items.groupBy("item").agg(F.count(F.lit(1)).alias("sets"))
    ranked = (items.join(often, "item").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("sets", "item"))).alias("ranked")))
    first = F.slice("ranked", 1, F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    keys = ranked.select("id", "n", F.explode(F.filter(first, lambda e: e["sets"] > 1)).alias("e")).select("id", "n", "e.item")
    others = keys.select(F.col("id").alias("other"), F.col("n").alias("other_n"), "item")
    near_size = (F.col("n") * 100 >= F.col("other_n") * percent) & (F.col("other_n") * 100 >= F.col("n") * percent)
    pairs = keys.join(others, "item").filter((F.col("id") < F.col("other")) & near_size).select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()
    full = (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("a_items")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("items").alias("b_items")), "b"))
    shared = F.size(F.array_intersect("a_items", "b_items"))
    return full.filter(shared * 100 >= (F.size("a_items") + F.size("b_items") - shared) * percent).select("a", "b")


def classes(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the class of every ``id`` that has a link (``a``, ``b``).

    Each round gives every member the smallest root among its neighbours and then
    that root's own, so long chains take few rounds.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("root")).checkpoint()
    while True:
        near = (both.join(roots, both["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near")))
        hooked = roots.join(near.withColumnRenamed("a", "id"), "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = hooked.select(F.col("id").alias("root"), F.col("root").alias("further"))
        moved = hooked.join(above, "root").select("id", "old", F.least("root", "further").alias("root")).checkpoint()
        if moved.filter("root < old").isEmpty():
            return moved.select("id", "root")
        roots = moved.select("id", "root")


def _best_in_cell(order: Sequence[tuple[str, str]], k: int) -> Callable[[pa.Table], pa.Table]:
    """The ``k`` best offers for each seeker of a table that holds both."""
    def run(cell: pa.Table) -> pa.Table:
        ids = cell["id"].combine_chunks()
        keys = pa.table({name: pc.struct_field(ids, name) for name, _ in order})
        cell = cell.take(pc.sort_indices(keys, sort_keys=list(order)))         # of equal scores, the first one counts
        seekers, offers = cell.filter(cell["seeks"]), cell.filter(pc.invert(cell["seeks"]))
        held = offers["words"].combine_chunks()
        word, owner = held.flatten().to_numpy(), np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
        by_word = np.argsort(word, kind="stable")
        word, owner = word[by_word], owner[by_word]

        asked = seekers["words"].combine_chunks()
        edge = np.concatenate(([0], np.cumsum(pc.list_value_length(asked).to_numpy())))
        first, last = (np.searchsorted(word, asked.flatten().to_numpy(), side) for side in ("left", "right"))
        square = seekers["squares"].combine_chunks().flatten().to_numpy()
        own, length = seekers["length"].to_numpy(), offers["length"].to_numpy()
        found: tuple[list, ...] = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        for i, (a, b) in enumerate(zip(edge[:-1], edge[1:])):
            holders = [owner[f:l] for f, l in zip(first[a:b], last[a:b])]
            if not any(map(len, holders)):
                continue
            dot = np.bincount(np.concatenate(holders), np.repeat(square[a:b], last[a:b] - first[a:b]), len(length))
            score = np.round(dot / (own[i] * length), 9)
            least = np.partition(score, -k)[-k] if len(score) > k else 0
            good = np.flatnonzero((score >= least) & (score > 0))
            top = good[np.argsort(-score[good], kind="stable")[:k]]
            for part, values in zip(found, (np.full(len(top), i), top, score[top])):
                part.append(values)
        seeker, offer, score = map(np.concatenate, found)
        return pa.table({"seeker": seekers["id"].take(seeker), "offer": offers["id"].take(offer), "score": score})

    return run


def best_matches(texts: DataFrame, group: str, order: Sequence[tuple[str, str]], k: int, block: int = BLOCK) -> DataFrame:
    """For each seeking text its ``k`` best other texts of the same ``group``.

    ``texts`` has ``id`` (a struct), ``seeks``, the group and its distinct ``words``.  A word weighs the
    logarithm of all texts over those that hold it; ``score`` is the cosine of both texts' weights, to 9
    decimals.  ``order`` breaks ties: fields of the id, each "ascending" or "descending".

    Seekers and offers of a group are cut into blocks of about ``block`` texts, and every two blocks meet in a
    cell.  A cell passes on the best offers only, so no pair of texts is ever shuffled.
    """
    total = texts.count()
    words = texts.select("id", "seeks", group, F.explode("words").alias("word"))
    # Numbers stand for words from here on; kept, so that a task that runs again finds the same ones.
    weights = (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), (F.max("seeks") & ~F.min("seeks")).alias("common"))
               .select("word", "common", F.pow(F.log(F.lit(float(max(total, 1))) / F.col("n")), F.lit(2)).alias("square")).filter("square > 0")
               .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    held = (words.join(weights, "word").groupBy("id", "seeks", group)
            .agg(F.sqrt(F.sum("square")).alias("length"), F.collect_list(F.when(F.col("common"), F.struct("number", "square"))).alias("held")))

    def blocks(side: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(side) / block), F.lit(1)).cast("int")

    grid = texts.groupBy(group).agg(blocks(F.col("seeks")).alias("down"), blocks(~F.col("seeks")).alias("across"))
    spot = F.xxhash64("id")
    row = F.when(F.col("seeks"), F.array(F.pmod(spot, "down").cast("int"))).otherwise(F.sequence(F.lit(0), F.col("down") - 1))
    column = F.when(F.col("seeks"), F.sequence(F.lit(0), F.col("across") - 1)).otherwise(F.array(F.pmod(spot, "across").cast("int")))
    cells = (held.join(F.broadcast(grid), group)                       # one row a group
             .select("id", "seeks", group, "length", F.col("held.number").alias("words"), F.when(F.col("seeks"), F.col("held.square")).alias("squares"),
                     F.explode(row).alias("row"), column.alias("columns"))
             .withColumn("column", F.explode("columns")).drop("columns"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = cells.groupBy(group, "row", "column").applyInArrow(_best_in_cell(order, k), f"seeker {id_type}, offer {id_type}, score double")
    ties = [F.desc(f"offer.{name}") if way == "descending" else F.asc_nulls_last(f"offer.{name}") for name, way in order]
    rank = F.row_number().over(Window.partitionBy("seeker").orderBy(F.desc("score"), *ties))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)

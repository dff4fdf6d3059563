"""Lookup recoding of roles and industries, and multi-hot category membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import slot


def resolve_mapping(category_map: DataFrame) -> DataFrame:
    """One mapped class per (kind, raw_value): the row with the largest line_no wins."""
    return (category_map.groupBy("kind", "raw_value")
            .agg(F.max_by("mapped_value", "line_no").alias("mapped_value")))


def mapping_literals(resolved: DataFrame) -> dict:
    """The resolved mapping as one map literal per kind.

    The category file is a fixed list of a few dozen lines, so recoding is a
    per-row map lookup with no join at all.
    """
    rows = resolved.select("kind", "raw_value", "mapped_value").collect()
    out = {}
    for kind in sorted({r[0] for r in rows}):
        pairs = [(r[1], r[2]) for r in rows if r[0] == kind]
        out[kind] = F.map_from_arrays(F.array(*[F.lit(k) for k, _ in pairs]),
                                      F.array(*[F.lit(v) for _, v in pairs]))
    return out


def recode_items(items, mapping) -> F.Column:
    """Each item replaced by its mapped class; unmapped items pass through."""
    return F.transform(items, lambda x: F.coalesce(F.try_element_at(mapping, x), x))


def slot_columns(df: DataFrame) -> DataFrame:
    """role1..role3 and industry1..industry3 from the roles and industries
    lists (for whichever of the two lists the frame has)."""
    cols = []
    for lst, prefix in (("roles", "role"), ("industries", "industry")):
        if lst in df.columns:
            cols += [slot(lst, i).alias(f"{prefix}{i + 1}") for i in range(3)]
    return df.select("*", *cols)


def memberships(slotted: DataFrame, key: list[str]) -> DataFrame:
    """(key, kind, category) for each vocabulary category equal to any of a
    row's three slots of that kind; a category in two slots counts once.

    Slots are unpivoted and de-duplicated row-locally, then semi-joined to
    the vocabulary of first-slot categories, which is small (categories, not
    rows), so only the vocabulary is aggregated.
    """
    slots = F.array_distinct(F.filter(F.array(
        *[F.struct(F.lit("role").alias("kind"), F.col(f"role{i}").alias("category")) for i in (1, 2, 3)],
        *[F.struct(F.lit("industry").alias("kind"), F.col(f"industry{i}").alias("category")) for i in (1, 2, 3)],
    ), lambda s: s["category"].isNotNull()))
    long = (slotted.select(*key, F.explode_outer(slots).alias("s"))
            .filter(F.col("s").isNotNull()).select(*key, "s.kind", "s.category"))
    vocab = (slotted.select(F.explode(F.array(
        F.struct(F.lit("role").alias("kind"), F.col("role1").alias("category")),
        F.struct(F.lit("industry").alias("kind"), F.col("industry1").alias("category")))).alias("v"))
        .select("v.*").filter(F.col("category").isNotNull()).distinct())
    return long.join(vocab, ["kind", "category"], "left_semi")

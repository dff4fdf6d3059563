"""Groups of documents whose texts are equal but for white space.

Texts are grouped by the 128-bit hash of their normalised form.  The forms
themselves are then compared within each hash: a grouping by hash and whole text,
which sends each different text at most once per task.  Different texts that
share a hash are told apart by their text from there on.

Built from Spark's own expressions only.  A group's size does not matter: copies
are counted before they are shuffled, and groups that hold a large part of all
rows are joined back in pieces.

A NULL text counts as empty, and all empty texts are one group.  Rows that share an
id share its fate: both stay or both go.  A row without an id stands for a group
only if no row of the group has one; then all its rows stay.  Columns other than the id and the text play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
PIECES = 1000


def normalised(text: Column) -> Column:
    """The text without white space; NULL is empty.  Plain replacements are faster than a pattern or ``translate``."""
    bare = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return bare


def _join_in_pieces(rows: DataFrame, groups: DataFrame, key: Column) -> DataFrame:
    """``rows`` with their row of ``groups`` (by ``class``), whose ``group_size`` counts the rows.

    A group that holds a thousandth of all rows or more is cut into as many
    pieces as it holds thousandths.  There are a thousand such groups at most, so
    that their list may be broadcast.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    cut = groups.withColumn("pieces", F.floor(F.col("group_size") * PIECES / F.lit(max(total, 1))).cast("int"))
    large = F.broadcast(cut.filter("pieces > 1").select("class", "pieces"))
    dealt = (rows.join(large, "class", "left")
             .withColumn("piece", F.coalesce(F.pmod(F.hash(key), F.col("pieces")), F.lit(0))).drop("pieces"))
    copies = cut.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest("pieces", F.lit(1)) - 1))).drop("pieces")
    return dealt.join(copies, ["class", "piece"]).drop("piece")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the row that stays), ``group_size``, ``kept``
    and ``text_sha256``, the SHA-256 of the normalised text.

    Of equal texts the one with the most characters in its original form stays,
    then the one with the smallest id.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
                        normalised(F.col(text)).alias("form"))
    texts = texts.withColumn("hash", content_hash(F.col("form")))
    digest = F.sha2(F.encode("form", "UTF-8"), 256)
    # Hashes that stand for more than one text: none, unless someone made them collide.
    mixed = (texts.groupBy("hash", "form").count().groupBy("hash").count()
             .filter("count > 1").select("hash", F.lit(True).alias("mixed")).checkpoint())
    rows = texts.withColumn("text_sha256", digest)
    if mixed.isEmpty():
        rows = rows.withColumn("class", F.col("hash"))
    else:
        rows = rows.join(mixed, "hash", "left").withColumn("class", F.concat("hash", F.when(F.col("mixed"), F.col("form")).otherwise("")))
    rows = rows.select("id", "n_chars", "text_sha256", "class").checkpoint()
    groups = (rows.groupBy("class", "n_chars").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
              .groupBy("class").agg(F.sum("n").alias("group_size"),
                                    F.max_by("first", F.when(F.col("first").isNotNull(), F.col("n_chars"))).alias("keep_id")))
    return _join_in_pieces(rows, groups, F.col("id")).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

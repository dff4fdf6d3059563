"""Spelling variants: words one edit apart, each led to its most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  They are found by pivotal grams:

1. All pairs of neighbouring characters (bigrams) of the vocabulary are ranked, rare ones first.
   A word's prefix is its three rarest bigrams, with all that tie with the third.
2. Two disjoint bigrams of the prefix, the rarest such pair by dynamic
   programming, are its pivots.  An edit before the second pivot leaves that one and all
   after it; any other edit leaves the first pivot and all before the second.  Of two near
   words, the pivot left of the one whose prefix ends earlier in the ranking lies in the other's prefix.
3. So words meet by the length and a hash of what stands up to a bigram, or from it on:
   at the pivots of one, at the prefix of the other.  An edit distance checks the pairs.

A word's form is its most frequent near word (ties: the first by character codes), if
that is at least twice as frequent as the word.  Its root is where the forms
lead in the end.

Words are runs of Latin letters, so there are a few thousand different bigrams at most, whatever
the corpus holds; only their counts reach the driver.  NULL texts have no words; an empty table has no variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
DOMINANCE = 2
PREFIX = 3                       # one edit spoils two bigrams at most
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of letters of every text, with A to Z in lower case: (``doc_id``, ``word``)."""
    words = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(words).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """The distinct words long and frequent enough, with their count ``n``."""
    return (words.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= MIN_COUNT))


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """The place of each bigram by the number of its occurrences in the vocabulary."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    return {gram: place for place, (gram, _) in enumerate(sorted(counts, key=lambda r: (r[1], r[0])))}


def prefix_and_pivots(word: str, ranks: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """The last rank of the word's prefix, the prefix's positions and the positions of both pivots."""
    rank = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(rank)[PREFIX - 1]
    prefix = [i for i, r in enumerate(rank) if r <= last]
    # best: the rarest bigram that ends before position i; pair: the least sum of two disjoint ones so far.
    best: tuple[int, int] | None = None
    pair: tuple[int, int, int] | None = None
    ended = 0
    for i in prefix:
        while prefix[ended] < i - 1:
            found = (rank[prefix[ended]], prefix[ended])
            best = found if best is None else min(best, found)
            ended += 1
        if best:
            found = (best[0] + rank[i], best[1], i)
            pair = found if pair is None else min(pair, found)
    return last, prefix, list(pair[1:])


def _hashes(word: str) -> list[int]:
    """Hashes of the first 0, 1, 2 ... characters."""
    return list(accumulate(map(ord, word), lambda h, c: (h * 1000003 + c) & 0xFFFFFFFFFFFF, initial=0))


def _index(ranks: dict[str, int], pivots: bool):
    """Words as rows of (key, last rank, head, word, n).

    A key stands for the word's length and what is before the end of a bigram or from its start
    on.  A pivot is looked for in words one shorter, as long and one longer; those found by the first pivot begin with ``head``.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lasts, heads, at = [], [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                last, prefix, (first, second) = prefix_and_pivots(word, ranks)
                size, front, back = len(word), _hashes(word), _hashes(word[::-1])
                if pivots:
                    found = [(hash((side, length, h)), head) for side, h, head in ((0, front[first + 2], word[:second]), (1, back[size - second], ""))
                             for length in (size - 1, size, size + 1)]
                else:
                    found = [(hash((side, size, h)), "") for i in prefix for side, h in ((0, front[i + 2]), (1, back[size - i]))]
                keys += [key for key, _ in found]
                heads += [head for _, head in found]
                lasts += [last] * len(found)
                at += [row] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(lasts, pa.int32()), pa.array(heads, pa.string()),
                 *(batch.column(c).take(pa.array(at, pa.int32())) for c in (0, 1))], names=["key", "last", "head", "word", "n"])
    return index


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words of the vocabulary, once: (``word``, ``n``, ``other``, ``other_n``)."""
    ranks = gram_ranks(words)
    schema = "key long, last int, head string, word string, n long"
    pivots = words.select("word", "n").mapInArrow(_index(ranks, True), schema)
    prefixes = words.select("word", "n").mapInArrow(_index(ranks, False), schema).select(
        "key", F.col("last").alias("other_last"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    ordered = F.struct("last", "word") < F.struct("other_last", "other")
    found = pivots.join(prefixes, "key").filter(F.startswith("other", "head") & ordered & (F.levenshtein("word", "other", 1) == 1))
    return found.select("word", "n", "other", "other_n").distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """Every word of the vocabulary of ``words`` (column ``word``, one row per occurrence) with its form.

    Columns: ``word``, ``form`` (NULL: none), ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    vocab = vocabulary(words).checkpoint()
    there, back = F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    links = near_pairs(vocab).select(F.inline(F.array(there, back)))
    best = links.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    led = vocab.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.other",
                                                  (-F.col("best.col1")).alias("other_n"))
    follows = F.col("other_n") >= DOMINANCE * F.col("n")
    formed = led.select("word", "n", "n_near", F.when(follows, F.col("other")).alias("form"),
                        F.when(follows, F.col("other_n")).alias("form_n")).checkpoint()
    return formed.join(find_roots(formed.filter("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def find_roots(forms: DataFrame) -> DataFrame:
    """Where the forms lead: (``word``, ``root``).

    Every round doubles the steps followed.  Frequencies at least double at each
    step, so a chain is no longer than the bits of a count, and a few rounds suffice.
    """
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                         F.col("further").isNotNull().alias("moved")).checkpoint()
        if ways.filter("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.drop("moved")

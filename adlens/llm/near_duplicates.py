"""Near-duplicate documents by dart MinHash signatures of word shingles.

Each distinct shingle owns a region as wide as its weight.  A region receives
hashed darts, the same ones in every document, at growing ranks; each dart
names one coordinate of the signature, and the earliest dart of a coordinate
wins.  Only about ``k log k`` darts per document are thrown, whatever its
length.  Two signatures agree at a coordinate with probability equal to the
weighted Jaccard similarity.

Documents with the same shingles collapse to one representative before
anything is compared.  Representatives that share a band of their signatures
are compared with leaders of the band, on their exact shingle sets, and connected
representatives form a class.  New leaders follow until no two classes are left
that an unchecked pair of a band could join; pairs within a class are skipped.

Words are lower-cased and lose ASCII punctuation.  A text of fewer words than
a shingle is one short shingle; texts without words (NULL, empty, only
punctuation) are alone in their classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.hashing import Slices, chunks, mix, runs
from adlens.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
COORDINATES = 64
BANDS = 16
LEADERS = 4               # of a band in each round
SETTLING = 0.75           # rounds go on while they leave less than this share of the open rows
BLOCK_SHINGLES = 250_000
_IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def shingle_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (document index, shingle hash) pairs of lower-cased texts."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    start, end = runs(_IS_WORD[data])
    doc = np.searchsorted(ends, start, "right")
    word = Slices(data).hash(start, end)
    n = len(word)
    total, full = word.copy(), np.ones(n, bool)
    for j in range(1, SHINGLE):
        same = np.zeros(n, bool)
        same[:max(n - j, 0)] = doc[j:] == doc[:max(n - j, 0)]
        total += np.where(same, np.roll(word, -j) * np.uint64(2 * j + 1), np.uint64(0))
        full &= same
    first = np.ones(n, bool)
    first[1:] = doc[1:] != doc[:-1]
    keep = full | first
    doc, total = doc[keep], mix(total[keep])
    order = np.lexsort((total, doc))
    doc, total = doc[order], total[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (total[1:] != total[:-1])
    return doc[new], total[new]


def dart_signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int,
                    k: int = COORDINATES) -> np.ndarray:
    """Signatures (documents x k) of weighted elements; 0 marks a coordinate no dart reached.

    A region of weight w is cut into unit cells, the last one in part: a dart
    counts if its place in the cell lies below what is left of the weight.
    """
    cells = np.ceil(weight).astype(np.int64)
    at = np.repeat(np.arange(len(element)), cells)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
    doc, room = doc[at], weight[at] - nth
    cell = mix(element[at] + mix(nth.astype(np.uint64)))
    limit = k * (np.log(k) + 8) / np.maximum(np.bincount(doc, room.clip(max=1), n_docs), 1e-9)
    rank, step, found = np.zeros(len(cell)), 0, []
    while len(cell):
        step += 1
        dart = mix(cell + np.uint64(step))
        rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / 2.0 ** 53)
        near = rank <= limit[doc]
        cell, doc, room, rank, dart = cell[near], doc[near], room[near], rank[near], dart[near]
        place = mix(dart + np.uint64(1))
        inside = (place >> np.uint64(11)).astype(np.float64) / 2.0 ** 53 < room
        found.append((rank[inside], doc[inside] * k + (place[inside] % np.uint64(k)).astype(np.int64), dart[inside]))
    out = np.zeros(n_docs * k, np.uint64)
    if found:
        rank, slot, dart = (np.concatenate(x) for x in zip(*found))
        late_first = np.argsort(-rank, kind="stable")
        out[slot[late_first]] = dart[late_first]
    return out.reshape(n_docs, k)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), [(t or "").lower().encode("utf-8", "replace") for t in batch.column(1).to_pylist()]
        for a, b in chunks(texts):
            doc, shingle = shingle_hashes(texts[a:b])
            n = b - a
            signature = dart_signatures(doc, shingle, np.ones(len(doc)), n)
            rows = COORDINATES // BANDS
            band = np.zeros((n, BANDS), np.uint64)
            for j in range(rows):
                band = mix(band + signature[:, j::rows] + np.arange(BANDS, dtype=np.uint64))
            size = np.bincount(doc, minlength=n)
            edge = np.concatenate(([0], np.cumsum(size)))
            sums = [np.concatenate(([np.uint64(0)], np.cumsum(x))) for x in (shingle, mix(shingle))]
            one, two = (s[edge[1:]] - s[edge[:-1]] for s in sums)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(a, n), pa.array(size), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(band.ravel().view(np.int64)))],
                names=["id", "size", "one", "two", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").lower().encode("utf-8", "replace") for t in batch.column(1).to_pylist()]
        for a, b in chunks(texts):
            doc, shingle = shingle_hashes(texts[a:b])
            edge = np.searchsorted(doc, np.arange(b - a + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array([shingle[edge[i]:edge[i + 1]].tobytes() for i in range(b - a)])],
                names=["id", "shingles"])


def _similar(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(both >= threshold * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def components(edges: DataFrame) -> DataFrame:
    """Smallest connected id of every id in ``edges`` (a, b): rows ``id``, ``root``.

    Each round links every id to the smallest root among its neighbours and then
    follows that root's own root, so long chains shorten quickly.
    """
    both = edges.select(F.col("a").alias("id"), F.col("b").alias("near")) \
        .union(edges.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    roots = both.groupBy("id").agg(F.least("id", F.min("near")).alias("root")).checkpoint()
    while True:
        near = both.join(roots.withColumnRenamed("id", "near"), "near").groupBy("id").agg(F.min("root").alias("seen"))
        step = roots.join(near, "id").select("id", F.least("root", "seen").alias("next"), "root")
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("far"))
        step = step.join(jump, "next", "left").select("id", F.least("next", "far").alias("new"), "root").checkpoint()
        roots = step.select("id", F.col("new").alias("root"))
        if step.filter("new != root").isEmpty():
            return roots


def _link_classes(threshold: float):
    """Similar pairs that join different classes, among the texts of one cell."""
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("rep")
        rep, size, block = (cell[c].to_numpy() for c in ("rep", "size", "block"))
        group = np.unique(cell["root"].to_numpy(), return_inverse=True)[1]
        low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in cell["shingles"].combine_chunks()]
        known, number = np.unique(np.concatenate(sets), return_inverse=True)
        part = np.split(number, np.cumsum(size)[:-1])
        others, starts = np.concatenate([part[i] for i in high]), np.cumsum(size[high]) - size[high]
        found = []
        for i in low:
            if (group[high] == group[i]).all():
                continue
            mine = np.zeros(len(known), np.int64)
            mine[part[i]] = 1
            both = np.add.reduceat(mine[others], starts)
            for j in high[both >= threshold * (size[high] + size[i] - both)]:
                if group[j] != group[i]:
                    found.append((min(rep[i], rep[j]), max(rep[i], rep[j])))
                    group[group == group[j]] = group[i]
        one, two = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(two, pa.int64())})
    return run


def _open(rows: DataFrame) -> DataFrame:
    """The rows of the bands that hold more than one class, with the shingles of the whole band."""
    several = rows.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("size").alias("total"))
    return rows.join(several.filter("low != high").select("band", "total"), "band").checkpoint()


def _links(texts: DataFrame, bands: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Similar pairs (a, b) that connect all texts sharing a band, and the ``root`` of every text in them.

    ``bands`` holds ``band``, ``rep`` and ``size``.  A round compares a few leaders of
    every band, those with most links first, with the texts of the band in other
    classes; the leaders then leave the band.  When the open bands are small, or
    rounds no longer settle many rows, what is left of each band is cut into blocks
    that meet pair by pair.
    """
    rest = _open(bands.withColumns({"root": F.col("rep"), "n": F.lit(0).cast("long")}))
    sets = (texts.join(rest.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
            .mapInArrow(_shingle_sets, "id long, shingles binary").checkpoint())
    roots = rest.select("rep", "root").distinct()
    links = rest.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)

    def merged(found: DataFrame) -> DataFrame:
        if found.isEmpty():
            return roots
        ends = [roots.select(F.col("rep").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"]
        joined = components(found.join(ends[0], "a").join(ends[1], "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        return (roots.join(joined.select(F.col("id").alias("root"), F.col("root").alias("new")), "root", "left")
                .select("rep", F.coalesce("new", "root").alias("root")).checkpoint())

    def extent() -> tuple[int, int]:
        return rest.agg(F.count("*"), F.coalesce(F.max("total"), F.lit(0))).first()

    rounds, before, (now, widest) = 0, 0, extent()
    while now and (rounds == 0 or widest > BLOCK_SHINGLES and (rounds == 1 or now < SETTLING * before)):
        spot = F.pmod(F.xxhash64("rep", "band"), F.lit(LEADERS))
        lead = rest.groupBy("band", spot.alias("spot")).agg(
            F.max_by(F.struct("rep", "size", "root"), F.struct("n", F.xxhash64("rep"))).alias("l")).select("band", "l").checkpoint()
        pairs = (rest.join(lead, "band")
                 .filter((F.col("root") != F.col("l.root")) & (F.least("size", "l.size") >= similarity * F.greatest("size", "l.size")))
                 .select(F.least("rep", "l.rep").alias("a"), F.greatest("rep", "l.rep").alias("b")).distinct())
        found = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
                 .select("a", "b", "sa", "sb").mapInArrow(_similar(similarity), "a long, b long").checkpoint())
        links, roots = links.union(found), merged(found)
        counts = links.select(F.explode(F.array("a", "b")).alias("rep")).groupBy("rep").agg(F.count("*").alias("n"))
        rest = _open(rest.select("band", "rep", "size").join(lead.select("band", F.col("l.rep").alias("rep")), ["band", "rep"], "left_anti")
                     .join(roots, "rep").join(counts, "rep", "left").fillna(0, ["n"]))
        rounds, before, (now, widest) = rounds + 1, now, extent()
    if now:
        blocks = F.ceil(F.col("total") / BLOCK_SHINGLES)
        cells = (rest.withColumn("block", F.pmod(F.xxhash64("rep"), blocks))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
                 .select("band", "rep", "size", "root", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
                 .join(sets.withColumnRenamed("id", "rep"), "rep"))
        found = cells.groupBy("band", "i", "j").applyInArrow(_link_classes(similarity), "a long, b long").distinct().checkpoint()
        links, roots = links.union(found), merged(found)
    return links, roots


def classify(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
             similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id`` (smallest id of the class) and ``n_links``.

    ``n_links`` counts the different texts that the document's text was found similar to.
    Ids must not be NULL; rows that repeat an id must repeat its text too.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(_sign, "id long, size long, one long, two long, bands array<long>").checkpoint()
    alone, worded = signed.filter("size = 0"), signed.filter("size > 0")
    key = ["size", "one", "two"]
    groups = worded.groupBy(*key).agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    member = worded.select("id", *key).join(groups.select("rep", *key), key).select("id", "rep")
    links, roots = _links(texts, groups.select("rep", "size", F.explode("bands").alias("band")), similarity)
    counts = links.select(F.explode(F.array("a", "b")).alias("rep")).groupBy("rep").agg(F.count("*").alias("n_links"))
    classes = roots.join(counts, "rep")
    return (member.join(classes, "rep", "left")
            .select("id", F.coalesce("root", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .union(alone.select("id", "id", F.lit(0).cast("long")))
            .withColumnRenamed("id", id_column))

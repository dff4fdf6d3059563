"""Removal of long byte strings that already occur earlier in the corpus.

A byte goes when a string of ``LENGTH`` bytes covering it also starts earlier:
in a document with a smaller id, or before it in the same document.

1. Each window of ``LENGTH`` bytes names its smallest gram as its anchor.  Equal
   windows name equal anchors, so only places with equal anchors are compared;
   one place stands for all the neighbouring windows that share it.
2. A place whose whole surroundings occurred before is removed at once.  Only
   the first place of each different surrounding is compared byte by byte.
3. Those surroundings meet by anchor.  A suffix array over them, built by
   two-stage sorting, brings equal windows together: suffixes smaller than their
   successors are sorted directly, bucket scans induce the others, and adjacent
   common prefixes of ``LENGTH`` bytes mark what repeats.

The result does not depend on hash collisions between different grams, and no
document text is ever gathered beyond its own row.  A NULL text is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.hashing import CHUNK_BYTES, Slices, chunks

LENGTH = 100
GRAM = 24


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places of concatenated texts: (document, first window, last window, gram hash, surroundings hash)."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    slices = Slices(data)
    gram = slices.grams(GRAM)
    best, at, width, span = gram, np.arange(len(gram)), 1, LENGTH - GRAM + 1
    while width < span:
        step = min(width, span - width)
        later = best[step:] < best[:-step]
        best, at = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    window = np.arange(len(at))
    doc = np.searchsorted(ends, window, "right")
    inside = window + LENGTH <= ends[doc]
    window, at, doc = window[inside], at[inside], doc[inside]
    new = np.ones(len(window), bool)
    new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(window)]))[:len(first)] - 1
    lo, hi, at, doc = window[first], window[last], at[first], doc[first]
    around = slices.hash(lo, hi + LENGTH) + ((at - lo) * 1000003).astype(np.uint64)
    return doc, lo, hi, gram[at], around


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode("utf-8", "replace") for t in batch.column(1).to_pylist()]
        for a, b in chunks(texts):
            ends = np.cumsum([len(t) for t in texts[a:b]])
            doc, lo, hi, gram, around = anchors(np.frombuffer(b"".join(texts[a:b]), np.uint8), ends)
            start = (ends - [len(t) for t in texts[a:b]])[doc]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).take(pa.array(doc)), pa.array(lo - start), pa.array((hi - lo).astype(np.int16)),
                 pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))], names=["id", "lo", "more", "gram", "around"])


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes at every position as one big-endian number; zeros follow the end."""
    out = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    for k in (1, 2, 4):
        out = (out[:-k] << np.uint64(8 * k)) | out[k:]
    return out[:len(text)]


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Positions in the order of their suffixes, compared over ``depth`` bytes at least."""
    n = len(text)
    step = np.zeros(n, np.int16)
    step[:-1] = np.diff(text.astype(np.int16))
    step[-1] = -1
    following = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    smaller = step[following] > 0                    # than their successors: sorted directly
    words, order = _words(text), np.flatnonzero(smaller)
    group, open_ = np.zeros(len(order), np.int64), np.ones(len(order), bool)
    for offset in range(0, depth, 8):
        part = np.flatnonzero(open_)
        if not len(part):
            break
        at = order[part] + offset
        word = np.where(at < n, words[np.minimum(at, n - 1)], np.uint64(0))
        by = np.lexsort((word, group[part]))
        order[part], word, old = order[part][by], word[by], group[part][by]
        new = np.ones(len(part), bool)
        new[1:] = (word[1:] != word[:-1]) | (old[1:] != old[:-1])
        group[part] = part[np.maximum.accumulate(np.where(new, np.arange(len(part)), 0))]
        alone = new & np.append(new[1:], True)
        open_[part[alone]] = False
    direct = np.split(order, np.searchsorted(text[order], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))      # its successor is the empty suffix, the first of all
    out = []
    for c in range(256):                             # bucket scans: what precedes a sorted suffix is sorted too
        layer = np.concatenate(induced[c]) if induced[c] else np.zeros(0, np.int64)
        bucket = [layer]
        while len(layer):
            layer = layer[layer > 0] - 1
            layer = layer[text[layer] == c]
            bucket.append(layer)
        done = np.concatenate((*bucket, direct[c]))
        out.append(done)
        before = done[done > 0] - 1
        before = before[text[before] > c]
        char = text[before]
        by = np.argsort(char, kind="stable")
        for d, part in zip(*_split(char[by], before[by])):
            induced[d].append(part)
    return np.concatenate(out)


def _split(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    cut = np.flatnonzero(np.diff(keys)) + 1
    return [int(keys[i]) for i in (0, *cut)] if len(keys) else [], np.split(values, cut) if len(keys) else []


def repeats(texts: list[bytes], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts that occur earlier in another of them: (text index, offset)."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    end = np.cumsum(size)
    order = suffix_array(text)
    owner = np.searchsorted(end, order, "right")
    whole = order + LENGTH <= end[owner]
    order, owner = order[whole], owner[whole]
    words, same = _words(text), np.ones(max(len(order) - 1, 0), bool)
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):   # adjacent common prefixes
        same &= words[order[1:] + offset] == words[order[:-1] + offset]
    label = np.concatenate(([0], np.cumsum(~same))) if len(order) else np.zeros(0, np.int64)
    offset = order - (end - size)[owner]
    place = starts[owner] + offset
    by = np.lexsort((place, ids[owner], label))
    later = np.zeros(len(order), bool)
    later[1:] = label[by][1:] == label[by][:-1]
    later[1:] &= (ids[owner[by]][1:] != ids[owner[by]][:-1]) | (place[by][1:] != place[by][:-1])
    seen = by[later]
    return owner[seen], offset[seen]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, (text, places) in enumerate(zip(batch.column(1), batch.column(2))):
            body = (text.as_py() or "").encode("utf-8", "replace")
            rows = places.as_py()
            if not rows:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0)[i].as_py()] * len(rows), pa.int64()), pa.array([r["lo"] for r in rows], pa.int64()),
                 pa.array([r["gram"] for r in rows], pa.int64()),
                 pa.array([body[r["lo"]:r["lo"] + r["more"] + LENGTH] for r in rows], pa.binary())],
                names=["id", "lo", "gram", "around"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; whole anchors are compared together, many at a time."""
    held: list[pa.RecordBatch] = []

    def out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            ids, lo = (rows.column(c).to_numpy() for c in (0, 1))
            owner, offset = repeats(rows.column(3).to_pylist(), ids, lo)
            first = lo[owner] + offset
            yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(first), pa.array(first + LENGTH)],
                                             names=["id", "first", "end"])

    for batch in batches:
        held.append(batch)
        if sum(b.column(3).nbytes for b in held) > CHUNK_BYTES:
            rows = pa.Table.from_batches(held).combine_chunks()
            gram = rows.column(2).to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield from out(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
    if held:
        yield from out(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            body = (text.as_py() or "").encode("utf-8", "replace")
            merged: list[list[int]] = []
            if spans.is_valid:
                pairs = spans.values.flatten()
                first, end = pairs[0].to_numpy(), pairs[1].to_numpy()
                for i in np.argsort(first, kind="stable"):
                    if merged and first[i] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], int(end[i]))
                    else:
                        merged.append([int(first[i]), int(end[i])])
            edges = [0, *(x for pair in merged for x in pair), len(body)]
            kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
            found.append((len(body), len(body) - len(kept), len(merged), kept))
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Ids must not be NULL.  Rows that repeat an id with the same text count as one
    document, and each gets its result; different texts need different ids.  What is left need not be valid UTF-8.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    places = texts.mapInArrow(_places, "id long, lo long, more short, gram long, around long")
    by_gram = Window.partitionBy("gram").orderBy("around", "id", "lo")
    same = [F.lag(c).over(by_gram).eqNullSafe(F.col(c)) for c in ("lo", "id", "around")]
    placed = places.withColumn("copy", same[0] & same[1] & same[2]).filter("not copy").withColumns({
        "again": F.lag("around").over(by_gram).eqNullSafe(F.col("around")),
        "several": F.min("around").over(Window.partitionBy("gram")) != F.max("around").over(Window.partitionBy("gram"))})
    told = placed.filter("again or several")
    by_id = told.groupBy("id").agg(
        F.collect_list(F.when(F.col("again"), F.struct(F.col("lo").alias("first"), (F.col("lo") + F.col("more") + LENGTH).alias("end")))).alias("seen"),
        F.collect_list(F.when(~F.col("again"), F.struct("lo", "more", "gram"))).alias("open")).checkpoint()
    # A left join like the last one: with equal inputs, Spark shuffles the texts once for both.
    around = (texts.join(by_id.select("id", "open"), "id", "left")
              .select("id", F.when(F.size("open") > 0, F.col("text")).alias("text"), "open")
              .mapInArrow(_cut, "id long, lo long, gram long, around binary"))
    compared = (around.repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_compare, "id long, first long, end long"))
    spans = (compared.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("late"))
             .join(by_id.select("id", "seen"), "id", "full")
             .select("id", F.concat(F.coalesce("late", F.array()), F.coalesce("seen", F.array())).alias("spans")))
    return (texts.join(spans, "id", "left").select("id", "text", "spans")
            .mapInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_column))


def sha256(kept: bytes) -> str:
    return hashlib.sha256(kept).hexdigest()

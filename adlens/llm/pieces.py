"""SentencePiece encoding and decoding by a relational lattice.

Texts are cut wherever no piece of the model can cross, so that the best path
through a text is the best paths through its words, one after another.  Only the
distinct words of all texts are solved: every substring up to the longest piece
becomes a row, an equi-join with the piece table leaves the edges of the words'
lattices, and a fold over the edges of each word finds its best path.  The fold
is a small Arrow function, whose time grows in proportion to a word's length.

The paths return to the texts through a dictionary of the most frequent words,
as many as fit ``DICTIONARY_BYTES``, which every task holds.  All other words
leave gaps in their texts, which a join by word fills.

Encoding loses nothing: characters that no piece covers become byte pieces, and
decoding returns the text exactly.  Words may have any length.  NULL texts stay
NULL, empty ones have no pieces.

Models that store merge ranks as scores (byte-pair models) are read as if
piece frequency fell with rank, which makes the path with few, early merged
pieces the best one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.hashing import Slices, chunks
from adlens.session import new_work_dir

MODEL = "piece_bpe_32k.model"
DICTIONARY_BYTES = 128 << 20
CHUNK = 1 << 19           # bytes of text that a task cuts into words at once
BLOCK = 1_000             # characters of a long word whose substrings are cut from one row
SPREAD = 4                # tasks that cut words into substrings, for each task of an ordinary shuffle


class PieceTable(NamedTuple):
    """A model's pieces; a space stands for the space mark."""

    text: list[str | None]      # by id; NULL for control and byte pieces
    score: np.ndarray
    byte_id: list[int]
    bytes: np.ndarray           # what each id decodes to, in a row
    start: np.ndarray
    size: np.ndarray
    joined: np.ndarray          # pairs of bytes that may stand side by side within a word

    @property
    def longest(self) -> int:
        return max(len(t) for t in self.text if t)


def read_pieces(path: str | None = None) -> PieceTable:
    """Read a SentencePiece model with byte pieces; the default is in the folder TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    text, body, byte_id = [], [], [0] * 256
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True                      # never cut inside a character
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        text.append(piece.replace("▁", " ") if plain else None)
        body.append(text[-1].encode() if plain else b"")
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_id[value], body[-1] = i, bytes([value])
        elif plain:
            own = np.frombuffer(body[-1], np.uint8)
            joined[own[:-1], own[1:]] = True
    score = np.array([model.get_score(i) for i in range(len(text))])
    if (score == np.round(score)).all():             # merge ranks
        score = -np.log(2.0 - score)
    size = np.array([len(b) for b in body])
    return PieceTable(text, score, byte_id, np.frombuffer(b"".join(body), np.uint8), np.cumsum(size) - size, size, joined)


def word_starts(data: np.ndarray, ends: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Where the words of texts begin that stand in a row and end at ``ends``."""
    start = np.ones(len(data), bool)
    start[1:] = ~joined[data[:-1], data[1:]]
    start[ends[ends < len(data)]] = True
    return np.flatnonzero(start)


def ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` one after another."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _bytes(column: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in column.to_pylist()]


def distinct_words(texts: DataFrame, joined: np.ndarray) -> DataFrame:
    """The words of a column of texts: ``word``, its ``key`` in the dictionary and its number of occurrences ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _bytes(batch.column(0))
            for a, b in chunks(texts, CHUNK):
                data = np.frombuffer(b"".join(texts[a:b]), np.uint8)
                start = word_starts(data, np.cumsum([len(t) for t in texts[a:b]]), joined)
                size = np.diff(np.append(start, len(data)))
                key, example, n = np.unique(Slices(data).hash(start, start + size), return_index=True, return_counts=True)
                offsets = np.concatenate(([0], np.cumsum(size[example]))).astype(np.int32)
                words = pa.StringArray.from_buffers(len(n), pa.py_buffer(offsets), pa.py_buffer(ranges(data, start[example], size[example])))
                yield pa.RecordBatch.from_arrays([words, pa.array(key.view(np.int64)), pa.array(n, pa.int64())], names=["word", "key", "n"])

    return texts.mapInArrow(run, "word string, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))


def name_of(word: Column | str) -> Column:
    """A short name for a word of any length: the word itself, or a digest that no short word equals."""
    return F.when(F.octet_length(word) <= 64, F.col(word)).otherwise(F.concat(F.lit("#"), F.sha2(word, 256)))


def lattice(words: DataFrame, table: PieceTable) -> DataFrame:
    """Every word with the edges of its lattice: rows ``name``, ``key``, ``n``, ``edge``.

    An edge is one number: its end (from bit 32), its width (from bit 24) and its piece.
    A character that no piece covers counts as a piece behind the model's last one.
    Words are dealt by name before they are cut up, so that the edges of a word are already together.
    The edges take many times the memory of the words, so the words are dealt to more tasks than usual.
    """
    known = words.sparkSession.createDataFrame([(t, i) for i, t in enumerate(table.text) if t], "gram string, id long")
    long, parts = F.lit(table.longest), SPREAD * int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = (words.withColumn("name", name_of("word")).repartition(parts, "name")
             .withColumn("base", F.explode(F.sequence(F.lit(0), F.length("word") - 1, F.lit(BLOCK))))
             .select("name", "key", "n", "base", F.col("word").substr(F.col("base") + 1, F.lit(BLOCK) + long - 1).alias("part"))
             .withColumn("start", F.explode(F.sequence(F.lit(0), F.least(F.length("part"), F.lit(BLOCK)) - 1)))
             .withColumn("width", F.explode(F.sequence(F.lit(1), F.least(long, F.length("part") - F.col("start")))))
             .withColumn("gram", F.col("part").substr(F.col("start") + 1, F.col("width"))))
    piece = F.coalesce("id", F.ascii("gram") + len(table.text))
    end = (F.col("base") + F.col("start") + F.col("width")).cast("long")
    return (grams.join(F.broadcast(known), "gram", "left").filter("id is not null or width = 1")    # a model's pieces: a fixed, small table
            .select("name", "key", "n", (F.shiftleft(end, 32) + F.shiftleft(F.col("width").cast("long"), 24) + piece).alias("edge")))


def _best_paths(table: PieceTable) -> Callable[[pa.Array], pa.Array]:
    """Piece ids of the best path over the edges of each word."""
    score, byte_id, n_pieces = table.score, table.byte_id, len(table.text)
    worst = float(score.min()) - 10

    def run(column: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(column).to_numpy()
        edge = column.flatten().to_numpy()
        edge = edge[np.lexsort((edge, np.repeat(np.arange(len(sizes)), sizes)))]
        piece = edge & 0xFFFFFF
        bare = np.flatnonzero(piece >= n_pieces)
        gain = score[np.minimum(piece, n_pieces - 1)]
        gain[bare] = [worst * len(chr(c).encode()) for c in (piece[bare] - n_pieces).tolist()]
        ends, widths, gain, piece = (x.tolist() for x in (edge >> 32, edge >> 24 & 0xFF, gain, piece))
        ids, held, at = [], [0], 0
        for n in sizes.tolist():
            best, came = [0.0], [0]
            for i in range(at, at + n):
                total = best[ends[i] - widths[i]] + gain[i]
                if ends[i] == len(best):
                    best.append(total)
                    came.append(i)
                elif total > best[-1]:
                    best[-1], came[-1] = total, i
            path, here = [], len(best) - 1
            while here:
                path.append(piece[came[here]])
                here -= widths[came[here]]
            for p in reversed(path):
                ids += [p] if p < n_pieces else [byte_id[b] for b in chr(p - n_pieces).encode()]
            held.append(len(ids))
            at += n
        return pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(ids, pa.int32()))

    return run


def solve(words: DataFrame, table: PieceTable) -> DataFrame:
    """The best path of every word: ``name``, ``key``, ``n``, ``ids``."""
    edges = lattice(words, table).groupBy("name").agg(F.first("key").alias("key"), F.first("n").alias("n"), F.collect_list("edge").alias("edges"))
    return edges.select("name", "key", "n", F.arrow_udf(_best_paths(table), "array<int>")("edges").alias("ids"))


class Dictionary(NamedTuple):
    """Words by their key, in order, and where the ids of each begin in ``ids``; a last, empty entry stands for no word."""

    key: np.ndarray
    first: np.ndarray
    count: np.ndarray
    ids: np.ndarray


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each batch as three rows of bytes: keys, numbers of ids, and ids as small as they fit."""
    for batch in batches:
        ids = batch.column(1)
        flat = ids.flatten().to_numpy().astype(np.uint32)
        flat = flat.astype(np.uint16) if flat.max(initial=0) < 1 << 16 else flat
        parts = [batch.column(0).to_numpy(), pc.list_value_length(ids).to_numpy().astype(np.int32), flat]
        yield pa.RecordBatch.from_arrays([*[pa.array([x.tobytes()], pa.binary()) for x in parts], pa.array([flat.itemsize])],
                                         names=["key", "count", "ids", "width"])


def _frequent(paths: DataFrame, limit: int) -> tuple[Broadcast, bool]:
    """The :class:`Dictionary` of the most frequent words, ``limit`` bytes at most, and whether these are all words.

    Tasks pack the words, and the arrays are broadcast by themselves: as part of a function they would be
    pickled with it, and the driver would hold several copies at once.
    """
    level = F.floor(8 * F.log2("n"))
    weight = 4 * F.size("ids") + 20
    levels = paths.groupBy(level.alias("level")).agg(F.sum(weight).alias("bytes")).orderBy(F.desc("level")).collect()
    fit = [r.level for r, held in zip(levels, np.cumsum([r.bytes for r in levels])) if held <= limit]
    lowest = fit[-1] if fit else float("inf")
    packed = (paths.filter(level >= lowest).select("key", "ids")
              .mapInArrow(_packed, "key binary, count binary, ids binary, width long").toArrow())

    def whole(column: str, kinds: list) -> np.ndarray:
        rows = [np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed[column], kinds)]
        return np.concatenate([*rows, np.zeros(1, kinds[0] if kinds else np.uint16)])

    n = len(packed)
    key, count = whole("key", [np.uint64] * n), whole("count", [np.int32] * n)
    ids = whole("ids", [np.uint16 if w == 2 else np.uint32 for w in packed["width"].to_pylist()])
    order = np.append(np.argsort(key[:-1]), len(key) - 1)
    first = (np.cumsum(count) - count).astype(np.uint32)
    words = Dictionary(key[order].astype(np.uint64), first[order], count[order].astype(np.int32), ids)
    return paths.sparkSession.sparkContext.broadcast(words), len(fit) == len(levels)


def _look_up(text: Column, frequent: Broadcast, joined: np.ndarray) -> Column:
    """Piece ids of texts; the k-th word outside the dictionary is listed in ``gaps`` and stands as -k."""
    def run(column: pa.Array) -> pa.Array:
        key, first, count, flat = frequent.value
        texts = _bytes(column)
        pieces, sizes, gaps, n_gaps = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [], [np.zeros(1, np.int64)]
        for a, b in chunks(texts, CHUNK):
            data, ends = np.frombuffer(b"".join(texts[a:b]), np.uint8), np.cumsum([len(t) for t in texts[a:b]])
            start = word_starts(data, ends, joined)
            stop = np.append(start[1:], len(data))
            doc = np.searchsorted(ends, start, "right")
            wanted, which = np.unique(Slices(data).hash(start, stop), return_inverse=True)
            row = np.searchsorted(key[:-1], wanted)
            known = (key[row] == wanted) & (row < len(key) - 1)
            row, known = row[which], known[which]
            gap = np.flatnonzero(~known)
            per_doc = np.bincount(doc[gap], minlength=b - a)
            nth = np.arange(len(gap)) - (np.cumsum(per_doc) - per_doc)[doc[gap]]
            width = np.where(known, count[row], 1)
            found = ranges(flat, np.where(known, first[row], 0), width).astype(np.int32)
            found[np.cumsum(width)[gap] - 1] = -1 - nth
            pieces.append(found)
            sizes.append(np.bincount(doc, width, b - a).astype(np.int64))
            gaps += [data[i:j].tobytes().decode() for i, j in zip(start[gap].tolist(), stop[gap].tolist())]
            n_gaps.append(per_doc)
        lists = [pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(n)), pa.int32()), values, mask=column.is_null())
                 for n, values in ((sizes, pa.array(np.concatenate(pieces), pa.int32())), (n_gaps, pa.array(gaps, pa.string())))]
        return pa.StructArray.from_arrays(lists, names=["ids", "gaps"])

    return F.arrow_udf(run, "ids array<int>, gaps array<string>")(text)


def encode(docs: DataFrame, table: PieceTable, text: str = "text", dictionary_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """The documents with ``pieces``, the piece ids, in place of their text; another column of this name is replaced."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "pieces")
    solve(distinct_words(docs.select(text), table.joined), table).write.parquet(folder)
    paths = spark.read.parquet(folder)
    frequent, complete = _frequent(paths, dictionary_bytes)
    kept = [c for c in docs.columns if c not in (text, "pieces")]
    found = docs.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in kept]).alias("others"), F.md5(text).alias("digest"),
                        _look_up(F.col(text), frequent, table.joined).alias("found"))
    ids = F.col("found.ids")
    if not complete:
        gaps = found.select("digest", F.posexplode("found.gaps").alias("place", "word")).dropDuplicates(["digest", "place"])
        fill = (gaps.select("digest", "place", name_of("word").alias("name")).join(paths, "name")
                .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("fill")))
        found = found.join(fill, "digest", "left")
        ids = F.flatten(F.transform(ids, lambda i: F.when(i >= 0, F.array(i)).otherwise(F.get("fill", -1 - i)["ids"])))
    return found.select(*[F.col("others")[c].alias(c) for c in kept], ids.alias("pieces"))


def decode(ids: Column | str, table: PieceTable) -> Column:
    """The text that a column of piece ids stands for."""
    body, start, size = table.bytes, table.start, table.size

    def run(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy(zero_copy_only=False)
        count = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        edge = np.concatenate(([0], np.cumsum(count))).tolist()
        texts, there = [], column.is_valid().to_pylist()
        for i, exists in enumerate(there):
            own = flat[edge[i]:edge[i + 1]]
            texts.append(ranges(body, start[own], size[own]).tobytes().decode("utf-8", "replace") if exists else None)
        return pa.array(texts, pa.string())

    return F.arrow_udf(run, "string")(ids)

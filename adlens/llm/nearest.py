"""Nearest vectors by inner product through multi-index hashing.

Learned rotations turn each vector into a binary code, cut into one-byte
substrings that are indexed one by one.  If two codes differ in at most
``substrings * (r + 1) - 1`` bits, some substring differs in at most ``r``, so
probing every substring within ``r`` bits retrieves all codes in that radius.
The radius grows for each query until enough codes lie inside; these are then
ranked by their exact inner products in double precision.

Queries and candidates are cut into blocks of bounded size that meet pair by
pair in Spark groups.  A block holds candidates of similar length only, and pads
them to its own longest, so that a few long vectors do not make all others alike.  Vectors that are NULL, zero, of another length than most,
or that hold NULL or non-finite components take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROTATIONS = 4
SAMPLE_ROWS = 10_000
BLOCK = 4_000
SHELL = 1.25           # longest to shortest vector of a block, at most
INSIDE = 0.08          # share of a block's codes that the final radius must hold, at least


def usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def learn_rotations(sample: np.ndarray, count: int = ROTATIONS, rounds: int = 20) -> np.ndarray:
    """Orthogonal rotations that bring the vectors close to the corners of a cube."""
    rng = np.random.default_rng(7)
    d = sample.shape[1]
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-12)
    found = []
    for _ in range(count):
        turn = np.linalg.qr(rng.standard_normal((d, d)))[0]
        for _ in range(rounds if len(sample) > d else 0):
            u, _, v = np.linalg.svd(unit.T @ np.sign(unit @ turn))
            turn = u @ v
        found.append(turn)
    return np.hstack(found)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 rotations: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest found of every query among ``vectors``: query ids, ids, scores."""
    squares = (vectors ** 2).sum(axis=1)
    rest = np.sqrt(squares.max() - squares)          # makes inner products comparable as angles
    codes = np.packbits(np.column_stack((vectors, rest)) @ rotations > 0, axis=1)
    probes = np.packbits(np.column_stack((queries, np.zeros(len(queries)))) @ rotations > 0, axis=1)
    n, parts = codes.shape
    holds = np.zeros((parts, 256, n), bool)
    holds[np.arange(parts)[None, :], codes, np.arange(n)[:, None]] = True
    near = [np.packbits(holds, axis=2)]                                        # by radius: substring, value, members
    wanted = min(n, max(10 * k, int(INSIDE * n)))
    out: tuple[list, ...] = ([], [], [])
    for query, query_id, probe in zip(queries, query_ids, probes):
        for radius in range(9):
            if radius == len(near):
                ball = near[-1].copy()
                for bit in range(8):
                    ball |= near[-1][:, np.arange(256) ^ (1 << bit)]
                near.append(ball)
            found = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(near[radius][np.arange(parts), probe]), count=n))
            apart = np.bitwise_count(codes[found] ^ probe).sum(axis=1, dtype=np.int64)
            sure = apart < parts * (radius + 1)
            if radius == 8 or np.count_nonzero(sure) >= wanted:
                break
        found, apart = found[sure], apart[sure]
        if len(found) > wanted:
            found = found[apart <= np.partition(apart, wanted - 1)[wanted - 1]]
        found = found[ids[found] != query_id]
        score = (vectors[found] * query).sum(axis=1)
        top = np.lexsort((ids[found], -score))[:k]
        out[0].append(np.full(len(top), query_id))
        out[1].append(ids[found[top]])
        out[2].append(score[top])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in out)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
            vector: str = "embedding", block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id``, ``rank``, id, ``score``.

    A row is no neighbour of its own; equal scores rank by smaller id.  Rows that
    repeat an id must repeat its vector too, and count once.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("q")).filter(usable(F.col("v")))
    common = rows.groupBy(F.size("v").alias("d")).agg(
        F.count("*").alias("n"), F.sum(F.col("q").cast("long")).alias("queries")).orderBy(F.desc("n"), "d").first()
    result = "query_id long, id long, score double"
    if common is None:
        found = vectors.sparkSession.createDataFrame([], result)
    else:
        square = F.greatest(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-300))
        rows = rows.filter(F.size("v") == common.d).withColumn("square", square).withColumn(
            "shell", F.floor(F.log("square") / (2 * np.log(SHELL))))
        shells = rows.groupBy("shell").agg(F.count("*").alias("n"), F.max("square").alias("longest")).collect()
        longest = {r.shell: r.longest for r in shells}
        picked = list(rows.select("v", "square", "shell").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toLocalIterator())
        rest = np.sqrt([[max(longest[r.shell] - r.square, 0)] for r in picked])
        rotations = learn_rotations(np.hstack((np.array([r.v for r in picked]), rest)))
        down, spot = max(1, -(-common.queries // block)), F.xxhash64("id")
        across = vectors.sparkSession.createDataFrame([(r.shell, -(-r.n // block)) for r in shells], "shell long, across long")
        places = across.select("shell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("across") - 1)).alias("i"))
        cells = rows.join(across, "shell").select(
            "id", "v", F.lit(False).alias("q"), "shell", F.pmod(spot, "across").alias("i"), F.explode(_numbers(down)).alias("j")).union(
            rows.filter("q").select("id", "v", "q", F.pmod(spot, F.lit(down)).alias("j")).crossJoin(places)
            .select("id", "v", "q", "shell", "i", "j"))

        def run(cell: pa.Table) -> pa.Table:
            ids, asks = cell["id"].to_numpy(), cell["q"].to_numpy()
            query, held = (at[np.unique(ids[at], return_index=True)[1]] for at in (np.flatnonzero(asks), np.flatnonzero(~asks)))
            flat = cell["v"].combine_chunks()
            values = flat.flatten().to_numpy().reshape(len(ids), -1)
            parts = search_block(values[query], ids[query], values[held], ids[held], rotations, k) \
                if len(query) and len(held) else (np.zeros(0, np.int64),) * 3
            return pa.table({"query_id": pa.array(parts[0], pa.int64()), "id": pa.array(parts[1], pa.int64()),
                             "score": pa.array(parts[2], pa.float64())})

        found = cells.groupBy("shell", "i", "j").applyInArrow(run, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))

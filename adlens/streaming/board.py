"""A running board of open jobs per role, kept up to date by a stream of job rows.

The stream's state holds each job's current row.  When a newer row replaces
it, the job's earlier amounts are withdrawn from its roles and the new ones
added, so the board changes by small differences and no stored job is ever read again.
A row is newer by its download date and time, then its arrival, then its
applicants: the order, the batches and repeats of deliveries make no difference.

The state is committed with the stream's checkpoint, the board with the number of the batch that made
it.  A batch that runs again after a crash finds its number on the board and is not added twice.
Closed jobs keep their state, since an older row of theirs may still arrive.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.columns import parse_vacancies, slot
from adlens.schemas import JOB_ARRIVALS
from adlens.sources.store import TableStore
from adlens.streaming.ingest import run_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOARD = "job_board"
AMOUNTS = ["open_jobs", "open_positions", "applicants"]
DELTAS = "role string, open_jobs long, open_positions long, applicants long"
BOARD_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("role", T.StringType()),
                             *[T.StructField(c, T.LongType()) for c in AMOUNTS]])
#: A job's current row: its place in time, then what it adds to the board.
CURRENT = ["day", "minute", "arrived", "counted", "is_open", "positions", "applicants", "roles"]
STATE = "day long, minute string, arrived long, counted long, is_open boolean, positions long, applicants long, roles string"
BETWEEN = "\x1f"


def job_rows(arrivals: DataFrame) -> DataFrame:
    """Delivered rows as (uniqueid, postdate, current row); pages that were not found say nothing about a job."""
    roles = F.array_sort(F.array_distinct(F.array_compact(F.array(*[slot("roles", i) for i in range(3)]))))
    return arrivals.filter((F.col("stat") != "NOT FOUND") & F.col("uniqueid").isNotNull() & F.col("postdate").isNotNull()).select(
        "uniqueid", "postdate", F.unix_date("downloaddate").cast("long").alias("day"), F.coalesce("downloadtime", F.lit("")).alias("minute"),
        F.unix_micros("arrived_at").alias("arrived"), F.coalesce("num_applicants", F.lit(-1)).alias("counted"),
        (F.col("stat") == "OPEN").alias("is_open"), F.coalesce(parse_vacancies("vacancies"), F.lit(0)).alias("positions"),
        F.coalesce("num_applicants", F.lit(0)).alias("applicants"), F.array_join(roles, BETWEEN).alias("roles"))


def amounts(row: tuple | None) -> dict[str, tuple[int, int, int]]:
    """What a job's current row adds to each of its roles."""
    if row is None or not row[4] or not row[7]:
        return {}
    return {role: (1, row[5], row[6]) for role in row[7].split(BETWEEN)}


def follow_job(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the newest row of one job, and give the differences it makes to its roles."""
    held = tuple(state.get) if state.exists else None
    newest = max((row for frame in frames for row in frame[CURRENT].itertuples(index=False, name=None)), default=None)
    if newest is None or (held is not None and newest <= held):
        return
    newest = (int(newest[0]), newest[1], int(newest[2]), int(newest[3]), bool(newest[4]), int(newest[5]), int(newest[6]), newest[7])
    state.update(newest)
    change: dict[str, Counter] = {}
    for sign, row in ((-1, held), (1, newest)):
        for role, added in amounts(row).items():
            change.setdefault(role, Counter()).update({name: sign * n for name, n in zip(AMOUNTS, added)})
    rows = [(role, *(c[name] for name in AMOUNTS)) for role, c in change.items() if any(c.values())]
    if rows:
        yield pd.DataFrame(rows, columns=["role", *AMOUNTS])


def job_differences(arrivals: DataFrame) -> DataFrame:
    return job_rows(arrivals).groupBy("uniqueid", "postdate").applyInPandasWithState(follow_job, DELTAS, STATE, "append", "NoTimeout")


def follow_market(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the board below ``work_dir`` up to date with the files in ``source_dir``, and return it.

    ``work_dir`` keeps the stream's checkpoint and the board; both belong together.
    """
    store = TableStore(spark, f"{work_dir}/store")
    if not store.exists(BOARD):
        store.create_empty(BOARD, BOARD_SCHEMA)

    def add(changes: DataFrame, batch_id: int) -> None:
        board = store.read(BOARD)
        last = board.agg(F.max("batch")).first()[0]
        if last is not None and last >= batch_id:
            changes.write.format("noop").mode("overwrite").save()    # the state must follow, the board already has
            return
        totals = (board.filter("role is not null").drop("batch").unionByName(changes).groupBy("role")
                  .agg(*[F.sum(c).alias(c) for c in AMOUNTS]).filter("open_jobs > 0"))
        stamp = spark.range(1).select(F.lit(None).cast("string").alias("role"), *[F.lit(0).cast("long").alias(c) for c in AMOUNTS])
        store.replace(BOARD, totals.unionByName(stamp).withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1))

    run_stream(spark, source_dir, JOB_ARRIVALS, f"{work_dir}/checkpoint", add, max_files_per_trigger, job_differences)
    return store.read(BOARD).filter("role is not null").select(
        "role", *AMOUNTS, F.try_divide("applicants", "open_positions").alias("applicants_per_position"))

"""Sittings in which a poster put up ads, from a stream of ad snapshots.

The stream keeps the first snapshot of every posting in a table; a row is
accepted however late it comes.  Sessions are drawn from that table, so
a late posting between two sessions joins them, and later snapshots change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.schemas import AD_SNAPSHOTS
from adlens.sources.store import TableStore
from adlens.streaming.ingest import merge_earliest, run_stream

POSTINGS = "postings"
COLUMNS = ["uniqueadid", "postdate", "downloaddate", "downloadtime", "posttime", "userhref", "title"]
POSTING_SCHEMA = T.StructType([AD_SNAPSHOTS[c] for c in COLUMNS])


def poster_sessions(postings: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    """Runs of each poster's postings (``userhref``, ``posted_at``, ``title``) no more than ``gap_seconds`` apart.

    Sessions are first drawn within each day, then joined across days: each day's
    session stands for a span as long as itself.  So a poster with a large part of all ads is
    spread over as many tasks as days.
    """
    # A window ends before the gap is over; one more second lets postings exactly that far apart belong together.
    gap = gap_seconds + 1
    daily = postings.groupBy("userhref", F.to_date("posted_at").alias("day"), F.session_window("posted_at", f"{gap} seconds")).agg(
        F.min("posted_at").alias("first"), F.max("posted_at").alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("title").alias("titles"))
    length = F.unix_seconds("last") - F.unix_seconds("first") + gap
    spans = daily.select("userhref", "first", "last", "n", "titles", F.concat(length.cast("string"), F.lit(" seconds")).alias("length"))
    return spans.groupBy("userhref", F.session_window("first", F.col("length"))).agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("postings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("titles")))).cast("long").alias("distinct_titles")).drop("session_window")


def follow_posters(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the snapshot files in ``source_dir`` and return all sessions so far.

    ``work_dir`` keeps the stream's checkpoint and the postings.  Times of posting are Cairo's (UTC+2).
    """
    store = TableStore(spark, f"{work_dir}/store")
    if not store.exists(POSTINGS):
        store.create_empty(POSTINGS, POSTING_SCHEMA)

    def keep(batch: DataFrame, batch_id: int) -> None:
        told = batch.filter("userhref is not null and posttime is not null").select(*COLUMNS)
        merge_earliest(store, POSTINGS, told, ["uniqueadid", "postdate"], ["downloaddate", "downloadtime"], day="postdate")

    run_stream(spark, source_dir, AD_SNAPSHOTS, f"{work_dir}/checkpoint", keep, max_files_per_trigger)
    posted = F.try_to_timestamp(F.concat(F.col("postdate").cast("string"), F.lit(" "), F.col("posttime"), F.lit(" +02:00")), F.lit("yyyy-MM-dd H:mm XXX"))
    return poster_sessions(store.read(POSTINGS).select("userhref", "title", posted.alias("posted_at")).filter("posted_at is not null"))

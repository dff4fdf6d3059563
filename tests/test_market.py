"""The market overview's estimates, the live board and posters' sessions, on delivered tables and on rows made up for the tests."""

import datetime as dt
import random
import tempfile

import pytest
from adlens.plans import overview
from adlens.schemas import AD_SNAPSHOTS, JOB_ARRIVALS
from adlens.sources.tables import read_table
from adlens.streaming.board import follow_market
from adlens.streaming.sessions import follow_posters

D, UTC = dt.date, dt.timezone.utc


def job(i, day, minute, stat, applicants, roles, vacancies="2 open positions", arrived=0):
    row = dict.fromkeys(JOB_ARRIVALS.names) | dict(
        uniqueid=i, postdate=D(2017, 12, 1), downloaddate=D(2017, 12, day), downloadtime=minute, stat=stat, num_applicants=applicants,
        roles=roles, vacancies=vacancies, arrived_at=dt.datetime(2017, 12, 20, tzinfo=UTC) + dt.timedelta(hours=arrived))
    return tuple(row[n] for n in JOB_ARRIVALS.names)


# Invented deliveries: job 1 changes its role, 2 closes, 3 is not found later, 4 states nothing.
JOBS = [job(1, 2, "10:00", "OPEN", 5, ["Sales", " Sales ", "IT"]), job(1, 9, "10:00", "OPEN", 9, ["IT"]), job(1, 9, "09:00", "OPEN", 50, ["Law"]),
        job(2, 2, "10:00", "OPEN", 3, ["Sales"]), job(2, 9, "10:00", "CLOSED", 4, ["Sales"]), job(3, 3, "10:00", "OPEN", 7, ["Sales"], "open"),
        job(3, 9, "10:00", "NOT FOUND", None, None), job(4, 3, "10:00", "OPEN", None, ["Art", None], None), job(5, 3, "10:00", "OPEN", 1, None)]
BOARD = [("Art", 1, 0, 0, None), ("IT", 1, 2, 9, 4.5), ("Sales", 1, 1, 7, 7.0)]


@pytest.mark.parametrize("seed, stops", [(1, 1), (2, 3)])
def test_board_is_the_same_in_any_order_and_after_restarts(spark, seed, stops):
    work = tempfile.mkdtemp(prefix="adlens-board-")
    rows = JOBS + JOBS[:4]
    random.Random(seed).shuffle(rows)
    for i in range(stops):
        for row in rows[i::stops]:
            spark.createDataFrame([row], JOB_ARRIVALS).coalesce(1).write.mode("append").parquet(f"{work}/files")
        got = follow_market(spark, f"{work}/files", f"{work}/board", max_files_per_trigger=5)
    assert sorted(map(tuple, got.collect())) == BOARD


def test_late_posting_joins_two_sessions(spark):
    work = tempfile.mkdtemp(prefix="adlens-sessions-")

    def deliver(rows):
        full = [tuple((dict.fromkeys(AD_SNAPSHOTS.names) | r)[n] for n in AD_SNAPSHOTS.names) for r in rows]
        spark.createDataFrame(full, AD_SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{work}/files")
        return sorted((r.userhref, r.postings, r.distinct_titles, (r.ended_at - r.started_at).seconds // 60)
                      for r in follow_posters(spark, f"{work}/files", f"{work}/state").collect())

    def ad(i, day, time, title="t", seen=5, user="u"):
        return dict(uniqueadid=i, postdate=D(2017, 12, day), posttime=time, downloaddate=D(2017, 12, seen), title=title, userhref=user, adstatus="OPEN")

    # Sessions run past midnight; exactly two hours apart still belong together.
    assert deliver([ad(1, 1, "20:00"), ad(2, 1, "22:00", "s"), ad(3, 2, "01:30"), ad(4, 2, "01:30", None, user="v"), ad(9, 2, None)]) == [
        ("u", 1, 1, 0), ("u", 2, 2, 120), ("v", 1, 0, 0)]
    assert deliver([ad(5, 1, "23:45", "r"), ad(1, 1, "08:00", "later", seen=6)]) == [("u", 4, 3, 330), ("v", 1, 0, 0)]

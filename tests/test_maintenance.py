"""Keyed insert, archiving and the versioned store on invented rows."""

import datetime as dt
import tempfile
from pyspark.sql import types as T

from adlens.operators.incremental import changed_groups, due_for_revisit, exclude_finished

D = dt.date


JOB = "uniqueid long, postdate date, downloaddate date, stat string"


def test_revisit_cohorts_and_finished_ads(spark):
    run = D(2017, 12, 17)
    ages = [-7, 0, 6, 49, 56]
    idx = spark.createDataFrame([(i, run - dt.timedelta(days=a)) for i, a in enumerate(ages)],
                                "uniqueadid long, postdate date")
    due = due_for_revisit(idx, run, weeks=8)
    assert sorted(r.age_days for r in due.collect()) == [0, 49]
    idx2 = spark.createDataFrame([(1, run - dt.timedelta(days=98)), (2, run - dt.timedelta(days=98))],
                                 "uniqueadid long, postdate date")
    snaps = spark.createDataFrame([(1, run - dt.timedelta(days=98), "OPEN")],
                                  "uniqueadid long, postdate date, adstatus string")
    kept = exclude_finished(due_for_revisit(idx2, run, weeks=15), snaps, run)
    assert [r.uniqueadid for r in kept.collect()] == [2]


def test_changed_groups_needs_exact_lag(spark):
    rows = [("r", "s", "x", D(2017, 12, 10), 5), ("r", "s", "x", D(2017, 12, 7), 9),
            ("r", "t", "x", D(2017, 12, 10), 5), ("r", "t", "x", D(2017, 12, 8), 6)]
    df = spark.createDataFrame(rows, "region string, subregion string, sector string, downloaddate date, totalposts long")
    got = changed_groups(df).collect()
    assert [(r.subregion) for r in got] == ["t"]

"""Report operators against brute-force Python on generated rows."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings, strategies as st

from adlens.operators.reports import (daily_profile, enrich_snapshots, sector_summary, slice_rows,
                                      table_stats, vacancies_only, value_counts)

sectors = st.sampled_from(["IT", "Sales", "Jobs Wanted", None])
posters = st.sampled_from(["Employer", "Job Seeker", None])
rows = st.lists(st.tuples(sectors, posters, st.one_of(st.none(), st.integers(0, 500)),
                          st.integers(0, 1)), max_size=40)


@settings(max_examples=20, deadline=None)
@given(rows, st.integers(1, 6))
def test_sector_summary_matches_grouping(spark, data, parts):
    df = spark.createDataFrame(data, "jobsector string, employtype string, pageviews long, i_photo int")
    got = {r.jobsector: r for r in sector_summary(vacancies_only(df.repartition(parts)),
                                                  means=["pageviews", "i_photo"]).collect()}
    groups = defaultdict(list)
    for s, p, v, ph in data:
        if s != "Jobs Wanted" and p != "Job Seeker" and s is not None:
            groups[s].append((v, ph))
    assert set(got) == set(groups)
    for s, vals in groups.items():
        views = [v for v, _ in vals if v is not None]
        assert got[s].snapshots == len(vals)
        assert (got[s].pageviews is None) == (not views)
        if views:
            assert abs(got[s].pageviews - sum(views) / len(views)) < 1e-9
        assert abs(got[s].i_photo - sum(p for _, p in vals) / len(vals)) < 1e-9


def test_value_counts_rank_by_count_then_value(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("a", None), ("b", "y"), ("c", "y"), ("a", "y")],
                               "c1 string, c2 string")
    got = sorted((r.column_name, r.value, r.n, r.rank) for r in value_counts(df, ["c1", "c2"]).collect())
    assert got == [("c1", "a", 3, 1), ("c1", "b", 2, 2), ("c1", "c", 1, 3), ("c2", "x", 2, 2), ("c2", "y", 3, 1)]


def test_daily_profile_counts_and_means(spark):
    d = dt.date(2017, 12, 1)
    df = spark.createDataFrame([(d, 1, "a"), (d, None, ""), (d, 3, None)], "downloaddate date, n long, t string")
    got = {r.column_name: r for r in daily_profile(df, "downloaddate", ["n"]).collect()}
    assert (got["n"].non_null, got["n"].mean) == (2, 2.0)
    assert (got["t"].non_null, got["t"].mean) == (2, None)


def test_enrich_matches_own_posting_only(spark):
    snaps = spark.createDataFrame([(1, dt.date(2017, 1, 1)), (1, dt.date(2017, 2, 1)), (2, dt.date(2017, 1, 1))],
                                  "uniqueadid long, postdate date")
    index = spark.createDataFrame([(1, dt.date(2017, 1, 1), "R", "S", "IT", 1, 0)],
                                  "uniqueadid long, postdate date, region string, subregion string, "
                                  "jobsector string, i_photo int, i_featured int")
    got = sorted((r.uniqueadid, r.postdate.month, r.matched, r.jobsector)
                 for r in enrich_snapshots(snaps, index).collect())
    assert got == [(1, 1, True, "IT"), (1, 2, False, None), (2, 1, False, None)]


def test_stats_count_null_as_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, None), (2, "a")], "k long, s string")
    got = {r.statistic: r.value for r in table_stats({"t": df}, {"t": {"keys": ["k"], "pairs": ["k", "s"]}}).collect()}
    assert got == {"rows": 4, "keys": 3, "pairs": 4}


def test_slice_positions(spark):
    df = spark.createDataFrame([(c,) for c in "edcba"], "v string")
    got = [(r.position, r.v) for r in slice_rows(df, ["v"], 2, offset=1).orderBy("position").collect()]
    assert got == [(2, "b"), (3, "c")]
    assert Counter(r.v for r in slice_rows(df, ["v"], 10, offset=3).collect()) == Counter("de")

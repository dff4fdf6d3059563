"""Versions, survival curves, values carried forward and lasting shifts, on rows made up for the tests."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from adlens.operators.history import carry_forward, survival_curve, versions
from adlens.operators.shifts import lasting_shifts, period_starts

D = dt.date


def test_return_to_earlier_content_is_a_new_version(spark):
    texts = ["a", "a", None, None, "a", "b"]
    rows = spark.createDataFrame([(1, D(2017, 1, 1 + i), t, 5) for i, t in enumerate(texts)] + [(2, D(2017, 1, 1), "x", None)],
                                 "id long, day date, text string, pay long")
    got = sorted((r.id, r.version_no, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots, r.changed, r.text)
                 for r in versions(rows, ["id"], "day", ["text", "pay"]).collect())
    assert got == [(1, 1, 1, 3, 2, [], "a"), (1, 2, 3, 5, 2, ["text"], None), (1, 3, 5, 6, 1, ["text"], "a"),
                   (1, 4, 6, None, 1, ["text"], "b"), (2, 1, 1, None, 1, [], "x")]


def test_survival_curve_by_hand(spark):
    # Five subjects of x: ends at 2 and 4, last seen at 3 and 4; then the last one ends at 9.
    spans = spark.createDataFrame([("x", 2, True), ("x", 3, False), ("x", 4, True), ("x", 4, False), ("x", 9, True), ("y", 1, False)],
                                  "g string, age int, ended boolean")
    got = [(r.g, r.age, r.at_risk, r.closed, round(r.still_open, 9)) for r in survival_curve(spans, "g", "age", "ended").orderBy("age").collect()]
    assert got == [("x", 2, 5, 1, 0.8), ("x", 4, 3, 1, round(0.8 * 2 / 3, 9)), ("x", 9, 1, 1, 0.0)]


def test_last_reading_is_carried_forward(spark):
    rows = spark.createDataFrame([("g", D(2017, 1, 1), 5), ("g", D(2017, 1, 4), 6), ("late", D(2017, 2, 1), 7)], "g string, day0 date, n int")
    got = sorted((r.g, r.day, r.n) for r in carry_forward(rows, ["g"], "day0", F.lit(D(2017, 1, 5))).collect())
    assert got == [*[("g", D(2017, 1, d), 5) for d in (1, 2, 3)], *[("g", D(2017, 1, d), 6) for d in (4, 5)], ("late", D(2017, 2, 1), 7)]


def brute_starts(x, least, price):
    def distance(part):
        return sum((v - sum(part) / len(part)) ** 2 for v in part)
    spread = distance(x)
    found = []
    for k in range(1, max(len(x) // least, 1) + 1):
        for cuts in itertools.combinations(range(least, len(x)), k - 1):
            edges = [0, *cuts, len(x)]
            if k == 1 or all(b - a >= least for a, b in zip(edges, edges[1:])):
                found.append((sum(distance(x[a:b]) for a, b in zip(edges, edges[1:])) + price * spread * (k - 1), k, edges[:-1]))
    low = min(c for c, *_ in found)
    return min((k, s) for c, k, s in found if c <= low + 1e-9 * spread)[1] if found else [0]


def test_shifts_equal_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        x = [rng.choice([0, 1, 5]) * (i > rng.randint(0, 14)) + rng.randint(0, 1) for i in range(rng.randint(1, 14))]
        assert period_starts(x, 3, 0.1) == brute_starts(x, 3, 0.1), x


@pytest.mark.parametrize("series, starts", [([7] * 60, [1]), ([7] * 20 + [12] * 40, [1, 21]), ([7] * 30 + [99] + [7] * 29, [1]), ([1, 9] * 13, [1])])
def test_lasting_steps_only(spark, series, starts):
    first = D(2017, 1, 1)
    rows = spark.createDataFrame([("g", first + dt.timedelta(days=i), v) for i, v in enumerate(series)] + [("g", D(2016, 1, 1), None)],
                                 "g string, day date, n long")
    got = lasting_shifts(rows, ["g"], "day", "n").orderBy("period_no").collect()
    assert [(r.starts - first).days + 1 for r in got] == starts and sum(r.days for r in got) == len(series)
    assert got[0].change is None and all(abs(r.change - 5) < 1e-9 for r in got[1:])

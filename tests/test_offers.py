"""Pay texts, forecasts and classes of alike texts, on rows made up for the tests."""

import datetime as dt
import math
import random
import statistics
import tempfile

from pyspark.sql import functions as F

from adlens.operators.similar import alike_sets, best_matches, classes
from adlens.plans.offers import applicant_forecast, monthly_pay
from adlens.schemas import JOB_SNAPSHOTS


def test_monthly_pay(spark):
    texts = {" 3,500 EGP Per Month ": 3500, "3500 to 7000 EGP Per Month": 5250, "Negotiable": None, "900 USD Per Month": None, None: None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", monthly_pay(F.col("t")).alias("pay")).collect()
    assert {r.t: r.pay for r in rows} == texts


def test_alike_sets_and_their_classes_equal_brute_force(spark):
    rng = random.Random(7)
    sets = {}
    for i in range(120):
        near = set(sets[rng.randrange(i)]) if i and rng.random() < 0.7 else set(rng.sample(range(60), rng.randint(1, 20)))
        for _ in range(rng.randint(0, 3)):
            near ^= {rng.randrange(60)}
        sets[i] = sorted(near) or [0]
    links = {(a, b) for a in sets for b in sets if a < b
             and len(set(sets[a]) & set(sets[b])) * 5 >= len(set(sets[a]) | set(sets[b])) * 4}
    found = alike_sets(spark.createDataFrame(list(sets.items()), "id long, items array<long>"))
    assert {tuple(r) for r in found.collect()} == links and links
    # Chains of links join far ends; a long one takes more than one round.
    chain = [(i, i + 1) for i in range(1000, 1040)]
    root = {i: i for pair in [*links, *chain] for i in pair}
    for _ in root:
        for a, b in [*links, *chain]:
            root[a] = root[b] = min(root[a], root[b])
    got = classes(spark.createDataFrame([*links, *chain], "a long, b long")).collect()
    assert {r.id: r.root for r in got} == root


def test_best_matches_in_blocks_equal_brute_force(spark):
    rng = random.Random(3)
    made = [(i // 2, i % 2, rng.random() < 0.4, rng.choice("ab"), rng.sample("pqrstuvwxyz", rng.randint(0, 5))) for i in range(90)]
    rows = [((a, b), seeks, group, words) for a, b, seeks, group, words in made]
    n = {w: sum(w in r[3] for r in rows) for r in rows for w in r[3]}
    square = {w: math.log(len(rows) / n[w]) ** 2 for w in n}
    wanted = {}
    for seeker, seeks, group, words in rows:
        scores = []
        for offer, other_seeks, other_group, others in rows:
            shared = sum(square[w] for w in {*words} & {*others})
            if seeks and not other_seeks and group == other_group and shared:
                score = shared / math.sqrt(sum(square[w] for w in words) * sum(square[w] for w in others))
                scores.append((-round(score, 9), -offer[0], offer[1]))
        wanted |= {(seeker, i + 1): ((-a, b), -s) for i, (s, a, b) in enumerate(sorted(scores)[:3])}
    texts = spark.createDataFrame(rows, "id struct<a:long,b:long>, seeks boolean, place string, words array<string>")
    for block in (4, 1000):         # many cells a place, and one
        found = best_matches(texts, "place", [("a", "descending"), ("b", "ascending")], k=3, block=block).collect()
        assert {(tuple(r.seeker), r.rank): (tuple(r.offer), r.score) for r in found} == wanted and len(found) == len(wanted) > 50


def test_forecast_from_the_first_week_only(spark, sf001):
    def job(i, posted, age, n):
        row = dict.fromkeys(JOB_SNAPSHOTS.names) | dict(uniqueid=i, postdate=posted, downloaddate=posted + dt.timedelta(days=age), stat="OPEN", num_applicants=n)
        return tuple(row[c] for c in JOB_SNAPSHOTS.names)

    old, new = dt.date(2017, 9, 1), dt.date(2017, 11, 5)
    rows = [job(1, old, 7, 10), job(1, old, 28, 30), job(2, old, 7, 20), job(2, old, 28, 60), job(3, new, 0, 1), job(3, new, 7, 4), job(4, new, 2, 5),
            job(5, new, 0, None), job(5, new, 14, 9), job(6, new, 7, 0)]

    def run(live, archive):
        folder = tempfile.mkdtemp(prefix="adlens-forecast-")
        for name, part in (("job_snapshots", live), ("job_archive", archive)):
            spark.createDataFrame(part, JOB_SNAPSHOTS).write.parquet(f"{folder}/{name}.parquet")
        return {r.uniqueid: (r.forecast, r.actual) for r in applicant_forecast(spark, folder).collect()}

    assert run(rows, []) == {3: (12.0, None), 4: (15.0, None), 6: (0.0, None)}
    assert run([*rows, job(3, new, 28, 99), job(4, new, 14, 99)], [job(3, new, 28, 13)]) == {3: (12.0, 13), 4: (15.0, None), 6: (0.0, None)}
    assert run(rows[4:], []) == {3: (4.0, None), 4: (5.0, None), 6: (0.0, None)}      # nothing learned

    known = [r for r in applicant_forecast(spark, sf001.replace("sf0.01", "sf0.1")).collect() if r.actual is not None]
    middle = statistics.median(r.actual for r in known)
    assert len(known) >= 50 and sum(abs(r.forecast - r.actual) for r in known) <= 0.5 * sum(abs(middle - r.actual) for r in known)

"""Requirement text rules and row-local statistics against plain Python."""

import datetime as dt
from collections import Counter

from hypothesis import  strategies as st
from adlens.operators.recode import slot_columns
from adlens.operators.text import top_per_role


def brute_terms(tokens):
    c = Counter(tokens)
    return sorted((t, n, tokens.index(t)) for t, n in c.items())


def brute_pairs(tokens):
    pairs = list(zip(tokens, tokens[1:]))
    c = Counter(pairs)
    return sorted((a, b, n, pairs.index((a, b))) for (a, b), n in c.items())


words = st.lists(st.sampled_from(["team", "work", "excel", "office", "microsoft", "sales", "a"]), max_size=25)


def test_pooled_terms_per_role(spark):
    day = dt.date(2017, 12, 1)
    rows = [(1, day, day, "live", ["Sales", "IT"], ["excel", "team", "excel"]),
            (2, day, day, "live", ["Sales", "Sales"], ["team", "excel"]),
            (3, day, day, "live", ["Legal", "Art"], ["law"]),
            (4, day, day, "live", ["IT"], None),
            (5, day, day, "live", None, ["lost"])]
    df = spark.createDataFrame(rows, "uniqueid long, postdate date, downloaddate date, tier string, "
                                     "roles array<string>, tokens array<string>")
    got = {(r.role, r.kind, r.w1, r.w2, r.n, r["rank"]) for r in top_per_role(slot_columns(df), 2, pairs=True).collect()}
    # IT is a role because row 4 names it first, though that row has no words; no row names Art first.
    assert got == {("Sales", "term", "excel", None, 3, 1), ("Sales", "term", "team", None, 2, 2),
                   ("Sales", "pair", "team", "excel", 2, 1), ("Sales", "pair", "excel", "team", 1, 2),
                   ("IT", "term", "excel", None, 2, 1), ("IT", "term", "team", None, 1, 2),
                   ("IT", "pair", "excel", "team", 1, 1), ("IT", "pair", "team", "excel", 1, 2),
                   ("Legal", "term", "law", None, 1, 1)}

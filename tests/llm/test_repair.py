"""Exact copies, spelling variants and repaired conversations against brute force, on rows made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.llm import chat_repair, exact_duplicates, spelling

WHITE = "[\x20\x09-\x0d]"


@pytest.mark.parametrize("weak", [False, True])      # a weak hash makes different texts collide
def test_exact_copies(spark, weak):
    texts = [None, "", " \t\n", "a b", "ab", "a b", "ab ", "é 漢🙂", "é漢🙂", "x" * 50_000, "x " * 50_000, *["often said"] * 40, "Often said"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, "a b", "clash", 1), (None, "ab", "c", 1), (None, "alone", "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string, n long")
    content_hash = (lambda c: F.left(F.md5(c), F.lit(1))) if weak else F.md5
    got = exact_duplicates.find_copies(docs, content_hash=content_hash).collect()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(WHITE, "", t or ""), []).append((-len(t or ""), i))
    want = []
    for form, members in groups.items():
        keep = min((m for m in members if m[1] is not None), default=(0, None))[1]
        want += [(i, keep, len(members), i == keep, hashlib.sha256(form.encode()).hexdigest()) for _, i in members]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert exact_duplicates.find_copies(docs.filter("false")).isEmpty()


def cheapest(kinds):
    """Cost and edits of one conversation, by searching all edit letters in order."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(kinds) and last in ("", "a"):
            return cost, audit
        after = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", i, after))
        if i < len(kinds):
            role, fault = kinds[i]
            more = 3 * (fault == "t")
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if fault != "d":
                heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, after))
                if role == after or (role == "s" and last == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(3000):
        kinds = tuple(rng.choice("ssuuuuaaaa-") + rng.choice("---td") for _ in range(rng.randint(1, 12)))
        letters = "".join(chat_repair.edits(kinds, chat_repair.NOTHING, -1))
        assert letters == cheapest(kinds)[1], kinds


def brute_summary(rows):
    """The figures of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    turns = [t for t, *_ in rows if t is not None]
    counts, kinds, seen = Counter(), [], set()
    for _, role, text in rows:
        bare = re.sub(f"{WHITE}+$", "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        counts[fault] += 1
        kinds.append(((role[:1] or "-"), "t" if fault == "truncated" else "d" if fault else "-"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(kinds)
    out, at, last = [], 0, ""
    for letter in audit:
        role, text = (rows[at][1], rows[at][2]) if letter != "I" else ("", "")
        at += letter != "I"
        if letter != "D":
            last = role if letter == "K" else "assistant" if last[:1] == "u" else "user"
            out.append(f"{last}:{text}")
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_conversations_are_repaired(spark, monkeypatch):
    monkeypatch.setattr(chat_repair, "BLOCK_TURNS", 4)           # long conversations then take several blocks
    rng = random.Random(5)
    # Invented turns, damaged at random.
    says = ["Yes.", "No!", "Why?", "Cut of", "", " \n", "Well. ", None, "é漢🙂."]
    rows = [(c, rng.choice([t, t, t, t + 1, None]), rng.choice(["user", "assistant", "user", "assistant", "system", None]),
             rng.choice([*says, f"Line {t}.", f"Line {t}."])) for c in range(60) for t in range(rng.choice([1, 3, 6, 40]))]
    frame = spark.createDataFrame([(*r, "clash", 0) for r in rows], "conv_id long, turn long, role string, text string, kind string, block int")
    asked = spark.createDataFrame([(c,) for c in range(61)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in chat_repair.repair_summary(frame, asked).collect()}
    assert len(got) == 61 and got[60] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for c in range(60):
        assert got[c] == brute_summary([r[1:] for r in rows if r[0] == c]), c
    assert chat_repair.summarise(chat_repair.repair(frame.filter("false"))).isEmpty()


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) - len(a) == 1 and a[at:] == b[at + 1:])


def test_spelling_variants(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(5, 8))) for _ in range(300)] + ["a" * n for n in (5, 6, 7, 9, 300, 301)]
    texts = [None, "", "?!", "four", *[" ".join([w.upper() if rng.random() < .1 else w] * rng.choice([1, 2, 3, 6, 12, 30])) for w in words]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string")
    lower = str.maketrans(spelling.CAPITALS, spelling.SMALL)
    counts = Counter(w for t in texts for w in re.findall(spelling.LETTERS, (t or "").translate(lower)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    links = {w: [v for v in counts if near(v, w)] for w in counts}
    forms = {}
    for w, others in links.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    want = set()
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        want.add((w, forms[w], root, counts[w], len(links[w]), counts.get(forms[w])))
    got = [tuple(r) for r in spelling.group_variants(spelling.runs(docs)).collect()]
    assert len(got) == len(want) and set(got) == want and any(f for _, f, *_ in got)
    assert spelling.group_variants(spelling.runs(docs.filter("false"))).isEmpty()

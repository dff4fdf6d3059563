"""Vector search, URL filter and chat tree, on rows made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import chat, jobs, nearest, url_filter


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[1] = vectors[2]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(df, F.col("vec_id") % 20 == 0, k=10, block=300).toPandas()
    assert got.vec_id.max() < 900 and (got.vec_id != got.query_id).all()
    hits = 0
    for q, rows in got.groupby("query_id"):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(rows.vec_id))
    assert hits >= 0.9 * len(got) and len(got) == 450
    assert nearest.nearest(df.filter("vec_id >= 2000 and vec_id < 2004"), F.lit(True)).isEmpty()


def test_repeated_vectors_count_once(spark):
    vectors = np.random.default_rng(7).standard_normal((60, 8)).tolist()
    once = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    want, got = (nearest.nearest(df, F.col("vec_id") < 3, k=59).collect() for df in (once, once.union(once)))
    assert sorted(got) == sorted(want) and len(want) == 3 * 59


def test_one_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 3
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest(df, F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for q, rows in got.groupby("query_id"):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(rows.vec_id))
    assert len(got) == 600 and hits >= 0.9 * len(got), hits


def test_urls_by_rule_and_by_trees(spark):
    rows = [(i, f"http://shop{i}.bad.test/a{i * 7919}?x={i}&y=1&z=2") for i in range(120)]
    rows += [(1000 + i, f"https://site.test/news/{'abcdefg'[i % 7]}") for i in range(120)]
    labelled = spark.createDataFrame([(u, int(i < 1000)) for i, u in rows if i % 2], "url string, label int")
    held_out = [r for r in rows if r[0] % 2 == 0]
    extra = [(5000, None), (5001, "no mark"), (5002, "x://A.Blocked.test/p/1?q#f"), (5003, "x://notblocked.test/p/")]
    urls = spark.createDataFrame(held_out + extra, "id long, url string").withColumns(
        {"depth": F.lit("clash"), "suffix": F.lit("clash"), "host": F.lit("old")})
    rules = [url_filter.Rule("blocked.test/p/", "block")]
    got = {r.id: r for r in url_filter.filter_urls(urls, labelled, rules).collect()}
    assert len(got) == len(held_out) + 4 and {(r.depth, r.suffix) for r in got.values()} == {("clash", "clash")}
    assert np.mean([(got[i].verdict == "block") == (i < 1000) for i, _ in held_out]) > 0.95
    assert (got[5002].host, got[5002].path, got[5002].rule) == ("a.blocked.test", "/p/1", "blocked.test/p/")
    assert got[5003].rule is None and (got[5000].host, got[5001].path) == ("", "")


def test_domains_outside_the_sample_keep_their_history(spark):
    rows = [(f"http://d{i:02}.test/{k:02}", i % 2) for i in range(60) for k in range(20)]
    labelled = spark.createDataFrame(rows, "url string, label int")
    urls = spark.createDataFrame([(i, f"http://d{i:02}.test/99") for i in range(60)], "id long, url string")
    got = url_filter.score_urls(urls, labelled, sample_rows=40).collect()
    assert np.mean([(r.bad_score > 0.5) == (r.id % 2 == 1) for r in got]) == 1


def test_chat_tree_shares_turns_and_reads_back(spark):
    # Invented chats, one quoting control strings.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|end|>\n </s>"),
            (3, 0, "a|>\n", "<\\|x|> \\"), (3, 1, None, None), (3, 1, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = chat.conversation_paths(df)
    tree = chat.build_tree(paths)
    nodes = {bytes(r.node): r for r in tree.collect()}
    assert len(nodes) == 6 and sorted(r.n_conversations for r in nodes.values())[-1] == 2
    check_intervals(nodes)
    back = {bytes(r.node): [(t.role, t.text) for t in r.turns] for r in chat.read_back(tree.select("node"), tree.drop("formatted"), tree).collect()}
    ends = {r.conv_id: bytes(r.turns[-1].node) for r in paths.collect()}
    assert {c: back[end] for c, end in ends.items()} == {c: [(r or "", t or "") for i, _, r, t in rows if i == c] for c in (1, 2, 3)}


def check_intervals(nodes):
    """Places follow the tree depth first, and each node attends to exactly its ancestors' characters."""
    end = 0
    for r in sorted(nodes.values(), key=lambda r: r.offset):
        assert r.offset == end and (r.parent is None or nodes[bytes(r.parent)].offset < r.offset)
        end += len(r.formatted)
        above, parent = set(), nodes.get(bytes(r.parent or b""))
        while parent is not None:
            above |= set(range(parent.offset, parent.offset + len(parent.formatted)))
            parent = nodes.get(bytes(parent.parent or b""))
        assert {i for a in r.attends for i in range(a.start, a.end)} == above and r.position == len(above)


def test_chat_digests_equal_plain_formatting(spark):
    rng = np.random.default_rng(8)
    says = ["hi", "a longer turn", "[INST] x [/INST]", "<|end|>\n", "", None, "é漢🙂"]        # invented turns
    rows = [(c, t, ["user", "assistant"][t % 2], says[rng.integers(7 if t > 2 else 2)]) for c in range(200) for t in range(rng.integers(1, 9))]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, node string, size int")
    got = {r.conv_id: r for r in chat.formatted_conversations(df).collect()}
    assert len(got) == 200
    for c, r in got.items():
        turns = [(role, text or "") for i, _, role, text in rows if i == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    check_intervals({bytes(r.node): r for r in chat.build_tree(chat.conversation_paths(df)).collect()})
    assert chat.formatted_conversations(df.filter("false")).isEmpty()


def test_unwanted_sites_are_known_on_hosts_kept_out_of_training(spark, data_root):
    urls = jobs.labelled_urls(spark.read.parquet(f"{data_root}/sf0.1/pages.parquet"))
    host, _ = url_filter.split_url(F.col("url"))
    right = total = bad = caught = 0
    for part in range(3):                            # each host is held out once
        out = F.pmod(F.xxhash64(host), F.lit(3)) == part
        for r in url_filter.score_urls(urls.filter(out), urls.filter(~out)).select("label", "bad_score").collect():
            blocked = r.bad_score >= 0.5
            right, total = right + (blocked == bool(r.label)), total + 1
            bad, caught = bad + r.label, caught + (blocked and r.label)
    print(f"accuracy {right / total:.3f}, caught {caught} of {bad}")
    assert right / total >= 0.95 and caught >= 0.6 * bad > 0

"""Text operators against brute force, on rows made up for the tests."""

import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import main_text, mixing, near_duplicates, personal_data, pieces, quality, repeated_spans

SCHEMA = "doc_id long, text string, source string, size long, id long"    # size and id clash with internal names
PROSE = "The plan of the day is to walk by the river and to talk of what was said in the town, for it is near"
# Invented texts, among them odd ones: NULL, empty, blank, control characters, long runs.
TEXTS = [None, "", " \t\n", PROSE, PROSE, PROSE + " here. " + PROSE[::-1], "a b c d e f g h " * 9, "x" * 30_000, "é漢🙂 ▁ \x00 #*$",
         "mail a.b@c-d.e.f or +1 (017) 555-7713, card 4111 1111 1111 1111 at 10.0.0.255 not 300.1.1.1", "1 " * 3000, "same\nsame\n\nsame"]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, None if i % 3 else "s", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def test_quality_counts(spark):
    for r in quality.judge(frame(spark)).collect():
        words = re.findall("[^\x20\x09-\x0d]+", r.text or "")
        seen, inside = {}, set()
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i:i + 8]), []).append(i)
        for at in seen.values():
            inside |= {i + k for i in at for k in range(8) if len(at) > 1}
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        lines = [x for x in (r.text or "").split("\n") if x.strip("\x20\x09\n\x0b\x0c\r")]
        assert q.n_symbols == len(re.findall("[#*$%&|<>]", r.text or "")) and q.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert r.kept == (r.doc_id in (3, 4, 5))


def test_long_clean_texts_are_kept(spark):
    # A text of 200,000 made-up words, few of them distinct, as in any long book.
    ranks = np.random.default_rng(1).zipf(1.35, 200_000)
    long = " ".join("the" if i % 5 == 0 else f"w{r}" for i, r in enumerate(ranks))
    loop = " ".join(["the quick brown fox and", "a dog that sleeps", "here it is"][i % 7 % 3] for i in range(400))
    book, junk = quality.judge(frame(spark, [long, loop])).orderBy("doc_id").collect()
    assert book.quality.distinct_ratio < 0.1 and book.failed_rule is None and book.kept
    assert junk.failed_rule == "vocabulary"


def test_near_duplicate_classes(spark):
    words = [f"w{i}" for i in range(300)]
    near = " ".join(words[:150] + ["other"] + words[151:])
    far = " ".join(words[:150] + [f"v{i}" for i in range(150)])
    texts = [*TEXTS, " ".join(words), near.upper() + "!", far]
    got = {r.doc_id: r.class_id for r in near_duplicates.classify(frame(spark, texts)).collect()}
    n = len(TEXTS)
    assert len(got) == len(texts)
    assert got[4] == 3 and got[n + 1] == n and got[n + 2] == n + 2
    assert [got[i] for i in (0, 1, 2)] == [0, 1, 2]
    assert near_duplicates.classify(frame(spark).filter("false")).isEmpty()


def test_copies_of_one_original_are_one_class(spark):
    rng = np.random.default_rng(2)
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(401):                             # each copy is like the original, few are like each other
        words = list(original)
        for at in rng.choice(200, 3, replace=False) if i != 200 else ():
            words[at] = f"c{i}"
        texts.append(" ".join(words))
    got = near_duplicates.classify(frame(spark, texts)).collect()
    assert len(got) == 401 and {r.class_id for r in got} == {0}


def test_corpus_keeps_one_row_of_each_document(spark):
    other = PROSE[::-1]
    rows = [(None, PROSE), (None, PROSE), (5, other), (5, other), (None, other), (7, "one two three four five six"), (7, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(0, PROSE), (5, other), *rows[5:]])


def test_weighted_signatures_estimate_similarity():
    items = np.arange(1, 401, dtype=np.uint64)
    a, b = np.ones(400), np.where(np.arange(400) < 200, 1.0, 2.5)
    doc = np.repeat([0, 1], 400)
    one, two = near_duplicates.dart_signatures(doc, np.tile(items, 2), np.concatenate((a, b)), 2, k=2048)
    assert abs(np.mean(one == two) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_repeated_spans(spark):
    rng = np.random.default_rng(3)
    base = "".join(rng.choice(list("abcdefg hij"), 700))
    texts = [*TEXTS, base, base[:300] + "#" + base[300:], "zz" + base[100:420], base[50:149], base[50:150]]
    seen = set()
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - 99):
            window = body[k:k + 100]
            gone[k:k + 100] |= window in seen
            seen.add(window)
        assert bytes(np.frombuffer(body, np.uint8)[~gone]) == got[i].kept and got[i].n_removed == gone.sum()


def test_repeated_rows_are_one_document(spark):
    rng = np.random.default_rng(4)
    one, two = ("".join(rng.choice(list("abcdefg hij"), 400)) for _ in range(2))
    rows = [(1, one), (1, one), (2, two + one[:200]), (2, two + one[:200]), (3, two)]
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept.decode()) for r in got) == [(1, one), (1, one), (2, two), (2, two), (3, "")]


def test_texts_are_shuffled_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = repeated_spans.remove_repeats(frame(spark))
        assert len(got.collect()) == len(TEXTS)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    final = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"ReusedExchange \[id#\d+L?, text#\d+\]", final)


def test_suffix_array():
    rng = np.random.default_rng(1)
    for letters in (2, 4, 256) * 20:
        text = rng.integers(0, letters, rng.integers(1, 90)).astype(np.uint8)
        body = text.tobytes()
        assert repeated_spans.suffix_array(text, 200).tolist() == sorted(range(len(body)), key=lambda i: body[i:])


def best_score(word, score, worst):
    """Score of the best way to cut a word into pieces, by trying all of them."""
    best = [0.0]
    for end in range(1, len(word) + 1):
        ways = [best[end - k] + score[word[end - k:end]] for k in range(1, min(end, 16) + 1) if word[end - k:end] in score]
        best.append(max(ways, default=best[-1] + worst * len(word[end - 1].encode())))
    return best[-1]


@pytest.mark.parametrize("held", [1 << 20, 700, 0])
def test_pieces_take_the_best_path_and_decode_exactly(spark, held):
    table = pieces.read_pieces()
    texts = [*TEXTS, "supercalifragilistic unbelievability", "of" * 5_000, " " * 3_001 + "end", PROSE.upper() * 3]
    got = pieces.encode(frame(spark, texts), table, dictionary_bytes=held).withColumn("back", pieces.decode("pieces", table)).collect()
    score = {t: s for t, s in zip(table.text, table.score) if t}
    worst = table.score.min() - 10
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id]
        assert r.back == text and (r.size, r.id) == (1, 2)
        total = sum(table.score[i] if table.text[i] else worst for i in r.pieces or [])
        assert total == pytest.approx(best_score(text or "", score, worst))


def test_words_reach_the_tasks_without_many_copies_in_the_driver(spark):
    n, joined = 1_000_000, np.zeros((256, 256), bool)
    paths = spark.range(n).select(F.col("id").alias("key"), F.lit(1).alias("n"), F.array(F.lit(1), F.lit(2), F.lit(3)).alias("ids"))
    tracemalloc.start()
    try:
        frequent, complete = pieces._frequent(paths, 1 << 30)
        spark.range(1).select(pieces._look_up(F.lit("a"), frequent, joined))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert complete and most < 80 * n


def test_words_are_cut_up_in_more_tasks_than_usual(spark):
    words = spark.createDataFrame([("word", 1, 1)], "word string, key long, n long")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert pieces.lattice(words, pieces.read_pieces()).rdd.getNumPartitions() >= 4 * usual


def test_no_texts_have_no_pieces(spark):
    assert pieces.encode(frame(spark).filter("false"), pieces.read_pieces()).isEmpty()


def test_personal_data(spark):
    docs = frame(spark)
    row = docs.select("doc_id", "text", personal_data.base_spans(F.col("text")).alias("s")).collect()
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.s] for r in row}
    assert found[9] == [("email", "a.b@c-d.e.f"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert not any(v for k, v in found.items() if k != 9)
    judge = personal_data.train(docs)
    clean = docs.select("doc_id", personal_data.redact(F.col("text"), personal_data.find(F.col("text"), judge)).alias("t")).collect()
    assert clean[9].t == "mail [EMAIL] or [PHONE], card [CARD] at [IP] not 300.1.1.1" and clean[0].t is None


def test_personal_data_is_learned_from_all_documents(spark, monkeypatch):
    learned = []
    fit = personal_data.trees.fit
    monkeypatch.setattr(personal_data.trees, "fit", lambda rows, *args, **named: learned.append(rows) or fit(rows, *args, **named))
    docs = spark.range(41_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("call 0100 200 30"), F.col("id") % 10).alias("text"))
    personal_data.train(docs)
    wanted = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) != 0).count()
    assert learned[0].agg(F.sum("n")).first()[0] == wanted > 30_000 and learned[0].count() < 20


def test_mixture_fills_its_budget(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit(0).alias("origin"),
                                    F.when(F.col("id") < 2400, "big").when(F.col("id") < 2900, "mid").alias("source"))
    got = {r.source: (r.n, r.most) for r in mixing.mix(docs, max_repeats=2.0).groupBy("source").agg(
        F.count("*").alias("n"), F.max("epoch").alias("most")).collect()}
    assert abs(sum(n for n, _ in got.values()) - 3000) <= 3
    assert got[None][0] in (199, 200) and got[None][1] == 2 and got["big"][0] < 2400
    assert mixing.mix(frame(spark, [None, ""])).isEmpty()


def test_main_text():
    page = ('<html><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use it</div><article><h1>A &amp; B</h1>'
            '<p>First <b>bo</b>ld\n text.<p>Second, longer text of the article.<script>x("</p>")</script></article>'
            '<section id="comments"><p>Nice article, thank you very much for it</p></section><footer>&copy; me')
    assert main_text.main_text(page) == "A & B First bold text. Second, longer text of the article."
    assert [main_text.main_text(p) for p in (None, "", "<", "plain")] == ["", "", "<", "plain"]


#: Made-up page parts: paragraphs, and a list of links that no name gives away.
FIRST, SECOND = ("".join(f"<p>{w} paragraph, long enough to be read as the text of an article.</p>" for w in words) for words in (("One", "Two"), ("Three", "Four", "Five")))
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Other page {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize("page", [
    "<body>{links}<div><section>{a}</section><section>{b}</section></div>{links}",
    "<body><div>{links}<h2></h2><div>{a}</div><div>{b}</div></div><div class='site-footer'>Imprint</div>",
    "<body><div class='content no-sidebar'>{a}{b}</div><div id='sidebar'>Latest news of all kinds</div>",
    "<body><div class='post with-comments'>{a}{b}</div><div class='comments'><p>I liked it</p></div>",
    "<body><div class='entry related'>{a}{b}</div>{links}", "<div class='related'>{a}{b}</div>"])
def test_pages_without_an_article_element_keep_all_sections(page):
    whole = " ".join(re.findall("<p>(.*?)</p>", FIRST + SECOND))
    assert main_text.main_text(page.format(a=FIRST, b=SECOND, links=LINKS)) == whole


def test_deep_pages_take_linear_time():
    assert main_text.main_text("<b>" * 50_000 + "text" + "<p>more</i>" * 50_000).startswith("text more more")


def test_mixture_without_a_size_keeps_every_document(spark):
    texts = [(i, "big" if i < 400 else "small" if i < 450 else None, "four words are here") for i in range(460)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    got = mixing.mix(docs, size=None, max_repeats=2.0).groupBy("doc_id", "source").count().toPandas()
    assert len(got) == 460
    assert (got[got.source == "big"]["count"] == 1).all() and got["count"].max() == 2
    assert 60 < got[got.source == "small"]["count"].sum() < 90
    assert 19 <= got[got.source.isna()]["count"].sum() <= 20

"""Jobs of the text operators over a folder of ``<table>.parquet``: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import exact_duplicates, main_text, mixing, near_duplicates, nearest, personal_data, pieces, quality, repeated_spans, url_filter

SITE_RULES = (
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return nearest.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def labelled_urls(urls: DataFrame) -> DataFrame:
    """The distinct URLs with label 1 where the host's name gives away an unwanted kind of site."""
    host, _ = url_filter.split_url(F.col("url"))
    return urls.filter("url is not null").select("url", url_filter.unwanted_site(host).cast("int").alias("label")).distinct()


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL: by the site rules, else by trees trained on sites of unwanted kinds."""
    pages = read(spark, root, "pages").select("page_id", "url")
    judged = url_filter.filter_urls(pages, labelled_urls(pages), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, ratios and the verdict of the quality rules for every document."""
    judged = quality.judge(read(spark, root, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"quality.{c}") for c in counts], "base_failed", "kept", "failed_rule")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.classify(read(spark, root, "documents"))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    judge = personal_data.train(docs)
    found = docs.select("doc_id", personal_data.find_both(F.col("text"), judge).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in personal_data.KINDS],
                        F.sha2(span_list(F.col("found.base")), 256).alias("base_sha256"), span_list(F.col("found.spans")).alias("spans"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    texts = read(spark, root, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What removing strings of 100 bytes that occur earlier leaves of every document."""
    kept = repeated_spans.remove_repeats(read(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, which decode to the same text."""
    encoded = pieces.encode(read(spark, root, "documents").select("doc_id", "text"), pieces.read_pieces())
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The flattest mixture of sources that repeats none more than twice, at the size of the corpus."""
    return mixing.mix(read(spark, root, "documents").select("doc_id", "source", "text"), max_repeats=2.0).select(
        "doc_id", "source", "epoch", "place")


def document_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents, equal but for white space, that every document belongs to."""
    return exact_duplicates.find_copies(read(spark, root, "documents"))

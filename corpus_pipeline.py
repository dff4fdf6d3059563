"""Documents to training pieces, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
it kept.  All but the last return the columns of ``documents``; :func:`run`
writes each result as Parquet and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import mixing, near_duplicates, personal_data, pieces, quality
from adlens.llm.jobs import read
from adlens.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).filter("kept").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies; a missing id comes last.

    Ids may be missing or repeated, so id and text together name a document.
    Rows equal in both are reduced to one.
    """
    named = docs.withColumn("document_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates.classify(named, "document_key").select("document_key", "class_id").distinct()
    first = (named.select("document_key", "doc_id").join(classes, "document_key").groupBy("class_id")
             .agg(F.min_by("document_key", F.struct(F.col("doc_id").isNull(), "doc_id", "document_key")).alias("document_key")))
    return named.join(first, "document_key", "left_semi").dropDuplicates(["document_key"]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the new text."""
    spans = personal_data.find(F.col("text"), personal_data.train(docs))
    clean = docs.withColumn("text", personal_data.redact(F.col("text"), spans))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, small sources repeated up to twice for flatter weights; a repeated document is a row for each epoch."""
    return mixing.mix(docs, size=None, max_repeats=2.0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode(docs.select("doc_id", "source", "text"), pieces.read_pieces())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

"""From raw documents to token ids: filter, clean, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder``
holds the Parquet tables that a stage needs besides the documents. Each result is
written to the shared folder and read again, so a lost executor costs at most one
stage. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import chunked_encoding, decontamination, near_duplicates, site_lines, toxicity
from tessera.llm.components import stored
from tessera.session import run_folder, table_path


def _key() -> Column:
    """The id of a document, or a number above all usual ids that its text alone decides."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected."""
    keys = rejected.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", _key()).join(keys, "_key", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model trained on the labelled ones takes for toxic."""
    model = toxicity.train_from_tables(docs, spark.read.parquet(table_path(folder, "labels")))
    return _without(docs, toxicity.toxicity_scores(spark, _keyed(docs), model).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that a source repeats on many documents, and count characters anew."""
    cleaned = site_lines.drop_site_lines(docs, "source", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Bands of ten rows let less than one pair in a thousand at exactly 80 % pass unseen.
    Documents without an id come last in a group; equal texts among them share a
    key, so one row of each goes on.
    """
    nameless = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    docs = docs.where(~nameless).unionByName(docs.where(nameless).dropDuplicates(["text"]))
    return _without(docs, near_duplicates.near_duplicates(spark, _keyed(docs), percent=80, rows=10).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return _without(docs, decontamination.benchmark_matches(
        spark, _keyed(docs), spark.read.parquet(table_path(folder, "benchmark"))))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chunked_encoding.encode_and_decode(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, out = spark.read.parquet(table_path(folder, "documents")), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{out}/{number}")
    return docs

"""Ready-made corpus jobs ``(spark, folder) -> DataFrame`` over a folder of Parquet tables.

Jobs that need a vocabulary file find it in the folder that the environment
variable ``TOKENIZER_DIR`` names, here and on the executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chunked_encoding,
    collocations,
    decontamination,
    near_duplicates,
    packing,
    repeated_passages,
    secret_findings,
    site_lines,
    token_counts,
    token_store,
    top_matches,
    toxicity,
    whitening,
)
from tessera.llm.components import stored
from tessera.session import run_folder, table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts.token_counts(_documents(spark, folder), _tokenizer("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = toxicity.train_from_tables(docs, labels.where(~held_out))
    scored = toxicity.toxicity_scores(spark, docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by a forest trained on findings labelled by their place."""
    docs = _documents(spark, folder)
    findings = stored(secret_findings.secret_candidates(docs), run_folder(spark, "secret-candidates"))
    labelled = findings.withColumn("label", secret_findings.assigned_to_secret_name())
    forest = secret_findings.train_from_findings(docs, labelled)
    return secret_findings.secret_findings(spark, docs, forest)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = chunked_encoding.encode_and_decode(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def pages_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Visible lines of every web page without those that its host repeats."""
    pages = spark.read.parquet(table_path(folder, "pages")).select(
        "page_id", "url", site_lines.host_of(F.col("url")).alias("host"), site_lines.html_lines(F.col("html")).alias("text"))
    # Stored once, since both the counts and the result read the extracted text.
    return site_lines.drop_site_lines(stored(pages, run_folder(spark, "page-text")), "host", "text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice."""
    parsed = repeated_passages.repeated_passages(spark, _documents(spark, folder))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to shard files and read them back by key."""
    docs, store = _documents(spark, folder), run_folder(spark, "token-store")
    token_store.write_token_store(spark, docs, _tokenizer("word_bpe_49k.json"), store, end_id=2)
    return token_store.stored_documents(spark, store, docs.select("doc_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the item and the edits."""
    return decontamination.benchmark_matches(
        spark, _documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select(
        "vec_id", top_matches.whole_numbers(F.col("embedding")).alias("vector"))
    return top_matches.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first four whitened principal components."""
    return whitening.whitened_embeddings(spark, spark.read.parquet(table_path(folder, "embeddings")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 token ids."""
    return packing.packed_documents(spark, _documents(spark, folder), _tokenizer("byte_bpe_50k.json"), end_id=0)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words of each language."""
    return collocations.collocations(spark, _documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies (85 % of five-word shingles) of every document."""
    return near_duplicates.near_duplicates(spark, _documents(spark, folder))

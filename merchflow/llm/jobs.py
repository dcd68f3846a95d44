"""The document operators applied to the tables under a folder.

Each job takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet`` per table. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    filter_audit,
    licenses,
    line_dedup,
    quality,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
    whitening,
)
from merchflow.llm.store import id_and_text
from merchflow.session import fresh_work_path
from merchflow.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def write_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = fresh_work_path(spark, "token-files")
    token_files.write_token_files(
        _read(spark, root, "documents"), path, _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), end_id
    )
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_read(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give checksums of both."""
    ranks = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encoded_documents(_read(spark, root, "documents"), ranks)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; one fold of five is held out from training."""
    documents = id_and_text(_read(spark, root, "documents"))
    labels = _read(spark, root, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_documents(documents, toxicity.train(documents, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return simhash.simhash_groups(_read(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality; one fold of three is held out from training."""
    documents = id_and_text(_read(spark, root, "documents"))
    labels = _read(spark, root, "labels").where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_documents(documents, quality.train(documents, labels))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.benchmark_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines that earlier text already has taken out."""
    return line_dedup.deduplicate_lines(_read(spark, root, "documents"))


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences that its text states."""
    return licenses.find_licenses(_read(spark, root, "documents"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the first 16 whitened directions."""
    return whitening.whiten(_read(spark, root, "embeddings"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes at each step of every order, for each language."""
    return filter_audit.filter_interactions(_read(spark, root, "documents"), _read(spark, root, "labels"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of words that earlier documents have in passages of 50 or more, and a checksum of the rest."""
    kept = substring_dedup.without_repeats(_read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""From raw documents to token ids: five stages, each a table that the next one reads.

toxicity        documents scored toxic go
line dedup      lines that earlier text already has go from the texts
near-dedup      one document of each group of near-duplicates stays
decontamination documents that hold a benchmark item go
encoding        each text as byte-level BPE ids, decoded again to prove them whole

A stage takes (spark, docs, root): the documents left by the stage before, and the folder whose tables
``labels`` and ``benchmark`` some stages need. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from merchflow.llm.store import id_and_text, stored
from merchflow.sources.tables import table_path

TOXIC_FROM = 0.5


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose doc_id isn't in ``ids``; those without a doc_id stay."""
    gone = stored(ids.select(F.col("doc_id").alias("_gone")).distinct(), name)
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scored below one half by a model learnt from the labelled ones."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(id_and_text(docs), labels)
    return docs.where(toxicity.toxicity(F.col("text"), spark, model) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that an earlier document or line has."""
    return line_dedup.deduplicate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group; four-word shingles, four differing bits."""
    groups = simhash.simhash_groups(docs, shingle_words=4, max_bits=4)
    return _without(docs, groups.where("doc_id != component_id"), "near-duplicates")


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return _without(docs, decontamination.benchmark_leaks(docs, benchmark), "leaked-documents")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens, ids and whether the ids decode to the text, for every document left."""
    coded = byte_bpe.encoded(F.col("text"), spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = F.col("c.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select("doc_id", "text", coded.alias("c")).select("doc_id", "c.n_tokens", "c.ids", whole.alias("whole"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

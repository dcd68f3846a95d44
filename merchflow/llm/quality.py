"""Document quality by a vote of nearest neighbours in a latent semantic space.

A document is a vector of term weights: pairs of neighbouring bytes, and how often its words, lines
and word endings repeat. A singular value decomposition of a bounded sample of labelled documents gives
the latent space. The sample's own vectors are broadcast; every document is compared with all of them,
block by block, and its nearest neighbours vote with weights that grow with their cosine similarity.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.store import id_and_text, stored

PAIR_TERMS = 2048
SHAPE_TERMS = 4
SHAPE_WEIGHT = 0.5
BLOCK = 256  # documents compared at once


def term_vector(text: str | None) -> np.ndarray:
    """Term weights of one text; all zero for an empty one."""
    raw = (text or "").encode()
    vector = np.zeros(PAIR_TERMS + SHAPE_TERMS, np.float32)
    if not raw:
        return vector
    pairs = np.zeros(PAIR_TERMS, np.int64)
    for at in range(0, len(raw), 1_000_000):
        codes = np.frombuffer(raw[at : at + 1_000_001], np.uint8).astype(np.uint32)
        mixed = (codes[:-1] * np.uint32(256) + codes[1:]) * np.uint32(2654435761)
        pairs += np.bincount(mixed >> np.uint32(32 - PAIR_TERMS.bit_length() + 1), minlength=PAIR_TERMS)
    vector[:PAIR_TERMS] = np.sqrt(pairs / max(1, len(raw) - 1))
    words, lines = raw.split(), raw.splitlines()
    if words:
        same_as_last = sum(a == b for a, b in zip(words, words[1:])) / len(words)
        vector[PAIR_TERMS:] = (
            np.sqrt(same_as_last),
            1 - len(set(words)) / len(words),
            1 - len(set(lines)) / len(lines),
            min(1.0, len(words) ** 0.5 / 50),
        )
        vector[PAIR_TERMS:] *= SHAPE_WEIGHT
    return vector


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """The projection into the latent space, and the labelled vectors in it."""

    projection: np.ndarray
    neighbours: np.ndarray
    labels: np.ndarray
    prior: float


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [term_vector(t.as_py()).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], names=["doc_id", "label", "vector"]
        )


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 4000, dimensions: int = 64) -> QualityModel:
    """Fit on ``labels`` (doc_id, label 0 or 1), with at most ``max_documents`` of them.

    They are chosen by a hash of their ids. Repeated labels of one document count once, as 1 if any is
    1. Without any labels every text scores one half.
    """
    once = labels.where(F.col("label").isNotNull()).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = stored(once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents), "quality-sample")
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(_vectors, "doc_id long, label int, vector binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["vector"])))
    width = PAIR_TERMS + SHAPE_TERMS
    terms = np.frombuffer(b"".join(bytes(r["vector"]) for r in rows), np.float32).reshape(-1, width)
    truth = np.array([r["label"] for r in rows], np.float32)
    if not len(rows):
        return QualityModel(np.zeros((width, 1), np.float32), np.zeros((0, 1), np.float32), truth, 0.5)
    rarity = np.log(1 + len(rows) / (1 + (terms > 0).sum(axis=0))).astype(np.float32)
    rarity[PAIR_TERMS:] = 1
    weighted = terms * rarity
    # a randomised range finder: the decomposition's size follows the dimensions, not the terms
    start = np.random.default_rng(0).standard_normal((len(rows), min(len(rows), dimensions + 16))).astype(np.float32)
    basis = weighted.T @ start
    for _ in range(4):
        basis = weighted.T @ (weighted @ np.linalg.qr(basis)[0])
    basis = np.linalg.qr(basis)[0]
    _, _, turned = np.linalg.svd(weighted @ basis, full_matrices=False)
    projection = (rarity[:, None] * (basis @ turned[:dimensions].T)).astype(np.float32)
    return QualityModel(projection, _unit(terms @ projection), truth, float(truth.mean()))


def vote(vectors: np.ndarray, model: QualityModel, voters: int = 25, sharpness: float = 30.0) -> np.ndarray:
    """Share of the nearest neighbours' weight that votes for label 1, for each row of term weights."""
    if not len(model.neighbours):
        return np.full(len(vectors), model.prior)
    cosine = _unit(vectors @ model.projection) @ model.neighbours.T
    voters = min(voters, cosine.shape[1])
    nearest = np.argpartition(-cosine, voters - 1, axis=1)[:, :voters]
    weight = np.exp(sharpness * (np.take_along_axis(cosine, nearest, axis=1) - 1)).astype(np.float64)
    share = (weight * model.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(np.where(vectors.any(axis=1), share, model.prior), 0, 1)


def quality(text: Column, spark: SparkSession, model: QualityModel) -> Column:
    """The quality score of each text, 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [
                vote(np.stack([term_vector(t.as_py()) for t in texts[at : at + BLOCK]]), shared.value)
                for at in range(0, len(texts), BLOCK)
            ]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return of(text)


def score_documents(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score, predicted (1 from a score of one half).

    Null and empty texts have no vector and score the share of label 1 in the sample. Repeated rows
    score alike.
    """
    plain = id_and_text(documents, id_col, text_col)
    scored = plain.select("doc_id", quality(F.col("text"), documents.sparkSession, model).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Exact deduplication: a tree merge of sorted digest runs.

Every document belongs to one leaf of a tree, chosen by a hash of its id. A leaf's run holds one
entry per distinct text, sorted by digest: the digest, the smallest identifier and the number of copies.
In each round ``fan_in`` neighbouring runs are exchanged and merged into one, keeping the smallest
identifier, until one run is left. Every run is spread over the cluster by digest, each part sorted. The result then goes back down
the same tree, so that no task ever holds more than ``fan_in`` entries of one text, or one leaf's
share of its copies, however often a text occurs.

Entries count as the same text only if SHA-256, byte length and a second hash all agree.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.store import id_and_text, stored

IDENTITY = ["text_sha256", "n_bytes", "second_hash"]


def normalised_text(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; everything else counts."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _merged_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal entries that follow one another; the first of them has the smallest identifier."""
    held = None  # the last entry, which the next batch may go on with
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        first = np.ones(rows.num_rows, bool)
        if len(first) > 1:
            first[1:] = functools.reduce(
                np.logical_or,
                (
                    pc.not_equal(rows[c].slice(1), rows[c].slice(0, len(first) - 1)).to_numpy()
                    for c in ("node", *IDENTITY)
                ),
            )
        at = np.flatnonzero(first)
        sizes = np.add.reduceat(rows["group_size"].to_numpy(), at)
        place = rows.schema.get_field_index("group_size")
        merged = rows.take(pa.array(at)).set_column(place, rows.schema.field(place), pa.array(sizes, pa.int64()))
        merged = merged.combine_chunks().to_batches()[0]
        yield merged.slice(0, len(at) - 1)
        held = merged.slice(len(at) - 1)
    if held is not None:
        yield held


def _merged(runs: DataFrame, node: Column) -> DataFrame:
    """Exchange the runs of each node's children and merge them into one sorted run."""
    together = (
        runs.withColumn("node", node)
        .repartition("node", *IDENTITY)
        .sortWithinPartitions("node", *IDENTITY, F.asc_nulls_last("keep_id"))
    )
    return together.mapInArrow(_merged_neighbours, together.schema)


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16, rounds: int = 2
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``kept`` marks the row with the smallest id of each group of equal texts. A null text equals an
    empty one. Rows repeated with the same smallest id are all marked kept. A row with a null id
    never stays unless its whole group has none; keep_id is then null and kept is false. An empty
    table gives an empty result.
    """
    text = normalised_text(F.col("text"))
    leaves = fan_in**rounds
    digests = stored(
        id_and_text(documents, id_col, text_col)
        .select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            F.pmod(F.xxhash64("doc_id"), F.lit(leaves)).alias("node"),
            F.sha2("text", 256).alias("text_sha256"),
            F.octet_length("text").alias("n_bytes"),
            F.xxhash64("text").alias("second_hash"),
        ),
        "text-digests",
    )
    runs = digests.groupBy("node", *IDENTITY).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    levels = [stored(runs.sortWithinPartitions("node", *IDENTITY), "digest-runs")]
    for _ in range(rounds):
        levels.append(stored(_merged(levels[-1], F.floor(F.col("node") / fan_in)), "digest-runs"))

    answer = levels.pop()
    while levels:
        below = levels.pop().select("node", *IDENTITY, F.floor(F.col("node") / fan_in).alias("above"))
        answer = (
            below.join(answer.withColumnRenamed("node", "above"), ["above", *IDENTITY])
            .select("node", *IDENTITY, "keep_id", "group_size")
        )
    return digests.join(answer, ["node", *IDENTITY]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )

"""SimHash near-duplicates, linked through the anchors of a covering code.

A fingerprint takes the majority of each bit over the hashes of a document's word shingles. Two
fingerprints that differ in at most ``max_bits`` bits differ in at most one bit in one of
``max_bits // 2 + 1`` blocks. In each block the code words of a Hamming code (radius 1) with the
remaining bits kept are the anchors: a fingerprint is at home at its nearest anchor, and visits all
anchors within the covering radius plus that one bit. So every linked pair meets at the home of
either, and only those pairs are compared.

Documents with one fingerprint are collapsed first, and an anchor's links leave their task as a
spanning forest, so that large groups of copies give few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.llm.components import connected_components
from merchflow.llm.store import id_and_text, stored

CODE_BITS = 15  # length of the Hamming code whose words are anchors


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())),
        np.uint64,
        len(words) - span,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at : at + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """doc_id and its fingerprint as a signed long."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.array(values.view(np.int64))

    return id_and_text(documents, id_col, text_col).select("doc_id", of("text").alias("fingerprint"))


def _nearest_words() -> np.ndarray:
    """The nearest word of the Hamming code for each value of CODE_BITS bits."""
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(syndrome, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def blocks(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each block; at most one differing bit falls into one of them."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def anchors(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, home) of all anchors that each fingerprint lives at or visits."""
    near = _nearest_words().astype(np.uint64)
    low = np.uint64((1 << CODE_BITS) - 1)
    rows, keys, homes = [], [], []
    everyone = np.arange(len(values))
    for number, (first, width) in enumerate(blocks(max_bits)):
        part = values >> np.uint64(first)
        if width < 64:
            part = part & np.uint64((1 << width) - 1)
        flips = np.array([0, *(1 << b for b in range(width))] if max_bits else [0], np.uint64)
        seen = part[:, None] ^ flips[None, :]
        word = (seen & ~low) | near[(seen & low).astype(np.int64)]
        rows.append(everyone)
        keys.append(_key(word[:, 0], number))
        homes.append(np.ones(len(values), bool))
        word.sort(axis=1)
        first_seen = np.ones(word.shape, bool)
        first_seen[:, 1:] = word[:, 1:] != word[:, :-1]
        at, _ = np.nonzero(first_seen)
        rows.append(at)
        keys.append(_key(word[first_seen], number))
        homes.append(np.zeros(len(at), bool))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _key(word: np.ndarray, number: int) -> np.ndarray:
    """An anchor as one signed long; the block number goes into the top bits of narrow blocks."""
    return (word ^ np.uint64(number << 58)).view(np.int64)


def _visits(max_bits: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, value = (np.asarray(batch.column(c)) for c in ("node", "fingerprint"))
            for at in range(0, len(node), 20_000):
                n, v = node[at : at + 20_000], value[at : at + 20_000]
                row, key, home = anchors(v.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(home), pa.array(n[row]), pa.array(v[row])],
                    names=["anchor", "home", "node", "fingerprint"],
                )

    return emit


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its component) for the nodes of the pairs (a, b)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        open_ = low != high
        if not open_.any():
            break
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _compared(cell: np.ndarray, home: np.ndarray, node: np.ndarray, value: np.ndarray, max_bits: int):
    """Links found between the homes and the visitors of each cell; rows are sorted by cell, homes first."""
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    ends = np.concatenate((starts[1:], [len(cell)]))
    n_home = np.add.reduceat(home.astype(np.int64), starts)
    of = np.repeat(np.arange(len(starts)), n_home)
    at_home = np.flatnonzero(home)
    first, count = (starts + n_home)[of], (ends - starts - n_home)[of]
    found_a, found_b, held, step = [], [], 0, 0
    live = np.flatnonzero(count > 0)
    while len(live):
        i, j = at_home[live], first[live] + step
        near = (np.bitwise_count(value[i] ^ value[j]) <= max_bits) & (node[i] != node[j])
        if near.any():
            found_a.append(node[i[near]])
            found_b.append(node[j[near]])
            held += int(near.sum())
            if held > 1_000_000:
                a, b = spanning_links(np.concatenate(found_a), np.concatenate(found_b))
                found_a, found_b, held = [a], [b], len(a)
        step += 1
        live = live[count[live] > step]
    if not found_a:
        return node[:0], node[:0]
    return spanning_links(np.concatenate(found_a), np.concatenate(found_b))


def _links(max_bits: int):
    names = ("cell", "home", "node", "fingerprint")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [np.asarray(batch.column(c)) if c != "home" else batch.column(c).to_numpy(zero_copy_only=False) for c in names]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if not len(held[0]) or held[0][0] == held[0][-1]:
                continue
            whole = int(np.searchsorted(held[0], held[0][-1]))  # the last cell may go on in the next batch
            yield links_of([x[:whole] for x in held])
            held = [x[whole:] for x in held]
        if held is not None and len(held[0]):
            yield links_of(held)

    def links_of(rows: list[np.ndarray]) -> pa.RecordBatch:
        cell, home, node, value = rows
        a, b = _compared(cell, home, node, value.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return emit


def fingerprint_links(nodes: DataFrame, max_bits: int = 4, tile_rows: int = 8192) -> DataFrame:
    """Links (a, b) that connect all ``node`` values whose ``fingerprint`` differ in few bits.

    An anchor with more than ``tile_rows`` visitors is cut into a grid of tiles, each compared in a
    task of its own: homes go to one row of the grid, visitors to one column.
    """
    visits = stored(nodes.mapInArrow(_visits(max_bits), "anchor long, home boolean, node long, fingerprint long"), "anchors")
    crowded = stored(
        visits.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > tile_rows)
        .select("anchor", F.ceil(F.col("n") / tile_rows).cast("int").alias("side")),
        "crowded-anchors",
    )
    side = F.coalesce("side", F.lit(1))
    own = F.pmod(F.xxhash64("node"), side).cast("int")
    other = F.explode(F.sequence(F.lit(0), side - 1))
    tiled = (
        visits.join(crowded, "anchor", "left")
        .select("anchor", "home", "node", "fingerprint", own.alias("own"), other.alias("other"))
        .select(
            F.xxhash64(
                "anchor", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")),
                F.when(F.col("home"), F.col("other")).otherwise(F.col("own")),
            ).alias("cell"),
            "home", "node", "fingerprint",
        )
    )
    by_cell = tiled.repartition("cell").sortWithinPartitions("cell", F.desc("home"))
    return by_cell.mapInArrow(_links(max_bits), "a long, b long")


def simhash_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id.

    Documents link if their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest doc_id reachable. Null and blank texts have fingerprint zero and link like any other.
    Rows repeated with one doc_id are one document. A row with a null id takes its group's
    component_id and is never the smallest; an empty table gives an empty result.
    """
    marked = stored(fingerprints(documents, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    known = nodes.where(F.col("node").isNotNull())
    parts = connected_components(fingerprint_links(known, max_bits))
    groups = stored(
        nodes.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )

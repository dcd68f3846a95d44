"""Repeated passages: words that a document shares with an earlier one in a row of fifty or more.

Every window of ``window`` words is an edge of a De Bruijn graph, from its first words to its last. To
compare edges, not documents, and few of them:

1. Each document cuts its edges into paths: consecutive edges with the same anchor, the smallest hash
   of a shorter run of words in the window. Equal edges have equal anchors wherever they stand.
2. Equal paths are counted together and keep their source coordinates: the smallest document that has
   the path, and its place there. An anchor with one path doesn't branch, and its edges stay together.
3. Where an anchor has several paths, the graph may branch inside them. Only these are taken apart into
   single edges, in their source documents, and each edge finds its own source.
4. Paths and edges are joined with their sources, and what follows one another both here and at the
   source is compacted into one long span.

A match needs both 64-bit hashes of the words at the source coordinates and of those in the document.
The work grows with the number of words, and a passage's copies are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchflow.llm.store import probably_in, stored, surely_not_in

PATH = ["anchor", "path", "check", "windows"]
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, so that they have an inverse modulo 2 ** 64
LAST_ID = 2**63 - 1  # stands for a null id


class _WordHashes(dict):
    """Word -> 64-bit hash, computed once for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class _Powers:
    """Powers of an odd base modulo 2 ** 64, as far as they have been needed."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def __getitem__(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(2 * n, self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RunHasher:
    """Hashes of any runs of words in a document, from sums over its words."""

    def __init__(self) -> None:
        self.words = _WordHashes()
        self.powers = [(_Powers(b), _Powers(pow(b, -1, 2**64))) for b in BASES]

    def read(self, text: bytes) -> int:
        """Take a document; returns its number of words, which ASCII white space sets apart."""
        words = text.split()
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        self.sums = []
        for (up, _), values in zip(self.powers, (hashes, _mixed(hashes)), strict=True):
            sums = np.zeros(len(words) + 1, dtype=np.uint64)
            np.cumsum(values * up[len(words)], out=sums[1:])
            self.sums.append(sums)
        return len(words)

    def hashes(self, which: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of words ``starts[i]`` to ``ends[i]``, exclusive, for each i."""
        sums, down = self.sums[which], self.powers[which][1][len(self.sums[which])]
        return _mixed((sums[ends] - sums[starts]) * down[starts])


def _smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _cut(hasher: RunHasher, n_words: int, window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """``start, anchor, path, check, windows`` of a document's paths."""
    firsts = np.arange(n_words - anchor_words + 1)
    anchors = _smallest_of(hasher.hashes(0, firsts, firsts + anchor_words), window - anchor_words + 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    ends = np.append(starts[1:], len(anchors))
    last_words = ends + window - 1
    return starts, anchors[starts], hasher.hashes(0, starts, last_words), hasher.hashes(1, starts, last_words), ends - starts


def _rows(batches: Iterator[pa.RecordBatch], of: Callable[..., tuple[np.ndarray, ...] | None], names: list[str]) -> Iterator[pa.RecordBatch]:
    """For each input row (id, text_id, text, ...), the rows that ``of`` gives as arrays, with both ids before them."""
    for batch in batches:
        found, which, size = [], [], 0
        for i in range(batch.num_rows):
            part = of(*[column[i].as_py() for column in batch.columns[2:]])
            if part is not None:
                found.append(part)
                which.append(np.full(len(part[0]), i))
                size += len(part[0])
            if found and (size > 100_000 or i == batch.num_rows - 1):
                taken = pa.array(np.concatenate(which))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(1).take(taken)]
                    + [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32)) for c in columns],
                    names=["id", "text_id", *names],
                )
                found, which, size = [], [], 0


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_id, text``: rows that share an id are told apart by their texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("text_id"), text.cast("binary").alias("text")
    )


def _paths(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()

        def of(text: bytes):
            n_words = hasher.read(text)
            return _cut(hasher, n_words, window, anchor_words) if n_words >= window else None

        return _rows(batches, of, ["start", *PATH])

    return texts.mapInArrow(cut, "id long, text_id long, start int, anchor long, path long, check long, windows int")


def _edges(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Each single edge of ``paths``, a table of ``id, text_id, start, windows``."""

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()

        def of(text: bytes, paths: list[dict]):
            hasher.read(text)
            starts = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in paths])
            return starts, hasher.hashes(0, starts, starts + window), hasher.hashes(1, starts, starts + window)

        return _rows(batches, of, ["start", "edge", "check"])

    wanted = paths.groupBy("id", "text_id").agg(F.collect_list(F.struct("start", "windows")).alias("paths"))
    with_paths = probably_in(texts, "id", wanted.select("id")).join(wanted, ["id", "text_id"])
    return with_paths.dropDuplicates(["id", "text_id"]).mapInArrow(
        take_apart, "id long, text_id long, start int, edge long, check long"
    )


def _with_source(rows: DataFrame, key: list[str]) -> DataFrame:
    """For each key, its smallest place as ``source, source_start`` and its largest id as ``last``."""
    return (
        rows.groupBy(*key)
        .agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("last"))
        .select(*key, F.col("first.id").alias("source"), F.col("first.start").alias("source_start"), "last")
    )


def _compacted(spans: DataFrame, window: int) -> DataFrame:
    """Spans that go on both in the document and at the source become one."""
    line = ["id", "text_id", "source", F.col("start") - F.col("source_start")]
    order = Window.partitionBy(*line).orderBy("start")
    reach = F.max(F.col("start") + F.col("windows")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("start") <= reach, 0).otherwise(1))
    numbered = opened.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*line[:3], line[3].alias("line"), "span").agg(
        F.min("start").alias("start"),
        F.min("source_start").alias("source_start"),
        (F.max(F.col("start") + F.col("windows")) - F.min("start") + window - 1).alias("n_words"),
    ).select("id", "text_id", "start", "n_words", "source", "source_start")


def _repeated(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    pieces = stored(_paths(texts, window, anchor_words), "paths")
    paths = stored(_with_source(pieces, PATH), "distinct-paths")
    anchors = paths.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("paths"), F.min("source").alias("source"), F.max("last").alias("last")
    )
    branching = anchors.where("paths > 1 and last > source").select("anchor", F.lit(True).alias("branches"))
    sources = stored(
        paths.join(branching, "anchor", "left")
        .where("branches or last > source")
        .select(*PATH, "source", "source_start", F.coalesce("branches", F.lit(False)).alias("branches")),
        "path-sources",
    )
    placed = stored(probably_in(pieces, "path", sources.select("path")).join(sources, PATH), "placed-paths")
    copied = placed.where("id > source").select("id", "text_id", "start", "windows", "source", "source_start")

    edges = stored(_edges(texts, placed.where("id = source and branches"), window), "edges")
    edge_sources = _with_source(edges, ["edge", "check"]).where("last > source").drop("last")
    single = edges.join(edge_sources, ["edge", "check"]).where("id > source")
    return stored(_compacted(copied.unionByName(single.select(
        "id", "text_id", "start", F.lit(1).alias("windows"), "source", "source_start")), window), "repeated-spans")


def repeated_spans(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, anchor_words: int = 20
) -> DataFrame:
    """``doc_id, start, n_words, source_id, source_start``: runs of words that a smaller doc_id has too.

    Places count words from 0. A span is as long as document and source agree, at least ``window`` words;
    spans with different sources may overlap. A null id comes after all others and is given as null.
    """
    spans = _repeated(_texts(documents, id_col, text_col), window, anchor_words)
    return spans.select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "start", "n_words", F.col("source").alias("source_id"), "source_start"
    ).distinct()


def without_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, anchor_words: int = 20
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``text``, the words that stay set apart by spaces.

    A word goes if a window of ``window`` words around it also stands in a document with a smaller id;
    what repeats within one document stays. All windows are judged on the input. Null and empty texts
    have no words. A document with a null id loses what any document with an id has. Rows that share an
    id never take words from each other; an empty table gives an empty result.
    """
    texts = _texts(documents, id_col, text_col)
    spans = _repeated(texts, window, anchor_words)
    gone = spans.groupBy("id", "text_id").agg(F.collect_list(F.struct("start", "n_words")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_py().split()
                n_words.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    for span in spans.as_py():
                        edges[span["start"]] += 1
                        edges[span["start"] + span["n_words"]] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "text"],
            )

    ids = gone.select("id")
    touched = probably_in(texts, "id", ids).join(gone, ["id", "text_id"], "left").select("id", "text", "spans")
    whole = surely_not_in(texts, "id", ids).select("id", "text", F.lit(None).cast(touched.schema["spans"].dataType).alias("spans"))
    kept = touched.unionByName(whole).mapInArrow(keep, "id long, n_words long, n_removed long, text string")
    return kept.select(F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "n_words", "n_removed", "text")

"""Token files: documents' token ids as separately compressed frames with one shared dictionary.

A token file is a folder of Parquet parts, so that any file system Spark writes to can hold it and a
lost task leaves no broken file. Each row is a block of consecutive documents in ascending id order:

    part, first_token   the writing task, and the number of tokens before the block in its part
    doc_ids             the block's documents
    n_tokens, ends      tokens of each, and where its frame ends in ``frames``
    frames              one Zstandard frame per document: its ids as little-endian unsigned integers
    dictionary_sha256   the dictionary that the frames need

``<folder>/dictionary`` holds the dictionary itself, trained on the id arrays of a bounded sample. A
short document is read by its block's index, its own frame and the dictionary, without its neighbours.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from merchflow.llm.pretokens import distinct_pieces, ids_per_text, split_texts
from merchflow.llm.store import id_and_text, text_slices

BLOCKS = (
    "part int, first_token long, doc_ids array<long>, n_tokens array<long>, ends array<long>, "
    "frames binary, dictionary_sha256 string"
)
SAMPLE_IDS = 8192  # ids that one document gives to the dictionary's training at most


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


class PieceEncoder:
    """Encodes whole texts through their distinct pieces.

    The last ``keep`` to ``2 * keep`` pieces in use are remembered, in two generations.
    """

    def __init__(self, definition: str, keep: int = 500_000):
        self.tokenizer, self.keep, self.known, self.older = _tokenizer(definition), keep, {}, {}

    def _learn(self, pieces: list[bytes]) -> None:
        if len(self.known) > self.keep:
            self.known, self.older = {}, self.known
        new = []
        for piece in pieces:
            if piece not in self.known:
                ids = self.older.get(piece)
                if ids is None:
                    new.append(piece)
                else:
                    self.known[piece] = ids
        for piece, coded in zip(new, self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            self.known[piece] = array("I", coded.ids).tobytes()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the end of each text's ids."""
        pieces = split_texts(texts)
        distinct, at = distinct_pieces(pieces)
        self._learn(distinct)
        found = [self.known[p] for p in distinct]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64))) // 4
        return ids_per_text(pieces, np.frombuffer(b"".join(found), np.uint32), offsets, at)


def _with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:] or bytes(8)


def train_dictionary(documents: DataFrame, definition: str, sample_documents: int = 1000, size: int = 65536) -> bytes:
    """Train on the id arrays of ``sample_documents`` documents, chosen by a hash of their ids."""
    chosen = [r[0] for r in documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents).collect()]
    dtype = _vocabulary_dtype(definition)

    def serialised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = PieceEncoder(definition)
        for batch in batches:
            out = []
            for texts in text_slices(x.as_py() for x in batch.column("text")):
                ids, ends = encode(texts)
                starts = np.concatenate(([0], ends[:-1]))
                out += [ids[a : min(b, a + SAMPLE_IDS)].astype(dtype).tobytes() for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["ids"])

    rows = documents.where(F.col("doc_id").isin(chosen)).limit(2 * sample_documents).mapInArrow(serialised, "ids binary")
    return _dictionary(sorted(bytes(r[0]) for r in rows.collect()), size)


def _vocabulary_dtype(definition: str) -> np.dtype:
    """The narrowest unsigned integer that holds every id."""
    return np.dtype("<u2" if _tokenizer(definition).get_vocab_size() <= 65536 else "<u4")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    level: int = 3,
    block_tokens: int = 500_000,
) -> None:
    """Encode every document, append ``end_id`` and write the ids in ascending doc_id order.

    Rows with one doc_id are ordered by their text; a null doc_id comes first; a null text is empty
    and leaves only the end id. An empty table gives a folder without blocks.
    """
    spark = documents.sparkSession
    plain = id_and_text(documents, id_col, text_col)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    dtype = _vocabulary_dtype(definition)
    dictionary = train_dictionary(plain, definition)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary, dtype.str)], "sha256 string, data binary, id_type string").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        encode = PieceEncoder(definition)
        press = zstandard.ZstdCompressor(level=level, dict_data=_as_dictionary(dictionary))
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, at = batch.column("doc_id").to_pylist(), 0
            for texts in text_slices((x.as_py() for x in batch.column("text")), 2 * block_tokens):
                ids, ends = _with_end(*encode(texts), end_id)
                ids, starts = ids.astype(dtype), np.concatenate(([0], ends[:-1]))
                frames = [press.compress(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                row = {
                    "part": part, "first_token": before, "doc_ids": doc_ids[at : at + len(texts)],
                    "n_tokens": (ends - starts).tolist(), "ends": np.cumsum([len(x) for x in frames]).tolist(),
                    "frames": b"".join(frames), "dictionary_sha256": name,
                }
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)
                before, at = before + len(ids), at + len(texts)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = plain.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary()),
        ("dictionary_sha256", pa.string()),
    ]
)


def _as_dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_ids``, only blocks that hold one of
    them are read, and only their frames are decompressed. A block written with another dictionary
    than the folder's is an error.
    """
    name, data, id_type = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((name, bytes(data), id_type))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(
        F.min(F.element_at("doc_ids", 1)).alias("lowest"), F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")
    )
    earlier = Window.orderBy(F.asc_nulls_first("lowest"), "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))  # a row per part
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in doc_ids])))
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data, id_type = shared.value
        open_frame = zstandard.ZstdDecompressor(dict_data=_as_dictionary(data))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != name:
                    raise ValueError(f"block needs dictionary {row['dictionary_sha256']}, the folder has {name}")
                start, at, out = row["part_start"] + row["first_token"], 0, []
                for doc_id, n, end in zip(row["doc_ids"], row["n_tokens"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(open_frame.decompress(row["frames"][at:end]), id_type)
                        out.append((doc_id, start, n, ids.astype("<u4").tobytes()))
                    start, at = start + n, end
                columns = list(zip(*out)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(F.broadcast(offsets), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")

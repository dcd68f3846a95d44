"""Byte-level BPE encoding and decoding with padded matrices.

The distinct pieces of a batch are put into buckets of similar byte length. A bucket is a matrix of
token ids, one piece a row, padded at its end. In each round every row merges its leftmost pair of
lowest rank, all rows at once; rows without a pair left are taken out. Ranks of pairs come from a
hash table in arrays.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.pretokens import distinct_pieces, gathered, ids_per_text, split_texts
from merchflow.llm.store import id_and_text, text_slices

NO_PAIR = np.int64(1 << 40)
MATRIX_CELLS = 2_000_000
LONG_PIECE = 2_000  # bytes from which a piece is a matrix of its own


class PairRanks:
    """Rank of a pair of token ids, by open addressing with linear probing."""

    def __init__(self, pairs: dict[int, int]):
        bits = max(4, (3 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int64)
        key, rank = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = key[free]  # of several keys for one slot, one stays
            won = self.keys[slot] == key
            self.ranks[slot[won]] = rank[won]
            key, rank, slot = key[~won], rank[~won], (slot[~won] + 1) & self.mask

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; NO_PAIR where they don't merge (negative ids are padding)."""
        out = np.full(len(left), NO_PAIR, np.int64)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        key = left[open_] << 32 | right[open_]
        slot = self._slot(key)
        while len(open_):
            found = self.keys[slot]
            hit = found == key
            out[open_[hit]] = self.ranks[slot[hit]]
            on = ~hit & (found != -1)
            open_, key, slot = open_[on], key[on], (slot[on] + 1) & self.mask
        return out


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.ids = vocabulary
        self.byte_ids = np.array([vocabulary[bytes([b])] for b in range(256)], np.int64)
        self.pairs = PairRanks(
            {
                left << 32 | right: rank
                for token, rank in vocabulary.items()
                for cut in range(1, len(token))
                if (left := vocabulary.get(token[:cut])) is not None
                and (right := vocabulary.get(token[cut:])) is not None
            }
        )
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, rank in vocabulary.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_at = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and where each piece's ids begin and end among them."""
        whole = np.fromiter((self.ids.get(p, -1) for p in pieces), np.int64, len(pieces))
        counts = np.ones(len(pieces), np.int64)
        rest = np.flatnonzero(whole < 0)
        sizes = np.array([len(pieces[i]) for i in rest], np.int64)
        rest, sizes = rest[order := np.argsort(sizes, kind="stable")], sizes[order]
        made, at = [], 0
        while at < len(rest):
            # a bucket of rows up to an eighth longer than its shortest, as many as fit the matrix
            if sizes[at] >= LONG_PIECE:
                end = at + 1
                rows = self._merge_long(pieces[rest[at]])
            else:
                end = int(np.searchsorted(sizes, sizes[at] + sizes[at] // 8, side="right"))
                end = min(end, at + max(1, int(MATRIX_CELLS // sizes[end - 1])))
                rows = self._merge([pieces[i] for i in rest[at:end]])
            kept = rows >= 0
            counts[rest[at:end]] = kept.sum(axis=1)
            made.append((rest[at:end], rows, kept))
            at = end
        offsets = np.concatenate(([0], np.cumsum(counts)))
        ids = np.empty(int(offsets[-1]), np.int64)
        single = whole >= 0
        ids[offsets[:-1][single]] = whole[single]
        for which, rows, kept in made:
            row, column = np.nonzero(kept)
            ids[offsets[which[row]] + column] = rows[row, column]
        return ids, offsets

    def _merge(self, pieces: list[bytes]) -> np.ndarray:
        width = max(map(len, pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(len(pieces), width)
        sizes = np.array([len(p) for p in pieces])
        tokens = np.where(np.arange(width) < sizes[:, None], self.byte_ids[raw], -1)
        done = np.full(tokens.shape, -1, np.int64)
        row = np.arange(len(pieces))
        ranks = self.pairs.of(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(pieces), width - 1)
        while len(row):
            here = np.arange(len(row))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            best = ranks[here, at] if ranks.shape[1] else np.full(len(row), NO_PAIR)
            on = best < NO_PAIR
            if not on.all():
                done[row[~on], : tokens.shape[1]] = tokens[~on]
                row, tokens, ranks, at, best = row[on], tokens[on], ranks[on], at[on], best[on]
                here = here[: len(row)]
            if not len(row):
                break
            tokens[here, at] = best
            columns = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for side in (at - 1, at):  # the merged token has new neighbours
                ok = np.flatnonzero((side >= 0) & (side < tokens.shape[1] - 1))
                ranks[ok, side[ok]] = self.pairs.of(tokens[ok, side[ok]], tokens[ok, side[ok] + 1])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of one long piece, as a matrix of one row.

        A round merges all pairs of the lowest rank, from left to right, instead of the leftmost only. That is
        the same unless a merged token and a neighbour make a pair of lower rank, which must then go first; such
        a round merges the leftmost pair alone.
        """
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.of(tokens[:-1], tokens[1:])
        while len(ranks) and (best := ranks.min()) < NO_PAIR:
            at = np.flatnonzero(ranks == best)
            # of pairs that overlap, every second one of each row of them merges
            begins = np.concatenate(([True], np.diff(at) > 1))
            nth = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
            at = at[nth % 2 == 0]
            if len(at) > 1:
                after = at[at + 2 < len(tokens)]
                before = at[at > 0]
                left = np.where(np.isin(before - 2, at, assume_unique=True), best, tokens[before - 1])
                lower = self.pairs.of(np.full(len(after), best), tokens[after + 2]).min(initial=NO_PAIR)
                if min(lower, self.pairs.of(left, np.full(len(before), best)).min(initial=NO_PAIR)) < best:
                    at = at[:1]
            tokens[at] = best
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            tokens = tokens[kept]
            ranks = ranks[kept[1:]]
            here = at - np.arange(len(at))  # where the merged tokens are now
            for side in (here - 1, here):
                side = side[(side >= 0) & (side < len(tokens) - 1)]
                ranks[side] = self.pairs.of(tokens[side], tokens[side + 1])
        return tokens[None, :]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the end of each text's ids."""
        pieces = split_texts(texts)
        distinct, at = distinct_pieces(pieces)
        return ids_per_text(pieces, *self.encode_pieces(distinct), at)

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.token_bytes, self.token_at, ids).tobytes()


@functools.lru_cache(maxsize=2)
def _from_lines(lines: bytes) -> ByteBpe:
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines.splitlines() if x)})


def load(path: str) -> ByteBpe:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return _from_lines(f.read())


def vocabulary_file(spark: SparkSession, path: str):
    """The rank file's bytes as a broadcast variable; its size is that of the vocabulary."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


CODED = "ids binary, n_tokens long, decoded binary"


def encoded(text: Column, spark: SparkSession, ranks_path: str) -> Column:
    """A struct for each text: ids (little-endian unsigned 32-bit), n_tokens, and the decoded bytes."""
    lines = vocabulary_file(spark, ranks_path)

    @F.arrow_udf(CODED)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _from_lines(lines.value)
        for batch in batches:
            raw, counts, back = [], [], []
            for texts in text_slices(x.as_py() for x in batch):
                ids, ends = bpe.encode(texts)
                for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
                    raw.append(ids[a:b].astype("<u4").tobytes())
                    counts.append(b - a)
                    back.append(bpe.decode(np.frombuffer(raw[-1], "<u4").astype(np.int64)))
            yield pa.StructArray.from_arrays(
                [pa.array(raw, pa.binary()), pa.array(counts, pa.int64()), pa.array(back, pa.binary())],
                names=["ids", "n_tokens", "decoded"],
            )

    return of(text)


def encoded_documents(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, ids, n_tokens, decoded.

    A null or empty text has no ids and decodes to no bytes. Repeated rows are encoded each; an empty
    table gives an empty result.
    """
    plain = id_and_text(documents, id_col, text_col)
    return plain.select("doc_id", encoded(F.col("text"), documents.sparkSession, ranks_path).alias("c")).select("doc_id", "c.*")

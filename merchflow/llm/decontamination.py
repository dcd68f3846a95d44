"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, units and names become typed placeholders, so that a question asked again with other values
keeps its template. Windows of ``window`` template tokens are hash-joined between documents and
benchmark items. Windows that agree at one offset are then checked together: each placeholder value of
the item must always meet the same value in the document.

Texts are read in three ways, and a match in any of them counts: as templates in which a capitalised word
is a name unless it begins a sentence, as templates in which it always is, and as plain words. The last
finds verbatim copies wherever they stand and however many values they hold.

Windows made mostly of placeholders fit too many texts, so they don't count. An item that has no others, such
as a sum to compute, is matched as a whole instead, with its signs: every window of it must recur in place.

Documents are not shuffled whole. A fixed-size bitmap of the benchmark's windows goes to every task and
only windows that pass it enter the join, which decides exactly, however large the benchmark is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.llm.store import id_and_text, stored, text_slices

CAPITAL, ENDS_SENTENCE, VALUE, NO_WORD = 1, 2, 4, 8  # flags in the low bits of a token's hash
FLAGS = 15
BITMAP_BITS = 24  # a bitmap of two megabytes
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
    "kilometre kilometres kilometer kilometers mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds "
    "ounce ounces ml cl l litre litres liter liters gallon gallons s sec min h hr hrs second seconds minute "
    "minutes hour hours day days week weeks month months year years usd eur gbp dollar dollars euro euros cent "
    "cents percent mph kmh km/h degrees celsius fahrenheit".split()
)
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|°|[A-Za-z]{1,3})?")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def _hash(name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode()) & ~FLAGS


NAME = _hash("<name>")
INNER_NAMES, ALL_NAMES, PLAIN, WITH_SIGNS = range(4)  # the ways to read a text


class PlainHashes(dict):
    """The hash of each raw token as a plain word."""

    def __missing__(self, raw: str) -> int:
        self[raw] = value = _hash(EDGES.sub("", raw).lower())
        return value


class TokenHashes(dict):
    """The template hash and flags of each raw token, found once."""

    def __missing__(self, raw: str) -> int:
        core = EDGES.sub("", raw)
        ends = ENDS_SENTENCE if raw.rstrip("\"')]}»”’")[-1:] in (".", "!", "?", ":") else 0
        if not core:
            value = _hash(raw) | NO_WORD
        elif NUMBER.fullmatch(core):
            value = _hash("<number>") | VALUE | ends
        elif core.lower() in UNITS:
            value = _hash("<unit>") | VALUE | ends
        else:
            value = _hash(core.lower()) | ends | (CAPITAL if core[0].isupper() and not core.isupper() else 0)
        self[raw] = value
        return value


def template_windows(
    texts: list[str], known: TokenHashes, plain: PlainHashes, window: int, whole_short: bool, signs: bool = False
):
    """For each way to read: windows of all texts (text number, first token, size, hash), then each token's
    place, value mark and raw token.

    With ``whole_short`` a text of fewer tokens than ``window`` is one window of its own length.
    Windows of templates need at least half their tokens to be plain words. With ``signs`` the only way to
    read is WITH_SIGNS, where tokens without letters or digits count and one plain word is enough.
    """
    raw, firsts, sizes = [], [], []
    for text in texts:
        before = len(raw)
        for line in text.split("\n"):
            firsts.append(len(raw))
            raw += line.split()
        sizes.append(len(raw) - before)
    value = np.fromiter(map(known.__getitem__, raw), np.uint64, len(raw))
    starts = np.zeros(len(raw) + 1, bool)
    starts[firsts] = True
    word = np.arange(len(value)) if signs else np.flatnonzero((value & np.uint64(NO_WORD)) == 0)
    text_of = np.repeat(np.arange(len(texts)), sizes)[word]
    # a line start counts for the first word at or after it
    line_of = np.cumsum(starts[:-1])[word]
    value = value[word]
    first = np.ones(len(value), bool)
    first[1:] = (line_of[1:] != line_of[:-1]) | ((value[:-1] & np.uint64(ENDS_SENTENCE)) != 0)
    capital = (value & np.uint64(CAPITAL)) != 0
    valued = (value & np.uint64(VALUE)) != 0
    bare = value & ~np.uint64(FLAGS)
    as_words = bare.copy()
    as_words[valued] = np.fromiter((plain[raw[i]] for i in word[valued]), np.uint64, int(valued.sum()))
    begin = np.searchsorted(text_of, np.arange(len(texts)))
    count = np.bincount(text_of, minlength=len(texts))
    place = np.arange(len(value)) - begin[text_of]
    size = np.minimum(window, count[text_of]) if whole_short else np.full(len(value), window)
    whole = np.flatnonzero(place + size <= count[text_of])
    none = np.zeros(len(value), bool)
    inner = capital & ~first
    ways = ((WITH_SIGNS, inner),) if signs else ((INNER_NAMES, inner), (ALL_NAMES, capital), (PLAIN, none))
    for way, named in ways:
        slot = none if way == PLAIN else named | valued
        token = as_words if way == PLAIN else np.where(named, np.uint64(NAME), bare)
        other = slot | ((value & np.uint64(NO_WORD)) != 0) if signs else slot
        others_before = np.concatenate(([0], np.cumsum(other)))
        others = others_before[whole + size[whole]] - others_before[whole]
        fits = whole[others < size[whole] if signs else others * 2 <= size[whole]]
        mixed = size[fits].astype(np.uint64) + np.uint64(way << 32)
        for k in range(window):
            inside = k < size[fits]
            following = token[np.minimum(fits + k, len(token) - 1)]
            step = (mixed ^ following) * np.uint64(0x9E3779B97F4A7C15)
            mixed = np.where(inside, step ^ (step >> np.uint64(29)), mixed)
        yield way, text_of[fits], fits, size[fits], mixed, place, slot, word, raw


WINDOWS = "text_id long, way int, place int, size int, window_hash long, slots array<string>"


def _item_windows(texts: list[str], known: TokenHashes, plain: PlainHashes, window: int, least_whole: int):
    """Windows of benchmark items; those without a template window are read with their signs as well.

    Templates of fewer than ``least_whole`` tokens fit too many texts and count as plain words only.
    """
    templates = set()
    for way, text, first, size, mixed, *tokens in template_windows(texts, known, plain, window, True):
        long = (size >= min(least_whole, window)) | (way == PLAIN)
        if way == INNER_NAMES:
            templates.update(text[long].tolist())
        yield way, text[long], first[long], size[long], mixed[long], *tokens
    mostly_values = [
        text if i not in templates and len(text.split()) >= least_whole else "" for i, text in enumerate(texts)
    ]
    if any(mostly_values):
        yield from template_windows(mostly_values, known, plain, window, True, signs=True)


def _windows(window: int, least_whole: int, sizes: list[tuple[int, bool]] | None, bitmap):
    """Windows of each row; of documents only those in the bitmap, for each window size in use, with signs or without."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, plain = TokenHashes(), PlainHashes()
        wanted = None if bitmap is None else np.unpackbits(np.frombuffer(bitmap.value, np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            for texts in text_slices(x.as_py() for x in batch.column("text")):
                if len(known) > 500_000:
                    known.clear()
                    plain.clear()
                found = _item_windows(texts, known, plain, window, least_whole) if sizes is None else (
                    x for size, signs in sizes for x in template_windows(texts, known, plain, size, False, signs)
                )
                for way, text, first, length, mixed, place, slot, word, raw in found:
                    if wanted is not None:
                        hit = wanted[(mixed & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)]
                        text, first, length, mixed = text[hit], first[hit], length[hit], mixed[hit]
                    slots = [
                        [EDGES.sub("", raw[word[i]]).lower() for i in range(a, a + n) if slot[i]]
                        for a, n in zip(first.tolist(), length.tolist())
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[at + i] for i in text.tolist()], pa.int64()),
                            pa.array(np.full(len(text), way), pa.int32()), pa.array(place[first], pa.int32()),
                            pa.array(length, pa.int32()),
                            pa.array(mixed.view(np.int64)), pa.array(slots, pa.list_(pa.string())),
                        ],
                        names=["text_id", "way", "place", "size", "window_hash", "slots"],
                    )
                at += len(texts)

    return emit


def _bitmap(windows: DataFrame) -> bytes:
    """One bit for each value of the low bits of the window hashes; its size is fixed."""
    low = F.col("window_hash").bitwiseAND((1 << BITMAP_BITS) - 1)
    parts = (
        windows.select(F.shiftright(low, 15).alias("part"), low.bitwiseAND(32767).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    out = bytearray(1 << (BITMAP_BITS - 3))
    for part, bits in parts:
        out[part * 4096 : (part + 1) * 4096] = bits
    return bytes(out)


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 8,
    least_tokens: int = 13,
    least_whole: int = 4,
) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, matched_windows, item_windows, changed_values.

    A document matches if ``least_tokens`` consecutive tokens of an item, or the whole of a shorter
    item, recur in it up to consistent placeholder values; ``changed_values`` tells whether any of them
    differ. Items of fewer than ``least_whole`` tokens are found only word for word; signs count in items made
    mostly of values. Null and empty texts match nothing, nor do rows with a null id. Repeated rows of one id
    count as one document. An empty benchmark or table gives an empty result.
    """
    spark = documents.sparkSession
    items = id_and_text(benchmark, item_col, item_text_col).where(F.col("doc_id").isNotNull()).dropDuplicates()
    asked = stored(
        items.mapInArrow(_windows(window, least_whole, None, None), WINDOWS), "benchmark-windows"
    )
    in_use = asked.select("size", (F.col("way") == WITH_SIGNS).alias("signs")).distinct()
    sizes = [tuple(r) for r in in_use.collect()]  # at most two for each size up to ``window``
    bitmap = spark.sparkContext.broadcast(_bitmap(asked))
    plain = id_and_text(documents, id_col, text_col).where(F.col("doc_id").isNotNull())
    met = plain.mapInArrow(_windows(window, least_whole, sizes, bitmap), WINDOWS)

    known = asked.select(F.col("text_id").alias("item_id"), "way", F.col("place").alias("item_place"), "window_hash", F.col("slots").alias("item_slots"))
    totals = known.groupBy("item_id", "way").agg(F.count_distinct("item_place").alias("item_windows"))
    pairs = F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
    aligned = (
        met.join(known, ["window_hash", "way"])
        .where(F.size("slots") == F.size("item_slots"))
        .groupBy(F.col("text_id").alias("doc_id"), "item_id", "way", (F.col("place") - F.col("item_place")).alias("offset"))
        .agg(F.count_distinct("item_place").alias("matched_windows"), F.array_distinct(pairs).alias("values"))
    )
    consistent = F.size(F.array_distinct(F.col("values.item_slots"))) == F.size("values")
    part = F.when(F.col("way") != WITH_SIGNS, max(1, least_tokens - window + 1))  # null: the whole item
    enough = F.col("matched_windows") >= F.least(F.col("item_windows"), part)
    changed = F.exists("values", lambda v: v["item_slots"] != v["slots"])
    return (
        aligned.join(totals, ["item_id", "way"])
        .where(consistent & enough)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(F.struct("matched_windows", "item_windows")).alias("most"),
            F.min(changed).alias("changed_values"),
        )
        .select("doc_id", "item_id", "most.matched_windows", "most.item_windows", "changed_values")
    )

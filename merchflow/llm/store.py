"""Intermediate tables written to the shared work folder.

A written table cuts lineage, survives lost executors and tells the optimizer its true size, so
that joins with it are broadcast only where it is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.session import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the columns an operator reads, as ``doc_id`` and ``text``; a null text is empty."""
    return documents.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )


def text_slices(texts: Iterable[str | None], max_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive whole texts in lists of about ``max_chars`` characters, to bound memory."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= max_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def strings(column: pa.Array) -> list[str | None]:
    """The values of an Arrow string column."""
    return column.to_pylist()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _kept_if(df: DataFrame, key: str, keys: DataFrame, bits: int, found: bool) -> DataFrame:
    """Rows of ``df`` whose long column ``key`` may be (``found``) or surely isn't in the one-column ``keys``.

    The keys set bits in a table of 64-bit words, which is broadcast: at most ``2 ** (bits - 6)`` rows,
    however many keys there are.
    """
    place, bit = f"shiftright({{0}} & {(1 << bits) - 1}L, 6)", "cast({0} & 63 as int)"
    column, word, mask = keys.columns[0], unused_name(df, "word"), unused_name(df, "mask")
    words = keys.groupBy(F.expr(place.format(f"`{column}`")).alias(word)).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit.format(f'`{column}`')}))").alias(mask)
    )
    maybe = F.expr(f"coalesce(shiftright({mask}, {bit.format(f'`{key}`')}) & 1L, 0L) = 1L")
    joined = df.join(F.broadcast(words), F.expr(place.format(f"`{key}`")) == F.col(word), "left")
    return joined.where(maybe if found else ~maybe).drop(word, mask)


def probably_in(df: DataFrame, key: str, keys: DataFrame, bits: int = 25) -> DataFrame:
    """Rows whose ``key`` may be in ``keys``: all that are, few others. Keeps rows out of a later shuffle."""
    return _kept_if(df, key, keys, bits, True)


def surely_not_in(df: DataFrame, key: str, keys: DataFrame, bits: int = 25) -> DataFrame:
    """The other rows: none of their ``key`` values is in ``keys``."""
    return _kept_if(df, key, keys, bits, False)

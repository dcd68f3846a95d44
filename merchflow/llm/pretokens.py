"""Splitting texts into the pieces that a byte-level BPE encodes separately, as array operations.

A piece is a run of letters, of numbers or of other signs, each with one space before it; an English
contraction ending; or white space, whose last character stays with the next piece or alone. Pieces
of many texts are found at once, and equal pieces are grouped, so that each is encoded once.
"""

from __future__ import annotations

import dataclasses
import functools
import unicodedata

import numpy as np
import pandas as pd

SPACE, LETTER, NUMBER, OTHER, BORDER = range(5)
# Code points with Unicode's White_Space property.
WHITE_SPACE = (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
END_OF_TEXT = 0xFFFFFFFF  # stands between texts; no character has this number


def _kind(code: int) -> int:
    if code in WHITE_SPACE:
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(code))[0], OTHER)


@functools.cache
def _low_kinds() -> np.ndarray:
    return np.array([_kind(c) for c in range(0x10000)], np.uint8)


def _kinds(codes: np.ndarray) -> np.ndarray:
    high = np.flatnonzero(codes > 0xFFFF)
    if not len(high):
        return _low_kinds()[codes]
    kinds = _low_kinds()[np.where(codes > 0xFFFF, 0, codes)]
    distinct, at = np.unique(codes[high], return_inverse=True)
    kinds[high] = np.array([BORDER if c == END_OF_TEXT else _kind(int(c)) for c in distinct], np.uint8)[at]
    return kinds


@dataclasses.dataclass(frozen=True)
class Pieces:
    """Pieces of consecutive texts: ``data[starts[i]:ends[i]]``, and how many belong to each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


def split_texts(texts: list[str]) -> Pieces:
    """All pieces of ``texts`` in order, as byte ranges of their UTF-8 form."""
    lengths = np.array([len(t) for t in texts], np.int64)
    joined = "".join(texts)
    plain = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    border_at = np.cumsum(lengths + 1) - 1
    codes = np.full(len(plain) + len(texts) + 1, END_OF_TEXT, np.uint32)  # a border in front, one after each text
    inside = np.ones(len(codes), bool)
    inside[0] = False
    inside[border_at + 1] = False
    codes[inside] = plain
    kinds = _kinds(codes)

    begins = np.concatenate(([True], kinds[1:] != kinds[:-1]))
    word = np.flatnonzero(begins & (kinds >= LETTER) & (kinds <= OTHER))
    after_space = word[kinds[word - 1] == SPACE]
    begins[after_space - 1] = True  # the last white space leaves its run ...
    begins[after_space[codes[after_space - 1] == 32]] = False  # ... and a plain space joins the word

    mark = word[(codes[word] == ord("'")) & (codes[word - 1] != 32)]
    one, two = codes[mark + 1], codes[np.minimum(mark + 2, len(codes) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long_ = np.zeros(len(mark), bool)
    for a, b in ("re", "ve", "ll"):
        long_ |= (one == ord(a)) & (two == ord(b))
    for chosen, size in ((mark[short], 2), (mark[long_], 3)):
        begins[chosen + 1] = False
        begins[chosen + size] = True

    widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    widths[~inside] = 0
    byte_at = np.cumsum(widths) - widths
    first = np.flatnonzero(begins & inside)
    starts = byte_at[first]
    data = np.frombuffer(joined.encode(), np.uint8)
    text_of = np.searchsorted(border_at + 1, first)
    return Pieces(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.bincount(text_of, minlength=len(texts)))


def _numbered(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    number: dict[bytes, int] = {}
    at = [number.setdefault(raw[a:b], len(number)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return list(number), np.array(at, np.int64)


def distinct_pieces(pieces: Pieces) -> tuple[list[bytes], np.ndarray]:
    """The distinct pieces and, for each piece, the number of its distinct one.

    Pieces of up to 16 bytes, nearly all, are read as two numbers and grouped by a mix of them.
    """
    raw = pieces.data.tobytes()
    sizes = pieces.ends - pieces.starts
    short = np.flatnonzero(sizes <= 16)
    starts, sizes = pieces.starts[short], sizes[short]
    eight = np.ndarray((len(raw) + 9,), "<u8", raw + bytes(16), strides=(1,))  # the eight bytes from each place on
    kept = np.array([256**n - 1 for n in range(9)], np.uint64)
    one = eight[starts] & kept[np.minimum(sizes, 8)]
    two = eight[np.minimum(starts + 8, len(raw))] & kept[np.maximum(sizes - 8, 0)]
    mix = one * np.uint64(0x9E3779B97F4A7C15) ^ (two + sizes.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    group, found = pd.factorize(mix)
    first = np.empty(len(found), np.int64)
    first[group[::-1]] = np.arange(len(mix))[::-1]
    same = first[group]
    if not ((one == one[same]) & (two == two[same]) & (sizes == sizes[same])).all():  # two pieces with one mix
        return _numbered(raw, pieces.starts, pieces.ends)
    distinct = [raw[a:b] for a, b in zip(starts[first].tolist(), (starts + sizes)[first].tolist(), strict=True)]
    at = np.empty(len(pieces.starts), np.int64)
    at[short] = group
    long_ = np.flatnonzero(pieces.ends - pieces.starts > 16)
    others, where = _numbered(raw, pieces.starts[long_], pieces.ends[long_])
    at[long_] = where + len(distinct)
    return distinct + others, at


def gathered(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The ranges ``values[offsets[i]:offsets[i + 1]]`` for each i in ``chosen``, one after another."""
    sizes = (offsets[1:] - offsets[:-1])[chosen]
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(offsets[:-1][chosen] - before, sizes) + np.arange(int(sizes.sum()))]


def ids_per_text(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All token ids in order, and the end of each text's ids among them."""
    ends = np.concatenate(([0], np.cumsum((offsets[1:] - offsets[:-1])[at])))
    return gathered(ids, offsets, at), ends[np.cumsum(pieces.per_text)]

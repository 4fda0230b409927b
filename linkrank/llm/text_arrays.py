"""Words and rolling hashes of whole Arrow text columns, as numpy arrays.

A text column is one byte buffer with offsets, so words and hashes of
thousands of documents come out of a few array operations, without a Python
object per word.  A word is a run of bytes other than space and
``\\x09``-``\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Chunk(NamedTuple):
    """Consecutive texts of a column: row of the first, their bytes, bounds of each.

    ``offset`` is above 0 only for later pieces of a text that was cut.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    offset: int = 0


class Words(NamedTuple):
    """Words of a chunk in order; ``text`` and ``place`` say which text and which word of it.

    ``ending`` holds the last two bytes, as one number; ``start`` and ``end`` are places in the chunk's bytes.
    """

    text: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    ending: np.ndarray
    start: np.ndarray
    end: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into runs of whole texts of about ``size`` bytes; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def pieces(column: pa.Array, overlap: int, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Like ``chunks``, but a text above ``size`` bytes comes in pieces.

    A piece repeats the last ``overlap`` bytes of the one before, so every string
    of ``overlap + 1`` bytes starts in exactly one piece that holds all of it.
    """
    for chunk in chunks(column, size):
        if len(chunk.data) <= size + overlap:
            yield chunk
            continue
        for at in range(0, len(chunk.data) - overlap, size):
            data = chunk.data[at : at + size + overlap]
            yield Chunk(chunk.first, data, np.array([0, len(data)]), at)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Rows: ``BASE**i`` and ``BASE**-i`` modulo 2**64 for i below ``n``."""
    global _powers
    if _powers.shape[1] < n:
        n = max(n, 2 * _powers.shape[1], CHUNK_BYTES + 1)
        table = np.empty((2, n), np.uint64)
        for row, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table[row] = base
            table[row, 0] = 1
            np.cumprod(table[row], out=table[row])
        _powers = table
    return _powers[:, :n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """``p[i]``: polynomial hash of the first ``i`` values, weights not yet divided out."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(max(len(values), 1))[0, : len(values)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from each ``start`` up to ``end``; equal spans hash alike anywhere."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def window_hashes(values: np.ndarray, width: int, size: int = CHUNK_BYTES) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, worked out for ``size`` of them at a time."""
    parts = [sliding_hashes(prefix_hashes(values[at : at + size + width - 1]), width) for at in range(0, len(values) - width + 1, size)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def sliding_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """``window_hashes`` from prefix hashes that are at hand."""
    if len(prefix) <= width:
        return np.zeros(0, np.uint64)
    return mix((prefix[width:] - prefix[:-width]) * powers(len(prefix))[1][: len(prefix) - width])


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """``span_hashes`` of words, from prefix hashes of ``size`` bytes at a time; a word may go on over many of those."""
    out = np.zeros(len(start), np.uint64)
    for at in range(0, len(data), size):
        part = data[at : at + size]
        first, last = np.searchsorted(end, at, "right"), np.searchsorted(start, at + len(part))
        if first == last:
            continue
        prefix = prefix_hashes(part.astype(np.uint64) + np.uint64(1))
        a, b = np.maximum(start[first:last] - at, 0), np.minimum(end[first:last] - at, len(part))
        hashes = (prefix[b] - prefix[a]) * powers(len(prefix))[1][a]
        hashes[:1] *= np.uint64(pow(BASE, max(at - int(start[first]), 0), 1 << 64))
        out[first:last] += hashes
    return mix(out)


def words(chunk: Chunk, lower: bool = False, size: int = CHUNK_BYTES) -> Words:
    """Find and hash the words of a chunk; ``lower`` folds A-Z first.

    A very long text costs a few bytes for each of its own, since only ``size``
    bytes at a time are turned into hashes.
    """
    data, bounds = chunk.data, chunk.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), none, none, none)
    data = _LOWER[data] if lower else data
    inside = _WORD_BYTE[data]
    edge = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    goes_on = np.append(inside[1:], False)
    goes_on[edge - 1] = False
    follows = np.insert(inside[:-1], 0, False)
    follows[edge] = False
    start = np.flatnonzero(inside & ~follows)
    end = np.flatnonzero(inside & ~goes_on) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    first = np.searchsorted(text, np.arange(len(bounds) - 1))
    ending = data[end - 1] + 256 * np.where(end - start > 1, data[end - 2], 0).astype(np.int64)
    return Words(text, np.arange(len(text)) - first[text], _word_hashes(data, start, end, size), ending, start, end)


def joined(chunk: Chunk, words: Words, stays: np.ndarray) -> list[bytes]:
    """Each text's words that stay, joined by one space."""
    text, start, end = words.text[stays], words.start[stays], words.end[stays]
    end[:-1] += text[1:] == text[:-1]
    step = np.zeros(len(chunk.data) + 1, np.int8)
    step[start] += 1
    step[end] -= 1
    left = chunk.data[np.cumsum(step[:-1], dtype=np.int8) > 0]
    left[~_WORD_BYTE[left]] = 0x20
    sizes = np.concatenate(([0], np.cumsum(end - start)))
    cut = sizes[np.searchsorted(text, np.arange(len(chunk.bounds)))]
    return [left[a:b].tobytes() for a, b in zip(cut, cut[1:])]


def signed(h: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's ``long``."""
    return pa.array(h.view(np.int64))


def unsigned(column: pa.Array) -> np.ndarray:
    """Hashes in a ``long`` column without nulls, as uint64."""
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)

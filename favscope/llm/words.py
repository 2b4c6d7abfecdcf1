"""Whole-batch text scanning with NumPy: words, spans and their 64-bit fingerprints.

Texts reach Python as Arrow arrays, so their UTF-8 bytes lie side by side in
one buffer. The functions here work on that buffer, a few million bytes at a
time, instead of on Python strings. Every separator used is ASCII, so cutting
bytes never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z; every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that are runs of anything but blanks.
NOT_BLANK = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of words that are runs of ASCII digits and letters and of all non-ASCII characters.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122))

_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _M2
    x = (x ^ (x >> np.uint64(32))) * _M2
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts: ``(first row, offsets, bytes)``.

    A null text is empty. A text longer than ``max_bytes`` is a run of its own.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, int(offsets[row]) + max_bytes, "right")) - 1)
        base = int(offsets[row])
        yield row, offsets[row:end + 1].astype(np.int64) - base, data[base:int(offsets[end])]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
    """Start, end and text number of every word; ``in_word`` says which bytes words consist of."""
    inside = in_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprint of each ``data[start:end]``, eight bytes of every span at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * _M1
    live, at = np.arange(len(starts)), starts
    while len(live):
        out[live] = mix((out[live] ^ (eight[at] & _KEEP[np.minimum(left, 8)])) + _M1)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of ``size`` consecutive fingerprints (``len(hashes) - size + 1`` of them)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * _M1 + hashes[k:k + n])
    return out

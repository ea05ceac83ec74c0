"""Word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

The hashes depend on the bytes alone, so every task on every machine gives the
same ones.  White space of any ASCII kind separates words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(text: bytes | np.ndarray) -> np.ndarray:
    """A hash for each word of one text, in order."""
    data = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # A word's hash sums its bytes' random values times powers of an odd number.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        data, starts, ends = data[starts[0]:], starts - starts[0], ends - starts[0]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    value = _BYTE[data] * _powers(int(place.max()) + 1)[place]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
    return mix(total[ends] - total[starts] + (ends - starts).astype(np.uint64))


_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.concatenate(([np.uint64(1)], np.full(2 * n, _ODD))), dtype=np.uint64)
    return _POWERS


def shingle_set(text: bytes | np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct hashes of the text's n-word windows.  A text with
    fewer words has one window of all its words; one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(n, len(words))
    count = len(words) - width + 1
    out = words[:count].copy()
    for i in range(1, width):
        out = out * _ODD + words[i : i + count]
    return np.unique(mix(out))


def text_buffers(column: pa.Array):
    """The UTF-8 bytes of each value of a string column; null: empty."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    missing = np.asarray(column.is_null())
    for start, end, no in zip(offsets[:-1], offsets[1:], missing, strict=True):
        yield data[start:start] if no else data[start:end]

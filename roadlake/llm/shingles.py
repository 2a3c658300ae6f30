"""Word shingles of whole texts as 64-bit hashes, computed over whole Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. A text's shingles are its runs
of ``width`` words; a shorter text has one shingle, its whole sequence of words,
and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED = 20240229
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
#: Bytes hashed at a time, so that a batch with very long texts stays small in memory.
_CHUNK_BYTES = 4 << 20


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(_SEED).integers(1, 2**63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0..n of an odd base modulo 2^64, and those of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = (np.full(n + 1, b, np.uint64) for b in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers(0)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in one UTF-8 buffer, in order."""
    global _UP, _DOWN
    if len(_UP) <= len(data):
        _UP, _DOWN = _powers(max(len(data), 1 << 16))
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP[:len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text without copying; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0]
    values = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return [values[a:b] for a, b in zip(at[:-1], at[1:])]


def _words_of_long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text, a few megabytes at a time, cut only at white space."""
    parts, start = [], 0
    while start < len(data):
        end = start + _CHUNK_BYTES
        if end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[start:end]])
            if not len(spaces):
                later = np.flatnonzero(_IS_SPACE[data[end:]])
                end = end + later[0] if len(later) else len(data)
            else:
                end = start + spaces[-1] + 1
        parts.append(word_hashes(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_set(data: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingle hashes of one text (its UTF-8 bytes), ascending."""
    words = _words_of_long_text(data)
    if not len(words):
        return words
    taken = min(width, len(words))
    hashes = np.full(len(words) - taken + 1, taken, np.uint64)
    for i in range(taken):
        hashes = mix64(hashes * _BASE + words[i:i + len(hashes)])
    return np.unique(hashes)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two ascending sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))

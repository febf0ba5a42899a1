"""Word and shingle hashes of whole Arrow batches of texts, with numpy.

Words are runs of characters other than ASCII white space; A-Z count as a-z. Every
word is hashed from the running sum of its bytes' contributions, so a batch takes a
few passes over its bytes and no loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry
    than texts). Null texts have no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[cut] = inside[cut]  # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # position in the word, so that the order of its letters counts
    place = np.arange(len(raw), dtype=np.uint64)
    place -= np.repeat(place[starts], np.diff(np.append(starts, len(raw)))) if starts[0] == 0 else np.concatenate(
        [place[:starts[0]], np.repeat(place[starts], np.diff(np.append(starts, len(raw))))])
    parts = _VALUES[raw] * (place * _ODD | np.uint64(1))
    parts ^= parts >> np.uint64(29)
    parts[~inside] = 0
    words = mix(np.add.reduceat(parts, starts))
    return words, np.searchsorted(starts, offsets).astype(np.int64)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's ``width``-word shingles and the text each belongs to. A
    text with fewer words is one shingle; one without words has none."""
    n = np.diff(bounds)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), count)
    first = np.repeat(bounds[:-1], count) + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    end = np.repeat(bounds[1:], count)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        word = np.where(at < end, words[np.minimum(at, len(words) - 1)] if len(words) else 0, np.uint64(k))
        out = mix(out * _ODD + word)
    return out, owner

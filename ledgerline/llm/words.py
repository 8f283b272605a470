"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than the ASCII white space ``\\x20`` and ``\\x09``
to ``\\x0D``.  Two words, or two runs of words, count as equal when their hashes
are; the chance that any two of a billion different ones collide is about 3%.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text is cut at white space.
CHUNK = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**64, 1 << 16, dtype=np.uint64) | np.uint64(1)
_STEP = _random.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def give_back() -> None:
    """Return freed memory to the system, as Spark keeps a Python worker for later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each text begins; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def _cuts(data: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    first = 0
    while len(data) - first > limit:
        last = first + limit
        while last < len(data) and not (gap := np.flatnonzero(_SPACE[data[last : last + limit]])).size:
            last += limit
        last = min(len(data), last + int(gap[0])) if last < len(data) else len(data)
        yield first, last
        first = last
    yield first, len(data)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin and end; no word crosses from one text to the next."""
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive texts, and the range of words of each text.

    ``offsets`` are where the texts begin in ``data``, then its length.  With
    ``lower``, A-Z count as a-z.
    """
    table = _BYTE_LOWER if lower else _BYTE
    hashes, starts = [], []
    for a, b in _cuts(data, CHUNK) if len(offsets) == 2 else [(0, len(data))]:
        part = data[a:b]
        begin, end = word_starts(part, offsets - a)
        if not len(begin):
            continue
        size = end - begin
        first = np.concatenate(([0], np.cumsum(size)[:-1]))
        place = np.arange(int(size.sum())) - np.repeat(first, size)
        letters = part[place + np.repeat(begin, size)]
        hashes.append(mix(np.add.reduceat(table[letters] * _PLACE[place & 0xFFFF], first) + size.astype(np.uint64)))
        starts.append(begin + a)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, by its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _STEP[k]
    return mix(total)


def sequence_hash(words: np.ndarray, seed: int = 0) -> int:
    """One hash of a whole sequence of words, its length included."""
    place = mix(np.arange(1, len(words) + 1, dtype=np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    return int(mix(np.array([((place | np.uint64(1)) * words).sum(dtype=np.uint64) + np.uint64(len(words))]))[0])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def as_long(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed longs that Spark stores."""
    return np.ascontiguousarray(values).view(np.int64)

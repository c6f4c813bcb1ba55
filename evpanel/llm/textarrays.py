"""Word, line and shingle hashes of whole text columns as NumPy arrays.

Texts arrive in Arrow batches. Their UTF-8 bytes are worked on in segments of
whole texts, so memory follows the segment size or the longest single text,
never the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes between words: space and the control characters 0x09 to 0x0D.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for positions 0 to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SEGMENT_BYTES + 1)
        up = np.full(size, _BASE)
        down = np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up), np.cumprod(down)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Segment:
    """Consecutive texts of one batch: their bytes, bounds and words."""

    first: int  # row of the first text within the batch
    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # start of each text, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    owner: np.ndarray  # text of each word, from 0

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def prefix(self) -> np.ndarray:
        """Running polynomial hash; differences hash any byte range."""
        powers, _ = _tables(len(self.data))
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=out[1:])
        return out

    def range_hashes(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal byte ranges, wherever they stand."""
        _, inverses = _tables(len(self.data))
        return mix((prefix[ends] - prefix[starts]) * inverses[starts])

    def word_hashes(self) -> np.ndarray:
        return self.range_hashes(self.prefix(), self.starts, self.ends)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.texts)


def segments(texts: pa.Array, lower: bool = False) -> Iterator[Segment]:
    """Cut a text column into segments; null texts count as empty.

    ``lower`` maps A-Z to a-z first. Words are runs of bytes other than space
    and 0x09 to 0x0D, which never cut a UTF-8 character.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SEGMENT_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        part = data[offsets[row] : offsets[last]]
        bounds = offsets[row : last + 1] - offsets[row]
        part = _LOWER[part] if lower else part
        space = _IS_SPACE[part]
        edge = np.ones(len(part) + 1, dtype=bool)
        edge[1:-1] = space[1:] != space[:-1]
        edge[bounds] = True  # a word ends where its text does
        edges = np.flatnonzero(edge)
        inside = ~space[edges[:-1]] if len(part) else np.zeros(0, dtype=bool)
        starts, ends = edges[:-1][inside], edges[1:][inside]
        owner = np.searchsorted(bounds, starts, side="right") - 1
        yield Segment(row, part, bounds, starts, ends, owner)
        row = last


def shingles(segment: Segment, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: (text, hash), sorted by both.

    A text with fewer words than ``size`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words, owner = segment.word_hashes(), segment.owner
    counts = segment.word_counts()
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    length = np.minimum(counts, size)
    at = np.flatnonzero(np.arange(len(words)) - first[owner] <= (counts - length)[owner])
    whose = owner[at]
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        more = length[whose] > k
        value[more] = mix(value[more] * _BASE + words[at[more] + k] + np.uint64(k + 1))
    order = np.lexsort((value, whose))
    whose, value = whose[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (whose[1:] != whose[:-1])
    return whose[new], value[new]


def words_in_ranges(segment: Segment, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of words that begin in each byte range."""
    return np.searchsorted(segment.starts, ends) - np.searchsorted(segment.starts, starts)


def lines(segment: Segment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text of every line that holds a word.

    Lines lie between line feeds and the ends of their text.
    """
    feeds = np.flatnonzero(segment.data == 0x0A)
    starts = np.unique(np.concatenate([segment.bounds[:-1], feeds + 1]))
    starts = starts[starts < len(segment.data)]
    owner = np.searchsorted(segment.bounds, starts, side="right") - 1
    next_feed = np.append(feeds, len(segment.data))[np.searchsorted(feeds, starts)]
    ends = np.minimum(next_feed, segment.bounds[owner + 1])
    worded = words_in_ranges(segment, starts, ends) > 0
    return starts[worded], ends[worded], owner[worded]

"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A word is a maximal run of characters other than blanks and the control characters
tab to carriage return. Hashes have 64 bits; upper-case A-Z count as lower case.
Texts are worked on in blocks of about a quarter of a megabyte, so memory does not depend on how
many rows arrive at once; a longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# Bytes that separate words: white space, or also ASCII punctuation.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = SPACE.copy()
PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True

# A random value for each byte, the same for both cases of a letter, and an odd base:
# a word's hash is the polynomial of its bytes' values modulo 2**64.
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; at least `length` of them, kept between calls."""
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        factors = np.full(max(length, 2 * BLOCK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if length <= 2 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content, bounds


def row_blocks(bounds: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `block_bytes` each, and one row at least."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_spans(
    content: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each row's first.

    `bounds` are offsets into `content`; words do not cross rows.
    """
    if not len(content):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(bounds), np.int64)
    inside = ~separators[content]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[row_starts] = inside[row_starts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    row_ends = row_starts[1:] - 1
    stops[row_ends] = inside[row_ends]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(_VALUES[content] * _power_table(_BASE, len(content))[: len(content)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(content) + 1)[starts])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of `width` values (fewer values: none)."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total = hashes[: len(hashes) - width + 1].copy()
    for i in range(1, width):
        total *= _BASE
        total += hashes[i : len(hashes) - width + 1 + i]
    return mix(total + np.uint64(width))


def hashed_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of rows: its first row, the words' hashes, and the words before each row."""
    content, bounds = text_buffers(texts)
    for first, last in row_blocks(bounds):
        part = content[bounds[first] : bounds[last]]
        starts, ends, before = word_spans(part, bounds[first : last + 1] - bounds[first], separators)
        yield first, word_hashes(part, starts, ends), before


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each row's set of word shingles as sorted 64-bit hashes.

    A text of fewer than `width` words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    for _, hashes, before in hashed_words(texts):
        grams = windows(hashes, width)
        for start, stop in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if stop - start >= width:
                yield np.unique(grams[start : stop - width + 1])
            else:
                yield windows(hashes[start:stop], stop - start) if stop > start else grams[:0]

"""Words and word hashes of whole Arrow batches, computed with numpy.

A batch's text column is read as one UTF-8 byte array with offsets.  Word
boundaries, word hashes and shingles then take a few array operations for all
documents at once instead of a Python loop over words.  Documents are taken
in blocks of a few megabytes, so that the arrays stay small; one document
longer than a block is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: Byte classes: words that end at ASCII white space, words of digits, ASCII letters and non-ASCII characters, and such words without digits.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LETTERS = ALNUM.copy()
LETTERS[0x30:0x3A] = False

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1
_STEPS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass
class Block:
    """Consecutive rows of a batch: their bytes, and where each row's text starts (one more offset than rows)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values (``np.unique`` hashes 64-bit integers, which is several times slower)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as (UTF-8 bytes, row offsets); nulls are empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        cut = offsets[first : last + 1]
        yield Block(first, data[cut[0] : cut[-1]], cut - cut[0])
        first = last


_power_cache: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    cache = _power_cache
    if len(cache.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps, dtype=np.uint64)
    return cache["up"], cache["down"]


def word_spans(block: Block, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, offsets): byte spans of all words, and where each document's words start in them."""
    inside = is_word[block.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[block.offsets] = True
    before, after = np.append(False, inside), np.append(inside, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, block.offsets)


def span_hashes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans with A-Z lower-cased."""
    up, down = _powers(len(block.data) + 1)
    sums = np.zeros(len(block.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[block.data] * up[: len(block.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(block: Block, is_word: np.ndarray, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(hash, offsets): 64-bit hashes of all words with A-Z lower-cased, and where each document's words start.

    With ``stem``, only the first so many bytes of each word count.
    """
    starts, ends, offsets = word_spans(block, is_word)
    if stem:
        ends = np.minimum(ends, starts + stem)
    return span_hashes(block, starts, ends), offsets


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, offsets): every run of ``size`` words of each document; a shorter document is one run, an empty one none."""
    n = np.diff(offsets)
    doc_end = np.repeat(offsets[1:], n)
    at = np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    padded = np.append(words, np.zeros(size, dtype=np.uint64))
    for j in range(size):
        total += np.where(at + j < doc_end, padded[j : j + len(words)], np.uint64(0)) * _STEPS[j]
    whole = (at + size <= doc_end) | (at == np.repeat(offsets[:-1], n))
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    return mix(total[whole]), np.append(0, np.cumsum(counts))

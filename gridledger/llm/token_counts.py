"""Exact token counts of every prefix of a text, by dynamic programming over its characters.

In byte-pair encoding the tokens of a text are those whose neighbours all stay
apart when they are encoded as a pair.  So the encoding of a prefix ends in the
one piece that may follow the last token of the shorter prefix before it, and
its count is that prefix's count plus one.  The counts answer how many tokens a
text has, and where to cut it for a budget, without encoding it again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.longmap import LongMap
from gridledger.llm.pieces import Segments, Vocabulary, vocabulary
from gridledger.llm.textblocks import Block, blocks, distinct

#: Stands for a character that is no piece and becomes one token per byte.
_BYTES = np.int64(1 << 31)

#: Segments of more characters have all their neighbouring pieces checked together.
_LONG = 200

#: Counts that a worker remembers before it starts afresh (4 bytes each).
REMEMBERED = 12_000_000


class PrefixCounter:
    """Token counts with one vocabulary; segments, and which pieces may follow each other, are remembered."""

    def __init__(self, pieces: Vocabulary):
        self.pieces = pieces
        self.lead = len(pieces.processor.encode("\n"))
        self.follows = LongMap(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int8))
        self._forget()

    def _forget(self) -> None:
        #: By a segment's content: where its prefix counts start in ``counts``, from the empty prefix on.
        self.known = LongMap(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))
        self.counts, self.used = np.zeros(1 << 20, dtype=np.int32), 0

    def _may_follow(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        keys = last.astype(np.uint64) << np.uint64(32) | piece.astype(np.uint64)
        known = self.follows.get(keys, -1)
        new = distinct(keys[known < 0])
        if len(new):
            # a line break joins with nothing, so the pair is encoded as in the middle of a text
            pairs = [(int(k >> np.uint64(32)), int(k & np.uint64(0xFFFFFFFF))) for k in new]
            texts = self.pieces.texts
            coded = self.pieces.processor.encode(["\n" + texts[a] + texts[b] for a, b in pairs], num_threads=1)
            self.follows.add(new, np.array([c[-2:] == [a, b] and len(c) == self.lead + 2
                                            for c, (a, b) in zip(coded, pairs, strict=True)], dtype=np.int8))
            known = self.follows.get(keys, -1)
        return known > 0

    def _meet(self, s: Segments) -> None:
        """Find out at once for all pieces that touch in the given segments whether they may follow each other."""
        start, end, pieces = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        base = np.cumsum(s.length + 1) - (s.length + 1)
        for i, n, found in self.pieces.steps(s):
            for size, hit, piece in found:
                end.append((base[:n] + i)[hit])
                start.append(end[-1] - size)
                pieces.append(piece.astype(np.int64))
        start, end, pieces = np.concatenate(start), np.concatenate(end), np.concatenate(pieces)
        order = np.argsort(end, kind="stable")
        low, high = np.searchsorted(end[order], start), np.searchsorted(end[order], start, "right")
        many = high - low
        before = np.repeat(low - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
        self._may_follow(pieces[order[before]], np.repeat(pieces, many))

    def _learn(self, s: Segments) -> None:
        """Count every prefix of the given segments."""
        if (s.length > _LONG).any():
            self._meet(s.only(np.flatnonzero(s.length > _LONG)))
        base = np.cumsum(s.length + 1) - (s.length + 1)
        total = int((s.length + 1).sum())
        counts, last = np.zeros(total, dtype=np.int32), np.full(total, -1, dtype=np.int64)
        for i, n, found in self.pieces.steps(s):
            here = base[:n] + i
            chars = s.chars[s.first[:n] + i - 1]
            # a character without a piece is as many tokens as it has bytes
            counts[here] = counts[here - 1] + 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
            last[here] = _BYTES
            for size, hit, piece in found:
                before = last[here[hit] - size]
                free = (before < 0) | (before == _BYTES)
                free[~free] = self._may_follow(before[~free], piece[~free])
                at = here[hit[free]]
                last[at], counts[at] = piece[free], counts[at - size] + 1
        if self.used + total > len(self.counts):
            self.counts = np.append(self.counts[: self.used], np.zeros(self.used + 2 * total, dtype=np.int32))
        self.counts[self.used : self.used + total] = counts
        self.known.add(s.content, base + self.used)
        self.used += total

    def count(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(counts, offsets): tokens up to and with each character of each document, and where documents start.

        The space that the model puts before a text counts as its first character.
        """
        s = Segments(block, self.pieces.joined)
        if self.used > REMEMBERED:
            self._forget()
        self._learn(s.only(np.flatnonzero(self.known.get(s.content, -1) < 0)))
        base = self.known.get(s.content, -1)
        tokens = self.counts[base + s.length][s.kind]
        earlier = np.cumsum(tokens) - tokens
        size = s.ends - s.starts
        # for each character: where its segment's counts start, less its place in the text
        shift = np.repeat(base[s.kind] + 1 - s.starts, size)
        running = self.counts[shift + np.arange(len(s.chars))] + np.repeat(earlier, size)
        return running - np.repeat(np.append(0, running)[s.offsets[:-1]], np.diff(s.offsets)), s.offsets


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(vocabulary(path))


def count_tokens(docs: DataFrame, model_file: str, budget: int = 4096, text: str = "text", key: str = "doc_id",
                 prefixes: bool = False) -> DataFrame:
    """(key, n_tokens, budget_chars) for every row, and ``prefix_tokens`` on request.

    ``n_tokens`` is what the sentencepiece model makes of the whole text, and
    ``budget_chars`` the length of its longest prefix of at most ``budget``
    tokens.  ``prefix_tokens`` holds the count after each character as 32-bit
    little-endian numbers.  Null and empty texts have no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            for block in blocks(batch.column(1)):
                running, offsets = counter.count(block)
                cuts = [running[a + 1 : b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                fits = [int(np.flatnonzero(c <= budget)[-1]) + 1 if len(c) and c.min() <= budget else 0 for c in cuts]
                columns = [batch.column(0).slice(block.first, len(block)),
                           pa.array([int(c[-1]) if len(c) else 0 for c in cuts], pa.int64()), pa.array(fits, pa.int64())]
                if prefixes:
                    columns.append(pa.array([c.astype("<i4").tobytes() for c in cuts], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key", "n_tokens", "budget_chars", *["prefix_tokens"] * prefixes]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, budget_chars long" + ", prefix_tokens binary" * prefixes
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(count, schema).withColumnRenamed("key", key)

"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has room for a number of tokens, of documents and of attention cost
(the sum of squared piece lengths).  Pieces are placed longest first, each into
the open sequence that it fits in every respect and that has the least weighted
room left afterwards.  Pieces are dealt into groups of some thousands, which
are packed in parallel; a group is large enough to lose next to nothing.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@dataclass(frozen=True)
class SequenceLimits:
    """Room of one sequence; ``attention`` is a sum of squared lengths.  ``weights`` rank what is left of each."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def longest(self) -> int:
        """The length of the longest piece that fits an empty sequence, to cut documents by."""
        return min(self.tokens, math.isqrt(self.attention))

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], dtype=float)


@lru_cache(maxsize=1)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def _slow_encoding(vocabulary_file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(vocabulary_file)


def token_pieces(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 2048, end_id: int = 0, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(key, piece, start, length, ids): the tokens of every document with ``end_id`` after them.

    ``ids`` are 32-bit little-endian numbers.  A document of more than
    ``max_tokens`` is cut so that every piece but the first is full.  A null or
    empty text is the end token alone.
    """
    ranks, vocabulary = (os.path.join(tokenizer_dir, f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows, pieces = [], []
                for row, value in enumerate(batch.column(1).slice(first, 256).to_pylist(), first):
                    try:
                        ids = encoding.encode_to_numpy(value or "", allowed_special={END_OF_TEXT})
                    except ValueError:  # white space too long for this encoder; the slower one takes any text
                        ids = np.array(_slow_encoding(vocabulary).encode(value, add_special_tokens=False).ids, dtype=np.uint32)
                    ids = np.append(ids, np.uint32(end_id))
                    cuts = [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((row, piece, a, b - a))
                        pieces.append(ids[a:b].astype("<u4").tobytes())
                row, piece, start, length = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                     pa.array(pieces, pa.binary())], ["key", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(f"`{key}`"), F.col(f"`{text}`"))
            .mapInArrow(encode, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key))


def best_fit(lengths: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; every piece must fit an empty sequence."""
    room, weights = limits.room(), np.array(limits.weights)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    left, number = np.zeros((len(lengths), 3)), np.zeros(len(lengths), dtype=np.int64)
    used = opened = 0
    for at in np.argsort(-lengths, kind="stable"):
        need = np.array([1, 0, 0]) * lengths[at] + np.array([0, 1, lengths[at] ** 2])
        after = left[:used] - need
        norm = np.where((after >= 0).all(axis=1), ((after / room) ** 2 @ weights), np.inf)
        best = int(norm.argmin()) if used else -1
        if best < 0 or norm[best] == np.inf:
            best, left[used], number[used] = used, room, opened
            used, opened = used + 1, opened + 1
        offset[at] = room[0] - left[best, 0]
        sequence[at] = number[best]
        left[best] -= need
        if (left[best] <= 0).any():  # full: the last open sequence takes its place
            used -= 1
            left[best], number[best] = left[used], number[used]
    return sequence, offset


def pack_pieces(pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), group: int = 8000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, by its ``length``.

    Sequence numbers are unique but have gaps.  ``pieces`` should be stored, as
    it is counted first.  No piece may be longer than ``limits.longest``.  About
    ``group`` pieces are packed together.
    """
    count, longest = pieces.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(0))).first()
    if longest > limits.longest or limits.documents < 1:
        raise ValueError("every piece must fit an empty sequence")
    groups = max(1, -(-count // group))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), limits)
        return rows.drop(columns="_group").assign(sequence_id=(rows["_group"].to_numpy() << 32) + sequence, offset=offset)

    names = [f"`{c}`" for c in pieces.columns]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, ", ".join([*fields, "sequence_id long", "offset long"]))

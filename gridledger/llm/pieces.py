"""Which pieces of a public subword vocabulary lie where in the words of many texts.

Pieces never reach from a word into the next one, so a text falls into segments
(a run of spaces with the word after it) that can be treated one by one, and each
distinct segment only once.  ``Segments`` finds them for a block of documents;
``Vocabulary.steps`` then walks through all distinct segments at the same time,
character by character, and names the pieces that end there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import sentencepiece

from gridledger.llm.longmap import LongMap
from gridledger.llm.textblocks import Block, mix

_SPACE, _MARK = 0x20, 0x2581
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(max(n, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _prefix_sums(chars: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(chars)), out=sums[1:])
    return sums


class Segments:
    """The characters of a block of documents, each with a space before it, and their distinct segments.

    ``starts`` and ``ends`` are the segments' places in ``chars``, ``kind`` the
    number of the distinct segment that each one equals.  The distinct ones are
    in ``first`` (their first place), ``length`` and ``content`` (a hash), longest first.
    """

    def __init__(self, block: Block, joined: np.ndarray, fold: bool = False):
        lengths = np.diff(block.offsets)
        text = block.data.tobytes().decode("utf-8", "replace")
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        before = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.offsets]
        # texts without a character get no space
        self.rows = np.flatnonzero(lengths > 0)
        self.chars = np.insert(chars, before[:-1][self.rows], _SPACE)
        self.offsets = before + np.append(0, np.cumsum(lengths > 0))
        self.chars[self.chars == _MARK] = _SPACE
        if fold:
            capital = (self.chars >= 0x41) & (self.chars <= 0x5A)
            self.chars[capital] += 0x20
        space = self.chars == _SPACE
        inside = joined[np.minimum(self.chars, len(joined) - 1)]
        cut = np.ones(len(self.chars) + 1, dtype=bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | ~inside[1:] | ~inside[:-1]
        cut[self.offsets] = True
        at = np.flatnonzero(cut)
        self.starts, self.ends = at[:-1], at[1:]
        self.sums, self.down = _prefix_sums(self.chars), _powers(_INVERSE, len(self.chars) + 1)
        content = mix((self.sums[self.ends] - self.sums[self.starts]) * self.down[self.starts])
        order = np.argsort(content, kind="stable")
        new = np.append(True, content[order][1:] != content[order][:-1]) if len(order) else np.zeros(0, dtype=bool)
        first = order[new]
        size = (self.ends - self.starts)[first]
        longest = np.argsort(-size, kind="stable")
        rank = np.empty(len(first), dtype=np.int64)
        rank[longest] = np.arange(len(first))
        self.kind = np.empty(len(order), dtype=np.int64)
        self.kind[order] = rank[np.cumsum(new) - 1]
        self.first, self.length, self.content = self.starts[first][longest], size[longest], content[first][longest]

    def only(self, some: np.ndarray) -> Segments:
        """The same block with ``some`` of its distinct segments, given by their numbers in ascending order."""
        part = copy(self)
        part.first, part.length, part.content = self.first[some], self.length[some], self.content[some]
        return part


#: Places of long segments that are looked up together.
_AHEAD = 2048


class Vocabulary:
    """The pieces of a sentencepiece model file, by number, with spaces in place of the model's space marks."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        p = self.processor
        special = {i for i in range(len(p)) if p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)}
        self.texts = ["" if i in special else p.id_to_piece(i).replace(chr(_MARK), " ") for i in range(len(p))]
        known = [i for i, t in enumerate(self.texts) if t]
        chars = [np.frombuffer(self.texts[i].encode("utf-32-le"), dtype=np.uint32) for i in known]
        self.longest = max(map(len, chars))
        keys = np.array([mix(_prefix_sums(c)[-1:])[0] for c in chars], dtype=np.uint64)
        self.numbers = LongMap(keys, np.array(known, dtype=np.int64))
        #: By code point: whether the character is part of a longer piece.
        self.joined = np.zeros(max(int(c.max()) for c in chars) + 2, dtype=bool)
        for c in chars:
            if len(c) > 1:
                self.joined[c] = True

    def __len__(self) -> int:
        return len(self.texts)

    def steps(self, s: Segments) -> Iterator[tuple[int, int, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """For i = 1, 2, ...: (i, n, found), where the first n distinct segments have i characters or more.

        ``found`` lists (length, segments, pieces): the pieces of that length that end after i characters.
        """
        longest = int(s.length[0]) if len(s.length) else 0
        active = np.searchsorted(-s.length, -np.arange(longest + 1), "right")
        i = 1
        while i <= longest:
            n = int(active[i])
            width = min(max(1, _AHEAD // n), longest + 1 - i)
            if width > 1:  # few segments are this long: look up many of their places at once
                yield from self._ahead(s, i, width, active)
            else:
                found, end = [], s.first[:n] + i
                for size in range(1, min(i, self.longest) + 1):
                    piece = self._ending(s, end, end - size)
                    hit = np.flatnonzero(piece >= 0)
                    if len(hit):
                        found.append((size, hit, piece[hit]))
                yield i, n, found
            i += width

    def _ending(self, s: Segments, end: np.ndarray, start: np.ndarray) -> np.ndarray:
        return self.numbers.get(mix((s.sums[end] - s.sums[start]) * s.down[start]), -1)

    def _ahead(self, s: Segments, first: int, width: int, active: np.ndarray):
        """The steps from ``first`` on, ``width`` in all."""
        steps = np.arange(first, first + width)
        end = np.minimum(steps[:, None] + s.first[: active[first]], len(s.sums) - 1)
        sizes = np.arange(1, self.longest + 1)
        piece = np.stack([self._ending(s, end.ravel(), np.maximum(end.ravel() - size, 0)).reshape(end.shape) for size in sizes], axis=1)
        piece[steps[:, None] < sizes] = -1
        for i, row in zip(steps, piece):
            n = int(active[i])
            size, hit = np.nonzero(row[:, :n] >= 0)
            cuts = np.flatnonzero(np.append(True, size[1:] != size[:-1])) if len(size) else ()
            yield int(i), n, [(int(size[a]) + 1, hit[a:b], row[size[a], hit[a:b]]) for a, b in zip(cuts, [*cuts[1:], len(size)])]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file, read once per worker process."""
    return Vocabulary(path)


def default_folder() -> str:
    """The folder of public tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]

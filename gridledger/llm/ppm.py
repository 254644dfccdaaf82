"""Text probabilities by prediction with partial matching (PPM) over a trie of byte contexts.

A byte is predicted from the longest context before it that the trie knows.  If
the byte never followed that context, the model pays an escape and tries the
context that is one byte shorter, with all bytes excluded that the longer one
has already ruled out.  The escape estimate is half a count for each distinct
byte seen (method D).

Training counts every run of ``order + 1`` bytes of all texts and stores the
counts.  Runs that make up at least ``1 / entries`` of all training bytes, of
which there can be no more than ``entries`` for each context length, form a trie
that is broadcast.  Bytes whose probability depends on a rarer run are looked up
by a join with the stored counts, so every score is that of the full model and
the model may grow without bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import store
from gridledger.llm.longmap import LongMap
from gridledger.llm.textblocks import LOWER, Block, blocks

#: Bytes that UTF-8 never uses: they stand before and after every text.
_BEFORE, _AFTER = 0xFE, 0xFF
#: Runs of up to so many bytes are all in the trie: their number has a fixed bound, and rarer runs are dealt by them.
_SHORT = 3
#: About so many runs are rated in one task.
_SHARE = 1 << 16
#: Texts are read in blocks of about so many bytes, and so many runs are rated at once: each takes some 60 bytes of memory meanwhile.
_PART = 1 << 19


@dataclass(frozen=True)
class ByteTrie:
    """For each context length from 0: keys of (context, byte), their log10 probability with and without exclusion.

    ``plain`` holds for the longest known context; ``reduced`` is to be added to
    the escape costs after a longer one.  ``contexts``, ``leave`` and
    ``leave_on`` give the cost of escaping from a context in either case; it is
    NaN if the trie lacks a byte seen after that context.  ``whole`` is true if
    it lacks no run at all.  ``short`` has the (keys, counts) of the shortest runs
    and ``counts`` the stored count of every longest run.
    """

    order: int
    keys: list[np.ndarray]
    plain: list[np.ndarray]
    count: list[np.ndarray]
    contexts: list[np.ndarray]
    leave: list[np.ndarray]
    rest: list[np.ndarray]
    leave_on: list[np.ndarray]
    unseen: float
    whole: bool
    short: list[tuple[np.ndarray, np.ndarray]]
    counts: DataFrame | None = None


def _runs(block: Block, order: int) -> np.ndarray:
    """For every byte and every text's end, text by text: the ``order`` bytes before it and itself.

    The byte itself is the lowest one of the number, the one before it the next, and so on.
    """
    n = np.diff(block.offsets)
    shift = np.arange(len(n)) * (order + 1)
    data = np.full(len(block.data) + len(n) * (order + 1), _BEFORE, dtype=np.uint8)
    at = np.arange(len(block.data)) + np.repeat(shift + order, n)
    data[at] = LOWER[block.data]
    data[block.offsets[1:] + shift + order] = _AFTER
    runs = data.astype(np.uint64)
    for j in range(1, order + 1):
        before = data[:-j].astype(np.uint64)
        before <<= np.uint64(8 * j)
        runs[j:] |= before
    predicted = np.ones(len(data), dtype=bool)
    predicted[((block.offsets[:-1] + shift)[:, None] + np.arange(order)).ravel()] = False
    return runs[predicted]


def _tally(runs: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``uses`` by run; ``runs`` is sorted."""
    new = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    return runs[new], np.add.reduceat(uses, new)


def _count_runs(order: int, pending: int = 1 << 20):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merge() -> tuple[np.ndarray, np.ndarray]:
            runs, uses = (np.concatenate(x) for x in zip(*held, strict=True))
            rank = np.argsort(runs, kind="stable")  # quick, as it is made of sorted parts
            return _tally(runs[rank], uses[rank])

        def out(runs: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(uses)], ["run", "uses"])

        for batch in batches:
            for block in blocks(batch.column(0), _PART):
                new = _runs(block, order)
                new.sort()
                held.append(_tally(new, np.ones(len(new), dtype=np.int64)))
                if 2 * sum(len(runs) for runs, _ in held[1:]) > pending:
                    held = [merge()]
                    if len(held[0][0]) > pending:
                        yield out(*held.pop())
        if held:
            yield out(*merge())

    return count


def train_ppm(texts: DataFrame, order: int = 5, entries: int = 1 << 21, text: str = "text") -> ByteTrie:
    """Build the trie from all ``texts``, A-Z lower-cased; null texts count as empty.

    ``order`` is the longest context, at most 6 bytes.  ``entries`` bounds what is
    broadcast and has no effect on scores.
    """
    counted = store(texts.select(F.col(f"`{text}`")).mapInArrow(_count_runs(order), "run long, uses long")
                          .groupBy("run").agg(F.sum("uses").alias("uses")), "byte-runs")
    total = counted.agg(F.sum("uses")).first()[0] or 0
    # shorter contexts: the same runs without their first bytes
    size = F.explode(F.array(*[F.lit(k) for k in range(order + 1)]))
    cut = F.col("run").bitwiseAND(F.element_at(F.array(*[F.lit((1 << 8 * (k + 1)) - 1) for k in range(order + 1)]),
                                               F.col("size") + 1))
    kept = (counted.select("run", "uses", size.alias("size")).groupBy("size", cut.alias("run")).agg(F.sum("uses").alias("uses"))
            .where((F.col("uses") * entries >= total) | (F.col("size") < min(order, _SHORT))).toArrow())
    level = kept["size"].to_numpy()
    keys, uses = kept["run"].to_numpy().astype(np.uint64), kept["uses"].to_numpy().astype(float)
    whole = uses[level == order].sum() == total
    trie = _trie(order, [keys[level == k] for k in range(order + 1)], [uses[level == k] for k in range(order + 1)], total, whole)
    return replace(trie, counts=counted)


def _trie(order: int, keys: list[np.ndarray], uses: list[np.ndarray], uses_total: int, whole: bool) -> ByteTrie:
    """Turn counts into costs.  A run's context is the run without its last byte."""
    plain, count, contexts, leave, rest, leave_on = [], [], [], [], [], []
    seen = None
    starts = float(uses[0][keys[0] == _AFTER].sum())  # every text ends once, and so starts once
    for k in range(order + 1):
        rank = np.argsort(keys[k])
        keys[k], uses[k] = keys[k][rank], uses[k][rank]
        of = keys[k] >> np.uint64(8)
        known = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else np.zeros(0, dtype=np.int64)
        context, kinds = of[known], np.diff(np.append(known, len(of))).astype(float)
        held = np.add.reduceat(uses[k], known) if len(of) else np.zeros(0)
        if k == 0:
            total = np.full(len(context), float(uses_total))
        else:
            # a context occurs as often as its own last byte follows the bytes before it
            met = LongMap(keys[k - 1], uses[k - 1]).get(context, 0)
            filler = sum(_BEFORE << 8 * j for j in range(k))
            total = np.maximum(np.where(context == filler, starts, met), held)
        lacks = total > held
        index = np.repeat(np.arange(len(known)), kinds.astype(int))
        plain.append(np.log10((uses[k] - 0.5) / total[index]))
        count.append(np.log10(uses[k] - 0.5))
        contexts.append(context)
        leave.append(np.where(lacks, np.nan, np.log10(0.5 * kinds / total)))
        if k:
            # for each context: what its parent has left once this context's bytes are excluded
            shorter = context & np.uint64((1 << 8 * (k - 1)) - 1)
            parent = LongMap(seen[0], np.arange(len(seen[0]))).get(shorter, 0)
            there = LongMap(keys[k - 1], uses[k - 1]).get(keys[k] & np.uint64((1 << 8 * k) - 1), 0)
            excluded = np.add.reduceat(there, known) if len(known) else there
            left = seen[1][parent] - excluded
            out = 0.5 * (seen[2][parent] - kinds)
            gone = left <= 0
            rest.append(np.where(gone, 0.0, np.log10(np.where(gone, 1, left))))
            cost = np.log10(np.maximum(np.where(gone, 1, out / np.where(gone, 1, left)), 1e-300))
            leave_on.append(np.where(gone, 0.0, np.where(seen[3][parent], np.nan, cost)))
        else:
            rest.append(np.zeros(len(context)))
            leave_on.append(np.zeros(len(context)))
        seen = (context, total, kinds, lacks)
    return ByteTrie(order, keys, plain, count, contexts, leave, rest, leave_on, -float(np.log10(256 - len(keys[0]))), whole,
                    list(zip(keys, uses, strict=True))[: min(order, _SHORT)])


class _Predictor:
    """Lookup tables of a trie."""

    def __init__(self, trie: ByteTrie):
        self.trie = trie
        self.bytes = [LongMap(k, np.arange(len(k), dtype=np.int32)) for k in trie.keys]
        self.contexts = [LongMap(k, np.arange(len(k), dtype=np.int32)) for k in trie.contexts]

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run after the others; NaN if it depends on runs that the trie lacks."""
        t = self.trie
        cost = np.zeros(len(runs))
        left = np.arange(len(runs))
        longer = np.full(len(runs), -1)  # the known context one byte longer, if any
        for k in range(t.order, -1, -1):
            run = runs[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            at = self.bytes[k].get(run, -1)
            hit = at >= 0
            first = longer < 0
            cost[left[hit & first]] += t.plain[k][at[hit & first]]
            later = hit & ~first
            if k < t.order:
                cost[left[later]] += t.count[k][at[later]] - t.rest[k + 1][longer[later]]
            left, run, longer = left[~hit], run[~hit], longer[~hit]
            context = self.contexts[k].get(run >> np.uint64(8), -1)
            known, first = context >= 0, longer < 0
            cost[left[known & first]] += t.leave[k][context[known & first]]
            if k < t.order:
                cost[left[known & ~first]] += t.leave_on[k + 1][longer[known & ~first]]
            if not t.whole:
                cost[left[~known]] = np.nan
                sure = ~np.isnan(cost[left])
                left, context = left[sure], context[sure]
            longer = context
        cost[left] += t.unseen
        return cost


def _rare_costs(asked: DataFrame, trie: ByteTrie) -> DataFrame:
    """(run, cost) for every ``run`` of ``asked``, from the stored counts.

    Runs are dealt by the bytes just before the last one.  So each task has all
    longer runs that its costs depend on, and the trie has the shorter ones.
    """
    order, total, near = trie.order, int(trie.short[0][1].sum()) if trie.short else 0, len(trie.short)
    shared = asked.sparkSession.sparkContext.broadcast(trie.short)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches]
        runs, uses = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, dtype=np.uint64), np.zeros(0))
        wanted = runs[uses == 0]
        if not len(wanted):
            return
        runs, uses = runs[uses > 0], uses[uses > 0].astype(float)
        keys, counts = [k for k, _ in shared.value], [n for _, n in shared.value]
        for k in range(near, order + 1):
            cut = runs & np.uint64((1 << 8 * (k + 1)) - 1)
            rank = np.argsort(cut)
            level = _tally(cut[rank], uses[rank]) if len(cut) else (cut, uses)
            keys.append(level[0])
            counts.append(level[1])
        local = _trie(order, keys, counts, total or int(uses.sum()), whole=True)
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(_Predictor(local).score(wanted))], ["run", "cost"])

    both = trie.counts.select("run", "uses").union(asked.select("run", F.lit(0).cast("long")))
    context = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * near) - 1))
    return both.repartition(both.count() // _SHARE + 1, context).mapInArrow(rate, "run long, cost double")


def score_texts(docs: DataFrame, trie: ByteTrie, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score): log10 of the probability that the model gives the whole text, A-Z lower-cased, and its end.

    Null texts are scored as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(trie, counts=None))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = _Predictor(shared.value)
        for batch in batches:
            for block in blocks(batch.column(2), _PART):
                runs = _runs(block, shared.value.order)
                document = np.repeat(np.arange(len(block)), np.diff(block.offsets) + 1)
                cost = np.concatenate([predictor.score(runs[at : at + _PART]) for at in range(0, len(runs), _PART)])
                rare = np.isnan(cost)
                total = np.bincount(document, np.where(rare, 0.0, cost), len(block))
                runs, document = runs[rare], document[rare]
                rank = np.lexsort((runs, document))
                runs, document = runs[rank], document[rank]
                new = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (document[1:] != document[:-1]))[: len(runs)])
                found = pa.StructArray.from_arrays([pa.array(runs[new].view(np.int64)), pa.array(np.diff(np.append(new, len(runs))))],
                                                   ["run", "n"])
                cuts = np.searchsorted(document[new], np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), batch.column(1).slice(block.first, len(block)),
                     pa.array(total), pa.ListArray.from_arrays(cuts, found)], ["row", "key", "score", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(
        score, f"row long, key {kind}, score double, rare array<struct<run:long,n:long>>"), "text-scores")
    asked = store(rows.select(F.explode("rare.run").alias("run")).distinct(), "asked-runs")
    looked = (rows.select("row", F.inline("rare")).join(_rare_costs(asked, trie), "run")
              .groupBy("row").agg(F.sum(F.col("n") * F.col("cost")).alias("more")))
    return rows.join(looked, "row", "left").select(
        F.col("key").alias(key), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))

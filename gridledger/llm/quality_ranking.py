"""Document quality learned from preferences: which of two documents is the better one.

Under the Bradley-Terry model a document has a strength, here a weighted sum of
surface features of its text, and is preferred with a probability that is the
logistic function of the difference in strength.  The weights minimise the
logistic loss on feature differences of the given pairs.  A strength says
nothing by itself, so documents are judged by a quantile of the strengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import store
from gridledger.llm.textblocks import SPACED, Block, blocks, mix, span_hashes, word_spans


def _class(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in spans:
        table[first : last + 1] = True
    return table


#: Byte classes whose share of a text is a feature.
CLASSES = {
    "capitals": _class((0x41, 0x5A)),
    "small letters": _class((0x61, 0x7A)),
    "digits": _class((0x30, 0x39)),
    "sentence marks": _class((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F)),
    "exclamation marks": _class((0x21, 0x21)),
    "bars and brackets": _class((0x3C, 0x3E), (0x5B, 0x5D), (0x7B, 0x7D)),
    "symbols": _class((0x23, 0x26), (0x2A, 0x2B), (0x40, 0x40), (0x5E, 0x60), (0x7E, 0x7E)),
    "beyond ASCII": _class((0x80, 0xFF)),
}
FEATURES = [*CLASSES, "repeated words", "repeated word pairs", "word follows itself", "word length", "words", "words a line"]


def features(block: Block) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a block; a text without words has zeros."""
    size = np.maximum(np.diff(block.offsets), 1)
    found = []
    for members in CLASSES.values():
        total = np.append(0, np.cumsum(members[block.data]))
        found.append(np.sqrt(np.diff(total[block.offsets]) / size))
    starts, ends, offsets = word_spans(block, SPACED)
    words, n = span_hashes(block, starts, ends), np.diff(offsets)
    doc = np.repeat(np.arange(len(block)), n)
    some = np.maximum(n, 1)
    same = doc[1:] == doc[:-1]
    pairs = mix(words[:-1] + mix(words[1:]))[same]

    def kinds(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Distinct values of each text (sorted by text, then value)."""
        order = np.lexsort((values, of))
        values, of = values[order], of[order]
        new = np.append(True, (values[1:] != values[:-1]) | (of[1:] != of[:-1]))[: len(values)]
        return np.bincount(of[new], minlength=len(block))

    found.append((n - kinds(words, doc)) / some)
    found.append((np.maximum(n - 1, 0) - kinds(pairs, doc[1:][same])) / some)
    found.append(np.bincount(doc[1:][same & (words[1:] == words[:-1])], minlength=len(block)) / some)
    length = np.append(0, np.cumsum(ends - starts))
    found.append(np.log1p(np.diff(length[offsets]) / some))
    found.append(np.log1p(n))
    lines = np.append(0, np.cumsum(block.data == 0x0A))
    found.append(np.log1p(n / (np.diff(lines[block.offsets]) + 1)))
    return np.stack(found, axis=1) * (n > 0)[:, None]


@dataclass(frozen=True)
class RankingSettings:
    """``rivals`` is the number of pairs that each row of the more frequent label takes part in."""

    rivals: int = 4
    l2: float = 0.01
    steps: int = 50


@dataclass(frozen=True)
class QualityModel:
    """A strength is ``weights`` times the features, less ``threshold``, which lies at the chosen ``quantile``."""

    weights: np.ndarray
    threshold: float
    quantile: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights - self.threshold


def _pair_sums(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """For feature differences ``x`` in rows: their number, squares, loss, gradient and curvature at ``w``, summed, as one flat array."""
    p = 1 / (1 + np.exp(np.clip(x @ w, -500, 500)))
    return np.concatenate([[len(x)], (x**2).sum(axis=0), [np.logaddexp(0, -x @ w).sum()], -x.T @ p, ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def _minimise(sums: Callable[[np.ndarray], np.ndarray], size: int, settings: RankingSettings) -> np.ndarray:
    """Newton's method on the mean loss of all pairs; ``sums`` gives :func:`_pair_sums` of them."""
    w, step, scale, before = np.zeros(size), np.zeros(size), None, np.inf
    for _ in range(settings.steps):
        found = sums(w - step if scale is None else (w - step) / scale)
        n, squares, loss, gradient, curve = np.split(found, np.cumsum([1, size, 1, size]))
        if not n[0]:
            break
        if scale is None:
            scale = np.sqrt(squares / n)
            scale[scale == 0] = 1
        now = loss[0] / n[0] + settings.l2 * ((w - step) @ (w - step)) / 2
        if now > before and np.abs(step).max() > 1e-9:
            step = step / 2
            continue
        w, first, before = w - step, before == np.inf, now
        if not first and np.abs(step).max() < 1e-6:
            break
        curve = curve.reshape(size, size) / n / np.outer(scale, scale) + settings.l2 * np.eye(size)
        step = np.linalg.solve(curve, gradient / n / scale + settings.l2 * w)
    return w if scale is None else w / scale


def fit_preferences(better: np.ndarray, worse: np.ndarray, settings: RankingSettings = RankingSettings()) -> np.ndarray:
    """Weights that minimise the logistic loss on ``better - worse``, one row of features for each pair, by Newton's method."""
    return _minimise(lambda w: _pair_sums(better - worse, w), better.shape[1], settings)


def _best_cut(strength: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple:
    """The best place to cut a run of ascending strengths, each with its numbers of good and bad texts.

    Returns the run's texts, good less bad ones, both again below the cut, the strengths on either side of it (NaN before the run) and the last one.
    """
    lost, below = np.append(0, np.cumsum(good - bad)), np.append(0, np.cumsum(good + bad))
    k = int(lost[:-1].argmin())
    return below[-1], lost[-1], below[k], lost[k], strength[k - 1] if k else np.nan, strength[k], strength[-1]


def _best_of_runs(runs: Iterable[tuple]) -> tuple[float, float]:
    """(quantile, threshold) of the best cut of consecutive runs."""
    count, lost, last, best = 0, 0, np.nan, (np.inf, 0, 0.0)
    for n, total, below, least, low, high, end in runs:
        low = last if np.isnan(low) else low
        best = min(best, (lost + least, count + below, (high - 1 if np.isnan(low) else low) / 2 + high / 2), key=lambda x: x[0])
        count, lost, last = count + n, lost + total, end
    best = min(best, (lost, count, last + 0.5), key=lambda x: x[0])
    return float(best[1] / count), float(best[2])


def best_quantile(strength: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """(quantile, threshold): where the fewest labels disagree with a cut of the strengths, midway to the next one."""
    values, at = np.unique(strength, return_inverse=True)
    return _best_of_runs([_best_cut(values, np.bincount(at, good), np.bincount(at, ~good))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(FEATURES))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            x = features(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)),
                 pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))], ["key", "x"])


def _labelled_features(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str) -> DataFrame:
    """(good, x, place) of every labelled text, stored; ``place`` numbers the bad ones and then the good ones from 0, in an order that only ``x`` decides.

    Texts become features where they lie, so only features are shuffled.
    """
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    known = labels.select(F.col(f"`{key}`").alias("key"), (F.col(f"`{label}`") > 0).alias("good")).where("good is not null")
    found = texts.mapInArrow(_features, f"key {texts.schema['key'].dataType.simpleString()}, x array<double>").join(known, "key")
    known = store(found.select("good", "x"), "quality_features")  # sorting reads its input twice
    rows = store(known.orderBy("good", F.xxhash64("x"), "x").withColumn("id", F.monotonically_increasing_id()), "quality_order")
    part = F.shiftright("id", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    first = F.create_map(*[F.lit(v) for r, start in zip(sizes, starts) for v in (r.part, start)]) if sizes else F.create_map(F.lit(0), F.lit(0))
    return rows.select("good", "x", (first[part] + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))).alias("place"))


def _pairs(rows: DataFrame, n_bad: int, n_good: int, rivals: int) -> DataFrame:
    """Feature differences, better less worse: each row of the more frequent label with ``rivals`` of the other, which take turns."""
    bad, good = rows.where("not good").select("x", "place"), rows.where("good").select("x", (F.col("place") - n_bad).alias("place"))
    many, few, n = (good, bad, n_bad) if n_good >= n_bad else (bad, good, n_good)
    turn = many.select(F.col("x").alias("y"), F.explode(F.sequence(F.lit(0), F.lit(rivals - 1))).alias("rival"), F.col("place").alias("of"))
    met = turn.withColumn("place", F.pmod(F.col("of") * rivals + F.col("rival"), F.lit(n))).join(few, "place")
    better, worse = ("y", "x") if n_good >= n_bad else ("x", "y")
    return met.select(F.zip_with(better, worse, lambda a, b: a - b).alias("x"))


def train_quality(docs: DataFrame, labels: DataFrame, settings: RankingSettings = RankingSettings(), text: str = "text",
                  label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Learn from pairs of one document labelled 1 and one labelled 0, where the former is preferred.

    ``labels`` has a label for some of the keys of ``docs``.  Every labelled row
    takes part in pairs and in the choice of the threshold: every row of the more frequent label meets
    ``settings.rivals`` rows of the other.  Rows without a label are ignored; a
    null text counts as empty.  If either label is missing, all texts are equally strong.

    Tasks add up what a step needs from their pairs, so only sums reach the driver.
    """
    rows = _labelled_features(docs, labels, text, label, key)
    n_bad, n_good = rows.agg(F.count_if(~F.col("good")), F.count_if("good")).first()
    if not n_bad or not n_good:
        return QualityModel(np.zeros(len(FEATURES)), 0.0, 0.0)
    pairs = store(_pairs(rows, n_bad, n_good, settings.rivals), "quality_pairs")

    def sums(w: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(_pair_sums(_matrix(batch.column(0)), w) for batch in batches)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

        return np.sum([r.sums for r in pairs.mapInArrow(add, "sums array<double>").collect()], axis=0)

    weights = _minimise(sums, len(FEATURES), settings)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_matrix(batch.column(1)) @ weights)], ["good", "strength"])

    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([[float(v) for v in _best_cut(*(c.to_numpy() for c in batch.columns))]])], ["run"])

    counts = rows.select("good", "x").mapInArrow(strengths, "good boolean, strength double").groupBy("strength").agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    runs = counts.orderBy("strength").mapInArrow(cuts, "run array<double>").collect()
    quantile, threshold = _best_of_runs(r.run for r in runs)
    return QualityModel(weights, threshold, quantile)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "quality", cut: float = 0.5) -> DataFrame:
    """Add ``column``, from 0 to 1: the logistic function of a text's strength, which is ``cut`` at the model's quantile.

    The whole text counts; a null text is empty.  Other columns are kept; one
    named like ``column`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != column.lower()]
    shift = np.log(cut / (1 - cut))

    @F.pandas_udf("double")
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            found = [model.strength(features(block)) for block in blocks(pa.array(series, type=pa.large_string(), from_pandas=True))]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(found) + shift if found else np.zeros(0), -500, 500))))

    return docs.select(*[F.col(f"`{c}`") for c in kept], quality(F.col(f"`{text}`")).alias(column))

"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: each weight has its own learning rate,
and an L1 penalty keeps most weights at exactly zero, so the fitted model is a
short list of weights that is broadcast to every task.  A text's features are
its distinct words, word beginnings (so that an inflected or compound form
counts like its stem), word pairs and pairs with one word between them, each
hashed to one of ``2**bits`` weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.samples import labelled_texts, sample_labels
from gridledger.llm.textblocks import ALNUM, Block, blocks, distinct, mix, word_hashes

#: Bytes of a word beginning.
STEM_BYTES = 5

#: Multipliers that keep words, beginnings, pairs and skip pairs apart.
_STEM = np.uint64(0xE7037ED1A0B428DB)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_SKIP = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class FtrlSettings:
    """Training parameters.  ``max_rows`` bounds the labelled rows that the model is fitted on."""

    bits: int = 20
    max_rows: int = 16_000
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature index, and the bias."""

    bits: int
    index: np.ndarray
    weight: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, dtype=np.float32)
        table[self.index] = self.weight
        return table


def features(block: Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of every word, beginning, pair and skip pair of a block, repeats included."""
    words, offsets = word_hashes(block, ALNUM)
    doc = np.repeat(np.arange(len(block)), np.diff(offsets))
    found = [(doc, words), (doc, mix(word_hashes(block, ALNUM, STEM_BYTES)[0] * _STEM))]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        same = doc[gap:] == doc[:-gap]
        found.append((doc[gap:][same], mix(words[:-gap] * factor + words[gap:])[same]))
    return np.concatenate([d for d, _ in found]), np.concatenate([f for _, f in found]) >> np.uint64(64 - bits)


class Ftrl:
    """The state of a fit: ``z`` and ``n`` of every weight.  The bias is a last coordinate without penalty."""

    def __init__(self, settings: FtrlSettings):
        self.settings = settings
        size = (1 << settings.bits) + 1
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray) -> np.ndarray:
        s = self.settings
        slack = np.abs(self.z[at]) - np.where(at == len(self.z) - 1, 0.0, s.l1)
        rate = (s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2
        return np.where(slack > 0, -np.sign(self.z[at]) * slack / rate, 0.0)

    def learn(self, at: np.ndarray, label: float) -> None:
        """Take one text, given by its distinct features."""
        at = np.append(at, len(self.z) - 1)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        change = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.settings.alpha
        self.z[at] += gradient - change * w
        self.n[at] += gradient**2

    def model(self) -> ToxicityModel:
        final = self.weights(np.arange(len(self.z)))
        index = np.flatnonzero(final[:-1])
        return ToxicityModel(self.settings.bits, index, final[index].astype(np.float32), float(final[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings(), text: str = "text",
                   label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Fit the model on at most ``settings.max_rows`` labelled rows, chosen by a hash of their key.

    ``labels`` has a label for some of the keys of ``docs``.  Null labels are
    ignored; a null text counts as empty.  Without any labelled row the model
    scores every text 0.5.

    Texts become lists of features where they lie.  One task takes the lists in
    turn, all of them once for each epoch, and holds only a batch at a time.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                doc, feature = features(block, settings.bits)
                pairs = distinct(doc.astype(np.uint64) << np.uint64(settings.bits) | feature)
                cuts = np.searchsorted(pairs >> np.uint64(settings.bits), np.arange(len(block) + 1)).astype(np.int32)
                found = pa.array((pairs & np.uint64((1 << settings.bits) - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*(c.slice(block.first, len(block)) for c in batch.columns[:2]),
                                                  pa.ListArray.from_arrays(cuts, found)], ["key", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Ftrl(settings)
        for batch in batches:
            cuts, found = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy()
            for y, a, b in zip(batch.column(0).to_pylist(), cuts[:-1], cuts[1:], strict=True):
                state.learn(found[a:b], y)
        model = state.model()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.index, -1)), pa.array(np.append(model.weight.astype(float), model.bias))], ["index", "weight"])

    sample = labelled_texts(docs, sample_labels(labels, settings.max_rows, label, key), text, key)
    kind = sample.schema["key"].dataType.simpleString()
    rows = (sample.mapInArrow(listed, f"key {kind}, label double, features array<int>").repartition(1)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))))
            .sortWithinPartitions("epoch", F.xxhash64("key", "epoch"), "key", "label", "features").select("label", "features"))
    table = rows.mapInArrow(fit, "index long, weight double").toArrow()
    index, weight = table["index"].to_numpy(), table["weight"].to_numpy()
    return ToxicityModel(settings.bits, index[index >= 0], weight[index >= 0].astype(np.float32), float(weight[index < 0].sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """Add ``column``: the probability, from 0 to 1, that a text is toxic.

    The whole text counts.  Null and empty texts get the score of a text
    without words.  Every input column is kept; one named like ``column`` is
    replaced.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != column.lower()]
    base = docs.select(*[F.col(f"`{c}`") for c in kept])
    if text not in kept:
        base = base.withColumn(text, docs[text])

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        table = model.dense()
        for series in texts:
            total = np.full(len(series), model.bias)
            for block in blocks(pa.array(series, type=pa.large_string(), from_pandas=True)):
                doc, feature = features(block, model.bits)
                hit = np.flatnonzero(table[feature])
                pairs = distinct(doc[hit].astype(np.uint64) << np.uint64(model.bits) | feature[hit])
                value = table[pairs & np.uint64((1 << model.bits) - 1)]
                total[block.first : block.first + len(block)] += np.bincount(
                    (pairs >> np.uint64(model.bits)).astype(np.int64), value, len(block))
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return base.withColumn(column, toxicity(F.col(f"`{text}`")))

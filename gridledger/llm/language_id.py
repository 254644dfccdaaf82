"""Language identification by unigram piece models, summed over all segmentations.

Every language has a probability for each piece of a fixed public subword
vocabulary.  The probability of a word is the sum over all ways to cut it into
pieces, which a forward pass over its characters gives; that of a text is the
product over its words.  The piece probabilities are fitted by expectation
maximisation on a bounded sample of labelled texts, in which rare languages have
as many texts as common ones if there are so many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.components import cut_lineage
from gridledger.llm.longmap import LongMap
from gridledger.llm.pieces import Segments, Vocabulary, vocabulary
from gridledger.llm.textblocks import Block, blocks

#: Probability of a character that is no piece, the same in every language.
_UNKNOWN = 1e-7
#: Probabilities are multiplied by this for each character, which keeps those of long words in range.
_LIFT = 16.0
_RESCALE_EVERY = 32

#: Word scores that a worker remembers before it starts afresh.
REMEMBERED = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """``weights[piece, language]``: piece probabilities, for the languages in ``names``."""

    model_file: str
    names: list[str]
    weights: np.ndarray


def _forward(pieces: Vocabulary, s: Segments, weights: np.ndarray) -> np.ndarray:
    """Log probability of each distinct segment in each language."""
    base = np.cumsum(s.length + 1) - (s.length + 1)
    sums = np.zeros((int((s.length + 1).sum()), weights.shape[1]))
    sums[base] = 1.0
    log = np.zeros((len(base), weights.shape[1]))
    for i, n, found in pieces.steps(s):
        here = base[:n] + i
        covered = np.zeros(n, dtype=bool)
        for size, hit, piece in found:
            sums[here[hit]] += sums[here[hit] - size] * weights[piece] * _LIFT**size
            if size == 1:
                covered[hit] = True
        sums[here[~covered]] += sums[here[~covered] - 1] * _UNKNOWN * _LIFT
        if i % _RESCALE_EVERY == 0:
            recent = here[:, None] - np.arange(min(pieces.longest, i + 1))
            top = sums[here]
            sums[recent] /= top[:, None, :]
            log[:n] += np.log(top)
    return log + np.log(sums[base + s.length]) - s.length[:, None] * np.log(_LIFT)


def _expected_counts(pieces: Vocabulary, s: Segments, uses: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each language uses each piece, for ``uses[segment, language]`` occurrences of the segments.

    ``log`` holds the log probability of every prefix.  Only its differences over
    one piece are ever turned back, so that a segment may have any length.
    """
    base = np.cumsum(s.length + 1) - (s.length + 1)
    log = np.zeros((int((s.length + 1).sum()), weights.shape[1]))
    steps = []
    for i, n, found in pieces.steps(s):
        here = base[:n] + i
        total, bare = np.zeros((n, weights.shape[1])), np.ones(n, dtype=bool)
        for size, hit, piece in found:
            total[hit] += weights[piece] * np.exp(log[here[hit] - size] - log[here[hit] - 1])
            if size == 1:
                bare[hit] = False
        total[bare] += _UNKNOWN
        log[here] = log[here - 1] + np.log(total)
        steps.append((here, found, np.flatnonzero(bare)))
    counts = np.zeros_like(weights)
    through = np.zeros_like(log)  # expected uses of a segmentation with a cut at this place
    through[base + s.length] = uses
    for here, found, bare in reversed(steps):
        at = here[bare]
        through[at - 1] += through[at] * _UNKNOWN * np.exp(log[at - 1] - log[at])
        for size, hit, piece in found:
            at = here[hit]
            passed = through[at] * weights[piece] * np.exp(log[at - size] - log[at])
            through[at - size] += passed
            for language in range(counts.shape[1]):
                counts[:, language] += np.bincount(piece, passed[:, language], len(counts))
    return counts


def _sample(known: DataFrame, max_rows: int) -> DataFrame:
    """(text, lang) of at most ``max_rows`` rows of ``known(key, text, lang)``, dealt evenly among languages, at least one each."""
    span = 1 << 40
    placed = known.withColumn("place", F.pmod(F.xxhash64("key"), F.lit(span)))
    found = placed.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")).orderBy("n", "lang").collect()
    shares, left = [], max_rows
    for i, r in enumerate(found):
        share = min(r.n, max(1, left // (len(found) - i)))
        left -= share
        # a range of places that holds enough rows, so that few are ranked
        shares.append((r.lang, share, max(r.first, min(span, span * (2 * share + 50) // r.n))))
    wanted = known.sparkSession.createDataFrame(shares, "lang string, share long, last long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "key", "text"))
    return (placed.join(F.broadcast(wanted), "lang").where("place <= last").distinct()
            .withColumn("rank", rank).where("rank <= share").select("text", "lang"))


def train_language_model(labelled: DataFrame, model_file: str, max_rows: int = 2000, rounds: int = 2,
                         text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit piece probabilities on at most ``max_rows`` labelled texts, chosen by language and a hash of their key.

    Rows with a null language, or a text that is null or has no letter, are ignored.
    """
    known = labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")
                            ).where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    sample = cut_lineage(_sample(known, max_rows))
    names = [r.lang for r in sample.select("lang").distinct().orderBy("lang").collect()]
    size = len(vocabulary(model_file))
    weights = np.full((size, len(names)), 1.0 / size)

    def expect(weights: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, total = vocabulary(model_file), np.zeros_like(weights)
            for batch in batches:
                language = np.array([names.index(x) for x in batch.column(1).to_pylist()], dtype=np.int64)
                for block in blocks(batch.column(0)):
                    s = Segments(block, pieces.joined, fold=True)
                    row = np.searchsorted(s.offsets, s.starts, "right") - 1
                    of = language[block.first + row]
                    uses = np.bincount(s.kind * len(names) + of, minlength=len(s.first) * len(names))
                    total += _expected_counts(pieces, s, uses.reshape(-1, len(names)).astype(float), weights)
            piece, of = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(of), pa.array(total[piece, of])],
                                             ["piece", "language", "uses"])

        return run

    for _ in range(rounds if names else 0):
        # at most one row for each piece and language
        found = (sample.mapInArrow(expect(weights), "piece long, language long, uses double")
                 .groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas())
        counts = np.full((size, len(names)), 0.01)
        counts[found["piece"], found["language"]] += found["uses"]
        weights = counts / counts.sum(axis=0)
    return LanguageModel(model_file, names, weights)


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model, self.pieces = model, vocabulary(model.model_file)
        self._forget()

    def _forget(self) -> None:
        self.known = LongMap(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))
        self.logs = np.zeros((0, len(self.model.names)), dtype=np.float32)

    def score(self, block: Block) -> np.ndarray:
        """Log probability of each document in each language."""
        s = Segments(block, self.pieces.joined, fold=True)
        if len(self.logs) > REMEMBERED:
            self._forget()
        new = s.only(np.flatnonzero(self.known.get(s.content, -1) < 0))
        self.known.add(new.content, np.arange(len(new.content)) + len(self.logs))
        self.logs = np.concatenate([self.logs, _forward(self.pieces, new, self.model.weights).astype(np.float32)])
        by_segment = self.logs[self.known.get(s.content, -1)][s.kind].astype(float)
        sums = np.concatenate([np.zeros((1, by_segment.shape[1])), np.cumsum(by_segment, axis=0)])
        cuts = np.searchsorted(s.starts, s.offsets)
        return sums[cuts[1:]] - sums[cuts[:-1]]


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score) for every row: the likeliest language of the whole text and its probability.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for block in blocks(batch.column(1)):
                log = scorer.score(block)
                best = log.argmax(axis=1)
                share = 1 / np.exp(log - log.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), batch.column(2).slice(block.first, len(block)),
                     pa.array([shared.value.names[b] for b in best]), pa.array(share)],
                    ["key", "letters", "lang_pred", "score"])

    source = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), source.alias("text"),
                       F.coalesce(source.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not model.names:
        return rows.select(F.col("key").alias(key), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(identify, f"key {kind}, letters boolean, lang_pred string, score double").select(
        F.col("key").alias(key), F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))

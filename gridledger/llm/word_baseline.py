"""Smoothed unigram word model, the yardstick for other language models.

Words are counted by a 64-bit hash over all training texts.  Words that make up
at least ``1 / 2**20`` of all tokens, of which there can be no more than that
many, are broadcast; the rest are looked up by a join.  So no frequent word
ever meets in one task, and the vocabulary may grow without bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import store
from gridledger.llm.longmap import LongMap
from gridledger.llm.textblocks import SPACED, blocks, word_hashes

#: Stands for the end of a text among the word hashes.
END = np.uint64(0)
_SHARE = 1 << 20


def _tally(words: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rank = np.argsort(words)
    words, uses = words[rank], uses[rank]
    new = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    return words[new], np.add.reduceat(uses, new)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, uses = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            new, _ = word_hashes(block, SPACED)
            new = np.append(new, np.full(len(block), END))
            words, uses = _tally(np.append(words, new), np.append(uses, np.ones(len(new), dtype=np.int64)))
            if len(words) > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(uses)], ["word", "uses"])
                words, uses = words[:0], uses[:0]
    if len(words):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(uses)], ["word", "uses"])


def unigram_baseline(docs: DataFrame, training: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score) for every row of ``docs``.

    Tokens are the words between white space, A-Z lower-cased, and one end.  A
    token seen c times among N training tokens of V kinds costs
    log10((c + 0.5) / (N + 0.5 * (V + 1))).  Null texts are empty; keys may repeat
    or be null.
    """
    counts = store(training.select(F.col(f"`{text}`")).mapInArrow(_count, "word long, uses long")
                         .groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("uses") * _SHARE >= total).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["uses"].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, uses = shared.value
        table = LongMap(words.view(np.uint64), uses)
        for batch in batches:
            for block in blocks(batch.column(2)):
                found, offsets = word_hashes(block, SPACED)
                count = np.append(table.get(found, 0), 0)
                logs = np.where(count > 0, np.log10(count + 0.5), 0.0)
                ends = float(table.get(np.array([END]), 0)[0])
                known, sums = np.append(0, np.cumsum(count > 0)), np.append(0.0, np.cumsum(logs))
                rare = count[:-1] == 0
                cuts = np.append(0, np.cumsum(rare))[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), batch.column(1).slice(block.first, len(block)),
                     pa.array(np.diff(offsets) + 1),
                     pa.array(np.diff(known[offsets]) + (ends > 0)), pa.array(np.diff(sums[offsets]) + np.log10(ends + 0.5)),
                     pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(found[rare].view(np.int64)))],
                    ["row", "key", "n_tokens", "n_known", "logs", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(
        look_up, f"row long, key {kind}, n_tokens long, n_known long, logs double, rare array<long>"), "word-scores")
    looked = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
              .groupBy("row").agg(F.count("uses").alias("known"), F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.5)).alias("more")))
    per_token = float(np.log10(total + 0.5 * (kinds + 1)))
    return rows.join(looked, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"))

"""Bounded samples of labelled texts, drawn from the labels so that no text is shuffled to find them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labels(labels: DataFrame, max_rows: int, label: str, key: str) -> DataFrame:
    """(key, label) of at most ``max_rows`` rows with a label, chosen by a hash of their key."""
    known = labels.where(F.col(f"`{label}`").isNotNull()).select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("double").alias("label"))
    return known.orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)


def labelled_texts(docs: DataFrame, sample: DataFrame, text: str, key: str) -> DataFrame:
    """(key, label, text) of the documents in ``sample``, which is broadcast."""
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return texts.join(F.broadcast(sample), "key").select("key", "label", "text")

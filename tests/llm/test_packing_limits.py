"""Each capacity of a sequence can be the one that is full; all texts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from gridledger.llm.packing import SequenceLimits, pack_pieces, token_pieces


@pytest.mark.parametrize("limits, full", [
    (SequenceLimits(tokens=64, documents=64, attention=64**2), (64, None, None)),
    (SequenceLimits(tokens=64, documents=2, attention=64**2), (None, 2, None)),
    (SequenceLimits(tokens=64, documents=64, attention=16**2), (None, None, 16**2))])
def test_each_capacity_binds(spark, limits, full):
    docs = spark.createDataFrame([(i, "word " * (i % 4 * 20 + 1)) for i in range(60)], "doc_id long, text string")
    pieces = token_pieces(docs, os.environ["TOKENIZER_DIR"], max_tokens=limits.longest).cache()
    used = pack_pieces(pieces, limits).groupBy("sequence_id").agg(
        F.sum("length"), F.count("*"), F.sum(F.col("length") * F.col("length"))).agg(*[F.max(c) for c in (
            "sum(length)", "count(1)", "sum((length * length))")]).first()
    room = (limits.tokens, limits.documents, limits.attention)
    assert all(a <= b for a, b in zip(used, room, strict=True))
    assert all(b is None or a == b for a, b in zip(used, full, strict=True))


def test_pieces_that_fit_no_sequence_are_refused(spark):
    pieces = spark.createDataFrame([(1, 17)], "doc_id long, length long")
    with pytest.raises(ValueError):
        pack_pieces(pieces, SequenceLimits(tokens=64, attention=16**2))

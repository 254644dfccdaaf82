"""The steps of the corpus pipeline on texts made up for the tests."""

import os

import numpy as np
import tokenizers

import pytest

from corpus_pipeline import clean_text, drop_contaminated, drop_copies, drop_toxic, pack, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string"


def prose(n, seed):
    words = np.random.default_rng(seed).choice([f"w{i}ord" for i in range(4000)], n)
    return " ".join(words).capitalize() + "."


def documents(spark, texts):
    """Rows with a missing id, a repeated id and columns named like those that steps add."""
    ids = [None, 7, 7, *range(10, 7 + len(texts))]
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", "n") for i, t in zip(ids, texts)], COLUMNS)


@pytest.fixture
def folder(spark, scratch):
    insults = [(i, prose(30, i) + " You scoundrel!" * (i % 4 == 0), int(i % 4 == 0)) for i in range(100, 400)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "k", "n") for i, t, _ in insults], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in insults], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", prose(25, 1)), ("b2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_labelled_insults_are_dropped(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(100, 400) if i % 4}


def test_lines_are_cleaned_and_columns_kept(spark):
    good = prose(60, 2)
    docs = documents(spark, [good + "\nHome | News | Sport | More", good, None, "", "| a | b | c |"])
    rows = clean_text(spark, docs, "").collect()
    assert [tuple(r) for r in rows] == [(i, good, "en", "s", len(good), "k", "n") for i in (None, 7)]


def test_copies_go_by_row_not_by_id(spark):
    a, b = prose(80, 3), prose(80, 4)
    kept = drop_copies(spark, documents(spark, [a, b, a, a + " More.", None, None]), "").collect()
    assert sorted(str(r.text)[:20] for r in kept) == sorted([a[:20], b[:20], "None", "None"])


def test_benchmark_passages_go_by_row_not_by_id(spark, folder):
    leak, clean = prose(40, 5) + " " + prose(25, 1), prose(60, 6)
    kept = drop_contaminated(spark, documents(spark, [leak, clean, leak, clean, None]), folder).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(7, clean), (10, clean), (11, None)]


def test_whole_run_packs_what_is_left(spark, folder):
    found = run(spark, folder)
    left = {i for i in range(100, 400) if i % 4}
    assert {r.doc_id for r in found.collect()} == left and found.count() == len(left)


def test_sequences_can_be_rebuilt_from_the_result(spark):
    texts = ["one two three", "", None, "word " * 5000, "É 日本"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences = {}
    for r in pack(spark, docs, "").collect():
        ids = sequences.setdefault(r.sequence_id, np.full(2048, -1))
        assert (ids[r.offset : r.offset + r.length] == -1).all()
        ids[r.offset : r.offset + r.length] = np.frombuffer(r.ids, "<u4")
    encode = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").encode
    expected = [i for t in texts for i in [*encode(t or "", add_special_tokens=False).ids, 0]]
    assert sorted(i for ids in sequences.values() for i in ids if i >= 0) == sorted(expected)

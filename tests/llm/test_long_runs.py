"""Texts with very long words, lines, blanks and quotes, and clashing column names; all made up for the tests."""

import os
import random
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers

from gridledger.llm.language_id import identify_language, train_language_model
from gridledger.llm.line_cleaning import clean_lines
from gridledger.llm.packing import token_pieces
from gridledger.llm.quotes import link_quotes
from gridledger.llm.token_counts import count_tokens
from gridledger.llm.url_aliases import UrlRule, judge_urls

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def letters(n, seed=1):
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=n))


def test_cleaning_a_word_of_a_million_letters(spark):
    lines = [letters(1_000_000), "one two three four five six seven eight nine ten eleven twelve thirteen", "  a b"]
    docs = spark.createDataFrame([(1, "\n".join(lines), 5, 6)], "doc_id long, text string, _source int, _counts int")
    start = time.monotonic()
    row = clean_lines(docs).first()
    assert row.clean_text == f"{lines[0]}\n{lines[2]}" and (row._source, row._counts) == (5, 6)
    assert time.monotonic() - start < 30


def test_language_model_learns_from_long_words(spark):
    rows = [(i, f"the green house {letters(n, i)}", "en") for i, n in enumerate([90, 120, 3000])]
    rows += [(9, "das grüne haus", "de")]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(known, f"{TOKENIZERS}/piece_bpe_32k.model")
    assert np.isfinite(model.weights).all() and (model.weights > 0).all()
    found = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in identify_language(known, model).collect()}
    assert found == {0: ("en", True), 1: ("en", True), 2: ("en", True), 9: ("de", True)}


def test_quote_marks_without_end(spark):
    rows = [(1, 0, "A question?", 1), (1, 1, "> A question?\nAn answer.", 1), (1, 2, ">" * 100_000 + "\nLost.", 1)]
    found = link_quotes(spark.createDataFrame(rows, "conv_id long, turn int, text string, top int"))
    assert {r.turn: (r.reply_to, r.top) for r in found.collect()} == {0: (None, 1), 1: (0, 1), 2: (None, 1)}


def test_packing_a_million_blanks(spark):
    text = "a" + " " * 1_000_000 + "b"
    pieces = token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), TOKENIZERS).orderBy("start").collect()
    expected = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist() == [*expected, 0]


def test_counting_tokens_of_a_long_word(spark):
    texts = [letters(20_000), "short " + letters(300, 2)]
    start = time.monotonic()
    found = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{TOKENIZERS}/piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: len(plain.encode(t)) for i, t in enumerate(texts)}
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("target", ["http://bad.test/x?a=1&amp;b=2", "http://bad.test/x?a=1&#38;b=2", "http:&#x2F;&#x2F;bad.test/x?a=1&b=2"])
def test_links_written_with_entities(spark, target):
    pages = spark.createDataFrame(
        [(1, "http://bad.test/x?a=1&b=2", ""), (2, "http://copy.test/", f'<link rel="canonical" href="{target}">')],
        "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(pages, [UrlRule("bad.test", "/", "block")]).collect()} == {"block"}

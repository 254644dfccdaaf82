"""Text operators on small rows made up for the tests, odd ones included, against plain Python versions."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from gridledger.llm.decontamination import decontaminate
from gridledger.llm.language_id import identify_language, train_language_model
from gridledger.llm.line_cleaning import clean_lines
from gridledger.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from gridledger.llm.packing import pack_pieces, token_pieces
from gridledger.llm.ppm import _Predictor, score_texts, train_ppm
from gridledger.llm.quotes import link_quotes
from gridledger.llm.token_counts import count_tokens
from gridledger.llm.toxicity import score_toxicity, train_toxicity
from gridledger.llm.url_aliases import UrlRule, judge_urls
from gridledger.llm.word_baseline import unigram_baseline

TOKENIZERS = os.environ["TOKENIZER_DIR"]
MODEL = f"{TOKENIZERS}/piece_bpe_32k.model"
ODD = [None, "", " \n\t", "one", "ÉTÉ été K 日本語 😀", "a b c d e f g h " * 40, "x" * 3000, "<|endoftext|> </s>", "  two   gaps\n\n"]


def words(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", small)


@pytest.fixture(scope="module")
def texts():
    """Random sentences, some with small changes, and the odd texts."""
    random = np.random.default_rng(5)
    pool = [f"w{i}" for i in range(300)]
    made = []
    for _ in range(40):
        base = list(random.choice(pool, 60))
        for changes in (0, 0, 1, 2, 4):
            copy = list(base)
            for at in random.integers(0, 60, changes):
                copy[at] = "changed"
            made.append(" ".join(copy))
    return ODD + made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).cache()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    found = {r.doc_id: r for r in near_duplicates(docs, NearDuplicateSettings(shingle=4)).collect()}
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [
        (len(s), top(i), top(i) == i) for i, s in enumerate(sets)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, extra string")
    assert near_duplicates(none).count() == clean_lines(none).count() == count_tokens(none, MODEL).count() == 0
    assert pack_pieces(token_pieces(none, TOKENIZERS).drop("ids")).count() == 0
    assert decontaminate(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_token_counts_match_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in count_tokens(docs, MODEL, budget=9, prefixes=True).collect():
        text = texts[r.doc_id] or ""
        assert r.n_tokens == len(model.encode(text))
        counts = np.frombuffer(r.prefix_tokens, "<i4")
        if len(text) < 100:
            assert list(counts) == [len(model.encode(text[: i + 1])) for i in range(len(text))]
        assert len(model.encode(text[: r.budget_chars])) <= 9


def test_packing_round_trip(docs, texts):
    reference = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    placed = pack_pieces(token_pieces(docs, TOKENIZERS, max_tokens=2048)).collect()
    ids, sequences = {}, {}
    for r in sorted(placed, key=lambda r: r.piece):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_decontamination_finds_every_window(spark):
    item = " ".join(f"q{i}" for i in range(14))
    rows = [(1, "start " + item.upper() + " end"), (2, "q0 q1 q2"), (3, None), (4, " ".join(item.split()[2:12]) + "."), (5, "É " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", "q1 q2"), ("c", None), ("d", "é " * 12)], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in decontaminate(docs, items).collect()}
    assert found == {1: (16, 14, ["a", "b"]), 2: (3, 2, ["b"]), 3: (0, 0, []), 4: (10, 10, ["a"]), 5: (12, 0, [])}


def test_line_cleaning(spark):
    prose = "This is a full sentence with plenty of words in it, and it ends well. " * 3
    rows = [(1, prose), (2, prose + "\nHome | News | Sport | Weather | More"), (3, "Home | News | Sport | Weather\n" * 9), (4, None)]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "|" not in found[2].clean_text and found[3].clean_text.strip() == "" and found[4].clean_text is None
    assert [found[i].kept for i in (3, 4)] == [False, False] and found[3].n_dup_lines == 8
    assert found[1].n_repeat_words == found[1].n_words == 45 and found[1].base_failed


def test_ppm_probabilities_sum_to_one(docs):
    trie = train_ppm(docs, order=3)
    predictor = _Predictor(trie)
    for context in (b"w12", b" ch", b"zzz"):
        before = sum(b << 8 * (j + 1) for j, b in enumerate(reversed(context)))
        assert (10 ** predictor.score(np.arange(256, dtype=np.uint64) + np.uint64(before))).sum() == pytest.approx(1, abs=1e-6)
    assert score_texts(docs, trie).where("score >= 0 or score is null").count() == 0


def test_ppm_scores_use_rare_runs(docs, texts):
    def spell(text):
        return b"\xfe" * 4 + re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()) + b"\xff"

    follows = defaultdict(Counter)
    for s in map(spell, texts[::2]):
        for i in range(4, len(s)):
            for k in range(5):
                follows[s[i - k : i]][s[i]] += 1

    def cost(before, byte):
        total, excluded = 0, set()
        for k in range(4, -1, -1):
            after = {b: n for b, n in follows.get(before[4 - k :], {}).items() if b not in excluded}
            if byte in after:
                return total + np.log10((after[byte] - 0.5) / sum(after.values()))
            if after:
                total += np.log10(0.5 * len(after) / sum(after.values()))
                excluded |= set(after)
        return total - np.log10(256 - len(excluded))

    expected = [sum(cost(s[i - 4 : i], s[i]) for i in range(4, len(s))) for s in map(spell, texts)]
    for entries in (300, 1 << 21):
        found = {r.doc_id: r.score for r in score_texts(docs, train_ppm(docs.where("doc_id % 2 = 0"), 4, entries)).collect()}
        assert [found[i] for i in range(len(texts))] == pytest.approx(expected)


def test_unigram_baseline(docs, texts):
    seen = [*words(texts[20]), None, *words(texts[4]), None]
    found = {r.doc_id: r for r in unigram_baseline(docs, docs.where("doc_id in (4, 20)")).collect()}
    for i, text in enumerate(texts):
        counts = [seen.count(w) for w in [*words(text), None]]
        expected = sum(np.log10((c + 0.5) / (len(seen) + 0.5 * (len(set(seen)) + 1))) for c in counts)
        assert (found[i].n_tokens, found[i].n_known) == (len(counts), sum(c > 0 for c in counts))
        assert found[i].base_score == pytest.approx(expected)


def test_classifiers_on_held_out_rows(spark):
    random = np.random.default_rng(3)
    rows = []
    for i in range(400):
        lang, pool = [("en", "the and with house green water"), ("de", "der und mit haus grün wasser")][i % 2]
        text = " ".join(random.choice(pool.split(), 12))
        rows.append((i, text + " scoundrel" * (i % 5 == 0), lang, int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    scored = score_toxicity(test, train_toxicity(train, train))
    assert scored.where((F.col("toxicity") >= 0.5) != (F.col("toxic") == 1)).count() == 0
    model = train_language_model(train, MODEL)
    assert identify_language(test, model).join(test, "doc_id").where("lang <> lang_pred").count() == 0
    odd = identify_language(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string"), model)
    assert {r.lang_pred for r in odd.collect()} == {"und"}


def test_url_verdicts_reach_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://bad.test/x", None), (2, "http://copy.test/a", link.format("http://bad.test/x")),
            (3, "https://www.copy.test/a/#top", ""), (4, "http://good.test/ok/1", link.format("http://bad2.test/")),
            (5, "http://other.test/", link.format("http://bad2.test/")), (6, None, None), (7, "no address", "")]
    rules = [UrlRule("bad.test", "/", "block"), UrlRule("bad2.test", "/", "block"), UrlRule("good.test", "/ok/", "allow")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in found.collect()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}


def test_quotes_become_threads(spark):
    rows = [(1, 0, "Hello there"), (1, 1, "> hello there\nFine"), (1, 2, "> > Hello there\n> Fine\nGood"), (1, 3, None),
            (2, 0, "> Hello there\nNo such message here"), (2, 1, "> unknown\n")]
    found = link_quotes(spark.createDataFrame(rows, "conv_id long, turn int, text string")).collect()
    assert {(r.conv_id, r.turn): (r.own_text, r.reply_to, r.thread, r.depth) for r in found} == {
        (1, 0): ("Hello there", None, 0, 0), (1, 1): ("Fine", 0, 0, 1), (1, 2): ("Good", 1, 0, 2), (1, 3): (None, None, 3, 0),
        (2, 0): ("No such message here", None, 0, 0), (2, 1): ("", None, 1, 0)}

"""Quality ranking, vector codes and source divergence against plain versions on small made-up rows."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm.quality_ranking import RankingSettings, best_quantile, fit_preferences, score_quality, train_quality
from gridledger.llm.source_divergence import source_divergence
from gridledger.llm.vector_codes import CodeSettings, encode_vectors, fit_codebooks, nearest_entries

DOCS = "doc_id long, text string, lang string, source string"


# -- vector codes -----------------------------------------------------------------------------

def plain_codes(rows, settings):
    """Codebooks and codes with every distance measured, on Python integers."""
    kept = {k: [int(np.floor(x * settings.scale)) for x in v] for k, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // settings.parts
    cut = {k: [v[i * width:(i + 1) * width] for i in range(settings.parts)] for k, v in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:settings.entries]] for p in range(settings.parts)]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(settings.rounds):
        for p, book in enumerate(books):
            members = collections.defaultdict(list)
            for v in cut.values():
                members[near(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if members[i] else entry
                        for i, entry in enumerate(book)]
    return books, {k: ("".join(f"{near(x, b)[1]:02x}" for x, b in zip(v, books)), sum(near(x, b)[0] for x, b in zip(v, books)))
                   for k, v in cut.items()}


@pytest.mark.parametrize("count", [400, 5])
def test_codes_equal_measuring_every_entry(spark, count):
    draw = random.Random(3)
    settings = CodeSettings(parts=4, entries=16, rounds=3)
    rows = [(i, [round(draw.gauss(0, 0.2), 2) for _ in range(8)]) for i in range(count)]
    rows += [(count + i, rows[i % 3][1]) for i in range(9)]  # copies, so that entries tie
    rows += [(1000, None), (1001, []), (1002, [None] + [0.0] * 7), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8)]
    # the other columns are named like the new ones and like the operator's own
    frame = spark.createDataFrame([(k, v, 1, 2, 3) for k, v in rows],
                                  "vec_id long, embedding array<float>, code int, key int, cell int").repartition(3)
    rows = [(k, v and [None if x is None else float(np.float32(x)) for x in v]) for k, v in rows]
    books, codes = plain_codes(rows, settings)
    fitted = fit_codebooks(frame, settings)
    assert fitted.tolist() == books
    coded = encode_vectors(frame, fitted, settings)
    assert coded.columns == ["vec_id", "key", "cell", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes


def test_search_finds_the_nearest_of_many_entries():
    random = np.random.default_rng(5)
    books, parts = random.integers(-40, 40, (3, 200, 2)), random.integers(-50, 50, (500, 3, 2))
    distance = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
    best, found = nearest_entries(parts, books)
    assert (best == distance.argmin(axis=2)).all() and (found == distance.min(axis=2)).all()


def test_codes_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert encode_vectors(frame, fit_codebooks(frame)).count() == 0


# -- source divergence -------------------------------------------------------------------------

def plain_divergence(rows, min_docs, top):
    """Every pair of profiles compared term by term."""
    uses, docs, groups = collections.Counter(), collections.Counter(), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        uses.update((lang, source, t) for t in terms)
        docs.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (at, t), n in docs.items() if at == lang and n >= min_docs]
        sources = sorted(s for at, s in groups if at == lang)
        counts = {s: [uses[lang, s, t] for t in kept] for s in sources}
        counts[None] = [sum(c) for c in zip(*counts.values())]
        p = {s: [1 + 10**9 * (c + 2) // (sum(n) + 2 * len(kept)) for c in n] for s, n in counts.items()}

        def share(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(map(share, p[s], p[o])), o.encode(), "pair") for o in sources if o != s]
            terms = [(-share(a, q), t.encode(), "term") for a, q, t, c in zip(p[s], p[None], kept, counts[s]) if c and a > q]
            for found in (sorted(pairs), sorted(terms)[:top]):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item, part) in enumerate(found, 1)}
    return out


def made_up_documents(n):
    draw = random.Random(8)
    words = ["Öl", "öl", "Zeit", "a1b", "Ünter", "ZEIT", "the", "THE", "x", "naïve", "日本", "of"]
    rows = [(i, " ".join(draw.choices(words, range(1, 13), k=draw.randrange(30))), draw.choice(["de", "en", None]),
             draw.choice(["a", "b", "b", "b", "ä", None])) for i in range(n)]
    return rows + [(n, None, "de", "silent"), (n + 1, "", "fr", "only"), (n + 2, "!?", "fr", "other"), (n + 3, "x " * 5000, "en", "a")]


@pytest.mark.parametrize("block", [500_000, 7])
def test_divergence_equals_comparing_all_profiles(spark, block):
    rows = made_up_documents(300)
    frame = spark.createDataFrame([r + (1, 2) for r in rows], DOCS + ", term int, value int").repartition(4)
    found = source_divergence(frame, min_docs=10, top=3, block=block)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(rows, 10, 3))


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


# -- quality ranking ---------------------------------------------------------------------------

def test_preferences_recover_the_order_of_strengths():
    random = np.random.default_rng(2)
    x, true = random.normal(size=(400, 3)), np.array([2.0, -1.0, 0.0])
    a, b = random.integers(0, 400, (2, 6000))
    wins = random.random(6000) < 1 / (1 + np.exp(-(x[a] - x[b]) @ true))
    found = fit_preferences(x[np.where(wins, a, b)], x[np.where(wins, b, a)], RankingSettings(l2=0))
    assert np.abs(found - true).max() < 0.2


def test_quantile_where_fewest_labels_disagree():
    strength, good = np.array([1.0, 2.0, 3.0, 3.0, 4.0, 6.0]), np.array([False, False, True, False, True, True])
    best = min(((strength < t) == good).sum() for t in (0.5, 1.5, 2.5, 3.5, 5, 7))
    quantile, threshold = best_quantile(strength, good)
    assert ((strength < threshold) == good).sum() == best and (strength < threshold).mean() == quantile


def test_quality_of_held_out_texts(spark):
    draw = random.Random(4)
    words = "the river runs past old mills and quiet farms before it meets the sea".split()
    rows = []
    for i in range(600):
        text = " ".join(draw.choices(words, k=draw.randrange(20, 80))).capitalize() + "."
        if i % 3 == 0:  # made-up junk: capitals, symbols or one word over and over
            text = [text.upper() + "!!", text.replace(" ", "### "), "farms " * 40][i // 3 % 3]
        rows.append((i, text, int(i % 3 != 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(-1, None, 1), (-2, "", None), (-3, "!" * 10, 0), (-4, "x" * 100_000, None)], frame.schema)
    known = frame.where("doc_id % 5 <> 0").union(odd)
    model = train_quality(known, known)
    scored = score_quality(frame.union(odd).withColumn("words", F.lit("clash")), model, column="Quality", cut=0.3)
    assert scored.columns == ["doc_id", "text", "words", "Quality"]
    got = {r.doc_id: r.Quality for r in scored.collect()}
    assert len(got) == 604 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.3) == (i % 3 != 0) for i in range(0, 600, 5)) >= 118


@pytest.mark.parametrize("labels", [[], [1, 1], [0], [None]])
def test_quality_without_both_labels_scores_all_alike(spark, labels):
    frame = spark.createDataFrame([(i, "some text", y) for i, y in enumerate(labels)], "doc_id long, text string, quality int")
    other = spark.createDataFrame([(1, "A"), (2, "b ### c")], "doc_id long, text string")
    assert {r.quality for r in score_quality(other, train_quality(frame, frame)).collect()} == {0.5}


def test_quality_learns_from_every_labelled_text(spark):
    frame = spark.range(21_000).select(
        F.col("id").alias("doc_id"), (F.col("id") >= 9_000).cast("int").alias("quality"),
        F.when(F.col("id") >= 9_000, F.concat(F.lit("The mill is old, and number "), "id", F.lit(" is far."))).otherwise(
            F.concat(F.lit("### $$$ "), "id", F.lit(" ### $$$"))).alias("text"))
    assert train_quality(frame, frame).quantile == 9 / 21

"""Keys that very many rows share, and ids that repeat, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm.components import connected_components
from gridledger.llm.decontamination import decontaminate
from gridledger.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from gridledger.llm.queries import text_probabilities


def reachable(edges):
    """The smallest node that each node reaches, by walking from every node in turn."""
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    lowest = {}
    for start in sorted(near):
        front = [start]
        while front:
            node = front.pop()
            if node not in lowest:
                lowest[node] = start
                front += near[node]
    return lowest


@pytest.mark.parametrize("frequent", [2, 10, 1_000_000])
def test_components_with_hubs(spark, frequent):
    random = np.random.default_rng(3)
    star = [(500, i) for i in range(501, 560)]
    chain = [(i, i + 1) for i in range(600, 612)]
    loose = [tuple(map(int, e)) for e in random.integers(0, 60, (40, 2))]
    edges = [*star, (500, 499), *chain, *loose, *loose[:5], (7, 7), (None, 3), (900, 900)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), frequent).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == reachable(edges)


def test_near_duplicates_of_a_template_do_not_depend_on_how_work_is_split(spark):
    """Pages that share most of a template; some are close enough to be linked, most are not."""
    random = np.random.default_rng(8)
    template = [f"t{i}" for i in range(90)]
    rows = []
    for i in range(60):
        own = [f"v{x}" for x in random.integers(0, 8, 10 + i % 3 * 12)]
        rows.append((i, " ".join(template + own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = []
    for split in ({}, {"frequent": 3, "part": 4}):
        found = near_duplicates(docs, NearDuplicateSettings(shingle=4, **split))
        groups.append({r.doc_id: r.component_id for r in found.collect()})
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {i: i for i in sets} | reachable(links)
    assert groups == [expected, expected]


def test_scores_of_repeated_and_null_ids(spark, scratch):
    """Every row has the scores of its own text, whatever its id."""
    texts = ["a quick note", "a slow note", None, "", "a quick note", "rare words only here", "a quick note"]
    unique = [(i, t) for i, t in enumerate(texts)]
    odd = [(100, "a slow note"), (100, "a quick note"), (100, "a quick note"), (None, "a quick note"), (None, None)]
    spark.createDataFrame(unique + odd, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    found = text_probabilities(spark, scratch)
    keys = [(r.doc_id is None, r.doc_id) for r in docs.collect()]
    rows = found.collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted((n, i or 0) for n, i in keys)
    by_id = {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows if r.doc_id is not None and r.doc_id < 100}
    seen = sorted((r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows if r.doc_id == 100)
    assert seen == sorted([by_id[1], by_id[0], by_id[0]])
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows if r.doc_id is None) == sorted(
        [by_id[0], by_id[2]])


def plain_overlap(text, items, window=10):
    """(words, words hit, items found), by trying every window at every place."""
    def words(t):
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return "".join(c if ord(c) > 127 or c.isalnum() else " " for c in small).split(" ")

    doc = [w for w in words(text) if w]
    hit, found = set(), set()
    for item, passage in items:
        w = [x for x in words(passage) if x]
        for s in range(max(len(w) - window + 1, 1) if w else 0):
            part = w[s : s + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(doc), len(hit), sorted(found)


def test_benchmark_overlap_equals_trying_every_place(spark):
    random = np.random.default_rng(4)
    pool = ["the", "the", "The", "of", "a1", "É", "é", "日本", "x", "y"]

    def some(n):
        return " ".join(random.choice(pool, n))

    items = [(f"i{k}", some(n)) for k, n in enumerate([12, 14, 3, 2, 1, 10, 11, 25])] + [("none", " -- "), ("null", None), ("i10", "the of")]
    texts = [some(int(n)) for n in random.integers(0, 60, 40)]
    texts += [None, "", "...", f"{some(5)}, {items[0][1].upper()}! {some(4)}", f"({items[7][1]})", items[5][1] + " " + items[5][1], "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: plain_overlap(t, items) for i, t in enumerate(texts)}
    assert found.where(F.col("contaminated") != (F.col("n_hit") > 0)).count() == 0

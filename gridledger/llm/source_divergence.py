"""How far the sources of each language differ in their words, pair by pair and word by word.

A source's profile gives every common term of its language a smoothed
frequency ``p`` in billionths, and two profiles differ by the sum of
``(p - q)**2 / (p + q)`` over all those terms.  Nearly all terms are missing
from nearly all small sources, so the sums are gathered row by row as in
Gustavson's sparse matrix product: an index lists the sources of each term;
each source in turn scatters its terms through that index into one dense array
with a cell for every peer.  Terms that only one of two sources has, and those
that neither has, follow from each source's baseline, the frequency of a term
that it lacks.  No pair of index entries is ever written out.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.components import store
from gridledger.llm.textblocks import LETTERS, LOWER, blocks, mix, span_hashes, word_spans
from gridledger.sources.tables import bounded

#: Frequencies are counted in parts of this.
WHOLE = 1_000_000_000


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased texts of byte spans."""
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[at]])])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (c.dictionary_encode() for c in batch.columns[1:])
        group = lang.indices.to_numpy().astype(np.uint64) << np.uint64(32) | source.indices.to_numpy().astype(np.uint64)
        for block in blocks(batch.column(0)):
            starts, ends, offsets = word_spans(block, LETTERS)
            doc = np.repeat(np.arange(len(block)), np.diff(offsets))
            words = span_hashes(block, starts, ends) ^ mix(group[block.first : block.first + len(block)] + np.uint64(1))[doc]
            order = np.argsort(words, kind="stable")
            words, doc = words[order], doc[order]
            new = np.append(True, words[1:] != words[:-1])[: len(words)]
            first = np.flatnonzero(new)
            if not len(first):
                continue
            new[1:] |= doc[1:] != doc[:-1]
            row = pa.array(doc[first] + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(row), batch.column(2).take(row),
                 _spans(block.data, starts[order[first]], ends[order[first]]).cast(pa.string()),
                 pa.array(np.diff(np.append(first, len(words)))), pa.array(np.add.reduceat(new.astype(np.int64), first))],
                ["lang", "source", "term", "uses", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs): uses of every term in every source, and documents that hold it."""
    return (docs.select("text", "lang", "source").mapInArrow(_count, "lang string, source string, term string, uses long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))


def frequency(uses: Column, total: Column, terms: Column) -> Column:
    """The smoothed frequency of a term in billionths, rounded down, and one more."""
    exact = [c.cast("decimal(18,0)") for c in (uses, total, terms)]
    return F.lit(1) + F.floor(F.call_function(
        "div", F.lit(WHOLE).cast("decimal(10,0)") * (exact[0] + 2), exact[1] + 2 * exact[2])).cast("long")


def difference(p, q):
    """The share of one term in the difference of two profiles."""
    return (p - q) * (p - q) // (p + q)


def peer_sums(lang: str, block: int, index: pa.Table, peers: pa.Table) -> pa.Table:
    """(lang, a, b, value) over the terms of one block: add both directions of a pair to get its difference.

    ``index`` holds (term, source, p) and ``peers`` (source, base) every source of the language.
    """
    peers = peers.sort_by("source")
    base, size = peers["base"].to_numpy(), len(peers)
    term = index["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    source = pc.index_in(index["source"].combine_chunks(), peers["source"].combine_chunks()).to_numpy()
    order = np.lexsort((source, term))
    term, source, p = term[order], source[order], index["p"].to_numpy()[order]
    terms = int(term[-1]) + 1 if len(term) else 0
    end = np.searchsorted(term, term, "right")
    held = np.bincount(source, minlength=size)
    rows = np.argsort(source, kind="stable")
    cuts = np.append(0, np.cumsum(held))
    others, number = np.arange(size), []
    for own in range(size):
        mine = rows[cuts[own] : cuts[own + 1]]
        sums = np.zeros(size, dtype=np.int64)
        # what each of its terms adds where the peer lacks it
        values, uses = np.unique(p[mine], return_counts=True)
        step = max(1, (1 << 20) // size)
        for i in range(0, len(values), step):
            sums += (difference(values[i : i + step, None], base) * uses[i : i + step, None]).sum(axis=0)
        # scatter its terms to the peers after it, correcting the baselines of both where both have the term
        many = end[mine] - mine - 1
        at = np.repeat(mine + 1 - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
        peer, a = source[at], np.repeat(p[mine], many)
        shared = (difference(a, p[at]) - difference(a, base[peer]) - difference(base[own], p[at])
                  + difference(base[own], base[peer]))
        later = others > own
        # whole numbers far below 2**53, which a double holds exactly
        sums += np.bincount(peer, shared, size).astype(np.int64)
        sums += later * (terms - held[own] - held) * difference(base[own], base)
        number.append(sums)
    value = np.concatenate(number) if number else np.zeros(0, dtype=np.int64)
    a, b = np.repeat(others, size), np.tile(others, size)
    pair = np.flatnonzero(a != b)
    names = peers["source"].combine_chunks()
    return pa.table({"lang": pa.array([lang] * len(pair), pa.string()), "a": names.take(pa.array(a[pair])),
                     "b": names.take(pa.array(b[pair])), "value": value[pair]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, block: int = 500_000) -> DataFrame:
    """(lang, source, part, item, value, rank): every source's distance from its peers, and the terms that mark it.

    ``docs`` has text, lang and source; nulls count as ''.  Terms are runs of
    letters and non-ASCII characters with A-Z lower-cased, and count in a
    language if ``min_docs`` of its documents have them.  Part ``pair`` lists
    all other sources of the language, the most different first; part ``term``
    the ``top`` terms that the source uses more than its language does.  Equal
    values rank by item.  A language without such terms has distances of 0.
    About ``block`` index entries are summed at a time.  Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    index = store(term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("lang_uses"), F.collect_list(F.struct("source", "uses")).alias("held"))
        .where(F.col("docs") >= min_docs).drop("docs"), "term-index")
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"),
                                      (F.sum(F.size("held")) / block).cast("int").alias("blocks"))
    entries = index.select("lang", "term", "lang_uses", F.explode("held").alias("e")).select("lang", "term", "lang_uses", "e.*")
    totals = entries.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    none = F.lit(0)
    groups = store(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
            "lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total", "blocks")]), "source-totals")
    entries = entries.join(bounded(groups), ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), F.col("blocks") + 1).cast("int").alias("block"),
        frequency(F.col("uses"), F.col("total"), F.col("terms")).alias("p"),
        frequency(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("q"))

    base = F.when(F.col("terms") > 0, frequency(none, F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    peers = groups.select("lang", "source", base.alias("base"), F.explode(F.sequence(none, "blocks")).alias("block"))
    sums = entries.select("lang", "block", "term", "source", "p").groupBy("lang", "block").cogroup(
        peers.groupBy("lang", "block")).applyInArrow(
        lambda key, left, right: peer_sums(key[0].as_py(), key[1].as_py(), left, right), "lang string, a string, b string, value long")
    pairs = (sums.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
             .select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                               F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("e"), "value")
             .select("lang", "e.*", "value"))
    marks = entries.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                          F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", F.lit("pair").alias("part"), rank).select(*columns)
            .union(marks.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top).select(*columns)))

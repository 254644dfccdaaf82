"""Benchmark decontamination by a prefix-filtered join with exact confirmation.

Benchmark items are cut into windows of a fixed number of words (a shorter item
is one window).  A document can only contain a window if it contains the
window's rarest word, so documents are joined on that one word; how often
benchmark words occur is counted over all documents first.  Each candidate must
then have room for the window around that word, and must match it word for
word.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import cut_lineage
from gridledger.sources.tables import bounded

#: Everything but digits, ASCII letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def small_letters(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def benchmark_windows(benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id") -> DataFrame:
    """(words, items): the distinct windows of all items and the items that hold each."""
    words = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.filter(F.split(small_letters(F.col(f"`{text}`")), SEPARATORS), lambda w: w != "").alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    runs = words.where("size(w) > 0 and item is not null").select("item", "w", F.explode(starts).alias("at"))
    return runs.groupBy(F.slice("w", F.col("at"), window).alias("words")).agg(F.collect_set("item").alias("items"))


def _rarest(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``windows`` with the word that the fewest document words equal, and its place in the window.

    Words are matched with every letter in lower case.  That finds all equal
    words and some more, which the later comparison rules out.
    """
    placed = windows.select("words", "items", F.posexplode("words").alias("place", "plain")).withColumn("word", F.lower("plain"))
    known = bounded(placed.select("word").distinct())
    counts = (docs.select(F.explode(F.split(F.lower(F.col(f"`{text}`")), SEPARATORS)).alias("word")).join(known, "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    # a window with a word that no document has cannot occur
    ranked = placed.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    first = ranked.groupBy("words", "items").agg(F.min(F.struct("n", "word", "place")).alias("r"))
    return first.where("r.n > 0").select("words", "items", "r.word", "r.place")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                            key: str = "doc_id", benchmark_text: str = "text", item: str = "item_id") -> DataFrame:
    """(key, n_words, start, length, items): every place where a document holds a window, in words from 0.

    A document also has one row without a place, so that none is missing.
    """
    windows = cut_lineage(_rarest(benchmark_windows(benchmark, window, benchmark_text, item), docs, text))
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(F.col(f"`{key}`").alias("key"), F.split(source, SEPARATORS).alias("all"))
    rare = bounded(windows.select("word", F.lit(True).alias("rare")).distinct())
    near = F.slice("all", F.greatest(F.col("at") - window + 2, F.lit(1)), 2 * window - 1)
    # a text that starts or ends with a separator has an empty part there, which is no word
    hits = (split.select("key", "all", F.posexplode("all").alias("at", "plain"))
            .withColumn("word", F.lower("plain")).join(rare, "word", "left")
            .where("rare or at = 0")
            .select("key", F.when(F.col("rare"), F.col("word")).alias("word"), "at",
                    F.when(F.col("at") == 0, F.size("all") - F.when(F.col("all")[0] == "", 1).otherwise(0)
                           - F.when((F.size("all") > 1) & (F.element_at("all", -1) == ""), 1).otherwise(0)).alias("n_words"),
                    F.when(F.col("all")[0] == "", 1).otherwise(0).alias("lead"),
                    F.when(F.col("rare"), near).alias("near")))
    before = F.least("at", F.lit(window - 1))
    held = F.slice("near", before - F.col("place") + 1, F.size("words"))
    joined = hits.join(bounded(windows), "word", "left").withColumn(
        "found", F.coalesce((F.col("place") <= before) & (F.when(F.col("place") <= before, F.transform(held, small_letters)) == F.col("words")), F.lit(False)))

    def place(value: Column) -> Column:
        return F.when(F.col("found"), value)

    return joined.where("found or n_words is not null").select(
        F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"),
        place(F.col("at") - F.col("place") - F.col("lead")).alias("start"), place(F.size("words")).alias("length"),
        place(F.col("items")).alias("items"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """One row per document: ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` the
    sorted ids of the items these come from.  Null and empty texts have no
    words and are clean; items without words are ignored.
    """
    found = find_benchmark_passages(docs, benchmark, window, text, key)
    spans = F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "length"))))
    covered = F.aggregate(F.col("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"),
        F.greatest(a["end"], s["start"] + s["length"]).alias("end")))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    return (found.groupBy(key).agg(F.max("n_words").alias("n_words"), spans.alias("spans"), items.alias("items"))
            .select(key, "n_words", covered["n"].cast("long").alias("n_hit"), "items")
            .withColumn("contaminated", F.col("n_hit") > 0))

"""Threads from quoted replies: find what each message quotes, and drop the quotes.

Lines that start with ``>`` are quotes, one level for each mark.  The lines of
one level are taken as a whole and by unbroken block, line, sentence and pair of
sentences.  These passages are normalised, hashed and looked up among those that
messages wrote themselves, so a reply may quote a part of a message or answer
between two quotes.  The nearest level with a passage that is found names the
message replied to: the one that wrote most of what is quoted there.  Following
those links gives every message its thread and depth.
Only DataFrame joins are used, and no thread is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import cut_lineage

_MARKS = r"^((?:\s{0,3}+>)++)"
_BLOCK_END = r"\n\s*\n"
_SENTENCE_END = _BLOCK_END + r"|(?<=[.!?…][\"'”’)]{0,2})\s+|(?<=[。！？])"


def _level(line: Column) -> Column:
    return F.when(line.contains(">"), F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))).otherwise(0)


def _at_level(lines: Column, level: Column) -> Column:
    """The text of one level without its marks; lines of other levels are blank."""
    return F.array_join(F.transform(lines, lambda x: F.when(_level(x) == level, F.regexp_replace(x, _MARKS, "")).otherwise("")), "\n")


def _passages(text: Column, sentences: Column) -> Column:
    """(passage, size) of the text and its parts: a hash and a length that ignore case, punctuation and white space."""
    pairs = F.zip_with(sentences, F.slice(sentences, 2, F.size(sentences)), lambda a, b: F.concat(a, b))
    parts = F.concat(F.array(text), F.split(text, _BLOCK_END), F.split(text, "\n"), sentences, pairs)
    plain = F.array_distinct(F.transform(parts, lambda x: F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", "")))
    return F.transform(F.filter(plain, lambda x: x != ""), lambda x: F.struct(F.xxhash64(x).alias("passage"), F.length(x).alias("size")))


def link_quotes(messages: DataFrame, text: str = "text", scope: str = "conv_id", order: str = "turn") -> DataFrame:
    """Every message with ``own_text``, ``reply_to``, ``thread`` and ``depth``, in reply order.

    Messages are told apart by ``scope`` and ``order``; a quote is looked up among
    the earlier messages of its scope, and each passage counts for the first one
    that wrote it.
    ``reply_to`` and ``thread`` are values of ``order``.  A message that quotes
    nothing known starts a thread (depth 0), as does one whose scope or order is
    null.  A null text has a null ``own_text``.
    """
    added = {"own_text", "reply_to", "thread", "depth"}
    base = messages.select(*[F.col(f"`{c}`") for c in messages.columns if c.lower() not in added])
    lines = F.split(F.col(f"`{text}`"), "\n")
    own = F.trim(F.array_join(F.filter(lines, lambda x: _level(x) == 0), "\n"))
    parsed = cut_lineage(
        base.select(F.col(f"`{scope}`").alias("scope"), F.col(f"`{order}`").alias("at"), lines.alias("lines"))
        .where("scope is not null and at is not null")
        .select("*", F.explode(F.array_distinct(F.transform("lines", _level))).alias("level"))
        .select("scope", "at", "level", _at_level(F.col("lines"), F.col("level")).alias("text"))
        .select("*", F.split("text", _SENTENCE_END).alias("sentences"))
        .select("scope", "at", "level", F.inline(_passages(F.col("text"), F.col("sentences")))))
    originals = parsed.where("level = 0").groupBy("scope", "passage").agg(F.min("at").alias("original"))
    links = (parsed.where("level > 0").join(originals, ["scope", "passage"]).where("original < at")
             .groupBy("scope", "at", "level", "original").agg(F.sum("size").alias("size"))
             .groupBy("scope", "at").agg(F.min(F.struct("level", -F.col("size"), "original")).alias("nearest"))
             .select("scope", "at", F.col("nearest.original").alias("reply_to")))

    # each round doubles the number of links that a message has followed
    reach = cut_lineage(links.select("scope", "at", "reply_to", F.col("reply_to").alias("top"), F.lit(1).alias("depth")))
    while True:
        onward = reach.select("scope", F.col("at").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = cut_lineage(reach.join(onward, ["scope", "top"], "left").select(
            "scope", "at", "reply_to", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")))
        reach = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    found = reach.select(F.col("scope").alias("_scope"), F.col("at").alias("_at"), "reply_to", F.col("top").alias("_top"),
                         F.col("depth").alias("_depth"))
    return (base.withColumn("own_text", own)
            .join(found, (F.col(f"`{scope}`") == F.col("_scope")) & (F.col(f"`{order}`") == F.col("_at")), "left")
            .withColumns({"thread": F.coalesce("_top", F.col(f"`{order}`")), "depth": F.coalesce("_depth", F.lit(0))})
            .drop("_scope", "_at", "_top", "_depth").orderBy(scope, "thread", "depth", order))

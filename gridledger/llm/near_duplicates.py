"""Groups of near-duplicate texts, by tensored MinHash tables with exact confirmation.

A text is the set of its word shingles.  Two small collections of MinHash
values are computed per text, and each pair of one value from either collection
is the key of one hash table: ``side`` values a collection give ``side ** 2``
tables, so that only about the square root of the usual MinHash values has to be
computed.  Texts that share a table entry are candidates, and only candidates
whose full shingle sets are similar enough are linked.

Copies with equal sets are reduced to their smallest id first.  Then every text
is compared with one other, the smallest one that it shares most values of the
first collection with, which joins most copies at once; a second such step joins
the groups so found.  Only texts of groups that are still apart are then paired
in the tables, each pair once.  Two small summaries set aside pairs below the
asked similarity before their full sets are compared: a bitmap with the parity of
the shingles that fall on each bit, whose differing bits can't outnumber the
shingles that only one text has, and, for texts too long for it, a sketch of the
MinHash values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import FREQUENT, connected_components, cut_lineage, join_groups
from gridledger.llm.textblocks import SPACED, blocks, distinct, mix, shingles, word_hashes


#: Bits of the parity bitmap of a text's shingles: sharp up to about as many shingles, and never wrong beyond.
BITMAP = 1024


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``shingle`` words a shingle; link from ``percent`` per cent similarity.

    With 20 values of four MinHashes a side, a pair of exactly 80 % similarity
    shares a table entry with probability 0.9999.  Values of ``frequent`` texts or
    more are joined by broadcast, and texts are paired at most ``part`` by all
    others of their value in one task; neither changes the result.
    """

    shingle: int = 5
    percent: int = 80
    side: int = 20
    depth: int = 4
    frequent: int = FREQUENT
    part: int = 10_000


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for block in blocks(column):
        found, cuts = shingles(*word_hashes(block, SPACED), size)
        yield block.first, [distinct(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _signatures(settings: NearDuplicateSettings):
    random = np.random.default_rng(11)
    count = 2 * settings.side * settings.depth
    masks = random.integers(0, 2**63, count, dtype=np.uint64)
    factors = random.integers(0, 2**63, count, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), dtype=np.int64)
            content = np.zeros((len(batch), 2), dtype=np.uint64)
            tables = np.zeros((len(batch), 2 * settings.side), dtype=np.uint64)
            sketch = np.zeros((len(batch), -(-count // 16)), dtype=np.uint64)
            for first, sets in _shingle_sets(batch.column(1), settings.shingle):
                n = np.array([len(s) for s in sets])
                sizes[first : first + len(sets)] = n
                rows = first + np.flatnonzero(n)
                if not len(rows):
                    continue
                values = np.concatenate(sets)
                starts = (np.cumsum(n) - n)[n > 0]
                content[rows, 0] = np.add.reduceat(mix(values), starts)
                content[rows, 1] = np.add.reduceat(mix(values ^ masks[0]), starts)
                for k in range(count):
                    low = np.minimum.reduceat((values ^ masks[k]) * factors[k], starts)
                    at = k // settings.depth
                    tables[rows, at] = mix(tables[rows, at] * np.uint64(0x9E3779B97F4A7C15) + low)
                    sketch[rows, k // 16] |= (mix(low) & np.uint64(15)) << np.uint64(4 * (k % 16))
            flat = tables.view(np.int64)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * settings.side
            halves = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(h).ravel()))
                      for h in (flat[:, : settings.side], flat[:, settings.side :])]
            places = np.arange(len(batch) + 1, dtype=np.int32) * sketch.shape[1]
            halves.append(pa.ListArray.from_arrays(places, pa.array(sketch.view(np.int64).ravel())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *[pa.array(c) for c in content.view(np.int64).T.copy()], *halves],
                ["id", "n", "h1", "h2", "left", "right", "sketch"])

    return sign


def _full_sets(size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column(1), size):
                values = np.concatenate(sets)
                sizes = np.array([len(s) for s in sets])
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                bit = np.repeat(np.arange(len(sets)) * BITMAP, sizes) + (values % np.uint64(BITMAP)).astype(np.int64)
                parity = np.packbits(np.bincount(bit, minlength=len(sets) * BITMAP) % 2 == 1).view(np.int64)
                places = np.arange(len(sets) + 1, dtype=np.int32) * (BITMAP // 64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64))),
                     pa.ListArray.from_arrays(places, pa.array(parity))],
                    ["id", "items", "parity"])

    return build


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(head, id, shared, total): sizes of the intersection and union of each pair's full sets."""
    sets = sets.select("id", "items")
    members = pairs.join(sets, "id")
    both = members.join(sets.select(F.col("id").alias("head"), F.col("items").alias("head_items")), "head")
    shared = F.size(F.array_intersect("items", "head_items"))
    return both.select("head", "id", shared.alias("shared"), (F.size("items") + F.size("head_items")).alias("sum")).select(
        "head", "id", "shared", (F.col("sum") - F.col("shared")).alias("total"))


def _similar(settings: NearDuplicateSettings) -> Column:
    return F.col("shared") * 100 >= settings.percent * F.col("total")


def _closest(shared: DataFrame, most: int, frequent: int) -> DataFrame:
    """(head, id): for each text of ``shared(i, a, id, own)``, the text of another group that leads most of its values."""
    first = F.min(F.struct("own", "id")).alias("first")
    return (join_groups(shared.select("i", "a", "id", "own"), ["i", "a"], [first], most, frequent).where("own <> first.own")
            .groupBy("id", F.col("first.id").alias("head")).agg(F.count("*").alias("c"))
            .groupBy("id").agg(F.max_by("head", F.struct("c", -F.col("head"))).alias("head")).select("head", "id"))


def _sketch_differences(settings: NearDuplicateSettings) -> Column:
    """How many MinHash values of the rows ``x`` and ``y`` differ in their four stored bits."""
    total = F.lit(0)
    for k in range(-(-2 * settings.side * settings.depth // 16)):
        bits = F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _parity_differences() -> Column:
    """In how many bits the parity bitmaps of ``x`` and ``y`` differ: at most the shingles that only one of them has."""
    total = F.lit(0)
    for k in range(BITMAP // 64):
        total = total + F.bit_count(F.col("x.parity")[k].bitwiseXOR(F.col("y.parity")[k]))
    return total


def _open_pairs(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """(head, id): texts of different groups that share a table entry, each pair once.

    A pair is found at the first value of the left collection that it shares.
    ``common`` is how many of a text's ``n`` shingles occur in other groups too; no
    intersection can be larger.
    Shingles that only one of two linked texts has are at most (100 - percent) of
    (100 + percent) parts of both sizes together.
    Pairs whose sketches differ by five standard deviations more than those of
    linked texts do are left out, which costs less than one link in a million.
    """
    share, count = settings.percent / 100, 2 * settings.side * settings.depth
    limit = count * (1 - share) + 5 * (count * share * (1 - share)) ** 0.5
    # a value of many texts is cut into parts, each of which meets all of its texts
    parts = F.ceil(F.col("uses") / settings.part).cast("int")
    x = texts.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).alias("x")
    y = texts.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("y")
    return x.join(y, (F.col("x.i") == F.col("y.i")) & (F.col("x.a") == F.col("y.a")) & (F.col("x.part") == F.col("y.part"))
                  & (F.col("x.own") < F.col("y.own"))
                  & (F.least("x.common", "y.common") * (100 + settings.percent)
                     >= (F.col("x.n") + F.col("y.n")) * settings.percent)
                  & (_parity_differences() * (100 + settings.percent)
                     <= (F.col("x.n") + F.col("y.n")) * (100 - settings.percent))
                  & (_sketch_differences(settings) <= limit)
                  & F.arrays_overlap("x.right", "y.right")
                  & ~F.arrays_overlap("x.before", "y.before")).select(F.col("x.id").alias("head"), F.col("y.id").alias("id"))


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings(), text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """One row per input row: the key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    the row that has it.  A text with fewer words than a shingle is one shingle.
    Null, empty and blank texts have no shingles and are linked with nothing.  A
    row whose key is null is kept, in no group.
    """
    source = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    signed = cut_lineage(source.mapInArrow(
        _signatures(settings), "id long, n long, h1 long, h2 long, left array<long>, right array<long>, sketch array<long>"))
    usable = signed.where("n > 0 and id is not null")
    classes = cut_lineage(usable.groupBy("h1", "h2", "n").agg(F.min(F.struct("id", "left", "right", "sketch")).alias("r"))
                          .select("h1", "h2", "n", "r.*"))

    # a table entry needs a value of the left collection that two texts share: all others stop here
    most = classes.count()  # a class has each value once
    left = classes.select("id", F.posexplode("left").alias("i", "a"))
    shared = cut_lineage(join_groups(left, ["i", "a"], [F.count("*").alias("c")], most, settings.frequent).where("c > 1").drop("c"))
    sets = cut_lineage(source.join(shared.select("id").distinct(), "id", "left_semi").mapInArrow(
        _full_sets(settings.shingle), "id long, items array<long>, parity array<long>"))

    def apart(groups: DataFrame) -> DataFrame:
        """The rows of ``shared``, with their group, whose value also occurs in another group."""
        owned = shared.join(groups.toDF("id", "component"), "id", "left").select(
            "i", "a", "id", F.coalesce("component", "id").alias("own"))
        values = [F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("uses")]
        return cut_lineage(join_groups(owned, ["i", "a"], values, most, settings.frequent).where("low < high").drop("low", "high"))

    links = cut_lineage(_compare(_closest(shared.withColumn("own", F.col("id")), most, settings.frequent), sets)
                        .where(_similar(settings)).select("head", "id"))
    between = apart(connected_components(links.toDF("a", "b"), settings.frequent))
    links = cut_lineage(links.union(_compare(_closest(between, most, settings.frequent), sets).where(_similar(settings)).select("head", "id")))
    between = apart(connected_components(links.toDF("a", "b"), settings.frequent))
    items = sets.join(between.select("id", "own").distinct(), "id").select("id", "own", F.explode("items").alias("item"))
    spread = items.groupBy("item").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
    able = (items.join(spread, "item").groupBy("id").agg(F.count("*").alias("common")).join(classes, "id")
            .join(sets.select("id", "parity"), "id")
            .where(F.col("common") * 100 >= F.col("n") * settings.percent))
    texts = between.join(able, "id").select(
        "i", "a", "uses", "id", "own", "n", "common", "right", "sketch", "parity", F.slice("left", 1, F.col("i")).alias("before"))
    pairs = cut_lineage(_open_pairs(texts, settings))
    links = links.union(_compare(pairs, sets).where(_similar(settings)).select("head", "id"))
    groups = connected_components(links.toDF("a", "b"), settings.frequent)

    named = classes.select("h1", "h2", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "h1", "h2", F.coalesce("component", "id").alias("component"))
    usable_content = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("h1"))
    return (signed.select("id", "n", usable_content.alias("h1"), "h2").join(named, ["h1", "h2"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(f"`{key}`") == F.col("component_id"), F.lit(True))))

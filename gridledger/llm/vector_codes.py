"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means on whole numbers, so every figure is exact and
does not depend on the order of rows.  The nearest entry is found by Orchard's
search: every entry keeps a list of all entries by their distance from it; the
search walks the list of the best entry so far, jumps to the list of any entry
that is nearer, skips those it has measured before, and stops at the first that
lies beyond twice the current distance, since none after it can be nearer.

Each round is one pass over the vectors that sums every entry's parts in the
tasks; only those sums, as many as the codebooks have numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest scaled component whose squared distances stay within 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class CodeSettings:
    """Equal consecutive ``parts`` of a vector, ``entries`` for each (256 at most), and the steps per unit of a component."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


def whole(vector: str) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def part_numbers(column: pa.Array, settings: CodeSettings) -> np.ndarray:
    """(vector, part, component) of a column of vectors of one length, as whole numbers."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * settings.scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST / settings.scale:g}")
    return values.astype(np.int64).reshape(len(column), settings.parts, -1)


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of every part of every vector by Orchard's search; the lower of equally near entries."""
    entries, width = books.shape[1:]
    gaps = ((books[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    lists = np.argsort(gaps, axis=2, kind="stable")
    target = parts.reshape(-1, width)
    book = np.tile(np.arange(len(books)), len(parts))
    best = np.zeros(len(target), dtype=np.int64)
    distance = ((target - books[book, 0]) ** 2).sum(axis=1)
    seen = np.zeros((len(target), entries), dtype=bool)
    seen[:, 0] = True
    row, place = np.arange(len(target)), np.zeros(len(target), dtype=np.int64)
    while len(row):
        entry = lists[book[row], best[row], place]
        near = gaps[book[row], best[row], entry] <= 4 * distance[row]
        row, place, entry = row[near], place[near] + 1, entry[near]
        new = np.flatnonzero(~seen[row, entry])
        at, to = row[new], entry[new]
        seen[at, to] = True
        found = ((target[at] - books[book[at], to]) ** 2).sum(axis=1)
        better = (found < distance[at]) | ((found == distance[at]) & (to < best[at]))
        best[at[better]], distance[at[better]] = to[better], found[better]
        place[new[better]] = 0
        row, place = row[place < entries], place[place < entries]
    return best.reshape(parts.shape[:2]), distance.reshape(parts.shape[:2])


def fit_codebooks(vectors: DataFrame, settings: CodeSettings = CodeSettings(), vector: str = "embedding",
                  key: str = "vec_id") -> np.ndarray:
    """Codebooks as an array (part, entry, component) of whole numbers.

    They start from the vectors with the smallest keys; an entry that no part
    is nearest to stays as it is.  Vectors that are null or hold a component
    that is null or not finite are left out, as are those of another length
    than the first.  Fewer vectors than entries give fewer entries, none give
    an empty array.  The length must be a multiple of ``settings.parts``.
    """
    kept = vectors.where(whole(vector)).select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    order = F.asc_nulls_last("key"), "vector"
    first = kept.orderBy(*order).limit(settings.entries).toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.zeros((settings.parts, 0, 0), dtype=np.int64)
    length = len(first[0])
    kept = kept.where(F.size("vector") == length)
    if any(len(v) != length for v in first):
        first = kept.orderBy(*order).limit(settings.entries).toArrow()["vector"].combine_chunks()
    books = part_numbers(first, settings).transpose(1, 0, 2)
    cells = books.size

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, uses = np.zeros(cells, dtype=np.int64), np.zeros(books.shape[0] * books.shape[1], dtype=np.int64)
        for batch in batches:
            parts = part_numbers(batch.column(0), settings)
            cell = nearest_entries(parts, books)[0] + np.arange(books.shape[0]) * books.shape[1]
            at = cell[..., None] * books.shape[2] + np.arange(books.shape[2])
            # sums of one batch are whole numbers far below 2**53, which a double holds exactly
            totals += np.bincount(at.ravel(), parts.ravel(), cells).astype(np.int64)
            uses += np.bincount(cell.ravel(), minlength=len(uses))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(cells)), pa.array(totals), pa.array(np.repeat(uses, books.shape[2]))], ["cell", "total", "uses"])

    for _ in range(settings.rounds):
        sums = (kept.select("vector").mapInArrow(add_up, "cell long, total long, uses long")
                .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("uses").alias("uses")).orderBy("cell").toArrow())
        total, uses = sums["total"].to_numpy(), sums["uses"].to_numpy()
        books = np.where(uses > 0, total // np.maximum(uses, 1), books.ravel()).reshape(books.shape)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, settings: CodeSettings = CodeSettings(), vector: str = "embedding",
                   code: str = "code", error: str = "error") -> DataFrame:
    """Replace ``vector`` by its ``code``, two hex digits for each part, and its ``error``, the squared distances added up.

    Vectors that :func:`fit_codebooks` leaves out have no row.  Other columns
    are kept; those named like the new ones are replaced.
    """
    kept = [c for c in vectors.columns if c.lower() not in (vector.lower(), code.lower(), error.lower())]
    fields = [vectors.schema[c] for c in kept] + [T.StructField(code, T.StringType()), T.StructField(error, T.LongType())]
    length = books.shape[0] * books.shape[2]
    digits = np.array([f"{i:02x}" for i in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest_entries(part_numbers(batch.column(len(kept)), settings), books)
            codes = digits[best[:, 0]]
            for part in range(1, best.shape[1]):
                codes = np.char.add(codes, digits[best[:, part]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))], [f.name for f in fields])

    rows = vectors.where(whole(vector) & (F.size(vector) == length)).select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{vector}`"))
    return rows.mapInArrow(encode, T.StructType(fields))

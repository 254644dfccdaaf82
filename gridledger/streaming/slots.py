"""Versioned slot replacement: the newest landed unit wins each slot.

A landed unit (an extract or a reply) carries a version, (fetched_at, id),
and covers slots: a zone and local day, an index period or a rate date.
For every slot the stored rows are exactly the rows of the newest unit that
covers it.  A small ``winners`` table remembers the version now stored per
slot, so applying units in any order, in any batching and any number of
times gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.operators import writes
from gridledger.sources.tables import bounded

VERSION = ["v_time", "v_id"]


def winners_schema(slot_schema: T.StructType, part: str, part_type) -> T.StructType:
    fields = [f for f in slot_schema.fields if f.name != part]
    return T.StructType(
        fields + [T.StructField("v_time", T.TimestampType()), T.StructField("v_id", T.LongType()),
                  T.StructField(part, part_type)]
    )


class SlotTable:
    """A partitioned table whose slots are replaced by the newest version."""

    def __init__(self, spark: SparkSession, path: str, row_schema: T.StructType, slot_cols: list[str],
                 part: str, part_type=T.DateType(), part_from: str | None = None, hidden=()):
        """``part_from`` names a DATE column whose day or month (``part``) is the partition."""
        self.spark = spark
        self.path = path
        self.winners_path = f"{path}_winners"
        self.slot_cols = list(slot_cols)
        self.part = part
        self.part_from = part_from
        self.table_schema = writes.with_partition(row_schema, part, part_type)
        slot_fields = [next(f for f in self.table_schema.fields if f.name == c) for c in self.slot_cols]
        self.winners_table = winners_schema(T.StructType(slot_fields), part, part_type)
        self.row_cols = [f.name for f in row_schema.fields if f.name not in hidden]

    def _with_part(self, df: DataFrame) -> DataFrame:
        if self.part_from is None:
            return df
        return df.withColumn(self.part, writes.grain_value(F.col(self.part_from).cast("date"), self.part))

    def create(self) -> "SlotTable":
        writes.create_table(self.spark, self.path, self.table_schema, [self.part])
        writes.create_table(self.spark, self.winners_path, self.winners_table, [self.part])
        return self

    def read(self, with_partition: bool = False) -> DataFrame:
        cols = self.row_cols + ([self.part] if with_partition else [])
        return writes.read_table(self.spark, self.path, self.table_schema).select(*cols)

    def apply(self, rows: DataFrame, slots: DataFrame) -> None:
        """Apply one batch.

        ``slots`` lists the (slot columns, partition, v_time, v_id) each unit
        covers, also slots where the unit has no rows; ``rows`` holds the
        units' rows with the slot, partition and version columns.  A newer
        unit replaces a slot.  Rows of the unit already stored for a slot
        (one unit's rows split over batches, or a replayed batch) stay, and only
        those that the batch does not bring again are added to the batch's own.
        """
        keys = self.slot_cols + [self.part]
        rows, slots = self._with_part(rows), self._with_part(slots)
        best = slots.groupBy(*keys).agg(F.max(F.struct(*VERSION)).alias("_v")).select(
            *keys, F.col("_v.v_time").alias("v_time"), F.col("_v.v_id").alias("v_id")
        )
        parts = sorted(r[0] for r in slots.select(self.part).distinct().collect())
        if not parts:
            return
        present = writes.existing_partitions(self.spark, self.winners_path, self.part, parts)
        stored = writes.read_table(self.spark, self.winners_path, self.winners_table, self.part, present)
        cmp = best.join(stored.select(*keys, F.struct(*VERSION).alias("_stored")), keys, "left").select(
            *keys, *VERSION, (F.col("_stored").isNull() | (F.struct(*VERSION) > F.col("_stored"))).alias("_newer"),
            (F.struct(*VERSION) == F.col("_stored")).alias("_same"))
        with writes.staged(self.spark, cmp.where("_newer or _same"), self.winners_path) as winning:
            self._replace(rows, winning, stored, keys, parts)

    def _replace(self, rows: DataFrame, winning: DataFrame, stored: DataFrame, keys: list[str], parts: list) -> None:
        """Store the rows of the winning slots, and their versions among the ``stored`` ones."""
        # few winning slots (bounded by the batch's units) are broadcast
        newer, same = (bounded(winning.where(c).select(*keys, *VERSION)) for c in ("_newer", "_same"))
        table_cols = [f.name for f in self.table_schema.fields]
        parts_t = writes.existing_partitions(self.spark, self.path, self.part, parts)
        current = writes.read_table(self.spark, self.path, self.table_schema, self.part, parts_t)
        touched = newer.select(*keys).unionByName(same.select(*keys))
        kept = current.join(touched, keys, "left_anti").select(*table_cols)
        fresh = rows.join(newer, keys + VERSION, "left_semi").select(*table_cols)
        new = kept.unionByName(fresh) if parts_t else fresh
        if not same.isEmpty():
            again = writes.conform(rows.join(same, keys + VERSION, "left_semi"), self.table_schema)
            new = new.unionByName(again).unionByName(
                current.join(same.select(*keys), keys, "left_semi").select(*table_cols).exceptAll(again))
        writes.replace_partitions(self.spark, self.path, self.table_schema, new, self.part, parts, reads_target=bool(parts_t))
        kept_w = stored.join(newer.select(*keys), keys, "left_anti")
        writes.replace_partitions(
            self.spark, self.winners_path, self.winners_table,
            kept_w.unionByName(newer.select(*[f.name for f in self.winners_table.fields])), self.part, parts,
        )

"""Table writes: appends, partition replacement and publication.

Tables are Parquet datasets.  Reading-time tables (generation and prices) are
partitioned by UTC day, the index table by period, so that a load rewrites
only the partitions it touches.  Replacement content is first written to a
staging folder of this run and then swapped in with dynamic partition
overwrite, because Spark cannot overwrite partitions it is still reading.
The swap is not atomic across partitions: a single writer per table is
assumed, and every load is safe to rerun.
"""

from __future__ import annotations

import logging
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.sources.tables import bounded

log = logging.getLogger(__name__)

DAY = "day"
GRAINS = ("day", "month")
# Partitions of new reading-time tables.  Pass ``grain="day"`` where a month of
# the table is more than a load should rewrite.
DEFAULT_GRAIN = "month"


def with_partition(schema: T.StructType, name: str, dtype) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_grain(spark: SparkSession, path: str) -> str | None:
    """The grain of a stored table, read from its partition folder names (None when it has none)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    for grain in GRAINS:
        if any(n.startswith(f"{grain}=") for n in names):
            return grain
    return None


def detect_grain(spark: SparkSession, path: str) -> str:
    grain = stored_grain(spark, path)
    if grain is None:
        raise ValueError(f"no day or month partitions under {path}")
    return grain


def grain_value(day_col, grain: str):
    """The partition value (a DATE) of a date column at a grain."""
    col = F.col(day_col) if isinstance(day_col, str) else day_col
    return col if grain == "day" else F.trunc(col, "month")


def grain_values(days, grain: str) -> list:
    return sorted({d if grain == "day" else d.replace(day=1) for d in days})


def days_of(parts, grain: str) -> list:
    """Every day inside the given partitions."""
    import calendar
    import datetime as dt

    if grain == "day":
        return sorted(parts)
    out = []
    for m in parts:
        n = calendar.monthrange(m.year, m.month)[1]
        out.extend(m + dt.timedelta(days=i) for i in range(n))
    return out


def read_table(spark: SparkSession, path: str, schema: T.StructType, column: str | None = None,
               values=None) -> DataFrame:
    """Read a table, or only the partitions ``column=value`` for ``values``, by a partition filter."""
    table = spark.read.schema(schema).parquet(path)
    return table if column is None else table.where(F.col(column).isin(list(values)))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns by name, cast to the table's types, in the table's order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def writer(df: DataFrame):
    """The writer of stored tables, which are compressed with Zstandard."""
    return df.write.option("compression", "zstd")


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition_by=None) -> None:
    """Create an empty table with this schema, unless the table is there already."""
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite", dynamic: bool = False,
                dealt: bool = False) -> None:
    """Write a table.  Partitioned writes are rebalanced on the partition columns, unless the rows are ``dealt`` by day or month already.

    The rebalance clusters each partition's rows into few files, and adaptive
    execution splits a partition that is too large across several tasks.  Rows
    that arrived in about the order of their days count as ``dealt``: each
    task has rows of few partitions then, and a shuffle would move four times
    the bytes of the table to save few files.
    """
    if partition_by and not dealt:
        df = df.hint("rebalance", *partition_by)
    w = writer(df).mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(spark: SparkSession, path: str, batch: DataFrame, schema: T.StructType, partition_by=None) -> None:
    """Append by column name with casts to the table's types."""
    write_table(conform(batch, schema), path, partition_by, mode="append")


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.delete(p, True)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, path: str):
    """``df`` written once beside ``path`` for as long as a load needs it."""
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    writer(df).parquet(staging)
    try:
        yield spark.read.schema(df.schema).parquet(staging)
    finally:
        _remove_own_folder(spark, staging)


def replace_partitions(
    spark: SparkSession, path: str, schema: T.StructType, new_rows: DataFrame, column: str, touched: list,
    reads_target: bool = True, may_empty: bool = True, dealt: bool = False,
) -> None:
    """Make the partitions ``touched`` hold exactly ``new_rows``.

    ``schema`` includes the partition column.  When ``new_rows`` is computed
    from the target itself (``reads_target``), it is first written to a
    staging folder of this run.  A touched partition that gets no new rows
    is rewritten empty, since dynamic overwrite alone would leave its old
    files in place; callers whose rewrite can only add rows to each touched
    partition pass ``may_empty=False``.  ``dealt`` is as for :func:`write_table`.
    """
    rows = conform(new_rows, schema)
    staging = None
    if reads_target:
        staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
        write_table(rows, staging, [column], dealt=dealt)
        rows, dealt = read_table(spark, staging, schema), True
    write_table(rows, path, [column], dynamic=True, dealt=dealt)
    if may_empty:
        _empty_others(spark, path, schema, rows if staging else read_table(spark, path, schema, column, touched), column, touched)
    if staging:
        _remove_own_folder(spark, staging)


def _empty_others(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame, column: str, touched: list) -> None:
    """Rewrite as empty those partitions ``touched`` that have none of the ``rows``."""
    present = {r[0] for r in rows.select(column).distinct().collect()}
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
    for value in touched:
        if value not in present:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def existing_partitions(spark: SparkSession, path: str, column: str, values) -> list:
    """The values whose partition folder exists (a load may touch days the table has never held).

    One listing of the table folder answers for all values.
    """
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    prefix = f"{column}="
    names = {st.getPath().getName()[len(prefix):] for st in fs.listStatus(root)
             if st.isDirectory() and st.getPath().getName().startswith(prefix)}
    return [v for v in values if str(v) in names]


def replace_time_range(
    spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame, lo, hi, touched_days: list,
    scope: str = "batch", grain: str = DAY,
) -> None:
    """Replace ``lo <= datetime < hi`` with the batch, clipped to the window.

    With ``scope="batch"`` only the zones present in the batch are replaced;
    ``scope="all"`` deletes the window in every zone first.  Only the
    partitions (of the table's grain) that overlap the window are read and
    rewritten, as they lie.  The batch must not be read from the table: only the
    rows that stay are, so only they are written to a staging folder first.
    """
    parts = grain_values(touched_days, grain)
    in_window = (F.col("datetime") >= lo) & (F.col("datetime") < hi)
    current = read_table(spark, path, schema, grain, existing_partitions(spark, path, grain, parts))
    batch = batch.where(in_window).withColumn(grain, grain_value(F.col("datetime").cast("date"), grain))
    if scope == "all":
        kept = current.where(~in_window)
    else:
        zones = bounded(batch.select("bidding_zone").distinct().withColumn("_in_batch", F.lit(True)))
        kept = current.join(zones, "bidding_zone", "left").where(
            ~(in_window & F.col("_in_batch").isNotNull())
        ).drop("_in_batch")
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    writer(conform(kept, schema)).parquet(staging)
    rows = conform(read_table(spark, staging, schema).unionByName(batch.select(*kept.columns)), schema)
    replace_partitions(spark, path, schema, rows, grain, parts, reads_target=False, may_empty=False, dealt=True)
    _empty_others(spark, path, schema, rows, grain, parts)
    _remove_own_folder(spark, staging)


def replace_periods(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame, key: str = "period") -> None:
    """Replace every period present in the batch, whatever its codes; an empty batch changes nothing."""
    write_table(conform(batch, schema), path, [key], dynamic=True)


def replace_whole(spark: SparkSession, path: str, schema: T.StructType, new_table: DataFrame) -> None:
    """Rewrite a small unpartitioned table through a staging copy."""
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    write_table(conform(new_table, schema), staging)
    write_table(read_table(spark, staging, schema), path)
    _remove_own_folder(spark, staging)


def load_audit(spark: SparkSession, path: str, schema: T.StructType, predicate=None, label: str = "",
               column: str | None = None, values=None) -> int:
    """Rows of the written table matching ``predicate`` (all rows when None), optionally in some partitions."""
    if column is not None:
        values = existing_partitions(spark, path, column, values)
    df = read_table(spark, path, schema, column, values)
    n = df.where(predicate).count() if predicate is not None else df.count()
    log.info("load audit %s: %d rows", label or path, n)
    return n


def materialize(spark: SparkSession, df: DataFrame, root: str, layer: str, name: str, by_month_of: str | None = None,
                dealt: bool = False) -> DataFrame:
    """Write a model to its layer's folder under ``root``, partitioned by the UTC month of a column if one is named.

    A model that has its ``month`` already keeps it.  ``dealt`` is as for :func:`write_table`.
    """
    path = f"{root}/{layer}/{name}"
    if by_month_of is None:
        writer(df).parquet(path)
    else:
        month = grain_value(F.col(by_month_of).cast("date"), "month")
        write_table(df if "month" in df.columns else df.withColumn("month", month), path, ["month"], dealt=dealt)
        df = df.drop("month")
        if stored_grain(spark, path) is None:  # no row, so no partition that would hold the schema
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, root: str, layer: str, name: str, columns: list[str]) -> None:
    """Make a written model readable as ``layer.name`` from any session of the catalog.

    The name becomes a view of the model's files.  Publishing again points it to
    the new files in one step, so readers find either all of the old model or
    all of the new one, and nothing is deleted.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT {listed} FROM parquet.`{root}/{layer}/{name}`")

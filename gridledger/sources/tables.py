"""Scans of the warehouse's raw tables and lookups (one Parquet dataset each).

``Tables`` resolves a logical source name to its dataset under a root folder
and scans it with the fixed schema, so that column pruning and filter
pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger import schemas
from gridledger.session import use_utc


class Tables:
    """The raw tables, lookups and landed extracts under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        return scan_source(self.spark, self.path(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES or name in schemas.WIDE_EXTRACTS:
            return self.scan(name)
        raise AttributeError(name)


def scan_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one raw table or lookup with its declared schema, or wide extracts with all columns that any file has."""
    return spark.read.schema(table_schema(spark, path, name)).parquet(path)


def load_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup kept as a UTF-8 CSV file with a header, typed by the table's schema; a bad row or header fails."""
    return (spark.read.schema(schemas.TABLES[name]).option("header", True).option("enforceSchema", False).option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))


def table_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The schema of a table.  Wide extracts gain a column with each new production type, so theirs is found in the data."""
    if name in schemas.WIDE_EXTRACTS:
        return schemas.wide_extract(spark.read.option("mergeSchema", True).parquet(path).columns)
    return schemas.TABLES[name]


class Selection:
    """The same tables with some of them limited by a condition, such as what had arrived by a past time."""

    def __init__(self, tables, **conditions):
        self._tables, self._conditions = tables, conditions

    def __getattr__(self, name: str) -> DataFrame:
        table = getattr(self._tables, name)
        return table.where(self._conditions[name]) if self._conditions.get(name) is not None else table


def bounded(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast a lookup only after checking that its row count is small.

    Callers project the lookup to the few columns the join needs first, so
    ``max_rows`` rows stay a few megabytes (zones and production types are
    hundreds of rows, rates one row per day).  Larger inputs are returned
    unchanged and joined by a shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

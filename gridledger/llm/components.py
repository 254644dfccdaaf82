"""Connected components of very large graphs, by alternating star operations.

Every round joins each node to the smallest node it knows of, first through its
larger neighbours and then through its smaller ones, until every component is
one star around its smallest node.  Each round is two aggregations and two
joins on the edge list.  The edges of a node with very many neighbours stay
where they are and get the node's value by broadcast, so that no component and
no such neighbourhood meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.session import new_run_dir, shared_root

#: A key of so many rows is joined by broadcast.  A table of n rows has at most n / FREQUENT such keys.
FREQUENT = 1_000_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that a lost executor costs no recomputation of what led to it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`cut_lineage`, but as compressed Parquet, for frames that are large or read column by column."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, keys: list[str], values: list[Column], most: int, frequent: int = FREQUENT) -> DataFrame:
    """``rows`` with ``values`` aggregated over all rows of equal ``keys``.

    ``most`` is the number of rows that a key can have at most.  If that reaches
    ``frequent``, the keys that do are looked up, and their rows are joined
    without a shuffle.
    """
    if most >= frequent:
        rows = cut_lineage(rows)
    groups = rows.groupBy(*keys).agg(*values)
    if most < frequent:
        return rows.join(groups, keys)
    large = cut_lineage(rows.groupBy(*keys).agg(*values, F.count("*").alias("_rows")).where(F.col("_rows") >= frequent).drop("_rows"))
    rest = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(large), keys).unionByName(rest.join(groups, keys))


def connected_components(edges: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; component is the smallest node reachable.

    Repeated edges, loops and either direction are allowed; edges with a null
    end are ignored.  Nodes whose only edge is a loop have no row.  Nodes with
    ``frequent`` neighbours or more are joined by broadcast.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = found
        both = edges.union(edges.select("b", "a"))
        lowest = F.least("a", F.min("b")).alias("low")
        large = join_groups(both, ["a"], [lowest], found[0], frequent).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = join_groups(large, ["a"], [F.min("b").alias("low")], found[0], frequent).select(F.explode(F.array(
            F.struct(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")),
            F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = cut_lineage(small.where("a <> b").distinct())

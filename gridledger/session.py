"""Session settings and shared storage locations.

Every job pins the session time zone to UTC: raw instants are UTC, and the
casts to UTC wall-clock time and the day and month labels depend on it.
Written tables and streaming checkpoints live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so that they survive the loss of
an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


#: A megabyte of readings, compressed, takes about 30 MB of memory to sort.
TASK_SIZE = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    "spark.sql.shuffle.partitions": "600",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and size partition listing to the cluster.

    Listing a day-partitioned table otherwise starts one task per folder;
    one listing task per core is enough at any table size.

    Sides of a join that are both dealt by some of its keys, such as the UTC day, are joined as they lie.

    Tasks are kept small unless the session says otherwise, so that what a task sorts fits in its memory at any table size.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(max(1, spark.sparkContext.defaultParallelism)),
    )
    for key, value in TASK_SIZE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session that names none, as in tests, gets a fresh folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="gridledger-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's tables and checkpoints."""
    return f"{shared_root(spark)}/gridledger/{job}-{uuid.uuid4().hex[:12]}"

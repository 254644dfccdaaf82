"""Ordering, top-n periods, unions and the new-period sensor logic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.sources.tables import bounded


def order_series(df: DataFrame, keys) -> DataFrame:
    """Ascending order with NULLs last, for results that are read in order."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def latest_n_periods(df: DataFrame, n: int = 36, col: str = "period") -> DataFrame:
    """All rows of the ``n`` greatest distinct non-NULL periods (ordinary text order).

    The period list is at most ``n`` rows, so it is broadcast to a semi join.
    """
    newest = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(F.desc(col)).limit(n)
    return df.join(F.broadcast(newest), col, "left_semi").select(*df.columns)


def detect_new_periods(polls: DataFrame, cursor: str, bucket_unit: str = "month") -> DataFrame:
    """Polls whose latest period differs from a cursor that moves on each detection.

    Because the cursor always equals the previous poll's period, a poll is
    emitted when its period differs from the one before it in (fetched_at,
    payload_id) order.  The previous period is found within month buckets of
    polls, and for the first poll of a bucket from the last poll of the
    bucket before, so no task holds the whole poll history.
    """
    p = polls.where(F.col("latest_period").isNotNull()).withColumn(
        "_bucket", F.date_trunc(bucket_unit, "fetched_at")
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("fetched_at", "payload_id")
    p = p.withColumn("_prev", F.lag("latest_period").over(in_bucket))
    last = p.groupBy("_bucket").agg(
        F.max(F.struct("fetched_at", "payload_id", "latest_period")).alias("_last")
    ).select("_bucket", F.col("_last.latest_period").alias("_last_period"))
    carried = last.select(
        "_bucket", F.lag("_last_period").over(Window.orderBy("_bucket")).alias("_carry")
    )
    p = p.join(bounded(carried), "_bucket", "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry"), F.lit(cursor))
    return p.select(
        "payload_id", "fetched_at", previous.alias("previous_period"), F.col("latest_period").alias("new_period")
    ).where(F.col("new_period") != F.col("previous_period"))

"""Keep one row per key.

The survivor is chosen by the greatest ``order`` tuple, computed as a
grouped ``max`` over a struct.  Unlike a window ``row_number``, this
aggregates map-side before the shuffle, so a key whose rows are re-sent by
many loads (a hot group of copies) is collapsed in each task first and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_readings(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``; the row with the greatest ``order`` columns wins.

    ``order`` is a list of column names or ``(name, Column)`` pairs; struct
    ordering puts NULL below any value.  Remaining columns follow the order
    columns in the struct, so full ties are still resolved deterministically.
    """
    keys = list(keys)
    order_exprs, order_names = [], []
    for o in order:
        if isinstance(o, tuple):
            name, expr = o
            order_exprs.append(expr.alias(name))
        else:
            name = o
            order_exprs.append(F.col(o))
        order_names.append(name)
    rest = [c for c in df.columns if c not in keys and c not in order_names]
    best = F.max(F.struct(*order_exprs, *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_names + rest])


def latest_prices(prices_raw: DataFrame) -> DataFrame:
    """Latest price per (datetime, bidding_zone): newest ``ingested_at``, then the larger non-NULL price."""
    return dedupe_readings(prices_raw, ["datetime", "bidding_zone"], ["ingested_at", "price_eur_mwh"])

"""Streams in any order and batching, restarts, and the day-partitioned layout."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from gridledger.plans import refresh, reference_sql as ref
from tests.compare import assert_same, duck
from tests.conftest import tables


def _land(scratch, name, order_by, parts, reverse=False, only=None):
    """Copy one table into a landing folder as several files, in a chosen arrival order.

    ``only`` limits which of the files are written now (the rest land later).
    """
    src = tables("sf0.01")
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder, exist_ok=True)
    for other in ("bidding_zones", "production_types", "fx_rates_raw", "prices_raw", "generation_raw"):
        if other != name and not os.path.exists(os.path.join(folder, f"{other}.parquet")):
            pq.write_table(pq.read_table(os.path.join(src, f"{other}.parquet")),
                           os.path.join(folder, f"{other}.parquet"))
    t = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by([(order_by, "descending" if reverse else
                                                                      "ascending")])
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        if only is None or i in only:
            pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{name}-{i:04d}.parquet"))
    return folder


@pytest.mark.parametrize("job,sql", [
    (refresh.market_fact_daily_refresh, ref.MARKET_HOURLY_FACT_SQL),
    (refresh.fact_incremental_refresh, ref.GENERATION_FACT_SQL),
])
def test_day_partitioned_layout(spark, job, sql):
    root = tables("sf0.01")
    assert_same(job(spark, root, grain="day"), duck(root), sql)

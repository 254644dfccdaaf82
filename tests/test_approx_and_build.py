"""Approximate aggregates within their stated error, and the warehouse build."""

import bisect

from gridledger.plans import models, reference_sql as ref, warehouse
from tests.compare import duck
from tests.conftest import tables


def _values_by_group(con, sql):
    groups = {}
    for *key, v in con.execute(sql).fetchall():
        groups.setdefault(tuple(key), []).append(v)
    return {k: sorted(v) for k, v in groups.items()}


def _within_rank(values, x, fraction, slack=0.01):
    """True when ``x`` is a group value whose rank range comes within ``slack * n`` of ``fraction * n``.

    A value spans ranks from the count of smaller values to the count of
    values not larger, so ties occupy a range.
    """
    n = len(values)
    lo, hi = bisect.bisect_left(values, x), bisect.bisect_right(values, x)
    if lo == hi:
        return False
    target = fraction * n
    return lo - slack * n <= target <= hi + slack * n


def test_offpeak_price_approx_rank_error(spark):
    root = tables("sf0.01")
    con = duck(root)
    groups = _values_by_group(con, ref._q("SELECT month, bidding_zone_id, price_sek_per_mwh FROM priced"))
    rows = models.offpeak_price_approx(spark, root).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r["month"], r["bidding_zone_id"])]
        assert r["row_count"] == len(vals)
        assert _within_rank(vals, r["approx_offpeak_price_sek"], 0.3)


def test_price_deciles_rank_error(spark):
    root = tables("sf0.01")
    con = duck(root)
    groups = _values_by_group(con, ref._q(
        "SELECT CAST(date_trunc('month', prices_datetime_utc) AS DATE), bidding_zone_id, price_sek_mwh FROM pf"))
    for r in models.price_quantiles_approx(spark, root).collect():
        vals = groups[(r["month"], r["bidding_zone_id"])]
        assert r["row_count"] == len(vals) and r["deciles"] == sorted(r["deciles"]) and len(r["deciles"]) == 9
        for k, x in enumerate(r["deciles"], start=1):
            assert _within_rank(vals, x, k / 10)


def test_distinct_instants_within_five_percent(spark):
    root = tables("sf0.01")
    exact = {(z, m): (n, e) for z, m, n, e in duck(root).execute(ref.DISTINCT_REPORTING_INSTANTS_EXACT_SQL).fetchall()}
    rows = models.distinct_reporting_instants_approx(spark, root).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, e = exact[(r["bidding_zone"], r["month"])]
        assert r["row_count"] == n and abs(r["approx_instants"] - e) <= 0.05 * e


def test_warehouse_build_publishes_every_layer_and_runs_the_tests(spark):
    rows = {r["model"]: r for r in warehouse.warehouse_model_build(spark, tables("sf0.01")).collect()}
    assert set(warehouse.LAYERS) <= set(rows)
    assert rows["fct_generation"]["row_count"] == rows["stg_el_generation"]["row_count"]
    con = duck(tables("sf0.01"))
    assert rows["mart_energy_cost_simulation"]["row_count"] == con.execute(
        f"SELECT count(*) FROM ({ref.OFFPEAK_SAVINGS_MART_SQL})").fetchone()[0]
    assert rows["not_null_fct_ipi_nace_code"]["status"] == "fail"
    assert rows["not_null_fct_ipi_nace_code"]["row_count"] == con.execute(
        f"SELECT count(*) FROM ({ref.IPI_NULL_CODE_CHECK_SQL})").fetchone()[0]
    assert rows["relationships_fct_ipi_nace_code__dim_nace_codes"]["row_count"] == con.execute(
        f"SELECT count(*) FROM ({ref.IPI_ORPHAN_CODE_CHECK_SQL})").fetchone()[0]
    assert spark.newSession().table("mart.mart_energy_cost_simulation").count() == rows["mart_energy_cost_simulation"]["row_count"]

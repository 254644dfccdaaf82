"""Physical plans: built-in expressions only, broadcast lookups, pushed filters, pruned partitions."""

import inspect

import pytest

from gridledger.plans import models
from gridledger.sources.tables import Tables
from tests.conftest import tables

JOBS = sorted(n for n, f in inspect.getmembers(models, inspect.isfunction)
              if list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plans(spark, name):
    text = plan(getattr(models, name)(spark, tables("sf0.01")))
    assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_lookups_and_rates_are_broadcast(spark):
    assert "BroadcastHashJoin" in plan(models.generation_fact(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan(models.price_fact_sek(spark, tables("sf0.01")))


def test_cost_mart_pushes_its_date_filter_to_the_scans(spark):
    text = plan(models.cost_mart(Tables(spark, tables("sf0.01"))))  # as it is before it is stored
    assert text.count("GreaterThanOrEqual(datetime") >= 2


def test_market_fact_scans_read_only_needed_columns(spark):
    text = plan(models.market_hourly_fact_view(spark, tables("sf0.01")))
    assert "ReadSchema: struct<datetime:timestamp,price_eur_mwh:double,bidding_zone:string>" in text
    assert "ReadSchema: struct<date:date,rate:double>" in text


def test_partial_aggregation_before_the_dedupe_shuffle(spark):
    text = plan(models.stage_generation(spark, tables("sf0.01")))
    assert "partial_max" in text


def test_market_fact_shuffles_readings_once(spark):
    # the readings' shuffle and the prices' one serve the dedupe, the join and the write
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan(models.market_hourly_fact_view(spark, tables("sf0.01"))).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_revision_report_shuffles_readings_once(spark):
    assert plan(models.generation_revision_report(spark, tables("sf0.01"))).count("Exchange") == 1

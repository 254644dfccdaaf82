"""Tables are written as their rows lie, compressed, and no batch or shuffle does the work of another again."""

import datetime as dt
import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest
from gridledger.operators import reports, staging
from gridledger.plans import models, refresh
from gridledger.session import TASK_SIZE, use_utc
from gridledger.sources.tables import Tables
from gridledger.streaming import archive
from tests.conftest import tables


def stages(spark, run) -> int:
    """How many stages Spark ran for ``run``."""
    group, context = uuid.uuid4().hex, spark.sparkContext
    context.setJobGroup(group, group)
    run()
    tracker = context.statusTracker()
    return sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group))


def test_a_stopped_archive_batch_stores_its_readings_once(spark, monkeypatch):
    applied, apply = [], archive.apply_instants
    monkeypatch.setattr(archive, "apply_instants", lambda table, *a: (applied.append(os.path.basename(table.path)), apply(table, *a)))
    archive.resumable_archive_ingest(spark, tables("sf0.001"))
    assert applied == ["generation_raw", "prices_raw"]


@pytest.mark.parametrize("job", [refresh.market_fact_daily_refresh, refresh.fact_incremental_refresh])
def test_refreshed_facts_are_stored_compressed(spark, job):
    folder = job(spark, tables("sf0.001"), grain="month").inputFiles()[0].removeprefix("file:").split("/month=")[0]
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/month=*/*.parquet")]
    assert {m.row_group(0).column(0).compression for m in files if m.num_row_groups} == {"ZSTD"}


def test_dashboard_shuffles_readings_before_it_sorts_them(spark, monkeypatch):
    seen, mix = [], reports.generation_mix
    monkeypatch.setattr(reports, "generation_mix", lambda staged, types: (seen.extend(staged.columns), mix(staged, types))[1])
    models.dashboard_snapshot(spark, tables("sf0.001"))
    assert staging.UTC_DAY in seen


@pytest.mark.parametrize("grain", ["day", "month"])
def test_the_market_fact_is_sorted_once_for_all_steps(spark, grain):
    # one sort of the readings serves their dedupe, the join and the partitioned write; the other is of the prices
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = models.market_fact(Tables(spark, tables("sf0.001")), grain=grain).sortWithinPartitions(grain)
        assert fact._jdf.queryExecution().executedPlan().toString().count("- Sort [") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tasks_are_small_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    use_utc(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == TASK_SIZE["spark.sql.adaptive.advisoryPartitionSizeInBytes"]

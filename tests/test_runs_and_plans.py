"""Runs, restatements, gap plans and schedules on small tables made up for the tests."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from gridledger import schemas
from gridledger.operators import quality, reports, writes
from gridledger.plans import models, reference_sql as ref, runs
from gridledger.sources.extracts import generation_extract_long
from gridledger.sources.tables import Tables, load_seed
from gridledger.streaming import archive
from tests.compare import assert_same, duck
from tests.conftest import tables


def at(text):
    return dt.datetime.fromisoformat(text)


def hours(day, n):
    return [at(f"{day} 00:00:00") + dt.timedelta(hours=i) for i in range(n)]


def save(spark, folder, **made):
    for name, rows in made.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_restated_cost_mart_lists_added_lost_changed_and_equal_groups(spark, scratch):
    before, after = at("2023-12-01 00:00:00"), at("2024-02-01 00:00:00")
    generation, prices = [], []
    for zone, day, seen, price in (("kept", "2023-01-01", before, 10.0), ("changed", "2023-01-01", before, 10.0),
                                   ("added", "2023-01-01", after, 10.0), ("lost", "2023-02-01", before, 10.0)):
        for h in hours(day, 101):
            generation.append((h, "Nuclear", 1.0, zone, before))
            prices.append((h, price, zone, seen))
    prices += [(h, 20.0, "changed", after) for h in hours("2023-01-01", 101)]
    # a rate of 0 that arrives later makes every price of these days 0, which the mart leaves out
    rates = [((at("2023-02-01") + dt.timedelta(days=i)).date(), "EUR", "SEK", 0.0, after) for i in range(5)]
    save(spark, scratch, generation_raw=generation, prices_raw=prices, fx_rates_raw=rates)
    found = {r.bidding_zone_id: r for r in models.cost_mart_restatement(spark, scratch).collect()}
    assert {z: r.restated for z, r in found.items()} == {"kept": False, "changed": True, "added": True, "lost": True}
    assert found["added"].earlier_avg_cost_per_gwh is None and found["lost"].current_avg_cost_per_gwh is None
    assert (found["changed"].earlier_avg_cost_per_gwh, found["changed"].current_avg_cost_per_gwh) == (108000.0, 162000.0)


def test_gap_plan_joins_days_and_counts_hours_of_clock_changes(spark):
    zones = spark.createDataFrame([("none",), ("some",), ("full",)], "bidding_zone string")
    # 2024-03-31 has 23 local hours and starts at 23:00 UTC the day before
    grid = [at("2024-03-29 23:00:00") + dt.timedelta(hours=i) for i in range(24 + 23 + 24)]
    rows = [(h, None, "full", h) for h in grid] + [(h, 1.0, "some", h) for i, h in enumerate(grid) if i not in (30, 50)]
    raw = spark.createDataFrame(rows, schemas.PRICES_RAW)
    found = quality.missing_ranges(raw, "prices_raw", zones, "2024-03-30", "2024-04-02")
    assert sorted((r.bidding_zone, str(r.start_date), str(r.end_date), r.day_count, r.missing_hours) for r in found.collect()) == [
        ("none", "2024-03-30", "2024-04-02", 3, 71), ("some", "2024-03-31", "2024-04-02", 2, 2)]


def _sek(spark, rows):
    return spark.createDataFrame(rows, "prices_datetime_utc timestamp_ntz, bidding_zone_id string, price_sek_mwh double")


def test_shifted_load_rounds_hours_up_and_merges_quarters(spark):
    h = hours("2024-01-01", 5)
    rows = [(h[0], "A", 10.0), (h[1], "A", 5.0), (h[1].replace(minute=30), "A", 15.0), (h[2], "A", 20.0), (h[3], "A", 30.0), (h[4], "A", 0.0)]
    r = reports.peak_shift_cost(_sek(spark, rows)).first()
    # four priced hours, so 1.2 of them, rounded up to two that tie at 10
    assert (r.hour_count, r.offpeak_hours, r.standard_cost_sek_mwh, r.offpeak_price_sek_mwh) == (4, 2, 17.5, 10.0)
    assert r.shifted_cost_sek_mwh == pytest.approx(15.25) and r.saving_percentage == pytest.approx(100 * 2.25 / 17.5)


def test_run_schedule_needs_four_hours_in_a_row_and_takes_the_first_of_ties(spark):
    day = hours("2024-01-02", 10)
    priced = [(h, 5.0, "A", h) for h in day[:9]] + [(h, 1.0, "B", h) for h in day if h not in (day[3], day[7])]
    found = reports.flexible_run_schedule(spark.createDataFrame(priced, schemas.PRICES_RAW)).collect()
    assert [(r.bidding_zone, r.run_start, r.run_price_eur) for r in found] == [("A", day[0], 5.0)]


def test_new_production_types_become_readings(spark, scratch):
    keys = "timestamp'2024-01-01' utc_start, 'area' area_code, 1L extract_id, timestamp'2024-01-02' fetched_at"
    path = f"{scratch}/generation_wide.parquet"
    spark.sql(f"SELECT {keys}, 1D nuclear").write.parquet(path)
    spark.sql(f"SELECT {keys}, 2D marine_actual_aggregated, 3D tidal_kite").write.mode("append").parquet(path)
    zones = spark.createDataFrame([("SE1", "area")], "bidding_zone string, area_code string")
    found = generation_extract_long(Tables(spark, scratch).generation_wide, zones).collect()
    assert {r.production_type: r.actual_generation_mw for r in found} == {
        "Nuclear": 1.0, "Marine - Actual Aggregated": 2.0, "tidal_kite": 3.0}


def test_lookup_from_a_csv_file(spark, scratch):
    with open(f"{scratch}/zones.csv", "w", encoding="utf-8") as f:
        f.write('bidding_zone,zone_name,country,description,area_code\nSE1,Luleå,Sverige,"north, ""cold""",007\n')
    found = load_seed(spark, f"{scratch}/zones.csv", "bidding_zones")
    assert found.schema == schemas.BIDDING_ZONES and tuple(found.first()) == ("SE1", "Luleå", "Sverige", 'north, "cold"', "007")


def test_archive_stream_in_any_order_and_over_restarts(spark, scratch):
    def land(name, parts, order):
        rows = pq.read_table(f"{tables('sf0.01')}/{name}.parquet").sort_by([("extract_id", order)])
        step = -(-rows.num_rows // 4)
        for i in parts:
            pq.write_table(rows.slice(i * step, step), f"{scratch}/{name}-{i}.parquet")

    pq.write_table(pq.read_table(f"{tables('sf0.01')}/bidding_zones.parquet"), f"{scratch}/bidding_zones.parquet")
    land("generation_archive", (3, 1), "descending"), land("price_archive", (0,), "descending")
    run = f"{scratch}/run"
    archive.resumable_archive_ingest(spark, scratch, 1, run).count()
    land("generation_archive", (0, 2), "descending"), land("price_archive", (3, 2, 1), "descending")
    assert_same(archive.resumable_archive_ingest(spark, scratch, 2, run), duck(tables("sf0.01")), ref.RESUMABLE_ARCHIVE_INGEST_SQL)


def test_failing_load_leaves_published_models(spark, scratch):
    old = writes.materialize(spark, spark.range(3), scratch, "mart", "mart_energy_cost_simulation")
    writes.publish(spark, scratch, "mart", "mart_energy_cost_simulation", old.columns)
    with pytest.raises(ValueError, match="no published period"):
        runs.daily_warehouse_run(spark, tables("sf0.001"), runs.DayClock(index="1999-01-01 00:00:00"))
    assert spark.newSession().table("mart.mart_energy_cost_simulation").count() == 3


def test_second_daily_run_on_the_same_tables_changes_nothing(spark):
    first = runs.daily_warehouse_run(spark, tables("sf0.001"))
    folder = first.inputFiles()[0].split("/models-")[0]
    assert runs.daily_warehouse_run(spark, tables("sf0.001"), run_dir=folder).collect() == first.collect()

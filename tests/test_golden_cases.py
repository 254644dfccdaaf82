"""Golden cases on small frames built here (all values are made up for the tests)."""

import datetime as dt

import pytest

from gridledger import schemas
from gridledger.functions import clock
from gridledger.functions.columns import flatten_header, parse_period
from gridledger.operators import facts, marts, quality, staging, writes
from gridledger.operators.selection import detect_new_periods
from gridledger.sources.calendar import date_dimension
from gridledger.sources.extracts import drop_missing_readings, unpivot_generation

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(rows):
    """Rows with aware UTC datetimes made naive, as collected timestamps are in a UTC session."""
    def fix(v):
        return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    return sorted(tuple(fix(v) for v in r) for r in rows)


def test_flatten_header(spark):
    df = spark.createDataFrame([(["Solar", ""],), (["Solar", "Actual Aggregated"],)], "parts array<string>")
    assert [r[0] for r in df.select(flatten_header("parts")).collect()] == ["Solar", "Solar - Actual Aggregated"]


def test_unpivot_drops_null_and_nan_keeps_zero(spark):
    row = [(ts("2024-01-01 00:00:00"), 100.0, None, float("nan"), 0.0, "A", 1, ts("2024-01-02 00:00:00"))]
    schema = "utc_start timestamp, nuclear double, solar double, biomass double, fossil_gas double, " \
             "area_code string, extract_id bigint, fetched_at timestamp"
    long = drop_missing_readings(unpivot_generation(spark.createDataFrame(row, schema)))
    got = sorted((r["production_type"], r["actual_generation_mw"]) for r in long.collect())
    assert got == [("Fossil Gas", 0.0), ("Nuclear", 100.0)]


def test_dedupe_newest_ingestion_wins(spark):
    rows = [(ts("2024-01-01 00:00:00"), "Nuclear", 90.0, "SE1", ts("2024-01-01 01:00:00")),
            (ts("2024-01-01 00:00:00"), "Nuclear", 80.0, "SE1", ts("2024-01-01 02:00:00"))]
    out = staging.stage_generation(spark.createDataFrame(rows, schemas.GENERATION_RAW)).collect()
    assert len(out) == 1 and out[0]["actual_generation_mw"] == 80.0


def test_dedupe_tie_prefers_larger_reading_null_as_zero(spark):
    at = ts("2024-01-01 01:00:00")
    rows = [(ts("2024-01-01 00:00:00"), "Solar", None, "SE1", at),
            (ts("2024-01-01 00:00:00"), "Solar", -1.0, "SE1", at)]
    out = staging.stage_generation(spark.createDataFrame(rows, schemas.GENERATION_RAW)).collect()
    assert [r["actual_generation_mw"] for r in out] == [0.0]


@pytest.mark.parametrize("now,lo,hi", [
    ("2024-04-01 14:30:00", "2024-03-29 23:00:00", "2024-03-31 22:00:00"),
    ("2024-10-28 14:30:00", "2024-10-25 22:00:00", "2024-10-27 23:00:00"),
])
def test_default_load_window(now, lo, hi):
    assert clock.load_window(now) == (ts(lo), ts(hi))


def test_load_window_needs_both_dates():
    assert clock.load_window("2024-04-01 14:30:00", start="2024-03-01") == clock.load_window("2024-04-01 14:30:00")
    assert clock.load_window("2026-01-01 18:00:00", "2025-12-01", "2025-12-31") == (
        ts("2025-11-30 23:00:00"), ts("2025-12-30 23:00:00"))


def _prices(spark, rows):
    return staging.stage_prices(spark.createDataFrame(rows, schemas.PRICES_RAW))


def _fx(spark, rows):
    return staging.stage_fx_rates(spark.createDataFrame(rows, schemas.FX_RATES_RAW))


def test_convert_prices_rate_fallback_and_utc_day(spark):
    at = ts("2024-01-06 00:00:00")
    prices = _prices(spark, [(ts("2024-01-05 10:00:00"), 50.0, "SE3", at),
                             (ts("2024-01-06 10:00:00"), 50.0, "SE3", at),
                             (ts("2024-01-05 23:30:00"), 50.0, "SE4", at)])
    fx = _fx(spark, [(dt.date(2024, 1, 5), "EUR", "SEK", 11.25, at)])
    got = sorted((r["bidding_zone_id"], str(r["prices_datetime_utc"]), r["eur_sek_rates"], r["price_sek_mwh"])
                 for r in facts.convert_prices(prices, fx).collect())
    assert got == [("SE3", "2024-01-05 10:00:00", 11.25, 562.5), ("SE3", "2024-01-06 10:00:00", None, 540.0),
                   ("SE4", "2024-01-05 23:30:00", 11.25, 562.5)]


def _gen(spark, rows):
    return staging.stage_generation(spark.createDataFrame(rows, schemas.GENERATION_RAW))


def test_market_fact_exact_instants_and_repeats(spark):
    at = ts("2024-01-06 00:00:00")
    gen = _gen(spark, [(ts("2024-01-05 10:00:00"), "Nuclear", 200.0, "SE3", at),
                       (ts("2024-01-05 10:15:00"), "Nuclear", 200.0, "SE3", at)])
    fx = _fx(spark, [(dt.date(2024, 1, 5), "EUR", "SEK", 11.25, at)])
    one = facts.convert_prices(_prices(spark, [(ts("2024-01-05 10:00:00"), 50.0, "SE3", at)]), fx)
    rows = facts.market_hourly(gen, one).collect()
    assert [(r["hourly_timestamp"], r["estimated_revenue_sek"]) for r in rows] == [("10:00", 112500.0)]
    two = facts.convert_prices(_prices(spark, [(ts("2024-01-05 10:00:00"), 50.0, "SE3", at)] * 2), fx)
    assert facts.market_hourly(gen, two).count() == 2


def _market(spark, prices, day="2024-02-01"):
    rows = [(dt.datetime.fromisoformat(f"{day} 00:00:00"), day, "SE1", "Nuclear", 1.0, float(p), float(p))
            for p in prices]
    schema = "generation_datetime_utc timestamp_ntz, date_day string, bidding_zone_id string, " \
             "production_type string, actual_generation_mw double, price_sek_per_mwh double, " \
             "estimated_revenue_sek double"
    return spark.createDataFrame(rows, schema)


def test_monthly_mean_weights_fact_rows(spark):
    m = _market(spark, [100, 100, 100, 200])
    assert marts.monthly_energy(m).collect()[0]["avg_price_sek"] == 125.0


def test_exact_percentile(spark):
    assert marts.offpeak_price(_market(spark, [10, 20, 30, 40])).collect()[0]["offpeak_price_sek"] == 19.0


@pytest.mark.parametrize("prices,expected", [
    (list(range(1, 102)), (51000.0, 31000.0, 39.2)),
    ([5] * 51 + [-5] * 51, (0.0, -5000.0, None)),
    ([100] * 100 + [-1000], (89108.91, 100000.0, -12.2)),
    (list(range(-101, 0)), (-51000.0, -71000.0, -39.2)),
    ([1.0000049] * 101, (1000.0, 1000.0, 0.0)),
])
def test_cost_mart_figures(spark, prices, expected):
    r = marts.peak_shift_savings(_market(spark, prices)).collect()
    assert len(r) == 1
    assert (r[0]["avg_cost_per_gwh"], r[0]["optimized_cost_per_gwh"], r[0]["cost_saving_percentage"]) == expected


def test_cost_mart_threshold_counts_nonzero_rows(spark):
    assert marts.peak_shift_savings(_market(spark, list(range(0, 101)))).count() == 0


def test_industry_mart_repeats_energy_per_code(spark):
    energy = _market(spark, [100], "2024-01-15").unionByName(_market(spark, [200], "2024-02-15"))
    ipi = spark.createDataFrame(
        [(c, p, 100.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts("2024-05-01 00:00:00"))
         for c in ("28", "29", "29-30") for p in ("2024M02", "2024M03")], schemas.IPI_RAW)
    rows = marts.industry_energy_monthly(energy, staging.stage_ipi(ipi)).collect()
    assert len(rows) == 3 and {r["observation_month"] for r in rows} == {dt.date(2024, 2, 1)}
    assert len({r["total_generation_mw"] for r in rows}) == 1


def _replies(spark, source, bodies):
    return spark.createDataFrame(
        [(i, source, ts("2024-01-01 00:00:00") + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)],
        schemas.API_PAYLOADS)


def test_parse_period(spark):
    df = spark.createDataFrame([("2024M03",)], "p string")
    assert df.select(parse_period("p")).collect()[0][0] == dt.date(2024, 3, 1)
    with pytest.raises(Exception):
        spark.createDataFrame([("2024M13",)], "p string").select(parse_period("p")).collect()


def test_nace_dimension(spark):
    labels = spark.createDataFrame([("29-30 transport equipment",), ("29-30 transport equipment",), ("28",),
                                    ("16  sawmill",)], schemas.NACE_LABELS)
    got = sorted(tuple(r) for r in staging.nace_dimension(labels).collect())
    assert got == [("16", " sawmill"), ("28", "28"), ("29-30", "transport equipment")]


def test_new_period_detection(spark):
    polls = spark.createDataFrame(
        [(1, ts("2024-01-01 00:00:00"), "2023M12"), (2, ts("2024-01-02 00:00:00"), "2024M01"),
         (3, ts("2024-02-02 00:00:00"), "2024M01")], "payload_id bigint, fetched_at timestamp, latest_period string")
    got = [(r["payload_id"], r["previous_period"], r["new_period"]) for r in detect_new_periods(polls, "2023M12").collect()]
    assert got == [(2, "2023M12", "2024M01")]


def test_calendar_bounds(spark):
    assert date_dimension(spark).count() == 4018


def _fx_table(spark, path, rows):
    writes.write_table(spark.createDataFrame(rows, schemas.FX_RATES_RAW), path)


def test_not_null_and_relationship_checks(spark):
    child = spark.createDataFrame([("29",), ("99",), (None,)], "nace_code string")
    parent = spark.createDataFrame([("29",)], "nace_code string")
    assert [r[0] for r in quality.check_not_null(child, "nace_code").collect()] == [None]
    assert [r[0] for r in quality.check_relationship(child, "nace_code", parent, "nace_code").collect()] == ["99"]


def test_freshness_grades(spark):
    now = ts("2026-01-02 12:00:00")
    frames = {name: spark.createDataFrame([(now - dt.timedelta(hours=h),)], "ingested_at timestamp")
              for name, h in (("a", 12), ("b", 36), ("c", 60))}
    frames["d"] = spark.createDataFrame([], "ingested_at timestamp")
    limits = {k: (86_400, 172_800) for k in frames}
    got = {r["source_name"]: r["status"] for r in quality.source_freshness(frames, now, limits).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "error", "d": "error"}


def test_payload_quarantine_reasons(spark):
    df = spark.createDataFrame([
        (1, "fx_latest", ts("2024-01-01 00:00:00"), '{"date": "2024-01-0'),  # cut off on purpose
        (2, "fx_latest", ts("2024-01-01 00:00:00"), '{"date": "2024-01-05", "base": "EUR", "quote": "SEK"}'),
        (3, "fx_series", ts("2024-01-01 00:00:00"), "[]"),
        (4, "ipi_metadata", ts("2024-01-01 00:00:00"), '{"variables": [{"code": "SNI2007", "values": []}]}'),
        (5, "other", ts("2024-01-01 00:00:00"), "{}"),
        (6, "ipi_data", ts("2024-01-01 00:00:00"), "{}"),
    ], schemas.API_PAYLOADS)
    got = {r["payload_id"]: r["reason"] for r in quality.payload_problems(df).collect()}
    assert got == {1: "invalid_json", 2: "missing_field", 3: None, 4: "missing_field", 5: "unknown_source", 6: None}

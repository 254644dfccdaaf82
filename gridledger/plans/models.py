"""Read-only jobs: staging, facts, marts, dashboard analytics, checks and parsers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import load_window, ts_lit
from gridledger.operators import facts, marts, quality, reports, staging, writes
from gridledger.operators.dedupe import dedupe_readings
from gridledger.operators.selection import order_series
from gridledger.session import new_run_dir
from gridledger.sources import payloads
from gridledger.sources.extracts import drop_missing_readings, newest_row_per_instant, read_generation, read_prices
from gridledger.sources.extracts import generation_extract_long as _extract_long
from gridledger.sources.tables import Selection, Tables, bounded

COST_MART_SINCE = "2019-01-01"


# -- shared builders ---------------------------------------------------------

def staged_generation(t: Tables, since: str | None = None, by_day: bool = False, grain: str = "day") -> DataFrame:
    raw = t.generation_raw
    if since is not None:
        raw = raw.where(F.col("datetime") >= ts_lit(f"{since} 00:00:00"))
    return staging.stage_generation(raw, by_day=by_day, grain=grain)


def price_fact(t: Tables, since: str | None = None) -> DataFrame:
    raw = t.prices_raw
    if since is not None:
        raw = raw.where(F.col("datetime") >= ts_lit(f"{since} 00:00:00"))
    return facts.convert_prices(staging.stage_prices(raw), staging.stage_fx_rates(t.fx_rates_raw))


def market_fact(t: Tables, since: str | None = None, grain: str | None = None) -> DataFrame:
    """The market fact, optionally limited to instants on or after ``since``.

    The limit is applied to both raw scans, where Parquet can skip row groups;
    since the join pairs equal instants, this equals filtering the result.
    The fact reads no lookup column, and the lookups neither add nor remove
    rows, so it is built from the staged readings directly.  ``grain`` is as for
    :func:`~gridledger.operators.facts.market_hourly`.
    """
    return facts.market_hourly(staged_generation(t, since, by_day=True, grain=grain or "day"), price_fact(t, since), grain)


def market_totals(t: Tables) -> DataFrame:
    """The market fact summed over each reading's prices."""
    return facts.reading_totals(staged_generation(t, by_day=True), price_fact(t))


def market_prices(t: Tables, since: str | None = None) -> DataFrame:
    """The market fact's prices, each once with the number of fact rows that carry it."""
    start = F.lit(True) if since is None else F.col("datetime") >= ts_lit(f"{since} 00:00:00")
    return facts.weighted_prices(t.generation_raw.where(start), price_fact(t, since))


def enriched_generation(t: Tables) -> DataFrame:
    return facts.generation_fact(staging.stage_generation(t.generation_raw), t.bidding_zones, t.production_types)


def cost_mart(t: Tables) -> DataFrame:
    return marts.peak_shift_savings(market_prices(t, COST_MART_SINCE), since=COST_MART_SINCE)


def industry_mart(t: Tables) -> DataFrame:
    return marts.industry_energy_monthly(market_totals(t), staging.stage_ipi(t.ipi_raw))


# -- staging and facts -------------------------------------------------------

def stage_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged generation: one reading per instant, type and zone in UTC, missing readings as 0."""
    return staged_generation(Tables(spark, tables_dir))


def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged prices: every raw row, UTC wall-clock times, missing prices as 0."""
    return staging.stage_prices(Tables(spark, tables_dir).prices_raw)


def stage_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rates: every raw row, the rate day as a UTC-midnight timestamp."""
    return staging.stage_fx_rates(Tables(spark, tables_dir).fx_rates_raw)


def stage_ipi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged index rows (also the core index fact): every raw row with its period parsed."""
    return staging.stage_ipi(Tables(spark, tables_dir).ipi_raw)


def nace_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industry dimension from the classification labels."""
    return staging.nace_dimension(Tables(spark, tables_dir).nace_labels)


def generation_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings with zone and production-type attributes from the lookups."""
    return enriched_generation(Tables(spark, tables_dir))


def price_fact_sek(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged price converted to SEK at its UTC day's rate (10.8 without one)."""
    return price_fact(Tables(spark, tables_dir))


def market_hourly_fact_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market fact as a lazily computed view (the written form is a separate job)."""
    return market_fact(Tables(spark, tables_dir))


# -- marts -------------------------------------------------------------------

def offpeak_savings_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost mart in (month, zone) order, published as ``mart.mart_energy_cost_simulation``.

    The mart has one row per month and zone, so writing and ordering it is small work.
    """
    root = new_run_dir(spark, "offpeak_savings_mart")
    mart = writes.materialize(spark, cost_mart(Tables(spark, tables_dir)), root, "mart", "mart_energy_cost_simulation")
    writes.publish(spark, root, "mart", "mart_energy_cost_simulation", mart.columns)
    return order_series(mart, ["month", "bidding_zone_id"])


def offpeak_price_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 30th-percentile SEK price per month and zone over priced fact rows."""
    return marts.offpeak_price(market_prices(Tables(spark, tables_dir), COST_MART_SINCE), since=COST_MART_SINCE)


def monthly_energy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly generation, mean SEK price and revenue over all zones."""
    return marts.monthly_energy(market_totals(Tables(spark, tables_dir)))


# -- dashboard analytics -----------------------------------------------------

def price_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline SEK price figures over the price fact."""
    return reports.price_kpis(price_fact(Tables(spark, tables_dir)))


def price_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean SEK price per zone and month."""
    return reports.price_trend(price_fact(Tables(spark, tables_dir)))


def zone_price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones ranked by mean SEK price, with the premium over the cheapest zone."""
    return reports.zone_price_ranking(price_fact(Tables(spark, tables_dir)))


def generation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each production type's share of all staged generation."""
    t = Tables(spark, tables_dir)
    return reports.generation_mix(staging.stage_generation(t.generation_raw), t.production_types)


def savings_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard against off-peak cost per month and zone, with the running gap per zone."""
    return reports.savings_waterfall(cost_mart(Tables(spark, tables_dir)))


def savings_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly saving percentage per zone, ranked."""
    return reports.savings_by_zone(cost_mart(Tables(spark, tables_dir)))


def price_ipi_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope and correlation of the production index on the monthly price, per industry."""
    return reports.price_ipi_sensitivity(industry_mart(Tables(spark, tables_dir)))


def price_ipi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean price beside the mean production index."""
    return reports.price_ipi_trend(industry_mart(Tables(spark, tables_dir)))


def zone_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows, generation and revenue per zone and month."""
    return reports.zone_revenue_monthly(market_totals(Tables(spark, tables_dir)))


def capture_price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation-weighted SEK price per production type, zone and month."""
    return reports.capture_price_by_type(market_totals(Tables(spark, tables_dir)))


def zone_capture_ratio_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each type's capture price relative to its zone's mean price per month."""
    return reports.zone_capture_ratio_monthly(market_totals(Tables(spark, tables_dir)))


def renewable_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewable share of known generation per zone and month."""
    t = Tables(spark, tables_dir)
    staged = staging.stage_generation(t.generation_raw)
    return reports.renewable_share_monthly(facts.enrich_production_type(staged, t.production_types))


def negative_price_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced, negative and zero intervals per zone and month, latest price per interval."""
    return reports.negative_price_hours(Tables(spark, tables_dir).prices_raw)


def daily_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latest price by Stockholm hour of day per zone."""
    return reports.daily_price_profile(Tables(spark, tables_dir).prices_raw)


def daily_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics of the latest prices per zone."""
    return reports.daily_price_volatility(Tables(spark, tables_dir).prices_raw)


def hourly_price_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest prices averaged to UTC hours per zone."""
    return reports.hourly_price_resample(Tables(spark, tables_dir).prices_raw)


def zone_price_spread_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instant, the spread between the most and least expensive zones."""
    return reports.zone_price_spread_hourly(Tables(spark, tables_dir).prices_raw)


def hourly_generation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings and total MW per zone and UTC hour, all production types together."""
    return reports.hourly_generation_totals(staged_generation(Tables(spark, tables_dir)))


def hourly_generation_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings averaged to UTC hours per zone and type."""
    return reports.hourly_generation_resample(staged_generation(Tables(spark, tables_dir)))


def offpeak_price_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 30th-percentile price per month and zone, for very large groups."""
    return reports.offpeak_price_approx(market_fact(Tables(spark, tables_dir), COST_MART_SINCE), since=COST_MART_SINCE)


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price deciles per zone and month."""
    return reports.price_quantiles_approx(price_fact(Tables(spark, tables_dir)))


def distinct_reporting_instants_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting instants per zone and month."""
    return reports.distinct_reporting_instants_approx(Tables(spark, tables_dir).generation_raw)


def peak_shift_cost_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy cost per month and zone before and after moving 30 % of a plant's load to the cheapest hours."""
    return reports.peak_shift_cost(price_fact(Tables(spark, tables_dir)))


def flexible_run_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest unbroken four hours per zone and delivery day."""
    return reports.flexible_run_schedule(Tables(spark, tables_dir).prices_raw)


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of all dashboard charts as one table, published as ``dashboard.snapshot``.

    Charts that share a mart read the same written one.  The name moves to the
    new snapshot only after every chart is written.
    """
    t, root = Tables(spark, tables_dir), new_run_dir(spark, "dashboard_snapshot")
    prices = price_fact(t)
    cost = writes.materialize(spark, cost_mart(t), root, "mart", "mart_energy_cost_simulation")
    industry = writes.materialize(spark, industry_mart(t), root, "mart", "mart_industrial_energy_correlation")
    charts = {
        "price_kpis": reports.price_kpis(prices), "price_trend_monthly": reports.price_trend(prices),
        "zone_price_ranking": reports.zone_price_ranking(prices),
        "generation_mix": reports.generation_mix(staged_generation(t, by_day=True), t.production_types),
        "savings_waterfall": reports.savings_waterfall(cost), "savings_by_zone": reports.savings_by_zone(cost),
        "industry_energy_mart": industry, "price_ipi_trend": reports.price_ipi_trend(industry),
    }
    figures = reduce(DataFrame.unionByName, [reports.chart_figures(name, df) for name, df in charts.items()])
    snapshot = writes.materialize(spark, figures, root, "dashboard", "snapshot")
    writes.publish(spark, root, "dashboard", "snapshot", snapshot.columns)
    return snapshot


def source_reconciliation(spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2025-12-01") -> DataFrame:
    """How the stored generation and prices of local days from ``start`` up to ``end`` agree with the archived extracts.

    Every value that differs is written with both sides, to a table for each source.
    """
    t, root = Tables(spark, tables_dir), new_run_dir(spark, "source_reconciliation")
    lo, hi = map(ts_lit, load_window(None, start, end))
    zones, out = bounded(t.bidding_zones), []
    for name, archive, read, keys, value in (
            ("generation_raw", t.generation_archive, read_generation, ["datetime", "bidding_zone", "production_type"], "actual_generation_mw"),
            ("prices_raw", t.price_archive, read_prices, ["datetime", "bidding_zone"], "price_eur_mwh")):
        newest = newest_row_per_instant(archive.where((F.col("utc_start") >= lo) & (F.col("utc_start") < hi)))
        delivered = drop_missing_readings(read(newest, zones), value).select(*keys, value)
        rows = t.scan(name).where((F.col("datetime") >= lo) & (F.col("datetime") < hi)).withColumn(value, F.nanvl(value, F.lit(None)))
        stored = drop_missing_readings(dedupe_readings(rows.select(*keys, "ingested_at", value), keys, ["ingested_at", value]), value)
        differences = writes.materialize(
            spark, quality.value_differences(delivered, stored.select(*keys, value), keys, value), root, "differences", name)
        out.append(quality.reconciliation(delivered, differences, name))
    return out[0].unionByName(out[1])


def price_by_renewable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and negative-price hours per zone, year and band of renewable share."""
    t = Tables(spark, tables_dir)
    return reports.price_by_renewable_share(staged_generation(t), t.production_types, price_fact(t))


def cost_mart_restatement(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """The cost mart as it stood at ``as_of`` beside the current one, and whether any figure moved.

    Both marts come from the same code; the earlier one sees only rows ingested before ``as_of``.
    """
    t = Tables(spark, tables_dir)
    arrived = F.col("ingested_at") < ts_lit(as_of)
    figures = ["avg_cost_per_gwh", "optimized_cost_per_gwh", "cost_saving_percentage"]
    sides = []
    for side, tables in (("earlier", Selection(t, generation_raw=arrived, prices_raw=arrived, fx_rates_raw=arrived)), ("current", t)):
        mart = cost_mart(tables)
        sides.append(mart.select("month", "bidding_zone_id", *[F.col(c).alias(f"{side}_{c}") for c in figures],
                                 F.lit(True).alias(f"_{side}")))
    same = F.col("_earlier").eqNullSafe(F.col("_current"))
    for c in figures:
        same = same & F.col(f"earlier_{c}").eqNullSafe(F.col(f"current_{c}"))
    return sides[0].join(sides[1], ["month", "bidding_zone_id"], "full").withColumn("restated", ~same).drop("_earlier", "_current")


# -- checks and operational reports -----------------------------------------

def ipi_null_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data test: index rows with a NULL industry code."""
    return quality.check_not_null(staging.stage_ipi(Tables(spark, tables_dir).ipi_raw), "nace_code")


def ipi_orphan_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data test: index codes missing from the industry dimension."""
    t = Tables(spark, tables_dir)
    orphans = quality.check_relationship(
        staging.stage_ipi(t.ipi_raw), "nace_code", staging.nace_dimension(t.nace_labels), "nace_code"
    )
    return orphans.select("nace_code")


def generation_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation keys delivered more than once, with how values changed."""
    return quality.generation_revision_report(Tables(spark, tables_dir).generation_raw)


def late_arrival_report(spark: SparkSession, tables_dir: str, threshold_days: int = 5) -> DataFrame:
    """Rows that arrived more than ``threshold_days`` after their interval, per table, zone, month."""
    t = Tables(spark, tables_dir)
    return quality.late_arrivals(t.generation_raw, "generation_raw", threshold_days).unionByName(
        quality.late_arrivals(t.prices_raw, "prices_raw", threshold_days)
    )


def price_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local delivery days on which a zone's price grid is incomplete."""
    return quality.price_gap_report(Tables(spark, tables_dir).prices_raw)


def unmatched_generation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings without a price at the same instant and zone."""
    t = Tables(spark, tables_dir)
    return quality.unmatched_generation(staging.stage_generation(t.generation_raw), staging.stage_prices(t.prices_raw))


def unknown_production_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production-type names the lookup does not know."""
    t = Tables(spark, tables_dir)
    return quality.unknown_production_types(staging.stage_generation(t.generation_raw), t.production_types)


def fx_fallback_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price days per month converted with the fallback rate."""
    t = Tables(spark, tables_dir)
    return quality.fx_fallback_days(t.prices_raw, t.fx_rates_raw)


def fx_rate_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business days per month without an EUR/SEK rate, and the longest run of them."""
    return quality.fx_rate_gap_report(Tables(spark, tables_dir).fx_rates_raw)


def zone_daily_coverage(spark: SparkSession, tables_dir: str, expected_zones=("SE1", "SE2", "SE3", "SE4")) -> DataFrame:
    """Rows per day for each expected zone, flagging empty days."""
    return quality.zone_daily_coverage(Tables(spark, tables_dir).generation_raw, expected_zones)


def backfill_window_plan(spark: SparkSession, tables_dir: str, start: str = "2019-01-01", end: str = "2025-12-31") -> DataFrame:
    """Date ranges, per raw table and listed zone, that the backfill loads should reload; ``end`` is excluded, as theirs is."""
    t = Tables(spark, tables_dir)
    plans = [quality.missing_ranges(t.scan(name), name, t.bidding_zones, start, end) for name in ("generation_raw", "prices_raw")]
    return plans[0].unionByName(plans[1])


FRESHNESS_LIMITS = {
    "generation_raw": (1 * 86_400, 2 * 86_400),
    "prices_raw": (1 * 86_400, 2 * 86_400),
    "fx_rates_raw": (4 * 86_400, 8 * 86_400),
    "ipi_raw": (4 * 86_400, 8 * 86_400),
}


def source_freshness_check(spark: SparkSession, tables_dir: str, now: str = "2026-01-02 12:00:00") -> DataFrame:
    """Freshness grade of each raw table at ``now``."""
    t = Tables(spark, tables_dir)
    sources = {name: t.scan(name).select("ingested_at") for name in FRESHNESS_LIMITS}
    return quality.source_freshness(sources, now, FRESHNESS_LIMITS)


# -- landed extracts and replies ----------------------------------------------

def generation_extract_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed wide generation extract as long readings with zone and extract identity."""
    t = Tables(spark, tables_dir)
    return _extract_long(t.generation_wide, bounded(t.bidding_zones))


def fx_latest_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-rate replies as typed rows."""
    return payloads.parse_fx_latest(Tables(spark, tables_dir).api_payloads)


def fx_series_parse(spark: SparkSession, tables_dir: str, start="2020-01-01", end="2025-12-31") -> DataFrame:
    """History replies as typed daily rows of one pair and range."""
    return payloads.parse_fx_series(Tables(spark, tables_dir).api_payloads, start, end)


def ipi_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index data replies as one row per item."""
    return payloads.parse_ipi(Tables(spark, tables_dir).api_payloads).drop("fetched_at")


def ipi_latest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published period of each metadata poll."""
    return payloads.latest_period(Tables(spark, tables_dir).api_payloads)


def ipi_recent_periods(spark: SparkSession, tables_dir: str, n: int = 36) -> DataFrame:
    """Every index row of the ``n`` newest periods."""
    from gridledger.operators.selection import latest_n_periods

    return latest_n_periods(Tables(spark, tables_dir).ipi_raw, n)


def ipi_new_period_detect(spark: SparkSession, tables_dir: str, cursor: str = "2023M11") -> DataFrame:
    """Metadata polls at which a new period appears, against a moving cursor."""
    from gridledger.operators.selection import detect_new_periods

    polls = payloads.latest_period(Tables(spark, tables_dir).api_payloads)
    return detect_new_periods(polls, cursor)


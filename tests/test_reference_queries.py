"""Every read-only job against an independent DuckDB statement of its result."""

import pytest

from gridledger.plans import models, refresh, reference_sql as ref
from tests.compare import assert_same, duck
from tests.conftest import tables

CASES = {
    "stage_generation": (models.stage_generation, ref.STAGE_GENERATION_SQL),
    "stage_prices": (models.stage_prices, ref.STAGE_PRICES_SQL),
    "stage_fx_rates": (models.stage_fx_rates, ref.STAGE_FX_RATES_SQL),
    "stage_ipi": (models.stage_ipi, ref.STAGE_IPI_SQL),
    "nace_dimension": (models.nace_dimension, ref.NACE_DIMENSION_SQL),
    "generation_fact": (models.generation_fact, ref.GENERATION_FACT_SQL),
    "price_fact_sek": (models.price_fact_sek, ref.PRICE_FACT_SEK_SQL),
    "market_hourly_fact": (models.market_hourly_fact_view, ref.MARKET_HOURLY_FACT_SQL),
    "offpeak_savings_mart": (models.offpeak_savings_mart, ref.OFFPEAK_SAVINGS_MART_SQL),
    "offpeak_price_by_zone_month": (models.offpeak_price_by_zone_month, ref.OFFPEAK_PRICE_BY_ZONE_MONTH_SQL),
    "monthly_energy_summary": (models.monthly_energy_summary, ref.MONTHLY_ENERGY_SUMMARY_SQL),
    "industry_energy_mart": (refresh.industry_energy_mart, ref.INDUSTRY_ENERGY_MART_SQL),
    "price_kpis": (models.price_kpis, ref.PRICE_KPIS_SQL),
    "price_trend_monthly": (models.price_trend_monthly, ref.PRICE_TREND_MONTHLY_SQL),
    "zone_price_ranking": (models.zone_price_ranking, ref.ZONE_PRICE_RANKING_SQL),
    "generation_mix": (models.generation_mix, ref.GENERATION_MIX_SQL),
    "savings_waterfall": (models.savings_waterfall, ref.SAVINGS_WATERFALL_SQL),
    "savings_by_zone": (models.savings_by_zone, ref.SAVINGS_BY_ZONE_SQL),
    "price_ipi_sensitivity": (models.price_ipi_sensitivity, ref.PRICE_IPI_SENSITIVITY_SQL),
    "price_ipi_trend": (models.price_ipi_trend, ref.PRICE_IPI_TREND_SQL),
    "zone_revenue_monthly": (models.zone_revenue_monthly, ref.ZONE_REVENUE_MONTHLY_SQL),
    "capture_price_by_type": (models.capture_price_by_type, ref.CAPTURE_PRICE_BY_TYPE_SQL),
    "zone_capture_ratio_monthly": (models.zone_capture_ratio_monthly, ref.ZONE_CAPTURE_RATIO_MONTHLY_SQL),
    "renewable_share_monthly": (models.renewable_share_monthly, ref.RENEWABLE_SHARE_MONTHLY_SQL),
    "negative_price_hours": (models.negative_price_hours, ref.NEGATIVE_PRICE_HOURS_SQL),
    "daily_price_profile": (models.daily_price_profile, ref.DAILY_PRICE_PROFILE_SQL),
    "daily_price_volatility": (models.daily_price_volatility, ref.DAILY_PRICE_VOLATILITY_SQL),
    "hourly_price_resample": (models.hourly_price_resample, ref.HOURLY_PRICE_RESAMPLE_SQL),
    "zone_price_spread_hourly": (models.zone_price_spread_hourly, ref.ZONE_PRICE_SPREAD_HOURLY_SQL),
    "hourly_generation_resample": (models.hourly_generation_resample, ref.HOURLY_GENERATION_RESAMPLE_SQL),
    "hourly_generation_totals": (models.hourly_generation_totals, ref.HOURLY_GENERATION_TOTALS_SQL),
    "ipi_null_code_check": (models.ipi_null_code_check, ref.IPI_NULL_CODE_CHECK_SQL),
    "ipi_orphan_code_check": (models.ipi_orphan_code_check, ref.IPI_ORPHAN_CODE_CHECK_SQL),
    "generation_revision_report": (models.generation_revision_report, ref.GENERATION_REVISION_REPORT_SQL),
    "late_arrival_report": (models.late_arrival_report, ref.LATE_ARRIVAL_REPORT_SQL),
    "price_gap_report": (models.price_gap_report, ref.PRICE_GAP_REPORT_SQL),
    "unmatched_generation_report": (models.unmatched_generation_report, ref.UNMATCHED_GENERATION_REPORT_SQL),
    "unknown_production_types": (models.unknown_production_types, ref.UNKNOWN_PRODUCTION_TYPES_SQL),
    "fx_fallback_days": (models.fx_fallback_days, ref.FX_FALLBACK_DAYS_SQL),
    "fx_rate_gap_report": (models.fx_rate_gap_report, ref.FX_RATE_GAP_REPORT_SQL),
    "zone_daily_coverage": (models.zone_daily_coverage, ref.ZONE_DAILY_COVERAGE_SQL),
    "source_freshness_check": (models.source_freshness_check, ref.SOURCE_FRESHNESS_CHECK_SQL),
    "flexible_run_schedule": (models.flexible_run_schedule, ref.FLEXIBLE_RUN_SCHEDULE_SQL),
    "dashboard_snapshot": (models.dashboard_snapshot, ref.DASHBOARD_SNAPSHOT_SQL),
    "source_reconciliation": (models.source_reconciliation, ref.SOURCE_RECONCILIATION_SQL),
    "peak_shift_cost_simulation": (models.peak_shift_cost_simulation, ref.PEAK_SHIFT_COST_SIMULATION_SQL),
    "price_by_renewable_share": (models.price_by_renewable_share, ref.PRICE_BY_RENEWABLE_SHARE_SQL),
    "backfill_window_plan": (models.backfill_window_plan, ref.BACKFILL_WINDOW_PLAN_SQL),
    "cost_mart_restatement": (models.cost_mart_restatement, ref.COST_MART_RESTATEMENT_SQL),
    "ipi_recent_periods": (models.ipi_recent_periods, ref.IPI_RECENT_PERIODS_SQL),
    "fx_latest_parse": (models.fx_latest_parse, ref.FX_LATEST_PARSE_SQL),
    "fx_series_parse": (models.fx_series_parse, ref.FX_SERIES_PARSE_SQL),
    "ipi_payload_parse": (models.ipi_payload_parse, ref.IPI_PAYLOAD_PARSE_SQL),
    "ipi_latest_period": (models.ipi_latest_period, ref.IPI_LATEST_PERIOD_SQL),
    "ipi_new_period_detect": (models.ipi_new_period_detect, ref.IPI_NEW_PERIOD_DETECT_SQL),
    "generation_extract_long": (models.generation_extract_long, ref.GENERATION_EXTRACT_LONG_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, folder):
    job, sql = CASES[name]
    root = tables(folder)
    assert_same(job(spark, root), duck(root), sql)

"""Marts over the market fact: the off-peak cost mart and the industry mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.columns import month_start
from gridledger.operators.facts import fact_totals


def filter_priced_rows(market: DataFrame, since: str = "2019-01-01") -> DataFrame:
    """Rows on or after ``since`` whose price is neither NULL nor 0; negative prices stay."""
    return market.where(
        (F.col("generation_datetime_utc") >= F.lit(since).cast("timestamp_ntz"))
        & F.col("price_sek_per_mwh").isNotNull()
        & (F.col("price_sek_per_mwh") != F.lit(0.0))
    )


def offpeak_price(market: DataFrame, q: float = 0.3, since: str = "2019-01-01") -> DataFrame:
    """Exact ``q`` percentile (linear interpolation) of the SEK price per month and zone.

    ``percentile`` aggregates partially per task; its buffer holds the distinct
    prices of a group, which is bounded by the intervals of one month.
    """
    rows = filter_priced_rows(market, since)
    return rows.groupBy(month_start("date_day").alias("month"), "bidding_zone_id").agg(
        F.sum(_weight(rows)).cast("long").alias("row_count"),
        F.percentile("price_sek_per_mwh", F.lit(q), _weight(rows)).alias("offpeak_price_sek"),
    )


def _weight(rows: DataFrame) -> Column:
    """How many fact rows a row stands for."""
    return F.col("weight") if "weight" in rows.columns else F.lit(1)


#: Parts of a SEK that prices are counted in: fine enough for every decimal that a double price carries.
PARTS = 10 ** 10


def _div_half_away(a, b):
    """Integer ``a / b`` rounded half away from zero, for ``b > 0``."""
    return (F.signum(a) * F.expr(f"(2 * abs({a}) + {b}) div (2 * {b})")).cast("long")


def peak_shift_savings(market: DataFrame, q: float = 0.3, min_rows: int = 100, since: str = "2019-01-01") -> DataFrame:
    """Per month and zone with more than ``min_rows`` rows: mean and percentile cost per GWh and the saving.

    Prices are counted in whole ten-billionths.  The mean, the percentile and
    the saving are computed in exact integers and rounded once (half away from
    zero), so the figures do not depend on summation order.
    The percentile's interpolation weight is a whole number of tenths for
    ``q = 0.3``, so ten times the percentile is an integer as well.
    ``market`` is the market fact, or its prices with their weights.
    """
    rows = filter_priced_rows(market, since)
    parts = F.round(F.col("price_sek_per_mwh") * F.lit(float(PARTS))).cast("long")
    g = rows.groupBy(month_start("date_day").alias("month"), "bidding_zone_id").agg(
        F.sum(_weight(rows)).alias("_n"),
        F.sum(parts.cast("decimal(18,0)") * _weight(rows)).cast("decimal(38,0)").alias("_x"),
        F.percentile(parts, F.lit(q), _weight(rows)).alias("_qd"),
    )
    g = g.where(F.col("_n") > F.lit(min_rows)).withColumn(
        "_y", F.round(F.col("_qd") * F.lit(10.0)).cast("decimal(38,0)")
    ).withColumn("_n", F.col("_n").cast("decimal(38,0)"))
    # avg * 1000 * 100 = x / (100000 n); percentile * 1000 * 100 = y / 1000000
    # saving * 10 = 100 * (10 x - y n) / x
    saving = F.when(F.col("_x") == 0, F.lit(None)).otherwise(
        F.signum(F.col("_x")) * _div_half_away("_s", "abs(_x)") / F.lit(10.0)
    )
    return g.withColumn("_s", F.lit(100) * (F.lit(10) * F.col("_x") - F.col("_y") * F.col("_n"))).select(
        "month",
        "bidding_zone_id",
        (_div_half_away("_x", "(100000 * _n)") / F.lit(100.0) + F.lit(0.0)).alias("avg_cost_per_gwh"),
        (_div_half_away("_y", "1000000") / F.lit(100.0) + F.lit(0.0)).alias("optimized_cost_per_gwh"),
        (saving + F.lit(0.0)).cast("double").alias("cost_saving_percentage"),
    )


def monthly_energy(market: DataFrame) -> DataFrame:
    """Per UTC month, all zones together: total MW, mean price (zeros included), total revenue."""
    return fact_totals(market).groupBy(month_start("date_day").alias("observation_month")).agg(
        F.sum("generation_total").alias("total_generation_mw"),
        (F.sum("price_total") / F.sum("price_count")).alias("avg_price_sek"),
        F.sum("revenue_total").alias("total_revenue_sek"),
    )


def industry_energy_monthly(market: DataFrame, staged_ipi: DataFrame) -> DataFrame:
    """Monthly energy beside each calendar-adjusted index row of the same month.

    Energy is rolled up to months before the join, so the join sees one row
    per month on the energy side.
    """
    monthly = monthly_energy(market)
    ipi = staged_ipi.select(
        F.col("period_ipi").alias("observation_month"),
        "nace_code",
        F.col("calendar_adjusted_ipi").alias("ipi_index"),
    )
    return ipi.join(monthly, "observation_month", "inner").select(
        "observation_month", "nace_code", "ipi_index", "total_generation_mw", "avg_price_sek", "total_revenue_sek"
    )

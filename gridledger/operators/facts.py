"""Intermediate and core facts: lookups, currency conversion and the market fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.columns import date_label, energy_value, time_label, to_utc
from gridledger.operators.staging import PART_OF_GRAIN, UTC_DAY, UTC_MONTH, by_utc_day, day_keys
from gridledger.sources.tables import bounded

FALLBACK_EUR_SEK = 10.8


def enrich_zone(generation: DataFrame, zones: DataFrame) -> DataFrame:
    """Left lookup of ``zone_name``; zone codes are unique, so rows are neither added nor lost."""
    z = bounded(zones.select(F.col("bidding_zone").alias("_zone"), "zone_name"))
    out = generation.join(z, generation["bidding_zone_id"] == z["_zone"], "left")
    return out.drop("_zone")


def enrich_production_type(generation: DataFrame, types: DataFrame) -> DataFrame:
    """Left lookup of ``display_name`` and ``is_renewable``; unknown and two-level names get NULLs."""
    t = bounded(types.select(F.col("production_type").alias("_type"), "display_name", "is_renewable"))
    out = generation.join(t, generation["production_type"] == t["_type"], "left")
    return out.drop("_type")


def generation_fact(staged: DataFrame, zones: DataFrame, types: DataFrame) -> DataFrame:
    return enrich_production_type(enrich_zone(staged, zones), types)


def convert_prices(staged_prices: DataFrame, staged_fx: DataFrame, fallback: float = FALLBACK_EUR_SEK) -> DataFrame:
    """SEK prices: each price joined to every rate row of its UTC day; no rate uses ``fallback``.

    Rates are one row per day and pair, so the rate side is broadcast after a
    size check and the price side is never shuffled.
    """
    fx = bounded(staged_fx.select(F.col("fx_rates_date").cast("date").alias("_fx_day"), "eur_sek_rates"))
    joined = staged_prices.join(fx, staged_prices["prices_datetime_utc"].cast("date") == fx["_fx_day"], "left")
    return joined.select(
        "prices_datetime_utc",
        "price_eur_mwh",
        "bidding_zone_id",
        "price_ingested_at",
        "eur_sek_rates",
        energy_value("price_eur_mwh", F.coalesce("eur_sek_rates", F.lit(fallback))).alias("price_sek_mwh"),
    )


def reading_totals(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """The market fact summed over each reading's prices, for results that only sum.

    Prices are added up for each instant and zone before the join, so a reading
    stays one row however often its price was delivered.  ``price_count``,
    ``price_total``, ``generation_total`` and ``revenue_total`` add up what
    the fact would list.  Readings that are dealt by UTC day stay where they are.
    """
    keys = ["generation_datetime_utc", "bidding_zone_id"]
    prices = prices.select(F.col("prices_datetime_utc").alias("generation_datetime_utc"), "bidding_zone_id", "price_sek_mwh")
    if UTC_DAY in generation.columns:
        keys, prices = [UTC_DAY, *keys], by_utc_day(prices, "generation_datetime_utc")
    at = prices.groupBy(*keys).agg(
        F.count("price_sek_mwh").alias("price_count"), F.sum("price_sek_mwh").alias("price_total"))
    mw = F.col("actual_generation_mw")
    return generation.join(at, keys).select(
        F.col("generation_datetime_utc").cast("date").alias("date_day"), "bidding_zone_id", "production_type",
        "price_count", "price_total", (mw * F.col("price_count")).alias("generation_total"),
        energy_value(mw, "price_total").alias("revenue_total"))


def fact_totals(market: DataFrame) -> DataFrame:
    """The columns of :func:`reading_totals` for a market fact; totals are returned as they are."""
    if "price_count" in market.columns:
        return market
    return market.withColumns({"price_count": F.lit(1), "price_total": F.col("price_sek_per_mwh"),
                               "generation_total": F.col("actual_generation_mw"), "revenue_total": F.col("estimated_revenue_sek")})


def weighted_prices(generation_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Each SEK price once, with ``weight``: how many readings of the market fact it is paired with.

    That is the number of production types with a reading at its instant and
    zone.  They are few, so a set of them is gathered before the shuffle and no
    reading need be deduplicated.
    """
    readings = generation_raw.groupBy(to_utc("datetime").alias("generation_datetime_utc"), F.col("bidding_zone").alias("bidding_zone_id")).agg(
        (F.size(F.collect_set("production_type")) + F.max(F.col("production_type").isNull().cast("int"))).alias("weight"))
    at = prices.select(F.col("prices_datetime_utc").alias("generation_datetime_utc"), "bidding_zone_id",
                       F.col("price_sek_mwh").alias("price_sek_per_mwh"))
    return at.join(readings, ["generation_datetime_utc", "bidding_zone_id"]).withColumn(
        "date_day", F.col("generation_datetime_utc").cast("date"))


def market_hourly(generation: DataFrame, prices: DataFrame, grain: str | None = None) -> DataFrame:
    """Each staged reading paired with every SEK price at the same instant and zone, with revenue.

    A hash join on (instant, zone): the instant spreads even the largest zone
    over many tasks.  Readings that are dealt by UTC day stay where they are, and
    so does the fact, which can then be written as it lies.  If they are dealt
    for a table of this ``grain``, the fact gets the table's partition column and
    is sorted by it.
    """
    keys = ["generation_datetime_utc", "bidding_zone_id"]
    day = day_keys(generation)
    g = generation.select(*day, "bidding_zone_id", "production_type", "generation_datetime_utc", "actual_generation_mw")
    p = prices.select(
        "bidding_zone_id",
        F.col("prices_datetime_utc").alias("generation_datetime_utc"),
        F.col("price_sek_mwh").alias("price_sek_per_mwh"),
    )
    if day:
        p = by_utc_day(p, "generation_datetime_utc", "month" if UTC_MONTH in day else "day")
    joined = g.join(p, [*day, *keys], "inner")
    return joined.select(
        "generation_datetime_utc",
        date_label("generation_datetime_utc").alias("date_day"),
        time_label("generation_datetime_utc").alias("hourly_timestamp"),
        "bidding_zone_id",
        "production_type",
        "actual_generation_mw",
        "price_sek_per_mwh",
        energy_value("actual_generation_mw", "price_sek_per_mwh").alias("estimated_revenue_sek"),
        *([F.col(PART_OF_GRAIN[grain]).alias(grain)] if grain else []),
    )

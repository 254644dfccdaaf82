"""Staging models: typed, renamed views over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.columns import (
    fill_default, hour_of_day, label_code, label_description, parse_period, to_utc,
)
from gridledger.operators.dedupe import dedupe_readings

#: The columns that :func:`by_utc_day` adds; it deals rows by the day.
UTC_MONTH, UTC_DAY = "utc_month", "utc_day"
#: The one of them that holds a table's partition values, by the table's grain.
PART_OF_GRAIN = {"day": UTC_DAY, "month": UTC_MONTH}


def by_utc_day(df: DataFrame, instant: str, grain: str = "day") -> DataFrame:
    """Deal rows to tasks by the UTC day of a column, which becomes ``UTC_DAY``.

    Steps that have this column among their keys then need no shuffle of their
    own, a task writes few partitions of a table, and rows that arrived together
    stay side by side, so the one shuffle that is left compresses well.  Steps
    whose keys begin with :func:`day_keys` sort their rows as a write partitioned
    by day needs them, so one sort can serve them all.  For a table that is stored
    by month, ``grain="month"`` adds ``UTC_MONTH`` as the first of these keys.
    """
    dealt = df.select(F.col(instant).cast("date").alias(UTC_DAY), "*").repartition(UTC_DAY)
    return dealt if grain == "day" else dealt.select(F.trunc(UTC_DAY, "month").alias(UTC_MONTH), "*")


def day_keys(df: DataFrame) -> list[str]:
    """The columns of :func:`by_utc_day` that ``df`` has, in the order in which keys begin with them."""
    return [c for c in (UTC_MONTH, UTC_DAY) if c in df.columns]


def stored_by(df: DataFrame, grain: str) -> DataFrame:
    """Rows of :func:`by_utc_day` with the partition column of a table stored by day or month, in place of its columns."""
    return df.withColumn(grain, F.col(PART_OF_GRAIN[grain])).drop(*day_keys(df))


def stage_generation(raw: DataFrame, hour_tz: str = "UTC", by_day: bool = False, grain: str = "day") -> DataFrame:
    """One reading per (instant, type, zone), UTC wall-clock time, NULL readings as 0.

    The newest ``ingested_at`` wins, then the larger reading (NULL counted as 0).
    With ``by_day`` the readings are dealt by :func:`by_utc_day`, for a table of this ``grain``, and keep its columns
    for steps that go on with them.
    """
    # what differs from one reading to the next stands last and together, which makes the shuffled rows smaller
    rows = raw.select("ingested_at", to_utc("datetime").alias("generation_datetime_utc"), "bidding_zone",
                      fill_default("actual_generation_mw", 0.0).alias("mw"), "production_type")
    if by_day:
        rows = by_utc_day(rows, "generation_datetime_utc", grain)
    day = day_keys(rows)
    # instant and zone stand first among the keys, as in the join with prices
    best = dedupe_readings(rows, [*day, "generation_datetime_utc", "bidding_zone", "production_type"], ["ingested_at", "mw"])
    return best.select(
        *day,
        "generation_datetime_utc",
        hour_of_day(F.col("generation_datetime_utc").cast("timestamp"), hour_tz).alias("generation_hour"),
        "production_type",
        F.col("mw").alias("actual_generation_mw"),
        F.col("bidding_zone").alias("bidding_zone_id"),
        F.col("ingested_at").alias("generation_ingested_at"),
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Every price row, UTC wall-clock times, NULL price as 0; no deduplication."""
    return raw.select(
        to_utc("datetime").alias("prices_datetime_utc"),
        fill_default("price_eur_mwh", 0.0).alias("price_eur_mwh"),
        F.col("bidding_zone").alias("bidding_zone_id"),
        to_utc("ingested_at").alias("price_ingested_at"),
    )


def stage_fx_rates(raw: DataFrame) -> DataFrame:
    """Every rate row; the rate day as a UTC-midnight wall-clock timestamp."""
    return raw.select(
        F.col("date").cast("timestamp_ntz").alias("fx_rates_date"),
        F.col("base").alias("base_currency"),
        F.col("quote").alias("target_currency"),
        F.col("rate").cast("double").alias("eur_sek_rates"),
        to_utc("ingested_at").alias("price_ingested_at"),
    )


def stage_ipi(raw: DataFrame) -> DataFrame:
    """Every index row with its period parsed to the month's first day; a malformed period fails."""
    return raw.select(
        "nace_code",
        F.col("period").alias("period_code"),
        parse_period("period").alias("period_ipi"),
        F.col("calendar_adj").alias("calendar_adjusted_ipi"),
        F.col("not_adj").alias("not_calendar_adjusted_ipi"),
        F.col("season_adj").alias("seasonally_adjusted_ipi"),
        F.col("trend").alias("trend_ipi"),
        F.col("mom_pct").alias("monthly_development_percentage"),
        F.col("yoy_pct").alias("annual_development_percentage"),
        to_utc("ingested_at").alias("ipi_ingested_at"),
    )


fct_ipi = stage_ipi


def nace_dimension(labels: DataFrame) -> DataFrame:
    """Distinct labels split into code and description, compared exactly."""
    return labels.select("label").distinct().select(
        label_code("label").alias("nace_code"), label_description("label").alias("nace_description")
    )

"""Incremental refreshes of stored facts, and the published fact tables.

A refresh finds what changed since a build time ``T`` (rows ingested at or
after it), rewrites only the affected day partitions of the stored fact,
and leaves every other partition untouched.  The result equals a full
rebuild because every rule of the facts is local to a key (generation) or a
UTC day (prices, rates and the market fact).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.clock import ts_lit
from gridledger.operators import facts, staging, writes
from gridledger.plans.models import market_fact
from gridledger.session import new_run_dir
from gridledger.sources.tables import Selection, Tables

REFRESH_FROM = "2025-12-01 00:00:00"


def day_ranges(col: str, days) -> Column:
    """``col`` falls on one of ``days`` (UTC): a bounding range, which reaches the Parquet reader, and a lookup of the day."""
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    first, last = (dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) for d in (days[0], days[-1]))
    return ((F.col(col) >= ts_lit(first)) & (F.col(col) < ts_lit(last + dt.timedelta(days=1)))
            & F.col(col).cast("date").isin(days))


def collect_days(df: DataFrame, col: str = "day") -> list[dt.date]:
    """Distinct days of a frame; bounded by the calendar, not by the data."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def store_by_grain(df: DataFrame, path: str, ts_col: str, grain: str, dealt: bool = False) -> T.StructType:
    """Write a fact partitioned by the UTC day or month of ``ts_col``; returns the stored schema.

    The market fact is ``dealt`` by day already, so it is written without another shuffle.
    """
    writes.write_table(with_part(df, ts_col, grain), path, [grain], dealt=dealt)
    return writes.with_partition(df.drop(grain).schema, grain, T.DateType())


def with_part(df: DataFrame, ts_col: str, grain: str) -> DataFrame:
    """``df`` with its partition column, unless it has one."""
    return df if grain in df.columns else df.withColumn(grain, writes.grain_value(F.col(ts_col).cast("date"), grain))


# -- generation fact ------------------------------------------------------------------

def refresh_generation_fact(spark: SparkSession, path: str, schema: T.StructType, t: Tables, since,
                            grain: str) -> None:
    """Delete the stored rows of every key ingested since ``since`` and rebuild those keys from all raw rows."""
    raw = t.generation_raw
    changed = raw.where(F.col("ingested_at") >= ts_lit(since)).select(
        "datetime", "production_type", "bidding_zone"
    ).distinct()
    days = collect_days(changed.select(F.col("datetime").cast("date").alias("day")))
    if not days:
        return
    keys_cond = ["datetime", "production_type", "bidding_zone"]
    affected = raw.where(day_ranges("datetime", days)).join(changed, keys_cond, "left_semi")
    rebuilt = facts.generation_fact(staging.stage_generation(affected), t.bidding_zones, t.production_types)
    parts = writes.grain_values(days, grain)
    stored = writes.read_table(spark, path, schema, grain, writes.existing_partitions(spark, path, grain, parts))
    gone = changed.select(
        F.col("datetime").cast("timestamp_ntz").alias("_t"), F.col("production_type").alias("_p"),
        F.col("bidding_zone").alias("_z"),
    )
    kept = stored.join(
        gone,
        stored["generation_datetime_utc"].eqNullSafe(gone["_t"]) & stored["production_type"].eqNullSafe(gone["_p"])
        & stored["bidding_zone_id"].eqNullSafe(gone["_z"]),
        "left_anti",
    )
    new = kept.unionByName(with_part(rebuilt, "generation_datetime_utc", grain))
    writes.replace_partitions(spark, path, schema, new, grain, parts)


def fact_incremental_refresh(spark: SparkSession, tables_dir: str, since: str = REFRESH_FROM,
                             grain: str = "day") -> DataFrame:
    """Build the generation fact from rows ingested before ``since``, store it, then refresh it."""
    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'fact_incremental_refresh')}/fct_generation"
    before = t.generation_raw.where(F.col("ingested_at") < ts_lit(since))
    readings = staging.stored_by(staging.stage_generation(before, by_day=True, grain=grain), grain)
    first = facts.generation_fact(readings, t.bidding_zones, t.production_types)
    schema = store_by_grain(first, path, "generation_datetime_utc", grain, dealt=True)
    refresh_generation_fact(spark, path, schema, t, since, grain)
    return writes.read_table(spark, path, schema).drop(grain)


# -- price fact and market fact (day-local) ---------------------------------------------------

def touched_days(t: Tables, since, with_generation: bool) -> list[dt.date]:
    """UTC days with a price (or generation) row, or a rate dated that day, ingested since ``since``."""
    new = ts_lit(since)
    parts = [t.prices_raw.where(F.col("ingested_at") >= new).select(F.col("datetime").cast("date").alias("day")),
             t.fx_rates_raw.where(F.col("ingested_at") >= new).select(F.col("date").alias("day"))]
    if with_generation:
        parts.append(t.generation_raw.where(F.col("ingested_at") >= new)
                     .select(F.col("datetime").cast("date").alias("day")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return collect_days(u)


def _price_fact_of(t: Tables, prices_raw: DataFrame, fx_raw: DataFrame) -> DataFrame:
    return facts.convert_prices(staging.stage_prices(prices_raw), staging.stage_fx_rates(fx_raw))


def price_fact_incremental_refresh(spark: SparkSession, tables_dir: str, since: str = REFRESH_FROM,
                                   grain: str = "day") -> DataFrame:
    """Store the SEK price fact by UTC day, then rewrite only the days touched since ``since``."""
    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'price_fact_incremental_refresh')}/fct_prices"
    old = F.col("ingested_at") < ts_lit(since)
    first = _price_fact_of(t, t.prices_raw.where(old), t.fx_rates_raw.where(old))
    schema = store_by_grain(first, path, "prices_datetime_utc", grain)
    parts = writes.grain_values(touched_days(t, since, with_generation=False), grain)
    if parts:
        days = writes.days_of(parts, grain)
        rebuilt = _price_fact_of(t, t.prices_raw.where(day_ranges("datetime", days)), t.fx_rates_raw)
        writes.replace_partitions(
            spark, path, schema, with_part(rebuilt, "prices_datetime_utc", grain), grain, parts,
            reads_target=False, may_empty=False,
        )
    return writes.read_table(spark, path, schema).drop(grain)


def market_fact_daily_refresh(spark: SparkSession, tables_dir: str, since: str = REFRESH_FROM,
                              grain: str = "day") -> DataFrame:
    """Store the market fact by UTC day, then rebuild only the days touched since ``since``."""
    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'market_fact_daily_refresh')}/fct_energy_market_hourly"
    old = F.col("ingested_at") < ts_lit(since)
    first = market_fact(Selection(t, generation_raw=old, prices_raw=old, fx_rates_raw=old), grain=grain)
    schema = store_by_grain(first, path, "generation_datetime_utc", grain, dealt=True)
    parts = writes.grain_values(touched_days(t, since, with_generation=True), grain)
    if parts:
        days = writes.days_of(parts, grain)
        rebuilt = market_fact(Selection(t, generation_raw=day_ranges("datetime", days), prices_raw=day_ranges("datetime", days)), grain=grain)
        writes.replace_partitions(
            spark, path, schema, rebuilt, grain, parts,
            reads_target=False, may_empty=False, dealt=True,
        )
    return writes.read_table(spark, path, schema).drop(grain)


# -- published fact and mart tables ---------------------------------------------------------------

def market_hourly_fact(spark: SparkSession, tables_dir: str, grain: str = writes.DEFAULT_GRAIN) -> DataFrame:
    """The market fact, written once as a table partitioned by ``grain`` (both marts read it)."""
    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'market_hourly_fact')}/fct_energy_market_hourly"
    schema = store_by_grain(market_fact(t, grain=grain), path, "generation_datetime_utc", grain, dealt=True)
    return writes.read_table(spark, path, schema).drop(grain)


def industry_energy_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industry mart, written as a table."""
    from gridledger.plans.models import industry_mart

    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'industry_energy_mart')}/mart_industrial_energy_correlation"
    mart = industry_mart(t)
    writes.write_table(mart, path)
    return spark.read.schema(mart.schema).parquet(path)

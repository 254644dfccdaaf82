"""Landed generation and price extracts.

Each extract is one fetch for one area.  Generation arrives wide (one column
per production type); :func:`unpivot_generation` turns it long so that a new
production type adds rows rather than columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.functions.columns import flatten_header
from gridledger.operators.staging import UTC_DAY, by_utc_day

EXTRACT_ID_COLUMNS = ["utc_start", "area_code", "extract_id", "fetched_at"]


def unpivot_generation(wide: DataFrame, id_cols=EXTRACT_ID_COLUMNS) -> DataFrame:
    """Wide to long: one row per instant and production-type column.

    Every column but the ids is a production type.  ``production_type`` is the
    source's name for it, joined from its header levels; a column that stands for
    no known type keeps its column name.
    """
    value_cols = [c for c in wide.columns if c not in id_cols]
    long = wide.unpivot(list(id_cols), value_cols, "type_column", "actual_generation_mw")
    names = F.create_map(*[x for c in value_cols for x in (F.lit(c), flatten_header(F.array(*map(F.lit, schemas.HEADER_BY_COLUMN.get(c, [c])))))])
    return long.withColumn("production_type", names[F.col("type_column")]).drop("type_column")


def drop_missing_readings(df: DataFrame, col: str = "actual_generation_mw") -> DataFrame:
    """Drop NULL and NaN readings; zero and negative values stay."""
    return df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))


def attach_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Map area codes to bidding zones (exact match); areas without a zone are dropped."""
    lookup = zones.select("area_code", "bidding_zone").where(F.col("area_code").isNotNull())
    return df.join(lookup, "area_code", "inner")


def generation_extract_long(wide: DataFrame, zones: DataFrame) -> DataFrame:
    """Every landed wide generation extract as long readings with zone and extract identity."""
    long = drop_missing_readings(unpivot_generation(wide))
    return attach_zone(long, zones).select(
        F.col("utc_start").alias("datetime"),
        "production_type",
        "actual_generation_mw",
        "bidding_zone",
        "extract_id",
        "fetched_at",
    )


def newest_extract_per_area(extracts: DataFrame, not_after=None) -> DataFrame:
    """Rows of the newest extract per area (ties: larger extract id), fetched not after ``not_after``."""
    if not_after is not None:
        extracts = extracts.where(F.col("fetched_at") <= not_after)
    winners = (
        extracts.groupBy("area_code")
        .agg(F.max(F.struct("fetched_at", "extract_id")).alias("w"))
        .select("area_code", F.col("w.extract_id").alias("extract_id"))
    )
    return extracts.join(winners, ["area_code", "extract_id"], "left_semi")


def newest_row_per_instant(extracts: DataFrame, not_after=None) -> DataFrame:
    """For each area and instant, the row of the newest extract (ties: larger extract id), dealt by UTC day."""
    if not_after is not None:
        extracts = extracts.where(F.col("fetched_at") <= not_after)
    rest = [c for c in extracts.columns if c not in ("area_code", "utc_start", "fetched_at", "extract_id")]
    return (
        by_utc_day(extracts, "utc_start").groupBy(UTC_DAY, "area_code", "utc_start")
        .agg(F.max(F.struct("fetched_at", "extract_id", *rest)).alias("w"))
        .select("utc_start", *[F.col(f"w.{c}").alias(c) for c in rest], "area_code",
                F.col("w.extract_id").alias("extract_id"), F.col("w.fetched_at").alias("fetched_at"))
    )


def read_generation(wide: DataFrame, zones: DataFrame, lo=None, hi=None, zone_list=None) -> DataFrame:
    """Landed wide generation as long (datetime, production_type, actual_generation_mw, bidding_zone)."""
    long = attach_zone(drop_missing_readings(unpivot_generation(wide)), zones)
    long = long.withColumnRenamed("utc_start", "datetime")
    if lo is not None:
        long = long.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))
    if zone_list is not None:
        long = long.where(F.col("bidding_zone").isin(list(zone_list)))
    return long


def read_prices(extracts: DataFrame, zones: DataFrame, lo=None, hi=None, zone_list=None) -> DataFrame:
    """Landed price series as (datetime, price_eur_mwh, bidding_zone); NULL prices are kept."""
    rows = attach_zone(extracts, zones).withColumnRenamed("utc_start", "datetime")
    if lo is not None:
        rows = rows.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))
    if zone_list is not None:
        rows = rows.where(F.col("bidding_zone").isin(list(zone_list)))
    return rows


def stamp_batch(df: DataFrame, ingested_at, columns, zone: str | None = None) -> DataFrame:
    """Add the zone (when given) and the ingestion instant, and fix the column order."""
    from gridledger.functions.clock import ts_lit

    if zone is not None:
        df = df.withColumn("bidding_zone", F.lit(zone))
    return df.withColumn("ingested_at", ts_lit(ingested_at)).select(*columns)


def select_industries(df: DataFrame, codes=("28", "29", "29-30")) -> DataFrame:
    """Rows of the chosen industry codes, with the six index measures."""
    return df.where(F.col("nace_code").isin(list(codes))).select(
        *[c for c in df.columns if c in ("payload_id", "fetched_at", "nace_code", "period")
          or c in schemas.IPI_MEASURES]
    )

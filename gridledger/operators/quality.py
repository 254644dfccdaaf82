"""Data-quality checks and operational reports.

Checks return the offending rows (an empty result passes), reports return
counts per zone, day or month.  All are aggregations with partial,
map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.clock import ts_lit
from gridledger.functions.columns import micros_between, month_start
from gridledger.operators.staging import UTC_DAY, by_utc_day
from gridledger.sources.tables import bounded

DAY_SECONDS = 86_400


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys that equal no parent key (exact comparison)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    rows = child.where(F.col(col).isNotNull())
    return rows.join(bounded(keys), rows[col] == keys["_parent_key"], "left_anti")


def source_freshness(tables: dict[str, DataFrame], now, limits: dict[str, tuple[int, int]]) -> DataFrame:
    """Grade each table by the age of its newest ``ingested_at``: pass, warn or error.

    ``limits`` maps a table name to (warn_after, error_after) in seconds.
    An empty table is an error.
    """
    parts = []
    for name, df in tables.items():
        warn, error = limits[name]
        newest = df.agg(F.max("ingested_at").alias("max_ingested_at"))
        age = F.floor(micros_between(ts_lit(now), F.col("max_ingested_at")) / F.lit(1_000_000)).cast("long")
        parts.append(
            newest.select(
                F.lit(name).alias("source_name"),
                "max_ingested_at",
                age.alias("age_seconds"),
            ).withColumn(
                "status",
                F.when(F.col("age_seconds").isNull(), F.lit("error"))
                .when(micros_between(ts_lit(now), F.col("max_ingested_at")) > F.lit(error * 1_000_000), F.lit("error"))
                .when(micros_between(ts_lit(now), F.col("max_ingested_at")) > F.lit(warn * 1_000_000), F.lit("warn"))
                .otherwise(F.lit("pass")),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_coverage(batch: DataFrame, zones: DataFrame) -> DataFrame:
    """Batch rows per listed zone, zones without rows included (count 0)."""
    counts = batch.groupBy("bidding_zone").agg(F.count(F.lit(1)).alias("batch_rows"))
    listed = zones.select("bidding_zone").distinct()
    return listed.join(counts, "bidding_zone", "left").select(
        "bidding_zone", F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows")
    )


def generation_revision_report(raw: DataFrame) -> DataFrame:
    """Keys delivered more than once, with copy counts, value spread and arrival times.

    Two plain aggregations, first per key and ingestion time, then per key.
    Rows are dealt by UTC day once, which serves both.
    """
    keys = [UTC_DAY, "datetime", "production_type", "bidding_zone"]
    mw = F.col("actual_generation_mw")
    per_load = by_utc_day(raw, "datetime").groupBy(*keys, "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(mw).alias("_min"),
        F.max(mw).alias("_max"),
        F.count_if(mw.isNull()).alias("_nulls"),
    )
    g = per_load.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        F.count("ingested_at").alias("ingest_count"),
        F.min("_min").alias("min_mw"),
        F.max("_max").alias("max_mw"),
        F.sum("_nulls").alias("null_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    changed = (F.col("min_mw") != F.col("max_mw")) | (
        (F.col("null_count") > 0) & (F.col("null_count") < F.col("row_count"))
    )
    return g.drop(UTC_DAY).where(F.col("row_count") > 1).withColumn("value_changed", F.coalesce(changed, F.lit(False)))


def late_arrivals(raw: DataFrame, source_name: str, threshold_days: int = 5) -> DataFrame:
    delay = micros_between("ingested_at", "datetime")
    return raw.groupBy(F.lit(source_name).alias("source_name"), "bidding_zone",
                       month_start("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(delay > F.lit(threshold_days * DAY_SECONDS * 1_000_000)).alias("late_rows"),
        F.floor(F.max(delay) / F.lit(3_600_000_000)).cast("long").alias("max_delay_hours"),
    )


def price_gap_report(prices_raw: DataFrame, tz: str = "Europe/Stockholm", quarter_from: str = "2025-10-01") -> DataFrame:
    """Local delivery days on which a zone's price grid is incomplete.

    The grid is every hour start, or every quarter-hour start from
    ``quarter_from``; its size follows from the day's length in UTC (23, 24 or
    25 hours).  Off-grid rows are ignored.
    """
    ts = F.col("datetime")
    day = F.from_utc_timestamp(ts, tz).cast("date")
    rows = prices_raw.select("bidding_zone", ts, day.alias("day"))
    step = F.when(F.col("day") >= F.lit(quarter_from).cast("date"), F.lit(15)).otherwise(F.lit(60))
    on_grid = (F.second(ts) == 0) & (F.unix_micros(ts) % F.lit(1_000_000) == 0) & (F.minute(ts) % step == 0)
    g = rows.groupBy("bidding_zone", "day").agg(
        F.count_distinct(F.when(on_grid, ts)).alias("present_count")
    )
    start = F.to_utc_timestamp(F.col("day").cast("timestamp"), tz)
    stop = F.to_utc_timestamp(F.date_add("day", 1).cast("timestamp"), tz)
    minutes = (F.unix_seconds(stop) - F.unix_seconds(start)) / F.lit(60)
    expected = (minutes / step).cast("long")
    return g.select(
        "bidding_zone", "day", expected.alias("expected_count"), F.col("present_count").cast("long"),
    ).withColumn("missing_count", F.col("expected_count") - F.col("present_count")).where(
        F.col("missing_count") > 0
    )


def zone_daily_coverage(raw: DataFrame, expected_zones=("SE1", "SE2", "SE3", "SE4")) -> DataFrame:
    """Rows per day for each expected zone, over every day with any row.

    Counts for the expected zones are taken in one pass per day and then
    stacked, so no day-by-zone join is needed.
    """
    zones = list(expected_zones)
    per_day = raw.groupBy(F.col("datetime").cast("date").alias("day")).agg(
        *[F.count_if(F.col("bidding_zone") == F.lit(z)).alias(f"_n{i}") for i, z in enumerate(zones)]
    )
    stacked = per_day.select(
        "day",
        F.inline(F.array(*[F.struct(F.lit(z).alias("bidding_zone"), F.col(f"_n{i}").cast("long").alias("row_count"))
                           for i, z in enumerate(zones)])),
    )
    return stacked.withColumn("status", F.when(F.col("row_count") == 0, F.lit("empty")).otherwise(F.lit("ok")))


def unmatched_generation(staged_gen: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Readings without a price at the same instant and zone, per month and zone."""
    priced = staged_prices.select(
        F.col("prices_datetime_utc").alias("generation_datetime_utc"), "bidding_zone_id"
    ).distinct().withColumn("_priced", F.lit(True))
    tagged = staged_gen.join(priced, ["generation_datetime_utc", "bidding_zone_id"], "left")
    unmatched = F.col("_priced").isNull()
    return tagged.groupBy(month_start("generation_datetime_utc").alias("month"), "bidding_zone_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(unmatched).alias("unmatched_count"),
        F.coalesce(F.sum(F.when(unmatched, F.col("actual_generation_mw"))), F.lit(0.0)).alias("unmatched_mw"),
    )


def unknown_production_types(staged_gen: DataFrame, types: DataFrame) -> DataFrame:
    known = types.select("production_type").where(F.col("production_type").isNotNull())
    unknown = staged_gen.join(bounded(known), "production_type", "left_anti")
    return unknown.groupBy("production_type").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.countDistinct("bidding_zone_id").alias("zone_count"),
        F.min("generation_datetime_utc").alias("first_seen"),
        F.max("generation_datetime_utc").alias("last_seen"),
    )


def fx_fallback_days(prices_raw: DataFrame, fx_raw: DataFrame) -> DataFrame:
    """Per month, distinct price days and those with no rate row at all."""
    days = prices_raw.select(F.col("datetime").cast("date").alias("day")).distinct()
    rated = fx_raw.select(F.col("date").alias("day")).where(F.col("day").isNotNull()).distinct() \
        .withColumn("_rated", F.lit(True))
    tagged = days.join(bounded(rated), "day", "left")
    return tagged.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("price_days"),
        F.count_if(F.col("_rated").isNull()).alias("fallback_days"),
    )


def payload_problems(payloads: DataFrame) -> DataFrame:
    """Every reply with the reason its parser cannot use it (NULL when it passes)."""
    from gridledger.functions.columns import is_iso_date

    body, source = F.col("body"), F.col("source")
    v = F.try_parse_json(body)
    is_obj = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    is_arr = F.try_variant_get(v, "$", "array<variant>").isNotNull()

    def kind(path):
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    fx_ok = (
        is_iso_date(F.try_variant_get(v, "$.date", "string"))
        & (kind("$.date") == F.lit("STRING"))
        & (kind("$.base") == F.lit("STRING"))
        & (kind("$.quote") == F.lit("STRING"))
        & (kind("$.rate").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"))
    )
    variables = F.try_variant_get(v, "$.variables", "array<variant>")
    has_tid = F.coalesce(
        F.exists(variables, lambda x: F.try_variant_get(x, "$.code", "string") == F.lit("Tid")), F.lit(False)
    )
    reason = (
        F.when(source == "fx_latest",
               F.when(~is_obj, F.lit("invalid_json")).when(~F.coalesce(fx_ok, F.lit(False)), F.lit("missing_field")))
        .when(source == "fx_series", F.when(~is_arr, F.lit("invalid_json")))
        .when(source == "ipi_data", F.when(~is_obj, F.lit("invalid_json")))
        .when(source == "ipi_metadata",
              F.when(~is_obj, F.lit("invalid_json")).when(~has_tid, F.lit("missing_field")))
        .otherwise(F.lit("unknown_source"))
    )
    return payloads.withColumn("reason", reason)


def fx_rate_gap_report(fx_raw: DataFrame, base: str = "EUR", quote: str = "SEK") -> DataFrame:
    """Per month, business days (Monday to Friday) without a rate of the pair, and the longest run of them.

    Days span the first to the last rate date.  Runs of missing business days
    continue over weekends; a run is counted in the month where it ends.
    The calendar is bounded by the rate table's date span (one row per day),
    so ordering it in one window is small.
    """
    pair = fx_raw.where((F.col("base") == F.lit(base)) & (F.col("quote") == F.lit(quote)) & F.col("date").isNotNull())
    span = pair.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).where(~F.dayofweek("day").isin(1, 7))
    rated = pair.where("rate is not null").select(F.col("date").alias("day")).distinct().withColumn("_rated", F.lit(True))
    d = days.join(bounded(rated), "day", "left").withColumn("missing", F.col("_rated").isNull()).drop("_rated")
    order = Window.orderBy("day")
    d = d.withColumn("_i", F.row_number().over(order)).withColumn(
        "_run", F.col("_i") - F.row_number().over(Window.partitionBy("missing").orderBy("day"))
    )
    runs = d.where("missing").groupBy("_run").agg(F.max("day").alias("day"), F.count(F.lit(1)).alias("run_days"))
    per_month = d.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("business_days"), F.count_if("missing").alias("missing_days")
    )
    longest = runs.groupBy(month_start("day").alias("month")).agg(F.max("run_days").alias("longest_missing_run"))
    return per_month.join(longest, "month", "left").select(
        "month", "business_days", "missing_days",
        F.coalesce("longest_missing_run", F.lit(0)).cast("long").alias("longest_missing_run"),
    )


def missing_ranges(raw: DataFrame, source_name: str, zones: DataFrame, start: str, end: str, tz: str = "Europe/Stockholm") -> DataFrame:
    """Ranges of consecutive local days, from ``start`` up to ``end``, on which a listed zone lacks an hour of data.

    A day runs from local midnight to the next and has 23, 24 or 25 hours; an
    hour with any row is there.  Rows are reduced to hours, then days, and only
    zones and days, never hours, are listed to find what has no row at all.
    """

    def midnight(day: Column) -> Column:
        return F.to_utc_timestamp(day.cast("timestamp"), tz)

    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    hours = (raw.where((F.col("datetime") >= midnight(first)) & (F.col("datetime") < midnight(last)))
             .select("bidding_zone", F.date_trunc("hour", "datetime").alias("hour")).distinct())
    present = hours.groupBy("bidding_zone", F.from_utc_timestamp("hour", tz).cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("present"))
    day = F.col("day")
    expected = ((F.unix_seconds(midnight(F.date_add(day, 1))) - F.unix_seconds(midnight(day))) / 3600).cast("long")
    grid = zones.select("bidding_zone").distinct().select("bidding_zone", F.explode(F.sequence(first, F.date_sub(last, 1))).alias("day"))
    missing = grid.join(present, ["bidding_zone", "day"], "left").select(
        "bidding_zone", "day", (expected - F.coalesce("present", F.lit(0))).alias("missing")).where("missing > 0")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("bidding_zone").orderBy("day")))
    return missing.withColumn("run", run).groupBy("bidding_zone", "run").agg(
        F.min("day").alias("start_date"), F.date_add(F.max("day"), 1).alias("end_date"), F.count(F.lit(1)).alias("day_count"),
        F.sum("missing").alias("missing_hours")).select(
        F.lit(source_name).alias("source_name"), "bidding_zone", "start_date", "end_date", "day_count", "missing_hours")


def value_differences(delivered: DataFrame, stored: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Values that only one side has or that differ, with both; each side has one row at most for its ``keys``."""
    sides = delivered.withColumnRenamed(value, "delivered").join(stored.withColumnRenamed(value, "stored"), keys, "full")
    return sides.where(~F.col("delivered").eqNullSafe(F.col("stored")))


def reconciliation(delivered: DataFrame, differences: DataFrame, source_name: str) -> DataFrame:
    """Per zone and month, how many values agree, differ, are missing from the table or are surplus there.

    Values that agree follow from the delivered ones less those that differ, so the two sides are joined only once.
    """
    group = ["bidding_zone", month_start("datetime").alias("month")]
    total = delivered.groupBy(*group).agg(F.count(F.lit(1)).alias("delivered_count"))
    both = F.col("delivered").isNotNull() & F.col("stored").isNotNull()
    found = differences.groupBy(*group).agg(
        F.count_if(both).alias("changed_count"), F.count_if(F.col("stored").isNull()).alias("missing_count"),
        F.count_if(F.col("delivered").isNull()).alias("surplus_count"), F.max(F.abs(F.col("delivered") - F.col("stored"))).alias("most"))
    zero = F.lit(0).cast("long")
    changed, missing, surplus = (F.coalesce(c, zero) for c in ("changed_count", "missing_count", "surplus_count"))
    equal = F.coalesce("delivered_count", zero) - changed - missing
    return total.join(found, ["bidding_zone", "month"], "full").select(
        F.lit(source_name).alias("source_name"), "bidding_zone", "month", equal.alias("equal_count"), changed.alias("changed_count"),
        missing.alias("missing_count"), surplus.alias("surplus_count"), F.coalesce("most", F.when(equal > 0, 0.0)).alias("max_difference"))

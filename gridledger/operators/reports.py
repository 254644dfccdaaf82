"""Dashboard analytics over the facts and marts.

Per-zone and per-month results are small (bounded by zones and months), so
ranking and running totals over them use windows on the aggregated rows,
never on the facts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.columns import hour_of_day, hour_start, local_day, month_start
from gridledger.operators.dedupe import latest_prices
from gridledger.operators.facts import enrich_production_type, fact_totals
from gridledger.operators.staging import UTC_DAY


def price_kpis(prices: DataFrame) -> DataFrame:
    g = prices.agg(
        F.max("price_sek_mwh").alias("max_price_sek"),
        F.avg("price_sek_mwh").alias("avg_price_sek"),
        F.min("price_sek_mwh").alias("min_price_sek"),
        F.stddev_samp("price_sek_mwh").alias("stddev_price_sek"),
    )
    return g.withColumn("relative_stddev", F.try_divide("stddev_price_sek", "avg_price_sek"))


def price_trend(prices: DataFrame) -> DataFrame:
    return prices.groupBy(month_start("prices_datetime_utc").alias("month"), "bidding_zone_id").agg(
        F.avg("price_sek_mwh").alias("avg_price_sek")
    )


def exact_mean(column: str) -> Column:
    """A mean that doesn't depend on the order of rows, so that equal means share a rank."""
    return F.avg(F.col(column).cast("decimal(30,12)")).cast("double")


def zone_price_ranking(prices: DataFrame) -> DataFrame:
    per_zone = prices.groupBy("bidding_zone_id").agg(exact_mean("price_sek_mwh").alias("avg_price_sek"))
    everything = Window.partitionBy()
    return per_zone.select(
        "bidding_zone_id",
        "avg_price_sek",
        F.rank().over(Window.orderBy(F.desc_nulls_last("avg_price_sek"))).alias("price_rank"),
        (F.try_divide(F.col("avg_price_sek"), F.min("avg_price_sek").over(everything)) - F.lit(1.0)).alias(
            "premium_over_cheapest"
        ),
    )


def generation_mix(staged: DataFrame, types: DataFrame) -> DataFrame:
    """Each production type's share of all generation; the lookup is joined to the per-type totals."""
    per_type = enrich_production_type(
        staged.groupBy("production_type").agg(F.sum("actual_generation_mw").alias("total_generation_mw")), types
    )
    everything = Window.partitionBy()
    return per_type.select(
        "production_type",
        "display_name",
        "total_generation_mw",
        F.try_divide(F.col("total_generation_mw"), F.sum("total_generation_mw").over(everything)).alias("share"),
    )


def savings_waterfall(cost_mart: DataFrame) -> DataFrame:
    running = Window.partitionBy("bidding_zone_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return cost_mart.select(
        "month",
        "bidding_zone_id",
        F.col("avg_cost_per_gwh").alias("standard_cost"),
        F.col("optimized_cost_per_gwh").alias("offpeak_cost"),
        (F.col("avg_cost_per_gwh") - F.col("optimized_cost_per_gwh")).alias("gap"),
    ).withColumn("running_gap", F.sum("gap").over(running))


def savings_by_zone(cost_mart: DataFrame) -> DataFrame:
    per_zone = cost_mart.groupBy("bidding_zone_id").agg(
        F.count("cost_saving_percentage").alias("month_count"),
        exact_mean("cost_saving_percentage").alias("avg_saving_percentage"),
    )
    return per_zone.withColumn(
        "saving_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("avg_saving_percentage")))
    )


def price_ipi_sensitivity(industry_mart: DataFrame) -> DataFrame:
    """Least-squares slope and Pearson's r of index on price per industry."""
    rows = industry_mart.where(F.col("ipi_index").isNotNull() & F.col("avg_price_sek").isNotNull())
    g = rows.groupBy("nace_code").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.covar_samp("avg_price_sek", "ipi_index").alias("_cov"),
        F.var_samp("avg_price_sek").alias("_vx"),
        F.stddev_samp("avg_price_sek").alias("_sx"),
        F.stddev_samp("ipi_index").alias("_sy"),
    )
    return g.select(
        "nace_code",
        "n_months",
        F.try_divide(F.col("_cov"), F.col("_vx")).alias("slope"),
        F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")).alias("correlation"),
    )


def price_ipi_trend(industry_mart: DataFrame) -> DataFrame:
    return industry_mart.groupBy("observation_month").agg(
        F.avg("avg_price_sek").alias("avg_price_sek"), F.avg("ipi_index").alias("avg_ipi_index")
    )


def zone_revenue_monthly(market: DataFrame) -> DataFrame:
    return fact_totals(market).groupBy(month_start("date_day").alias("month"), "bidding_zone_id").agg(
        F.sum("price_count").alias("row_count"),
        F.sum("generation_total").alias("generation_mw"),
        F.sum("revenue_total").alias("revenue_sek"),
    )


def _by_type(market: DataFrame) -> DataFrame:
    return fact_totals(market).groupBy(month_start("date_day").alias("month"), "bidding_zone_id", "production_type").agg(
        F.sum("generation_total").alias("generation_mw"),
        F.sum("revenue_total").alias("revenue_sek"),
        F.sum("price_total").alias("price_total"),
        F.sum("price_count").alias("price_count"),
    )


def capture_price_by_type(market: DataFrame) -> DataFrame:
    return _by_type(market).select(
        "month", "bidding_zone_id", "production_type", "generation_mw", "revenue_sek",
        F.try_divide("revenue_sek", "generation_mw").alias("capture_price_sek"),
        (F.col("price_total") / F.col("price_count")).alias("avg_price_sek"),
    )


def zone_capture_ratio_monthly(market: DataFrame) -> DataFrame:
    """Each type's capture price over its zone's mean price in the month (above 1: sells into high prices).

    The zone's mean comes from per-type sums and counts through a window over
    the per-type rows of one month and zone, which are few.
    """
    zone = Window.partitionBy("month", "bidding_zone_id")
    return _by_type(market).select(
        "month", "bidding_zone_id", "production_type", F.try_divide("revenue_sek", "generation_mw").alias("capture_price_sek"),
        (F.sum("price_total").over(zone) / F.sum("price_count").over(zone)).alias("zone_avg_price_sek"),
    ).withColumn("capture_ratio", F.try_divide("capture_price_sek", "zone_avg_price_sek"))


def renewable_share_monthly(fact: DataFrame) -> DataFrame:
    mw = F.col("actual_generation_mw")
    g = fact.groupBy(month_start("generation_datetime_utc").alias("month"), "bidding_zone_id").agg(
        F.sum(mw).alias("total_mw"),
        F.coalesce(F.sum(F.when(F.col("is_renewable").isNotNull(), mw)), F.lit(0.0)).alias("known_mw"),
        F.coalesce(F.sum(F.when(F.col("is_renewable"), mw)), F.lit(0.0)).alias("renewable_mw"),
    )
    return g.withColumn("renewable_share", F.try_divide("renewable_mw", "known_mw"))


def negative_price_hours(prices_raw: DataFrame) -> DataFrame:
    latest = latest_prices(prices_raw)
    p = F.col("price_eur_mwh")
    return latest.groupBy(month_start("datetime").alias("month"), "bidding_zone").agg(
        F.count(F.lit(1)).alias("interval_count"),
        F.count(p).alias("priced_count"),
        F.count_if(p < 0).alias("negative_count"),
        F.count_if(p == 0).alias("zero_count"),
        F.min(p).alias("min_price_eur"),
    )


def priced_latest(prices_raw: DataFrame) -> DataFrame:
    return latest_prices(prices_raw).where(F.col("price_eur_mwh").isNotNull())


def daily_price_profile(prices_raw: DataFrame, tz: str = "Europe/Stockholm") -> DataFrame:
    return priced_latest(prices_raw).groupBy(
        "bidding_zone", hour_of_day("datetime", tz).cast("int").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("interval_count"), F.avg("price_eur_mwh").alias("avg_price_eur"))


def daily_price_volatility(prices_raw: DataFrame) -> DataFrame:
    p = F.col("price_eur_mwh")
    g = priced_latest(prices_raw).groupBy("bidding_zone", F.col("datetime").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("interval_count"),
        F.avg(p).alias("avg_price_eur"),
        F.min(p).alias("min_price_eur"),
        F.max(p).alias("max_price_eur"),
        F.stddev_samp(p).alias("stddev_price_eur"),
    )
    return g.select(
        "bidding_zone", "day", "interval_count", "avg_price_eur", "min_price_eur", "max_price_eur",
        (F.col("max_price_eur") - F.col("min_price_eur")).alias("range_eur"), "stddev_price_eur",
    )


def hourly_price_resample(prices_raw: DataFrame) -> DataFrame:
    return priced_latest(prices_raw).groupBy("bidding_zone", hour_start("datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("interval_count"), F.avg("price_eur_mwh").alias("avg_price_eur")
    )


def zone_price_spread_hourly(prices_raw: DataFrame) -> DataFrame:
    """Per instant, the most and least expensive zones; ties go to the smallest zone code."""
    p, z = F.col("price_eur_mwh"), F.col("bidding_zone")
    g = priced_latest(prices_raw).groupBy("datetime").agg(
        F.count(F.lit(1)).alias("zone_count"),
        F.max(p).alias("max_price_eur"),
        F.min(p).alias("min_price_eur"),
        F.min(F.struct((-p).alias("k"), z.alias("z"))).alias("_hi"),
        F.min(F.struct(p.alias("k"), z.alias("z"))).alias("_lo"),
    )
    return g.where(F.col("zone_count") >= 2).select(
        "datetime", "zone_count", "max_price_eur", "min_price_eur",
        (F.col("max_price_eur") - F.col("min_price_eur")).alias("spread_eur"),
        F.col("_hi.z").alias("max_zone"), F.col("_lo.z").alias("min_zone"),
    )


def hourly_generation_resample(staged: DataFrame) -> DataFrame:
    return staged.groupBy(
        "bidding_zone_id", "production_type",
        hour_start("generation_datetime_utc").cast("timestamp_ntz").alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("reading_count"), F.avg("actual_generation_mw").alias("avg_generation_mw"))


def hourly_generation_totals(staged: DataFrame) -> DataFrame:
    day = [UTC_DAY] if UTC_DAY in staged.columns else []  # readings that are dealt by day stay where they are
    return staged.groupBy(
        *day, "bidding_zone_id", hour_start("generation_datetime_utc").cast("timestamp_ntz").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("reading_count"), F.sum("actual_generation_mw").alias("total_generation_mw")).drop(*day)


def offpeak_price_approx(market: DataFrame, q: float = 0.3, accuracy: int = 10000, since: str = "2019-01-01") -> DataFrame:
    """Approximate percentile per month and zone; relative rank error about ``1 / accuracy``."""
    from gridledger.operators.marts import filter_priced_rows

    rows = filter_priced_rows(market, since)
    return rows.groupBy(month_start("date_day").alias("month"), "bidding_zone_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("price_sek_per_mwh", q, accuracy).alias("approx_offpeak_price_sek"),
    )


def price_quantiles_approx(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    fractions = [round(k / 10, 1) for k in range(1, 10)]
    return prices.groupBy(month_start("prices_datetime_utc").alias("month"), "bidding_zone_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("price_sek_mwh", fractions, accuracy).alias("deciles"),
    )


def distinct_reporting_instants_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    return raw.groupBy("bidding_zone", month_start("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("datetime", rsd).alias("approx_instants"),
    )


def hour_prices(prices: DataFrame) -> DataFrame:
    """One SEK price for each zone and UTC hour: the plain mean of its rows."""
    return prices.groupBy("bidding_zone_id", hour_start("prices_datetime_utc").cast("timestamp_ntz").alias("hour_start")).agg(
        F.avg("price_sek_mwh").alias("price_sek"))


def peak_shift_cost(prices: DataFrame, tenths: int = 3) -> DataFrame:
    """What a plant pays for a MWh if it moves ``tenths`` of its energy to each month's cheapest hours.

    The plant uses the same energy in every priced hour; prices of 0 don't count.
    As many tenths of the month's hours, rounded up, are the cheapest ones, and
    take the moved energy evenly.  A month of a zone has at most 744 hours, so
    ranking them is a small sort.
    """
    hours = hour_prices(prices.where("price_sek_mwh <> 0")).withColumn("month", month_start("hour_start"))
    month = Window.partitionBy("bidding_zone_id", "month")
    cheapest = F.col("_rank") <= F.ceil(F.col("_n") * tenths / F.lit(10))
    totals = hours.select("*", F.row_number().over(month.orderBy("price_sek", "hour_start")).alias("_rank"),
                          F.count(F.lit(1)).over(month).alias("_n")).groupBy("month", "bidding_zone_id").agg(
        F.count(F.lit(1)).alias("hour_count"), F.count_if(cheapest).alias("offpeak_hours"),
        F.avg("price_sek").alias("standard_cost_sek_mwh"), F.avg(F.when(cheapest, F.col("price_sek"))).alias("offpeak_price_sek_mwh"))
    standard = F.col("standard_cost_sek_mwh")
    shifted = (10 - tenths) / 10 * standard + tenths / 10 * F.col("offpeak_price_sek_mwh")
    return totals.withColumn("shifted_cost_sek_mwh", shifted).withColumn(
        "saving_percentage", F.try_divide(standard - F.col("shifted_cost_sek_mwh"), standard) * 100)


def price_by_renewable_share(staged: DataFrame, types: DataFrame, prices: DataFrame, bands: int = 5) -> DataFrame:
    """Mean price and hours with a negative price by how much of a zone's known generation is renewable, and year.

    Types that the lookup lacks don't count.  The share is cut into equal ``bands``; the last one includes 1.
    """
    mw = F.col("avg_generation_mw")
    known = enrich_production_type(hourly_generation_resample(staged), types).where(F.col("is_renewable").isNotNull())
    shares = known.groupBy("bidding_zone_id", "hour_start").agg(
        F.sum(mw).alias("known_mw"), F.coalesce(F.sum(F.when(F.col("is_renewable"), mw)), F.lit(0.0)).alias("renewable_mw")
    ).where("known_mw > 0").withColumn("share", F.col("renewable_mw") / F.col("known_mw"))
    band = F.lit(0)
    for limit in range(1, bands):
        band = band + (F.col("share") >= limit / bands).cast("int")
    return shares.join(hour_prices(prices), ["bidding_zone_id", "hour_start"]).groupBy(
        "bidding_zone_id", F.year("hour_start").alias("year"), band.alias("share_band")).agg(
        F.count(F.lit(1)).alias("hour_count"), F.avg("share").alias("avg_renewable_share"),
        F.avg("price_sek").alias("avg_price_sek"), F.count_if(F.col("price_sek") < 0).alias("negative_hours"))


def flexible_run_schedule(prices_raw: DataFrame, hours: int = 4, tz: str = "Europe/Stockholm") -> DataFrame:
    """The cheapest unbroken run of ``hours`` priced hours in each zone and local delivery day, beside the day's mean price.

    Equal means, to 6 decimals, go to the earliest run.  A day has at most 25 hours, which one window orders.
    """
    start, price = F.col("hour_start"), F.col("avg_price_eur")
    priced = hourly_price_resample(prices_raw).where(~F.isnan(price)).withColumn("day", local_day(start, tz))
    day = Window.partitionBy("bidding_zone", "day")
    after = [F.lead("avg_price_eur", i).over(day.orderBy("hour_start")) for i in range(hours)]
    unbroken = F.unix_seconds(F.lead("hour_start", hours - 1).over(day.orderBy("hour_start"))) - F.unix_seconds(start) == 3600 * (hours - 1)
    runs = priced.select("bidding_zone", "day", price, start.alias("run_start"),
                         F.when(unbroken, sum(after[1:], after[0]) / hours).alias("run_price_eur"))
    best = F.min(F.when(F.col("run_price_eur").isNotNull(), F.struct(
        F.round("run_price_eur", 6).alias("rounded"), "run_start", "run_price_eur"))).alias("best")
    return runs.groupBy("bidding_zone", "day").agg(best, F.avg(price).alias("day_price_eur")).where("best is not null").select(
        "bidding_zone", "day", "best.run_start", "best.run_price_eur", "day_price_eur")


def chart_figures(chart: str, result: DataFrame) -> DataFrame:
    """A chart's result as one row for each figure: (chart, measure, month, bidding_zone_id, series, value)."""
    found = {f.name: f.dataType.typeName() for f in result.schema}
    figures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
               for c, kind in found.items() if kind in ("double", "integer", "long")]

    def first_of(kind: str, *names: str) -> Column:
        return next((F.col(c) for c in names if c in found), F.lit(None)).cast(kind)

    return result.select(
        F.lit(chart).alias("chart"), first_of("date", "month", "observation_month").alias("month"),
        first_of("string", "bidding_zone_id").alias("bidding_zone_id"), first_of("string", "production_type", "nace_code").alias("series"),
        F.inline(F.array(*figures))).select("chart", "measure", "month", "bidding_zone_id", "series", "value")

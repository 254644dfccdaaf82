"""Calendar dimension generated from a date range (both ends included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_dimension(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.add_months(d, -12).alias("prior_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_trunc("week", d).cast("date").alias("week_start_date"),
        F.date_add(F.date_trunc("week", d).cast("date"), 6).alias("week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.expr("extract(YEAROFWEEK FROM date_day)").alias("iso_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"),
    )

"""Build every model from a set of raw tables, run the data tests, and publish the models by layer.

Each model is written once and read by those after it: readings are
deduplicated once, and both marts read the written market fact.  Names are
published only after the last model and test is written, so a build that fails
leaves the models of the build before in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import facts, marts, quality, staging, writes
from gridledger.session import new_run_dir
from gridledger.sources.calendar import date_dimension
from gridledger.sources.tables import Tables

#: The schema that each model is published in.
LAYERS = {
    "stg_el_generation": "staging", "stg_el_prices": "staging", "stg_fx_rates": "staging", "stg_ipi": "staging",
    "stg_nace_codes": "staging", "fct_generation": "intermediate", "fct_prices": "intermediate",
    "dim_nace_codes": "intermediate", "fct_energy_market_hourly": "core", "fct_ipi": "core", "dim_date": "core",
    "mart_energy_cost_simulation": "mart", "mart_industrial_energy_correlation": "mart",
}
#: Failing rows of the data tests are published here.
TEST_LAYER = "data_tests"


def build_models(spark: SparkSession, t, root: str) -> dict[str, DataFrame]:
    """Write all models and the failing rows of the data tests under ``root``; ``t`` holds the raw tables and lookups."""
    m: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame, layer: str | None = None, by_month_of: str | None = None,
              dealt: bool = False) -> DataFrame:
        m[name] = writes.materialize(spark, df, root, layer or LAYERS[name], name, by_month_of, dealt)
        return m[name]

    # what is read from a model that is stored by month is written as it lies
    readings = staging.stored_by(staging.stage_generation(t.generation_raw, by_day=True, grain="month"), "month")
    generation = write("stg_el_generation", readings, by_month_of="generation_datetime_utc", dealt=True)
    staged_prices = write("stg_el_prices", staging.stage_prices(t.prices_raw), by_month_of="prices_datetime_utc", dealt=True)
    rates = write("stg_fx_rates", staging.stage_fx_rates(t.fx_rates_raw))
    index = write("stg_ipi", staging.stage_ipi(t.ipi_raw))
    labels = write("stg_nace_codes", staging.nace_dimension(t.nace_labels))
    write("fct_generation", facts.generation_fact(generation, t.bidding_zones, t.production_types),
          by_month_of="generation_datetime_utc", dealt=True)
    prices = write("fct_prices", facts.convert_prices(staged_prices, rates), by_month_of="prices_datetime_utc", dealt=True)
    codes = write("dim_nace_codes", labels)
    # the type, which changes from row to row, stands beside the reading: this makes the shuffled rows smaller
    readings = generation.select("generation_datetime_utc", "bidding_zone_id", "actual_generation_mw", "production_type")
    market = write("fct_energy_market_hourly",
                   facts.market_hourly(staging.by_utc_day(readings, "generation_datetime_utc", "month"), prices, "month"),
                   by_month_of="generation_datetime_utc", dealt=True)
    fct_ipi = write("fct_ipi", index)
    write("dim_date", date_dimension(spark))
    write("mart_energy_cost_simulation", marts.peak_shift_savings(market))
    write("mart_industrial_energy_correlation", marts.industry_energy_monthly(market, index))
    write("not_null_fct_ipi_nace_code", quality.check_not_null(fct_ipi, "nace_code"), TEST_LAYER)
    write("relationships_fct_ipi_nace_code__dim_nace_codes",
          quality.check_relationship(fct_ipi, "nace_code", codes, "nace_code"), TEST_LAYER)
    return m


def publish_models(spark: SparkSession, root: str, models: dict[str, DataFrame]) -> None:
    for name, df in models.items():
        writes.publish(spark, root, LAYERS.get(name, TEST_LAYER), name, df.columns)


def _summary(df: DataFrame, name: str) -> DataFrame:
    model = name in LAYERS
    failed = F.when(F.col("row_count") == 0, "pass").otherwise("fail")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(LAYERS.get(name, TEST_LAYER)).alias("layer"), F.lit(name).alias("model"),
        F.lit("table" if model else "data_test").alias("kind"), "row_count", (F.lit("built") if model else failed).alias("status"))


def warehouse_model_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish all models of the raw tables; returns each model and data test with its row count."""
    root = new_run_dir(spark, "warehouse_model_build")
    models = build_models(spark, Tables(spark, tables_dir), root)
    publish_models(spark, root, models)
    return reduce(DataFrame.unionByName, [_summary(df, name) for name, df in models.items()])

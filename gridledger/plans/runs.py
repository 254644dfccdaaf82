"""Runs that load several raw tables and then build models on what they loaded.

A run works on the tables of one folder.  Models are built only after every
load has succeeded and read the loaded tables, never the landed ones; an error
in a load ends the run with the published models as they were.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.operators import writes
from gridledger.operators.dedupe import dedupe_readings
from gridledger.operators.selection import order_series
from gridledger.plans import loads
from gridledger.plans.models import market_fact
from gridledger.plans.refresh import store_by_grain
from gridledger.plans.warehouse import build_models, publish_models
from gridledger.session import new_run_dir
from gridledger.sources import payloads as replies
from gridledger.sources.extracts import newest_row_per_instant, read_generation, read_prices
from gridledger.sources.tables import Tables, bounded
from gridledger.streaming.jobs import apply_ipi_replies, ipi_table

log = logging.getLogger(__name__)


RAW_TABLES = ("generation_raw", "prices_raw", "fx_rates_raw", "ipi_raw")


class LoadedTables:
    """The tables that a run stores in its folder; everything else comes from ``landed``."""

    def __init__(self, spark: SparkSession, root: str, landed: Tables, loaded=RAW_TABLES):
        self._spark, self._root, self._landed, self._loaded = spark, root, landed, loaded

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            return getattr(self._landed, name)
        if name in ("generation_raw", "prices_raw"):
            return loads.read_timeseries(self._spark, self.path(name), schemas.TABLES[name])
        return (loads.read_fx if name == "fx_rates_raw" else loads.read_ipi)(self._spark, self.path(name))


def _build(spark: SparkSession, tables: LoadedTables, root: str) -> dict[str, DataFrame]:
    """Build all models in a folder of their own and publish them."""
    folder = f"{root}/models-{uuid.uuid4().hex[:12]}"
    models = build_models(spark, tables, folder)
    publish_models(spark, folder, models)
    return models


# -- the scheduled day -----------------------------------------------------------------------

@dataclass(frozen=True)
class DayClock:
    """When each load of a day runs, in its own time zone, and the index period known before."""

    market: str = "2025-12-31 15:30:00"
    rates: str = "2025-12-31 18:30:00"
    index: str = "2026-01-01 00:00:00"
    index_cursor: str = "2025M08"


def daily_warehouse_run(spark: SparkSession, tables_dir: str, clock: DayClock = DayClock(), run_dir: str | None = None) -> DataFrame:
    """Load generation, prices, the exchange rate and the index, rebuild all models, and return the cost mart.

    A load that finds nothing new leaves its table as it was.  ``run_dir`` is an
    earlier run's folder whose tables are to be loaded again; without it the
    landed raw tables are imported first.
    """
    landed = Tables(spark, tables_dir)
    root = run_dir or new_run_dir(spark, "daily_warehouse_run")
    tables, cursor = LoadedTables(spark, root, landed), f"{root}/ipi_cursor"
    if run_dir is None:
        loads.import_timeseries(landed.generation_raw, tables.path("generation_raw"))
        loads.import_timeseries(landed.prices_raw, tables.path("prices_raw"))
        writes.write_table(landed.fx_rates_raw, tables.path("fx_rates_raw"))
        loads.import_ipi(landed.ipi_raw, tables.path("ipi_raw"))
        writes.create_table(spark, cursor, loads.CURSOR_TABLE)
    loads.load_generation(spark, tables.path("generation_raw"), landed.generation_wide, landed.bidding_zones, clock.market)
    loads.load_prices(spark, tables.path("prices_raw"), landed.price_extracts, landed.bidding_zones, clock.market)
    loads.replace_day(spark, tables.path("fx_rates_raw"), landed.api_payloads, clock.rates)
    loads.load_new_period(spark, tables.path("ipi_raw"), cursor, landed.api_payloads, clock.index, clock.index_cursor)
    return order_series(_build(spark, tables, root)["mart_energy_cost_simulation"], ["month", "bidding_zone_id"])


# -- archived extracts -----------------------------------------------------------------------

def market_history_backfill(spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2025-12-01",
                            now: str = "2026-01-01 17:00:00+00:00") -> DataFrame:
    """Reload years of generation and prices from archived extracts, and write the market fact on the reloaded tables.

    Production types that appear only in the archive become readings like any other.
    """
    landed = Tables(spark, tables_dir)
    root = new_run_dir(spark, "market_history_backfill")
    tables = LoadedTables(spark, root, landed, ("generation_raw", "prices_raw"))
    for name, load, archive in (("generation_raw", loads.load_generation, landed.generation_archive),
                                ("prices_raw", loads.load_prices, landed.price_archive)):
        loads.import_timeseries(getattr(landed, name), tables.path(name))
        load(spark, tables.path(name), archive, landed.bidding_zones, now, start, end, newest="row")
    path = f"{root}/fct_energy_market_hourly"
    schema = store_by_grain(market_fact(tables, grain="month"), path, "generation_datetime_utc", "month", dealt=True)
    return writes.read_table(spark, path, schema).drop("month")


# -- the first run ---------------------------------------------------------------------------

def newest_rates(payloads: DataFrame, start: str, end: str, base: str = "EUR", quote: str = "SEK") -> DataFrame:
    """One rate for each day in any history or latest-rate reply, from the newest reply (ties: larger id, then larger rate)."""
    history = replies.parse_fx_series(payloads, start, end, base, quote).join(payloads.select("payload_id", "fetched_at"), "payload_id")
    latest = replies.parse_fx_latest(payloads).where(
        replies.complete_quote() & (F.col("base") == base) & (F.col("quote") == quote) & F.col("date").between(start, end))
    return dedupe_readings(history.unionByName(latest), ["date"], ["fetched_at", "payload_id", "rate"]).select(
        "date", "base", "quote", "rate", F.col("fetched_at").alias("ingested_at"))


def warehouse_bootstrap(spark: SparkSession, tables_dir: str, start: str = "2020-01-01", end: str = "2025-12-31") -> DataFrame:
    """Fill an empty warehouse from everything landed so far, build and publish all models, and return the industry mart.

    Archived and recent extracts count together: the newest fetch of each area
    and instant wins.  Rates are taken from ``start`` to ``end``.
    """
    landed = Tables(spark, tables_dir)
    root = new_run_dir(spark, "warehouse_bootstrap")
    tables, zones = LoadedTables(spark, root, landed), bounded(landed.bidding_zones)
    fetched = F.col("fetched_at").alias("ingested_at")
    wide = newest_row_per_instant(landed.generation_archive.unionByName(landed.generation_wide, allowMissingColumns=True))
    prices = newest_row_per_instant(landed.price_archive.unionByName(landed.price_extracts))
    for name, rows in (("generation_raw", read_generation(wide, zones)), ("prices_raw", read_prices(prices, zones))):
        kept = [c for c in schemas.TABLES[name].names if c != "ingested_at"]
        loads.import_timeseries(rows.select(*kept, fetched), tables.path(name))
        loads.check_batch_coverage(getattr(tables, name), zones)
    writes.write_table(newest_rates(landed.api_payloads, start, end), tables.path("fx_rates_raw"))
    index = ipi_table(spark, tables.path("ipi_raw")).create()
    apply_ipi_replies(index, landed.api_payloads)
    return _build(spark, tables, root)["mart_industrial_energy_correlation"]

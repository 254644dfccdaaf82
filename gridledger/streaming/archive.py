"""Archived extracts streamed into raw tables, row by row the newest fetch.

An archive fetches a month again when values were revised, and such a fetch may
stop early.  So neither whole extracts nor whole days replace each other, but
single instants of an area.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger import schemas
from gridledger.functions.columns import month_start
from gridledger.operators import writes
from gridledger.session import new_run_dir
from gridledger.sources.extracts import newest_row_per_instant, read_generation, read_prices
from gridledger.sources.tables import Tables, bounded
from gridledger.streaming.jobs import read_stream, run_to_end
from gridledger.streaming.slots import SlotTable


#: The batches that each archive's table holds.
APPLIED = T.StructType([T.StructField("source", T.StringType()), T.StructField("batch_id", T.LongType())])


def instant_table(spark: SparkSession, path: str, name: str) -> SlotTable:
    """A raw table in which each zone and instant holds the rows of its newest fetch, partitioned by UTC month."""
    return SlotTable(spark, path, schemas.TABLES[name], ["bidding_zone", "datetime"], "month", part_from="datetime")


def apply_instants(table: SlotTable, extracts: DataFrame, zones: DataFrame, read) -> None:
    """Store extract rows that are newer than what their zone and instant hold; ``read`` turns them into table rows."""
    version = {"v_time": F.col("fetched_at"), "v_id": F.col("extract_id")}
    with writes.staged(table.spark, newest_row_per_instant(extracts), table.path) as newest:
        rows = read(newest, zones).withColumns(version | {"ingested_at": F.col("fetched_at")})
        # an instant whose newest fetch has no reading at all must still replace an older one
        slots = newest.join(zones.select("area_code", "bidding_zone"), "area_code").withColumnRenamed("utc_start", "datetime")
        table.apply(rows, slots.withColumns(version))


def _monthly(table: DataFrame, source_name: str, value: str) -> DataFrame:
    return table.groupBy(F.lit(source_name).alias("source_name"), "bidding_zone", month_start("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(value).alias("value_sum"), F.max("ingested_at").alias("last_fetched_at"))


def resumable_archive_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                             run_dir: str | None = None, stop_in_batch: int | None = 0) -> DataFrame:
    """Stream both archives into raw tables, and report what each zone and month holds.

    Any order of arrival, batching or restart gives the same tables.  In a new
    run the stream is stopped in batch ``stop_in_batch``, when its readings are
    stored but not its prices, and goes on from the checkpoint, so every run
    proves that it can; ``None`` lets it run through.  What a stopped batch has
    stored is not applied again.  ``run_dir`` is an earlier
    run's folder, to take up what has landed since.
    """
    zones = bounded(Tables(spark, tables_dir).bidding_zones)
    run = run_dir or new_run_dir(spark, "resumable_archive_ingest")
    generation = instant_table(spark, f"{run}/generation_raw", "generation_raw").create()
    prices = instant_table(spark, f"{run}/prices_raw", "prices_raw").create()
    sources = [read_stream(spark, tables_dir, name, max_files_per_trigger).withColumn("_source", F.lit(name))
               for name in ("generation_archive", "price_archive")]
    both = sources[0].unionByName(sources[1], allowMissingColumns=True)
    writes.create_table(spark, f"{run}/applied", APPLIED)

    def apply_once(table: SlotTable, source: DataFrame, name: str, batch: DataFrame, batch_id: int, read) -> None:
        applied = writes.read_table(spark, f"{run}/applied", APPLIED)
        if applied.where((F.col("source") == name) & (F.col("batch_id") == batch_id)).isEmpty():
            extracts = batch.where(F.col("_source") == name).select([c for c in source.columns if c != "_source"])
            apply_instants(table, extracts, zones, read)
            writes.write_table(spark.createDataFrame([(name, batch_id)], APPLIED), f"{run}/applied", mode="append")

    def ingest(stop: int | None) -> None:
        def apply(batch: DataFrame, batch_id: int) -> None:
            apply_once(generation, sources[0], "generation_archive", batch, batch_id, read_generation)
            if batch_id == stop:
                raise InterruptedError(f"planned stop in batch {batch_id}")
            apply_once(prices, sources[1], "price_archive", batch, batch_id, read_prices)

        run_to_end(both, apply, f"{run}/checkpoint", keep=False)

    if run_dir is None and stop_in_batch is not None:
        try:
            ingest(stop_in_batch)
        except StreamingQueryException as error:
            if "planned stop" not in str(error):
                raise
    ingest(None)
    return _monthly(generation.read(), "generation", "actual_generation_mw").unionByName(
        _monthly(prices.read(), "prices", "price_eur_mwh"))

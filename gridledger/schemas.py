"""Explicit schemas for every table and landed payload.

Reading with a fixed schema keeps codes such as ``28`` strings, avoids
schema inference on large folders and lets Parquet prune columns.
"""

from itertools import product

from pyspark.sql import types as T

#: Production types as the source names them.
PRODUCTION_SOURCES = [
    "Biomass", "Energy storage", "Fossil Brown coal/Lignite", "Fossil Coal-derived gas", "Fossil Gas", "Fossil Hard coal",
    "Fossil Oil", "Fossil Oil shale", "Fossil Peat", "Geothermal", "Hydro Pumped Storage", "Hydro Run-of-river and poundage",
    "Hydro Water Reservoir", "Marine", "Nuclear", "Other", "Other renewable", "Solar", "Waste", "Wind Offshore", "Wind Onshore",
]
#: A type comes as one column, or as one for what it delivers and one for what it draws.
PRODUCTION_MEASURES = ["", "Actual Aggregated", "Actual Consumption"]


def type_column(name: str) -> str:
    """Column name that a landed extract uses for a production type."""
    out, in_run = [], False
    for ch in name.lower():
        if ("a" <= ch <= "z") or ("0" <= ch <= "9"):
            out.append(ch)
            in_run = False
        elif not in_run:
            out.append("_")
            in_run = True
    return "".join(out)


#: The header levels, type and measure, that a column of a landed wide extract stands for.
HEADER_BY_COLUMN = {type_column(" - ".join(filter(None, h))): h for h in product(PRODUCTION_SOURCES, PRODUCTION_MEASURES)}

GENERATION_RAW = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("production_type", T.StringType()),
    T.StructField("actual_generation_mw", T.DoubleType()),
    T.StructField("bidding_zone", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRICES_RAW = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("price_eur_mwh", T.DoubleType()),
    T.StructField("bidding_zone", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FX_RATES_RAW = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

IPI_MEASURES = ["calendar_adj", "not_adj", "season_adj", "trend", "mom_pct", "yoy_pct"]

IPI_RAW = T.StructType(
    [T.StructField("nace_code", T.StringType()), T.StructField("period", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in IPI_MEASURES]
    + [T.StructField("ingested_at", T.TimestampType())]
)

EXTRACT_KEYS = {"utc_start": T.TimestampType(), "area_code": T.StringType(), "extract_id": T.LongType(),
                "fetched_at": T.TimestampType()}


def wide_extract(columns) -> T.StructType:
    """The schema of landed wide generation extracts with these columns: all but the keys are production types in MW."""
    return T.StructType([T.StructField(c, EXTRACT_KEYS.get(c, T.DoubleType())) for c in columns])


PRICE_EXTRACTS = T.StructType([
    T.StructField("utc_start", T.TimestampType()),
    T.StructField("price_eur_mwh", T.DoubleType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BIDDING_ZONES = T.StructType([
    T.StructField("bidding_zone", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("area_code", T.StringType()),
])

PRODUCTION_TYPES = T.StructType([
    T.StructField("production_type", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("is_renewable", T.BooleanType()),
])

NACE_LABELS = T.StructType([T.StructField("label", T.StringType())])

API_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

#: Landed extracts whose columns depend on the production types that areas report.
WIDE_EXTRACTS = ["generation_wide", "generation_archive"]

TABLES = {
    "generation_raw": GENERATION_RAW,
    "prices_raw": PRICES_RAW,
    "fx_rates_raw": FX_RATES_RAW,
    "ipi_raw": IPI_RAW,
    "price_extracts": PRICE_EXTRACTS,
    "price_archive": PRICE_EXTRACTS,
    "bidding_zones": BIDDING_ZONES,
    "production_types": PRODUCTION_TYPES,
    "nace_labels": NACE_LABELS,
    "api_payloads": API_PAYLOADS,
}

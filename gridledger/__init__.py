"""gridledger: an electricity-market and industrial-production warehouse on Spark.

Raw generation, day-ahead price, EUR/SEK rate and production-index extracts are
loaded into Parquet tables with rerun-safe loads, shaped by staging, fact and
mart models written as DataFrame functions, and checked by data-quality
reports.  Everything runs on built-in Spark SQL expressions and Structured
Streaming; no Python UDF is on any hot path.
"""

__all__ = ["schemas", "session"]

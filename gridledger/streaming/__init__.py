"""Structured Streaming ingest: landed files applied once, in any order.

Progress lives only in the streaming checkpoint; every micro-batch is applied
with ``foreachBatch`` by an idempotent replacement, so a replayed batch after
a failure changes nothing.  No watermark is used: late extracts and
back-filled rows must never be dropped.
"""

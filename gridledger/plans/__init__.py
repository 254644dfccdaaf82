"""Jobs: each reads the raw tables under a folder and returns one result.

Every job takes ``(spark, tables_dir)``; parameters (clock, thresholds,
cursors) are keyword arguments.  Jobs that write tables put them under the
cluster's shared checkpoint folder and return what they wrote, read back.
"""

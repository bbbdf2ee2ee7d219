"""Structured Streaming jobs over a watched folder of Parquet files.

Every job returns its running query. Processing is exactly-once across restarts from the same
checkpoint, and results do not depend on how rows are distributed across input files.
"""

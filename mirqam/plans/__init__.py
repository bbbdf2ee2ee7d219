"""Batch jobs. Each reads a path or a table, writes its output and returns its result."""

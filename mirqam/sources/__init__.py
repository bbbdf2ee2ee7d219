"""Readers and writers. Paths may be on any file system accessible to the Spark session."""

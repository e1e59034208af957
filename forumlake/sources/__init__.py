"""Readers and writers: dump files, Parquet tables and the versioned table store."""

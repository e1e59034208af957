"""Structured Streaming jobs over extracts and dump files landing in folders."""

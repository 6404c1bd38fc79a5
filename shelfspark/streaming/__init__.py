"""Structured Streaming jobs that incrementally update materialized results from feed records."""

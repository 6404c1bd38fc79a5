"""Data sources and sinks: schemas, the warehouse, feeds and persisted output."""

"""Data sources and sinks: files, catalog tables, upsert tables, synthetic data and shared scratch storage."""

"""Output sinks: human-readable CSV and Markdown reports, and Parquet tables for downstream jobs."""

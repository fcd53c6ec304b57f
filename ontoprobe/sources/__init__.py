"""Data sources: Parquet tables, list files, document folders, CSV text and the web."""

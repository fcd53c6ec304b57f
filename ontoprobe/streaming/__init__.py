"""Structured Streaming jobs that incrementally update stored tables.

Each job has a directory for its tables and checkpoint. When restarted on the same directory, it resumes
without losing or duplicating input. Late data is always processed, so no job sets a watermark; use the
RocksDB state store if the state exceeds executor memory.
"""

"""Batch jobs that read files or maintain stored tables. Each takes its paths as arguments."""

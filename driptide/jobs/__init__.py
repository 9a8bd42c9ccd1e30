"""Batch jobs that write tables: builds, imports, refreshes, merges and publishing."""

"""Structured Streaming jobs that incrementally update tables as rows are charted.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark. State is stored
on disk, either in RocksDB or in the job's own tables.
"""

"""Fault injection helpers that fail a job at a chosen point."""

from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import concat, lit, raise_error


class Crash(Exception):
    pass


def inject_failure(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` with a filter that raises an error when evaluated."""
    return df.filter(raise_error(concat(lit("lost at "), column)).isNull())


def crash_before_writing(table: str):
    """Return a context manager that raises `Crash` before a Parquet write to ``table``."""
    return _patch_write_to_crash(table, after_writing=False)


def crash_after_writing(table: str):
    """Return a context manager that raises `Crash` right after a Parquet write to ``table``."""
    return _patch_write_to_crash(table, after_writing=True)


def _patch_write_to_crash(table: str, after_writing: bool):
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer, path, *args, **options):
        is_target = f"/{table}/" in path
        if after_writing or not is_target:
            original_write(writer, path, *args, **options)
        if is_target:
            raise Crash(path)

    return patch.object(DataFrameWriter, "parquet", write_or_crash)

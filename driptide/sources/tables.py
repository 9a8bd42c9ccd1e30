"""Batch and streaming readers for the input tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driptide.sources.schemas import (
    EVENT_COLUMNS,
    OPTIONAL_COLUMNS,
    TABLES,
    Columns,
    to_ddl,
    require_columns,
)

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def is_path(source: str) -> bool:
    """Return whether ``source`` is a Parquet path (contains a slash) rather than a catalog name."""
    return "/" in source


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table or Parquet path with its stored schema."""
    return spark.read.parquet(source) if is_path(source) else spark.read.table(source)


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """Read `EVENT_COLUMNS` from a table or path, validated and upcast to their declared types."""
    return require_columns(read_source(spark, source), EVENT_COLUMNS).select(
        *EVENT_COLUMNS
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate an input table in ``data_dir`` and read it with its declared schema."""
    path = table_path(data_dir, name)
    columns = _validate_columns(spark.read.parquet(path), name)
    return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of table ``name``.

    Existing files are validated as in `read_table`. The folder may be partitioned by columns,
    provided at least one partition exists when the stream starts.
    """
    columns = TABLES[name]
    if spark.read.schema(to_ddl(columns)).parquet(folder).inputFiles():
        columns = _validate_columns(spark.read.parquet(folder), name)
    return stream_files(spark, folder, columns, files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    columns: Columns,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a path or glob, assuming their schema matches ``columns``."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*columns)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _validate_columns(df: DataFrame, table: str) -> Columns:
    """Validate ``df`` against the schema of ``table`` and return the columns to read.

    Missing optional columns are omitted so queries that need them fail instead of reading nulls.
    """
    missing_optional = OPTIONAL_COLUMNS.get(table, set()) - set(df.columns)
    columns = {
        name: dtype
        for name, dtype in TABLES[table].items()
        if name not in missing_optional
    }
    require_columns(df, columns)
    return columns

"""Read text tables and join computed results back to their source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from driptide.functions.columns import quoted
from driptide.operators.joins import lookup_join
from driptide.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, selecting the given columns or all by default."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns or "*")


def row_key() -> Column:
    """Return a non-null join key that distinguishes documents even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on ``name``, that doesn't already exist in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def positional_aliases(df: DataFrame) -> list[Column]:
    """Alias the columns as ``c0``, ``c1``, etc. to avoid collisions with temporary columns."""
    return [col(quoted(name)).alias(f"c{i}") for i, name in enumerate(df.columns)]


def filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` with ``filter_fn``, preserving the original columns.

    ``filter_fn`` can read ``text`` and add any columns, which are dropped from the result.
    """
    aliases = [
        name if name.lower() == "text" else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``df`` on ``key`` to ``results``, which must have at most one row per key.

    Result columns replace existing columns of the same name and are null for unmatched rows.
    """
    result_cols = results.drop("key").columns
    base_df = df.drop(*result_cols)
    joined = lookup_join(
        df.select(*positional_aliases(base_df), key.alias("key")),
        results,
        "key",
        "left",
    )
    return joined.drop("key").toDF(*base_df.columns, *result_cols)

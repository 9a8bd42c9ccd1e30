"""Helpers for inspecting executed Spark query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def estimate_shuffled_rows(df: DataFrame) -> float:
    """Estimate the total number of rows shuffled by ``df``, which must already have been collected."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    plan = df._jdf.queryExecution().explainString(mode)
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    assert row_counts
    return sum(map(float, row_counts))


@contextmanager
def shuffles_of_writes() -> Iterator[list[float]]:
    """Record `estimate_shuffled_rows` for each Parquet write in this context that has a shuffle."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def count_and_write(writer, *args, **options):
        if "ShuffleQueryStage" in final_plan(writer._df):
            row_counts.append(estimate_shuffled_rows(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield row_counts


@contextmanager
def rows_scanned(spark: SparkSession, table: str) -> Iterator[Accumulator]:
    """Count rows scanned from directories named ``table`` in this context, before any filtering."""
    original_read = DataFrameReader.parquet
    n_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows.add(batch.num_rows)
            yield batch

    def read_and_count(reader, *paths, **options):
        df = original_read(reader, *paths, **options)
        return df.mapInArrow(count_rows, df.schema) if f"/{table}/" in paths[0] else df

    with patch.object(DataFrameReader, "parquet", read_and_count):
        yield n_rows

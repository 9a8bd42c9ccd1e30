"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from driptide.llm import arrays
from driptide.operators.joins import estimated_bytes

T = TypeVar("T")
Columns = Sequence[np.ndarray | pa.Array | list]

# Intermediate arrays take roughly 20 times as much memory as the input text.
BATCH_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20
# Typical size of a Parquet row group, the smallest unit a scan task reads.
_ROW_GROUP_BYTES = 128 << 20


def repartition_for_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a stored table if scanning its few small files would leave most cores idle."""
    size = estimated_bytes(table)
    n_tasks = min(
        table.sparkSession.sparkContext.defaultParallelism, size // BATCH_BYTES
    )
    n_scan_tasks = max(len(table.inputFiles()), size // _ROW_GROUP_BYTES, 1)
    return table.repartition(n_tasks) if n_tasks >= 2 * n_scan_tasks else table


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply ``mapInArrow`` with a small batch size, unless the session already configures one.

    Each running task holds several off-heap copies of a batch, which takes hundreds of megabytes
    at Spark's default size. The setting is read at execution time, so it must remain set.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_column_batches(
    df: DataFrame,
    compute: Callable[..., Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call ``compute`` on each batch's columns and build a DataFrame from the columns it yields."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            for columns in compute(*batch.columns):
                yield to_batch(columns, output_schema)

    return map_batches(df, process_partition, schema)


def add_columns(
    df: DataFrame,
    inputs: Sequence[str],
    compute: Callable[..., Columns],
    schema: str,
    keep_inputs: bool = True,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``compute`` to the ``inputs`` columns.

    Existing columns with the same names are replaced. Does not trigger a shuffle.
    """
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = arrow_schema(schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in inputs]
    dropped = {*added_schema.names, *(() if keep_inputs else inputs)}
    passthrough_indices = [i for i, name in enumerate(names) if name not in dropped]
    output_fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    # Use positional aliases so Spark never parses special characters in the caller's column names.
    aliases = [f"c{i}" for i in range(len(names) + len(added_schema))]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            computed = to_batch(
                compute(*batch.select(input_indices).columns), added_arrow_schema
            )
            columns = batch.select(passthrough_indices).columns + computed.columns
            yield pa.record_batch(columns, aliases[: len(columns)])

    aliased_schema = StructType(
        [StructField(n, field.dataType) for n, field in zip(aliases, output_fields)]
    )
    mapped = map_batches(
        df.toDF(*aliases[: len(names)]), process_partition, aliased_schema
    )
    return mapped.toDF(*(field.name for field in output_fields))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory(*args)`` and caches the result per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(typed_columns, schema=schema)


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``batch_bytes``. An oversized row gets its own batch."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 64)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
            elif pa.types.is_string(column.type) or pa.types.is_large_string(
                column.type
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in arrays.batch_slices(row_sizes, batch_bytes):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()

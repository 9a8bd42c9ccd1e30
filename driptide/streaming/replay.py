"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit

from driptide.functions.clock import to_minute_index
from driptide.operators.joins import estimated_bytes
from driptide.sources import files
from driptide.sources.tables import read_table, stream_files
from driptide.streaming.job import SHUFFLE_PARTITIONS, StreamJob
from driptide.workspace import scratch_folder, small_splits

# The column that records each row's arrival time, by table.
_ARRIVAL_TIME_COLUMNS = {
    "inputevents": "storetime",
    "outputevents": "storetime",
    "chartevents": "storetime",
    "input_corrections": "changed_at",
}
_BYTES_PER_PARTITION = 8 << 20


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job_factory: Callable[..., StreamJob],
    deliveries: int = 2,
) -> DataFrame:
    """Replay ``tables`` through a streaming job in batches and return its result.

    ``job_factory`` receives one stream per table and a new ``folder``. Each table is split into
    ``deliveries`` batches by arrival time, regardless of its size or file layout. As in a scheduled
    run, the job starts for each batch, resumes from its checkpoint, and stops once it has caught up.
    """
    folder = scratch_folder(spark, "replay")
    streams = []
    total_bytes = 0
    for name in tables:
        df = read_table(spark, data_dir, name)
        total_bytes += estimated_bytes(df)
        batched = df.withColumn(
            "delivery", _assign_batch(df, _ARRIVAL_TIME_COLUMNS[name], deliveries)
        )
        with small_splits(spark):
            batched.write.parquet(f"{folder}/pending/{name}", partitionBy="delivery")
        files.make_folder(spark, f"{folder}/{name}")
        streams.append(stream_files(spark, f"{folder}/{name}/*", dict(df.dtypes)))

    job = job_factory(*streams, folder=f"{folder}/job")
    for delivery in range(deliveries):
        for name in tables:
            for pending_path in files.find(
                spark, f"{folder}/pending/{name}", f"delivery={delivery}"
            ):
                files.move(spark, pending_path, f"{folder}/{name}/{delivery}")
        job.drain(_choose_partition_count(spark, total_bytes))
    return job.result()


def _choose_partition_count(spark: SparkSession, total_bytes: int) -> int:
    """Use fewer partitions for small inputs, since each has a state store to open and commit."""
    target_count = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_PARTITION
    )
    return min(target_count, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def _assign_batch(df: DataFrame, arrival_col: str, n_batches: int) -> Column:
    """Bucket arrival times into ``n_batches`` equal-width ranges. Nulls go in the last batch."""
    min_minute, max_minute = df.agg(
        to_minute_index(F.min(arrival_col)), to_minute_index(F.max(arrival_col))
    ).first()
    if min_minute == max_minute:
        return lit(n_batches - 1)
    batch_index = floor(
        (to_minute_index(arrival_col) - min_minute)
        * n_batches
        / (max_minute - min_minute)
    )
    return least(batch_index, lit(n_batches - 1))

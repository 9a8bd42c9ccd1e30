"""Shared streaming utilities: checkpointing, query execution and idempotent batch writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from driptide.sources.revised import VersionedTable
from driptide.workspace import temporary_scratch

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State never expires, so store it on disk. Tracking its row count would cost a read per write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream and its configured sink. ``result()`` reads the output table.

    Tables and the checkpoint are stored in ``folder``; a job started on that folder resumes there.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    tables: Sequence[VersionedTable] = ()

    def start(self, partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the query in the background, with a trigger such as ``processingTime="5 minutes"``.

        The first run permanently fixes the number of shuffle, state and table ``partitions``.
        It defaults to the session's shuffle partition count.
        """
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        with _QUERY_START_LOCK, _query_settings(self.spark, partitions):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def drain(self, partitions: int | None = None) -> None:
        """Process all available data, then stop and `compact`."""
        self.start(partitions, availableNow=True).awaitTermination()
        self.compact()

    def compact(self) -> None:
        """Compact partitions modified by many batches. Call periodically for long-running jobs."""
        for table in self.tables:
            table.compact()


def apply_batches(
    stream: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, str], None],
    tables: Sequence[VersionedTable],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that calls ``batch_fn`` with each micro-batch and a commit label for ``tables``.

    The first table is the job's result. After a failure, Spark retries the last batch with the
    same label, so tables that already committed it skip the write.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            batch_fn(batch, f"batch-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(stream.sparkSession, folder, writer, tables[0].read, tables)


def upsert_aggregates(
    aggregate: DataFrame, folder: str, table: str, keys: Sequence[str], month: str
) -> StreamJob:
    """Build a job that upserts the updated groups of a streaming aggregation into ``table``."""
    columns = dict(aggregate.dtypes)
    target = VersionedTable(
        aggregate.sparkSession, f"{folder}/{table}", columns, keys, month=month
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        if target.has(label):
            # A retried batch must still be evaluated for the state store to commit.
            batch.write.format("noop").mode("append").save()
        else:
            target.upsert(batch, label)

    return apply_batches(aggregate, folder, upsert_batch, [target], "update")


@contextmanager
def _query_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set shuffle ``partitions`` and defaults for any unset state store options."""
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_SETTINGS.items()
    }
    if partitions:
        settings[SHUFFLE_PARTITIONS] = str(partitions)
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import warnings
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from threading import Lock
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Directories created in this thread's innermost `temporary_scratch` context.
_current_scratch_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under the session's ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="driptide-"))
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
        warnings.warn(
            f"{checkpoint_dir} must be a network mount that every executor shares",
            stacklevel=1,
        )
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    scratch_dir = f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"
    if (tracked_dirs := _current_scratch_scope.get()) is not None:
        tracked_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories this thread created inside the context.

    DataFrames may read from those directories, so write or collect results before exiting.
    """
    tracked_dirs: list[str] = []
    token = _current_scratch_scope.set(tracked_dirs)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        for scratch_dir in tracked_dirs:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so that consumers don't recompute it."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (tracked_dirs := _current_scratch_scope.get()) is not None:
        tracked_dirs.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back.

    Costs more to write than `checkpoint`, but gives the join planner accurate size statistics.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(spark, "stage")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def settle(df: DataFrame) -> DataFrame:
    """Stage ``df`` with `stage_to_parquet` and delete its shuffle files once it is written.

    Spark otherwise keeps them until garbage collection runs, so a job with several large shuffles
    would need enough disk space for all of them at once.
    """
    with _shuffle_cleanup_override.enabled(df.sparkSession):
        return stage_to_parquet(df)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits input partitions to 16 MB for splittable files.

    A partitioned write sorts each task's entire input, which would spill at the default 128 MB.
    """
    return _small_splits_override.enabled(spark)


class _SharedConfOverride:
    """A reference-counted session config override that stays active while any thread uses it."""

    def __init__(self, key: str, value: str = "true") -> None:
        self._key = key
        self._value = value
        self._lock = Lock()
        self._holders: dict[SparkSession, tuple[int, str | None]] = {}

    @contextmanager
    def enabled(self, spark: SparkSession) -> Iterator[None]:
        self._change(spark, +1)
        try:
            yield
        finally:
            self._change(spark, -1)

    def _change(self, spark: SparkSession, delta: int) -> None:
        with self._lock:
            ref_count, original_value = self._holders.pop(
                spark, (0, spark.conf.get(self._key, None))
            )
            if ref_count + delta:
                self._holders[spark] = ref_count + delta, original_value
                spark.conf.set(self._key, self._value)
            elif original_value is None:
                spark.conf.unset(self._key)
            else:
                spark.conf.set(self._key, original_value)


_shuffle_cleanup_override = _SharedConfOverride(
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
)
_small_splits_override = _SharedConfOverride("spark.sql.files.maxPartitionBytes", "16m")

"""A partitioned Parquet table that supports upserts and deletes by key using merge-on-read.

Each commit is a regular partitioned write to a new subfolder, called a revision. A revision becomes
visible once Spark writes its ``_SUCCESS`` marker, so commits are atomic. Each commit has a label
that acts as an idempotency key, so a streaming batch can be safely retried after a failure. Files
are never modified or deleted. Only one job may write to a table at a time.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.partitions import TARGET_BYTES_PER_TASK, gather
from driptide.sources import files
from driptide.sources.schemas import Columns, to_ddl, require_columns
from driptide.sources.tables import from_rows
from driptide.workspace import small_splits

# Revision kinds. A change is a delta on top of earlier revisions. A snapshot supersedes all of
# them, and a fold (compaction) supersedes them only for the partitions it contains.
_CHANGE = "change"
_SNAPSHOT = "snapshot"
_FOLD = "fold"
# Row roles: an insert, an upsert that replaces all earlier rows with the same key, or a tombstone
# that deletes them. A placeholder ensures a compacted partition is written even when it is empty.
_ADDED = "added"
_REPLACING = "replacing"
_RETIRED = "retired"
_PLACEHOLDER = "placeholder"


class Revision(NamedTuple):
    number: int
    kind: str
    label: str
    n_buckets: int
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored in ``folder``. Key matching is null-safe; keys need not be unique.

    Rows are partitioned by a hash of ``bucket_by`` (default: the keys) and by ``month``, an integer
    SQL expression. If the table has keys, both must be derived from them. The first write fixes the
    bucket count so that a year of data has about ``spark.sql.shuffle.partitions`` partitions.
    The ``hidden`` columns are excluded from `read`. Files are sorted by ``sort_by``.

    Rows are shuffled by partition on write unless the table is ``prearranged``, in which case they
    must come from `arrange` or directly from a table with the same partitioning. Rows that retain
    the ``partition`` column and sort order from `arrange` are not sorted again.
    """

    spark: SparkSession
    folder: str
    columns: Columns
    keys: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    month: str | None = None
    hidden: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    prearranged: bool = False

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the current state of the table. Later commits don't affect the returned DataFrame.

        If ``touching`` is given, prune the scan to the partitions that its rows map to.
        """
        revisions = self.revisions()
        live_paths = self._live(revisions)
        if touching is not None and live_paths:
            target_partitions = (
                touching.select(self._partition(revisions[-1].n_buckets))
                .distinct()
                .collect()
            )
            live_paths = {
                partition: live_paths[partition]
                for (partition,) in target_partitions
                if partition in live_paths
            }
        return self._current(live_paths).drop(*self.hidden)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self._current(self._written(label))

    def read_around(self, label: str) -> DataFrame:
        """Read the current rows of the partitions a commit wrote to. Finding them needs no scan."""
        live_paths = self._live(self.revisions())
        written_paths = self._written(label)
        affected_paths = {
            partition: paths
            for partition, paths in live_paths.items()
            if partition in written_paths
        }
        return self._current(affected_paths).drop(*self.hidden)

    def revisions(self) -> list[Revision]:
        """List committed revisions, oldest first. A compaction follows the last one it covers."""
        committed = []
        for folder in files.list_committed_folders(self.spark, self.folder, "[0-9]*"):
            number, kind, label, n_buckets, _ = folder.rpartition("/")[2].split(".")
            committed.append(Revision(int(number), kind, label, int(n_buckets), folder))
        return sorted(
            committed, key=lambda revision: (revision.number, revision.kind == _FOLD)
        )

    def has(self, label: str) -> bool:
        """Return whether ``label`` was committed, even if its folder has since been deleted."""
        is_stored = any(revision.label == label for revision in self.revisions())
        return is_stored or files.exists(self.spark, f"{self.folder}/_applied/{label}")

    def arrange(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        task_bytes: int = TARGET_BYTES_PER_TASK,
    ) -> DataFrame:
        """Add a ``partition`` column and shuffle into balanced tasks with few partitions each.

        Operations grouped by ``partition`` and ``group_cols`` share this shuffle with the write.
        """
        with_partition = df.withColumn(
            "partition", self._partition(self._n_buckets(self.revisions()))
        )
        return gather(
            with_partition, ["partition", *group_cols], task_bytes, in_ranges=True
        )

    def rewrite(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``."""
        self._remember(self.revisions())
        self._commit({_ADDED: df}, label, _SNAPSHOT)

    def append(self, df: DataFrame, label: str) -> None:
        self._commit({_ADDED: df}, label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert ``df``, replacing any existing rows with the same keys."""
        self._commit({_REPLACING: df}, label)

    def replace(self, deletes: DataFrame, inserts: DataFrame, label: str) -> None:
        """Delete existing rows whose keys appear in ``deletes``, and append ``inserts``."""
        self._commit({_ADDED: inserts, _RETIRED: deletes}, label)

    def compact(self, max_revisions: int = 16) -> None:
        """Compact partitions that span more than ``max_revisions`` revisions into one revision.

        The table's contents don't change, so this can run concurrently with reads and writes.
        """
        revisions = self.revisions()
        live_paths = self._live(revisions)
        fragmented = {
            partition: paths
            for partition, paths in live_paths.items()
            if len(paths) > max_revisions
        }
        if not fragmented:
            return
        self._remember(revisions)
        latest = revisions[-1]
        df = self._current(fragmented).withColumns(
            {"_role": lit(_ADDED), "partition": self._partition(latest.n_buckets)}
        )
        placeholders = [(_PLACEHOLDER, partition) for partition in fragmented]
        df = union_by_name(
            df, from_rows(self.spark, placeholders, "_role string, partition bigint")
        )
        self._write(
            _rebalance_by_partition(df),
            latest.number,
            _FOLD,
            latest.label,
            latest.n_buckets,
        )

    def obsolete_folders(self) -> list[str]:
        """List the superseded revision folders that a retention job can delete."""
        revisions = self.revisions()
        paths = [path for paths in self._live(revisions).values() for path in paths]
        live_folders = {path.rpartition("/")[0] for path in paths}
        cutoff_revision = max(
            (r.number for r in revisions if r.kind != _CHANGE), default=0
        )
        return [
            r.folder
            for r in revisions
            if r.folder not in live_folders and r.number < cutoff_revision
        ]

    def _commit(
        self, dfs_by_role: dict[str, DataFrame], label: str, kind: str = _CHANGE
    ) -> None:
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-', not {label!r}"
            )
        if self.has(label):
            return
        revisions = self.revisions()
        number = revisions[-1].number + 1 if revisions else 0
        n_buckets = self._n_buckets(revisions)

        parts = []
        partition_expr = self._partition(n_buckets).alias("partition")
        for role, df in dfs_by_role.items():
            col_names = self.keys if role == _RETIRED else self.columns
            validated = require_columns(
                df, {name: self.columns[name] for name in col_names}
            )
            partition = (
                "partition"
                if self.prearranged and "partition" in df.columns
                else partition_expr
            )
            part = validated.select(*col_names, lit(role).alias("_role"), partition)
            parts.append(
                _rebalance_by_partition(part)
                if self.prearranged and role == _RETIRED
                else part
            )
        combined = (
            union_by_name(*parts)
            if self.prearranged
            else _rebalance_by_partition(union_by_name(*parts))
        )
        self._write(combined, number, kind, label, n_buckets)

    def _write(
        self, df: DataFrame, number: int, kind: str, label: str, n_buckets: int
    ) -> None:
        with small_splits(df.sparkSession):
            (
                df.withColumn("_revision", lit(number))
                .sortWithinPartitions("partition", *self.sort_by)
                .write.options(**self._encoding(), **files.SUCCESS_MARKER_OPTIONS)
                .partitionBy("partition")
                .parquet(
                    f"{self.folder}/{number:09d}.{kind}.{label}.{n_buckets}.{uuid4().hex[:8]}"
                )
            )

    def _encoding(self) -> dict[str, str]:
        """Return the Parquet writer options.

        Dictionary encoding and statistics add overhead for every value written, so only string
        columns use dictionaries. Double columns omit statistics, as file skipping never uses them.
        """
        string_cols = [
            "_role",
            *(name for name, dtype in self.columns.items() if dtype == "string"),
        ]
        double_cols = [
            name for name, dtype in self.columns.items() if dtype == "double"
        ]
        return {
            "compression": "zstd",
            "parquet.size.statistics.enabled": "false",
            "parquet.enable.dictionary": "false",
            **{f"parquet.enable.dictionary#{name}": "true" for name in string_cols},
            **{
                f"parquet.column.statistics.enabled#{name}": "false"
                for name in double_cols
            },
        }

    def _n_buckets(self, revisions: list[Revision]) -> int:
        if revisions:
            return revisions[-1].n_buckets
        partitions_per_year = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return math.ceil(partitions_per_year / (12 if self.month else 1))

    def _partition(self, n_buckets: int) -> Column:
        bucket_cols = [
            col(name).cast(self.columns[name]) for name in self.bucket_by or self.keys
        ]
        month = expr(f"coalesce({self.month or 0}, 0L)")
        return month * n_buckets + pmod(xxhash64(*bucket_cols), n_buckets)

    def _remember(self, revisions: list[Revision]) -> None:
        for revision in revisions:
            files.make_folder(self.spark, f"{self.folder}/_applied/{revision.label}")

    def _live(self, revisions: list[Revision]) -> dict[int, list[str]]:
        """Map each partition to its live data folders, oldest first."""
        live_paths = defaultdict(list)
        for revision in revisions:
            if revision.kind == _SNAPSHOT:
                live_paths.clear()
            for path in files.find(self.spark, revision.folder, "partition=*"):
                paths = live_paths[int(path.rpartition("=")[2])]
                if revision.kind == _FOLD:
                    paths.clear()
                paths.append(path)
        return dict(live_paths)

    def _written(self, label: str) -> dict[int, list[str]]:
        """Map each partition to the folder written by the commit with this label."""
        return self._live(
            [r for r in self.revisions() if r.label == label and r.kind != _FOLD]
        )

    def _current(self, live_paths: Mapping[int, list[str]]) -> DataFrame:
        """Merge revisions into the current rows. A partition's latest revision needs no filtering."""

        def load(revision_slice: slice, *roles: str) -> DataFrame:
            paths = [
                path for paths in live_paths.values() for path in paths[revision_slice]
            ]
            schema = to_ddl({**self.columns, "_role": "string", "_revision": "int"})
            if not paths:
                return from_rows(self.spark, [], schema)
            return (
                self.spark.read.schema(schema)
                .parquet(*paths)
                .filter(col("_role").isin(*roles))
            )

        if not self.keys or all(len(paths) == 1 for paths in live_paths.values()):
            return load(slice(None), _ADDED, _REPLACING).select(*self.columns)
        superseding = load(slice(1, None), _REPLACING, _RETIRED).groupBy(*self.keys)
        retained_rows = lookup_join(
            load(slice(-1), _ADDED, _REPLACING),
            superseding.agg(F.max("_revision").alias("_superseded_in")),
            self.keys,
            "anti",
            null_safe=True,
            condition=expr("_revision < _superseded_in"),
            count_first=True,
        )
        latest_rows = load(slice(-1, None), _ADDED, _REPLACING)
        return retained_rows.unionByName(latest_rows).select(*self.columns)


def _rebalance_by_partition(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "partition")


def month_of(time_col: str) -> str:
    """Build the ``month`` partition expression for a timestamp column."""
    return f"year({time_col}) * 12L + month({time_col})"

"""Merge corrections into an intake table and keep its derived tables in sync."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from driptide.jobs.refresh import IncrementalTables
from driptide.operators.joins import filter_candidates, semi_join, union_by_name
from driptide.plans.corrections import ROW_KEY, get_unapplied_changes
from driptide.sources.revised import VersionedTable
from driptide.sources.schemas import EVENT_COLUMNS
from driptide.spec import DEFAULT_SPEC, IntakeSpec
from driptide.workspace import stage_to_parquet, temporary_scratch

# Deletes are kept as tombstones so that an older, late-arriving upsert can't restore deleted rows.
_COLUMNS = {
    "orderid": "bigint",
    **EVENT_COLUMNS,
    "change_id": "bigint",
    "is_deleted": "boolean",
}


class CorrectedIntake:
    """A versioned intake table stored in ``folder``, and the ``derived`` tables built from it."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: IntakeSpec = DEFAULT_SPEC
    ):
        self.derived = IncrementalTables(spark, folder, spec)
        self.table = VersionedTable(spark, f"{folder}/intake", _COLUMNS, ROW_KEY)
        journal_schema = {**_COLUMNS, "is_incoming": "boolean"}
        self._journal = VersionedTable(
            spark, f"{folder}/journal", journal_schema, bucket_by=ROW_KEY
        )
        self.tables = (self.table, self._journal, *self.derived.tables)

    def load(self, events: DataFrame) -> None:
        """Overwrite the intake table with uncorrected rows and rebuild the derived tables."""
        self._apply_journal()
        default_metadata = {
            "change_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
        self.table.rewrite(events.withColumns(default_metadata), f"load-{uuid4().hex}")
        self.derived.build(self.read())

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``change_id`` that added it (null if original)."""
        return _drop_deleted(self.table.read())

    def merge(self, changes: DataFrame) -> None:
        """Apply the upserts and deletes that are newer than the stored rows.

        Only partitions containing changed orders are read. Added and removed rows are recorded in a
        write-ahead journal before any table changes, so the next merge completes a failed one.
        """
        self._apply_journal()
        with temporary_scratch(changes.sparkSession):
            existing = self.table.read(touching=changes)
            # A change leaves one row per key. Predicate pushdown skips files with no changed rows.
            applied = semi_join(
                existing.filter("change_id IS NOT NULL"), changes, ROW_KEY, unique=True
            )
            incoming = stage_to_parquet(
                get_unapplied_changes(changes, applied).select(*_COLUMNS)
            )
            # A salted join scans its input three times, so prefilter to rows that may be replaced.
            candidates = stage_to_parquet(
                filter_candidates(existing, incoming, ROW_KEY)
            )
            entries = union_by_name(
                incoming.withColumn("is_incoming", lit(True)),
                semi_join(candidates, incoming, ROW_KEY).withColumn(
                    "is_incoming", lit(False)
                ),
            )
            self._journal.rewrite(entries, f"merge-{uuid4().hex}")
        self._apply_journal()

    def _apply_journal(self) -> None:
        revisions = self._journal.revisions()
        if not revisions or self.table.has(label := revisions[-1].label):
            return
        entries = self._journal.read()
        incoming = entries.filter("is_incoming")
        outgoing = entries.filter("NOT is_incoming")
        self.derived.refresh(
            _drop_deleted(incoming), label, removed=_drop_deleted(outgoing)
        )
        self.table.upsert(incoming, label)


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted").drop("is_deleted")

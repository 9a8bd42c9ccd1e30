"""Build the derived tables from export files and extracts, for sites without a warehouse table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driptide.jobs.build import AMOUNTS_TABLE, RATES_TABLE, build_derived_tables
from driptide.operators.joins import union_by_name
from driptide.sources import catalog
from driptide.sources.exports import parse_export_lines, read_export_folder
from driptide.sources.schemas import EVENT_COLUMNS
from driptide.sources.tables import read_events
from driptide.spec import DEFAULT_SPEC, IntakeSpec
from driptide.workspace import checkpoint

ACCEPTED_LINES_TABLE = "imported_events"
QUARANTINED_LINES_TABLE = "quarantined_lines"


def load_export_lines(lines: DataFrame, namespace: str, mode: str = "error") -> None:
    """Write valid lines to a typed table; quarantine invalid ones with their raw text and status.

    Columns of ``lines`` other than ``raw_line``, such as the file name, are kept in both tables.
    """
    spark = lines.sparkSession
    accepted_table = f"{namespace}.{ACCEPTED_LINES_TABLE}"
    quarantine_table = f"{namespace}.{QUARANTINED_LINES_TABLE}"
    catalog.create_namespace(spark, namespace)
    catalog.require_writable(spark, [accepted_table, quarantine_table], mode)
    parsed = checkpoint(parse_export_lines(lines))
    valid_rows = parsed.filter("line_status = 'ok'").drop("raw_line", "line_status")
    invalid_rows = parsed.filter("line_status IN ('bad_shape', 'bad_value')").drop(
        *EVENT_COLUMNS
    )
    catalog.write_table(valid_rows, accepted_table, mode)
    catalog.write_table(invalid_rows, quarantine_table, mode)


def build_from_export_files(
    spark: SparkSession,
    folder: str,
    namespace: str,
    spec: IntakeSpec = DEFAULT_SPEC,
    mode: str = "error",
) -> None:
    """Load all files under ``folder``, then build both derived tables from the valid lines."""
    catalog.require_writable(
        spark, [f"{namespace}.{RATES_TABLE}", f"{namespace}.{AMOUNTS_TABLE}"], mode
    )
    load_export_lines(read_export_folder(spark, folder), namespace, mode)
    build_derived_tables(
        spark.read.table(f"{namespace}.{ACCEPTED_LINES_TABLE}"), namespace, spec, mode
    )


def build_from_extracts(
    spark: SparkSession,
    sources: Sequence[str],
    namespace: str,
    spec: IntakeSpec = DEFAULT_SPEC,
    mode: str = "error",
) -> None:
    """Build both derived tables from a union of tables or paths. A series may span sources.

    Sources may differ in column order, numeric widths and extra columns. All schemas are validated
    before anything is written.
    """
    events = union_by_name(*(read_events(spark, source) for source in sources))
    build_derived_tables(events, namespace, spec, mode)

"""Write, recover and preview catalog tables.

Each write creates a table version: a new folder under the namespace location, numbered in write
order across that namespace. The catalog points to the latest committed version.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from driptide.functions.columns import sql_literal, quoted
from driptide.sources import files
from driptide.sources.schemas import SchemaError
from driptide.sources.tables import is_path, read_source
from driptide.workspace import scratch_folder

# Glob pattern for the suffix after the table name in a version folder's name.
_VERSION_SUFFIX_GLOB = "." + "[0-9]" * 6 + "." + "[0-9a-f]" * 8


class TableExistsError(RuntimeError):
    """Raised when a write would replace an existing table without overwrite mode."""


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it doesn't exist, in the warehouse unless ``location`` is given."""
    location_clause = f"LOCATION {sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)} {location_clause}"
    )


def generate_namespace_name() -> str:
    return f"driptide_{uuid4().hex}"


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a uniquely named namespace in the shared scratch folder and return its name."""
    namespace = generate_namespace_name()
    create_namespace(spark, namespace, scratch_folder(spark, "namespace"))
    return namespace


def require_writable(spark: SparkSession, tables: Sequence[str], mode: str) -> None:
    """Raise unless ``mode`` (``error`` or ``overwrite``) allows writing every table."""
    if mode not in ("error", "overwrite"):
        raise ValueError(f"mode must be 'error' or 'overwrite', not {mode!r}")
    conflicts = [
        table
        for table in tables
        if mode == "error" and spark.catalog.tableExists(table)
    ]
    if conflicts:
        raise TableExistsError(
            f"refusing to replace {', '.join(conflicts)} without mode 'overwrite'"
        )


def write_table(df: DataFrame, target: str, mode: str = "error") -> None:
    """Write ``df`` as Parquet to the catalog table ``[namespace.]table`` or to a new path.

    The catalog is updated only after the new version is committed, so readers never see a partial
    table and a failed write leaves the previous version intact. With ``mode="overwrite"`` the schema
    must stay the same. The previous version is retained for queries that are still reading it.
    """
    spark = df.sparkSession
    if is_path(target):
        if mode != "error":
            raise ValueError(
                "only a catalog table can be replaced safely; give a new path"
            )
        df.write.parquet(target)
        return
    require_writable(spark, [target], mode)
    namespace_location, table = _home(spark, target)
    version = (
        max(
            map(
                _parse_version,
                files.find(spark, namespace_location, f"*{_VERSION_SUFFIX_GLOB}"),
            ),
            default=0,
        )
        + 1
    )
    folder = f"{namespace_location}/{table}.{version:06d}.{uuid4().hex[:8]}"
    writer = df.write.format("parquet").options(**files.SUCCESS_MARKER_OPTIONS)
    if mode == "error" or not spark.catalog.tableExists(target):
        writer.saveAsTable(target, path=folder)
        return
    if df.dtypes != spark.read.table(target).dtypes:
        raise SchemaError(
            f"{target} has other columns than the rows that should replace it"
        )
    writer.save(folder)
    _set_table_location(spark, target, folder)


def recover_table(spark: SparkSession, target: str) -> int | None:
    """Point ``target`` at its latest committed version and return its number, or None if absent.

    This recovers a table whose job failed just before registering it, or one that was written by
    an earlier session with a non-persistent catalog.
    """
    namespace_location, table = _home(spark, target)
    committed_folders = files.list_committed_folders(
        spark, namespace_location, table + _VERSION_SUFFIX_GLOB
    )
    if not committed_folders:
        return None
    _set_table_location(spark, target, committed_folders[-1])
    return _parse_version(committed_folders[-1])


def preview_table(
    spark: SparkSession,
    source: str,
    n: int = 1000,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return up to ``n`` rows of a table or path: the first by ``order_by``, otherwise arbitrary."""
    df = read_source(spark, source)
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _home(spark: SparkSession, target: str) -> tuple[str, str]:
    """Return the table's namespace location and its lowercase, unqualified name."""
    namespace, _, table = target.rpartition(".")
    database = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase())
    return database.locationUri, table.lower()


def _parse_version(folder: str) -> int:
    return int(folder.rsplit(".", 2)[1])


def _set_table_location(spark: SparkSession, target: str, folder: str) -> None:
    if spark.catalog.tableExists(target):
        spark.sql(
            f"ALTER TABLE {quote_identifier(target)} SET LOCATION {sql_literal(folder)}"
        )
    else:
        spark.catalog.createTable(target, folder, "parquet")


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated name as an SQL identifier."""
    return ".".join(map(quoted, name.split(".")))

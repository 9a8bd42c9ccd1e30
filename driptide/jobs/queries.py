"""Named queries that run each batch job end to end on a data directory.

Each function writes to a new namespace or directory in the shared workspace and reads its result
back from there. Call the jobs directly to control the output location.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from driptide.jobs import build, imports, publish, quarantine, script
from driptide.jobs.merge import CorrectedIntake
from driptide.jobs.refresh import IncrementalTables
from driptide.operators.joins import lookup_join, union_by_name
from driptide.operators.prepare import recode_categories
from driptide.plans import derived
from driptide.plans.stages import read_events
from driptide.sources import catalog
from driptide.sources.catalog import create_scratch_namespace
from driptide.sources.exports import is_skipped, write_export_folder
from driptide.sources.schemas import EVENT_COLUMNS
from driptide.sources.tables import read_table, table_path
from driptide.spec import SERIES_KEYS
from driptide.workspace import checkpoint, scratch_folder


def fluid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate table and read it back."""
    return spark.read.table(
        _write_table(
            derived.fluid_rates(read_events(spark, data_dir)), build.RATES_TABLE
        )
    )


def fluid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the amount table and read it back."""
    return spark.read.table(_write_amounts(spark, data_dir))


def preview_fluid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the amount table and return up to 1,000 rows in no particular order."""
    return catalog.preview_table(spark, _write_amounts(spark, data_dir))


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate table and return its first 1,000 rows, ordered by series and time."""
    table = _write_table(
        derived.fluid_rates(read_events(spark, data_dir)), build.RATES_TABLE
    )
    return catalog.preview_table(
        spark, table, order_by=[*SERIES_KEYS, "starttime", "endtime"]
    )


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the twelve intake columns into a catalog table, and read it back."""
    return spark.read.table(_write_table(read_events(spark, data_dir), "inputevents"))


def build_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both derived tables, and summarise each."""
    namespace = create_scratch_namespace(spark)
    build.build_derived_tables(read_events(spark, data_dir), namespace)
    return build.build_summary(spark, namespace)


def build_from_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both derived tables with plain SQL statements and return their union."""
    source = table_path(data_dir, "inputevents")
    namespace = catalog.generate_namespace_name()
    for statement in script.build_statements(
        source, namespace, scratch_folder(spark, "namespace")
    ):
        spark.sql(statement)
    return union_by_name(
        *(
            spark.read.table(f"{namespace}.{table}")
            .withColumnRenamed(total_col, "total")
            .select(lit(table).alias("table_name"), "*")
            for table, total_col in build.TOTAL_COLUMNS.items()
        )
    )


def resume_derived_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a build interrupted after its first table, resume it, and report the outcomes."""
    events = read_events(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    build.write_rates(events, namespace)
    outcomes = build.resume_derived_build(events, namespace)
    summary = build.build_summary(spark, namespace)
    return recode_categories(summary, "table_name", outcomes, None, "outcome").select(
        "table_name", "outcome", "n_rows", "n_series", "total_sum"
    )


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export lines and report whether each was accepted, quarantined or skipped."""
    lines = read_table(spark, data_dir, "input_export_lines")
    namespace = create_scratch_namespace(spark)
    imports.load_export_lines(lines, namespace)
    accepted = spark.read.table(f"{namespace}.{imports.ACCEPTED_LINES_TABLE}")
    return union_by_name(
        accepted.withColumn("line_status", lit("ok")),
        spark.read.table(f"{namespace}.{imports.QUARANTINED_LINES_TABLE}"),
        lines.filter(is_skipped()).withColumn("line_status", lit("skipped")),
    ).select("line_id", "file_name", "line_status", *EVENT_COLUMNS)


def build_from_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export lines to files, build both tables from them, and return the amounts."""
    export_dir = scratch_folder(spark, "exports")
    namespace = create_scratch_namespace(spark)
    write_export_folder(read_table(spark, data_dir, "input_export_lines"), export_dir)
    imports.build_from_export_files(spark, export_dir, namespace)
    return spark.read.table(f"{namespace}.{build.AMOUNTS_TABLE}")


def quarantine_bad_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate table from valid rows only and return the quarantined rows."""
    namespace = create_scratch_namespace(spark)
    quarantine.build_validated_rates(read_events(spark, data_dir), namespace)
    return spark.read.table(f"{namespace}.{quarantine.QUARANTINED_ROWS_TABLE}")


def refresh_late_rows(
    spark: SparkSession, data_dir: str, built_on: date = date(2024, 12, 1)
) -> DataFrame:
    """Build from the rows charted before ``built_on``, then refresh incrementally with the rest.

    Returns the refreshed amount table, with ``rebuilt`` flagging the series that were recomputed.
    """
    events = read_table(spark, data_dir, "inputevents")
    before_cutoff = expr(f"storetime < TIMESTAMP_NTZ '{built_on}'")
    tables = IncrementalTables(spark, scratch_folder(spark, "refresh"))
    tables.build(events.filter(before_cutoff))
    tables.refresh(events.filter(~before_cutoff | isnull("storetime")), "late-rows")
    rebuilt_series = tables.touched_by("late-rows").withColumn("rebuilt", lit(True))
    amounts = tables.amounts.read()
    flagged = lookup_join(
        amounts, rebuilt_series, SERIES_KEYS, "left", null_safe=True, count_first=True
    )
    return flagged.fillna({"rebuilt": False})


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intake and derived tables, merge the change feed, and return the corrected rows."""
    intake = CorrectedIntake(spark, scratch_folder(spark, "corrected"))
    intake.load(read_table(spark, data_dir, "inputevents"))
    intake.merge(read_table(spark, data_dir, "input_corrections"))
    return intake.read()


def publish_amounts_by_month(
    spark: SparkSession, data_dir: str, republished: date = date(2024, 6, 1)
) -> DataFrame:
    """Publish the amounts by month, republish one month, and summarise the partitions."""
    amounts = checkpoint(derived.fluid_amounts(read_events(spark, data_dir)))
    output_dir = scratch_folder(spark, "published")
    publish.publish_by_month(amounts, output_dir)
    publish.republish_month(amounts, output_dir, republished)
    return publish.monthly_summary(
        publish.read_published(spark, output_dir, amounts.schema)
    )


def _write_amounts(spark: SparkSession, data_dir: str) -> str:
    return _write_table(
        derived.fluid_amounts(read_events(spark, data_dir)), build.AMOUNTS_TABLE
    )


def _write_table(df: DataFrame, name: str) -> str:
    table = f"{create_scratch_namespace(df.sparkSession)}.{name}"
    catalog.write_table(df, table)
    return table

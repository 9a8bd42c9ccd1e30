"""Build the rate and amount tables in a catalog, and resume interrupted builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit, struct

from driptide.operators.joins import union_by_name
from driptide.plans.derived import amounts_from_rates, fluid_rates
from driptide.sources import catalog
from driptide.spec import DEFAULT_SPEC, IntakeSpec

RATES_TABLE = "fluid_rates"
AMOUNTS_TABLE = "fluid_amounts"
TOTAL_COLUMNS = {RATES_TABLE: "total_rate", AMOUNTS_TABLE: "total_amount"}


def build_derived_tables(
    events: DataFrame,
    namespace: str,
    spec: IntakeSpec = DEFAULT_SPEC,
    mode: str = "error",
) -> None:
    """Create ``namespace`` if needed, then write the rate and amount tables to it.

    If either table exists, nothing is written unless ``mode`` is ``overwrite``. The input scan and
    sweep-line pass run only once, because amounts are derived from the stored rates.
    """
    spark = events.sparkSession
    catalog.create_namespace(spark, namespace)
    catalog.require_writable(
        spark, [f"{namespace}.{RATES_TABLE}", f"{namespace}.{AMOUNTS_TABLE}"], mode
    )
    write_rates(events, namespace, spec, mode)
    write_amounts(spark, namespace, spec, mode)


def resume_derived_build(
    events: DataFrame, namespace: str, spec: IntakeSpec = DEFAULT_SPEC
) -> dict[str, str]:
    """Resume an interrupted build and return each table's outcome: ``kept`` or ``written``.

    A table is complete if its write finished. The amount table is also rebuilt if it is older than
    the rate table, which happens when an overwrite is interrupted between the two writes.
    """
    spark = events.sparkSession
    catalog.create_namespace(spark, namespace)
    rates_version = catalog.recover_table(spark, f"{namespace}.{RATES_TABLE}")
    amounts_version = catalog.recover_table(spark, f"{namespace}.{AMOUNTS_TABLE}")
    outcomes = {RATES_TABLE: "kept", AMOUNTS_TABLE: "kept"}
    if rates_version is None:
        write_rates(events, namespace, spec)
        outcomes[RATES_TABLE] = "written"
    if (
        rates_version is None
        or amounts_version is None
        or amounts_version < rates_version
    ):
        write_amounts(
            spark, namespace, spec, "overwrite" if amounts_version else "error"
        )
        outcomes[AMOUNTS_TABLE] = "written"
    return outcomes


def write_rates(
    events: DataFrame,
    namespace: str,
    spec: IntakeSpec = DEFAULT_SPEC,
    mode: str = "error",
) -> None:
    """Compute rates from intake events and write the rate table (first build step)."""
    catalog.write_table(fluid_rates(events, spec), f"{namespace}.{RATES_TABLE}", mode)


def write_amounts(
    spark: SparkSession,
    namespace: str,
    spec: IntakeSpec = DEFAULT_SPEC,
    mode: str = "error",
) -> None:
    """Derive amounts from the stored rates and write the amount table (second build step)."""
    amounts = amounts_from_rates(spark.read.table(f"{namespace}.{RATES_TABLE}"), spec)
    catalog.write_table(amounts, f"{namespace}.{AMOUNTS_TABLE}", mode)


def build_summary(
    spark: SparkSession, namespace: str, spec: IntakeSpec = DEFAULT_SPEC
) -> DataFrame:
    """Summarise each derived table: row, series and open segment counts, time range and total."""
    return union_by_name(
        *(
            spark.read.table(f"{namespace}.{table}").agg(
                lit(table).alias("table_name"),
                count("*").alias("n_rows"),
                count_distinct(struct(*spec.keys)).alias("n_series"),
                count_if(isnull("endtime")).alias("n_open"),
                F.min("starttime").alias("first_start"),
                F.max("starttime").alias("last_start"),
                F.sum(total_col).alias("total_sum"),
            )
            for table, total_col in TOTAL_COLUMNS.items()
        )
    )

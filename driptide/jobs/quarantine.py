"""A stricter build that quarantines invalid rows so they don't distort the timeline."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from driptide.functions.numeric import is_finite
from driptide.jobs.build import RATES_TABLE, write_rates
from driptide.plans.derived import prepare_usable_rows
from driptide.sources import catalog
from driptide.sources.schemas import EVENT_COLUMNS, require_columns
from driptide.spec import DEFAULT_SPEC, IntakeSpec

QUARANTINED_ROWS_TABLE = "quarantined_intervals"


def validate_intervals(events: DataFrame, spec: IntakeSpec = DEFAULT_SPEC) -> DataFrame:
    """Return usable rows as charted, with the first failed check as ``reason`` (null if valid).

    A bolus is validated in the form the build uses, after it has been spread over an interval.
    """
    reason = (
        when(reduce(or_, map(isnull, spec.keys)), "missing_key")
        .when(expr("starttime IS NULL OR endtime IS NULL"), "missing_time")
        .when(expr("endtime < starttime"), "reversed")
        .when(expr("endtime = starttime"), "zero_length")
        .when((col("rate") < 0) | ~is_finite("rate"), "bad_rate")
        .when(~col("rateuom").eqNullSafe(spec.hourly_unit), "rate_unit")
    )
    df = require_columns(events, EVENT_COLUMNS).withColumn("charted", struct("*"))
    return prepare_usable_rows(df, spec).select("charted.*", reason.alias("reason"))


def build_validated_rates(
    events: DataFrame,
    namespace: str,
    spec: IntakeSpec = DEFAULT_SPEC,
    mode: str = "error",
) -> None:
    """Quarantine invalid rows with their reasons, and build the rate table from the valid rows."""
    spark = events.sparkSession
    validated = validate_intervals(events, spec)
    quarantine_table = f"{namespace}.{QUARANTINED_ROWS_TABLE}"
    catalog.create_namespace(spark, namespace)
    catalog.require_writable(
        spark, [quarantine_table, f"{namespace}.{RATES_TABLE}"], mode
    )
    catalog.write_table(validated.filter("reason IS NOT NULL"), quarantine_table, mode)
    write_rates(validated.filter("reason IS NULL"), namespace, spec, mode)

"""Conversions to ml and ml/hour. Unit matching ignores case and surrounding spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, trim, when

from driptide.functions.numeric import positive_or_null


def ml_per_unit(unit_col: str = "amountuom") -> Column:
    """Return the factor that converts an amount unit to ml, or null for non-volume units."""
    unit = lower(trim(unit_col))
    return when(unit == "ml", 1.0).when(unit == "l", 1000.0)


def ml_per_hour(
    rate_col: str = "rate", unit_col: str = "rateuom", weight_col: str = "patientweight"
) -> Column:
    """Convert a rate to ml/hour; null for non-flow units or per-kg rates without a valid weight."""
    unit = lower(trim(unit_col))
    factor = (
        when(unit == "ml/hour", 1.0)
        .when(unit == "ml/min", 60.0)
        .when(unit == "ml/kg/hour", positive_or_null(weight_col))
    )
    return col(rate_col) * factor

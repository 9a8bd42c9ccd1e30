"""Row-level transformations that convert charted administrations to intervals with a rate."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from driptide.functions.clock import HOUR, minute_interval


def keep_unit(df: DataFrame, col: str, unit: str) -> DataFrame:
    """Keep the rows whose unit is exactly ``unit``. No unit conversion is applied."""
    return df.filter(F.col(col) == unit)


def exclude_category(df: DataFrame, col: str, label: str) -> DataFrame:
    """Drop the rows where ``col`` equals ``label`` or is null."""
    return df.filter(F.col(col) != label)


def drop_missing_rate(df: DataFrame, rate: str = "rate") -> DataFrame:
    """Drop the rows with a null rate. Point doses have no rate until `spread_point_doses` runs."""
    return df.filter(isnotnull(rate))


def spread_point_doses(
    df: DataFrame,
    is_point_dose: Column,
    amount: str = "amount",
    rate: str = "rate",
    unit: str = "rateuom",
    start: str = "starttime",
    end: str = "endtime",
    *,
    hourly_unit: str,
    duration: int = HOUR,
) -> DataFrame:
    """Convert each point dose to a constant-rate infusion of its amount over ``duration`` minutes.

    Overwrites the charted rate, unit and end time. Rows where ``is_point_dose`` is false or null
    are unchanged.
    """
    replacements = {
        rate: F.col(amount) * (HOUR / duration),
        unit: lit(hourly_unit),
        end: F.col(start) + minute_interval(duration),
    }
    return df.withColumns(
        {
            name: when(is_point_dose, value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )


def recode_categories(
    df: DataFrame,
    col: Column | str,
    mapping: Mapping[str, str],
    default: str | None,
    output_col: str = "category",
) -> DataFrame:
    """Recode labels using ``mapping``, falling back to ``default`` for unmapped labels."""
    if not mapping:
        return df.withColumn(output_col, lit(default).cast("string"))
    lookup_map = create_map(*(lit(text) for entry in mapping.items() for text in entry))
    return df.withColumn(
        output_col, coalesce(try_element_at(lookup_map, col), lit(default))
    )

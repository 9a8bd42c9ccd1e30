"""Patient features for modelling, with missing values imputed from typical defaults."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Train/test split date: models train on earlier data and are tested on the rest.
TEST_FROM = date(2024, 10, 1)

_DEFAULT_WEIGHT_KG = 80.0
_PLAUSIBLE_WEIGHT_KG = (20, 300)
_DEFAULT_AGE_YEARS = 65


def body_weight() -> Column:
    """Return ``weight_kg``, or the default weight if it is null or implausible."""
    weight = col("weight_kg")
    return when(weight.between(*_PLAUSIBLE_WEIGHT_KG), weight).otherwise(
        _DEFAULT_WEIGHT_KG
    )


def age() -> Column:
    return coalesce("age_years", lit(_DEFAULT_AGE_YEARS)).cast("double")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")

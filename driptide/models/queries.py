"""Entry points that run each model with default settings, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from driptide.models import daily_mix, effect, policy, prediction, trajectories
from driptide.sources.tables import read_table, read_tables


def mortality_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's mortality risk from first-day intake."""
    tables = read_tables(
        spark, data_dir, "inputevents", "icustays", "admissions", "patients"
    )
    return prediction.mortality_risk(*tables)


def next_day_intake_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day's intake from the preceding days."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return prediction.next_day_intake_forecast(*tables)


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of unlabelled fluid rows."""
    return prediction.missing_category_model(read_table(spark, data_dir, "inputevents"))


def intake_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group intake trajectories over the first two days into four clusters."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return trajectories.intake_trajectory_clusters(*tables)


def intake_mix_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the daily fluid mix."""
    return daily_mix.intake_mix_components(read_table(spark, data_dir, "inputevents"))


def unusual_intake_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient day by its distance from the mean fluid mix."""
    return daily_mix.unusual_intake_days(read_table(spark, data_dir, "inputevents"))


def early_volume_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mortality risk under generous and restrictive early fluid strategies."""
    table_names = [
        "inputevents",
        "chartevents",
        "icustays",
        "admissions",
        "patients",
        "d_items",
    ]
    tables = read_tables(spark, data_dir, *table_names)
    return effect.early_volume_effect(*tables)


def fluid_dosing_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a fluid volume for each four-hour step of each stay."""
    table_names = [
        "inputevents",
        "outputevents",
        "chartevents",
        "icustays",
        "admissions",
        "d_items",
    ]
    tables = read_tables(spark, data_dir, *table_names)
    return policy.fluid_dosing_policy(*tables)

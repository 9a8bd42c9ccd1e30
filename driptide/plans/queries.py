"""Entry points that run each batch analysis on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from driptide.plans import (
    audits,
    balance,
    bedside,
    cohorts,
    corrections,
    derived,
    orders,
    patterns,
    reports,
    summaries,
    timelines,
    volumes,
)
from driptide.sources.catalog import create_scratch_namespace, write_table
from driptide.sources.tables import read_table, read_tables


def prepared_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doses used to build the rate timeline."""
    return derived.prepared_doses(read_table(spark, data_dir, "inputevents"))


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net rate changes per series, timestamp and category."""
    return derived.rate_changes(read_table(spark, data_dir, "inputevents"))


def amounts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates and amounts in long format, one row per segment and category."""
    return derived.amounts_long(
        derived.fluid_rates(read_table(spark, data_dir, "inputevents"))
    )


def compact_rate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate timeline, merging adjacent segments with equal rates."""
    return timelines.compact_rate_segments(read_table(spark, data_dir, "inputevents"))


def rates_in_converted_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate timeline with rates converted to ml/hour."""
    return timelines.rates_in_converted_units(
        read_table(spark, data_dir, "inputevents")
    )


def drug_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dose rate timeline per stay and infused drug."""
    tables = read_tables(spark, data_dir, "inputevents", "d_items")
    return timelines.drug_rate_timeline(*tables)


def care_unit_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of flow rate, active infusions and patients on fluids per care unit."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return timelines.care_unit_rate_timeline(*tables)


def net_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of intake, output and net rates per stay."""
    tables = read_tables(spark, data_dir, "inputevents", "outputevents")
    return timelines.net_rate_timeline(*tables)


def hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample intake to a regular hourly grid."""
    return volumes.hourly_intake(read_table(spark, data_dir, "inputevents"))


def icu_day_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative intake, with days counted from arrival."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return volumes.icu_day_intake(*tables)


def stay_intake_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's volume per category and its share of the admission total."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return volumes.stay_intake_totals(*tables)


def first_day_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intake over the first 24 hours of each stay."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return volumes.first_day_intake(*tables)


def peak_24h_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 24-hour window with the highest intake for each stay."""
    return volumes.peak_24h_intake(read_table(spark, data_dir, "inputevents"))


def time_to_resuscitation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's time to reach 30 ml/kg of resuscitation fluid."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return volumes.time_to_resuscitation_volume(*tables)


def daily_ingredient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily water, sodium, energy and protein intake per stay."""
    tables = read_tables(spark, data_dir, "inputevents", "d_items")
    return volumes.daily_ingredient_load(*tables)


def intake_by_care_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume by category and administering care unit."""
    tables = read_tables(spark, data_dir, "inputevents", "transfers")
    return reports.intake_by_care_unit(*tables)


def intake_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by care unit, admission type and category, with subtotals."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays", "admissions")
    return reports.intake_rollup(*tables)


def top_items_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by volume per month and category."""
    tables = read_tables(spark, data_dir, "inputevents", "d_items")
    return reports.top_items_by_volume(*tables)


def intake_around_vasopressor_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly intake before and after the first vasopressor."""
    tables = read_tables(spark, data_dir, "inputevents", "d_items")
    return reports.intake_around_vasopressor_start(*tables)


def mortality_by_intake_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospital mortality by quartile of first-day intake."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays", "admissions")
    return reports.mortality_by_intake_quartile(*tables)


def stay_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted statistics of each stay's total rate."""
    return patterns.stay_rate_profile(read_table(spark, data_dir, "inputevents"))


def bolus_spread_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of peak rates to the assumed bolus duration."""
    return patterns.bolus_spread_sensitivity(read_table(spark, data_dir, "inputevents"))


def intake_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in fluid intake of at least four hours."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return patterns.intake_gaps(*tables)


def category_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous therapy episodes per stay and category."""
    return patterns.category_episodes(read_table(spark, data_dir, "inputevents"))


def high_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of at least two hours at 500 ml/hour or above."""
    return patterns.high_rate_episodes(read_table(spark, data_dir, "inputevents"))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap duration for each pair of categories."""
    return patterns.category_overlap(read_table(spark, data_dir, "inputevents"))


def daily_net_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intake minus output per stay and day."""
    tables = read_tables(spark, data_dir, "inputevents", "outputevents")
    return balance.daily_net_volume(*tables)


def overload_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak net fluid gain and when the gain reached 10% of body weight."""
    tables = read_tables(spark, data_dir, "inputevents", "outputevents", "icustays")
    return balance.overload_onset(*tables)


def time_to_negative_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each stay first had a negative fluid balance on two consecutive days."""
    tables = read_tables(spark, data_dir, "inputevents", "outputevents")
    return balance.time_to_negative_balance(*tables)


def low_urine_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of at least six hours with urine output below 0.5 ml/kg/hour."""
    tables = read_tables(spark, data_dir, "outputevents", "icustays", "d_items")
    return balance.low_urine_episodes(*tables)


def hourly_stay_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each stay's hourly balance, readings, vasopressor use and care unit."""
    names = (
        "inputevents",
        "outputevents",
        "chartevents",
        "icustays",
        "transfers",
        "d_items",
    )
    table = f"{create_scratch_namespace(spark)}.hourly_stay_panel"
    write_table(cohorts.hourly_stay_panel(*read_tables(spark, data_dir, *names)), table)
    return spark.read.table(table)


def survival_by_net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death and discharge curves by positive or negative two-day fluid balance."""
    tables = read_tables(
        spark, data_dir, "inputevents", "outputevents", "icustays", "admissions"
    )
    return cohorts.survival_by_net_balance(*tables)


def rate_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the fluid rates as of each bedside reading."""
    tables = read_tables(spark, data_dir, "inputevents", "chartevents")
    return bedside.rate_at_reading(*tables)


def intake_before_lactate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume administered before each lactate result."""
    tables = read_tables(spark, data_dir, "inputevents", "chartevents", "d_items")
    return bedside.intake_before_lactate(*tables)


def bolus_pressure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pressure before and after each intravenous bolus."""
    tables = read_tables(spark, data_dir, "inputevents", "chartevents", "d_items")
    return bedside.bolus_pressure_response(*tables)


def titration_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each infusion order to its predecessor."""
    return orders.titration_steps(read_table(spark, data_dir, "inputevents"))


def infusion_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked orders into infusion chains."""
    return orders.infusion_chains(read_table(spark, data_dir, "inputevents"))


def carrier_fluid_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carrier fluid volume administered with each drug."""
    tables = read_tables(spark, data_dir, "inputevents", "d_items")
    return orders.carrier_fluid_by_drug(*tables)


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of items that are frequently started on the same day."""
    return orders.frequent_item_sets(read_table(spark, data_dir, "inputevents"))


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input rows the derived tables use and why the rest are excluded."""
    return audits.exclusion_funnel(read_table(spark, data_dir, "inputevents"))


def label_and_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelt labels and rate units that are summed as ml/hour without conversion."""
    return audits.label_and_unit_audit(read_table(spark, data_dir, "inputevents"))


def double_charting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overlapping administrations of the same item within a stay."""
    return audits.double_charting_audit(read_table(spark, data_dir, "inputevents"))


def stay_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that charted rows are consistent with the stay they reference."""
    tables = read_tables(
        spark, data_dir, "inputevents", "outputevents", "chartevents", "icustays"
    )
    return audits.stay_link_audit(*tables)


def intake_known_at_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily intake recorded as of midnight with its final value."""
    return audits.intake_known_at_midnight(read_table(spark, data_dir, "inputevents"))


def clipped_rate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a plausible rate range per item and unit."""
    return audits.clipped_rate_limits(read_table(spark, data_dir, "inputevents"))


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each series' derived volume with its recorded amounts."""
    events = read_table(spark, data_dir, "inputevents")
    return audits.volume_reconciliation(events, derived.fluid_amounts(events))


def derived_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-length, null-start, negative and idle segments per series."""
    events = read_table(spark, data_dir, "inputevents")
    return audits.derived_table_checks(derived.fluid_rates(events))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily figures that pending corrections would change."""
    tables = read_tables(spark, data_dir, "inputevents", "input_corrections")
    return corrections.correction_impact(*tables)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-weighted percentiles of each category's rate."""
    return summaries.approx_rate_quantiles(read_table(spark, data_dir, "inputevents"))


def approx_daily_intake_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of daily intake per care unit and day of stay."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return summaries.approx_daily_intake_bands(*tables)


def approx_heavy_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stays that account for an implausible share of all rows."""
    return summaries.approx_heavy_stays(read_table(spark, data_dir, "inputevents"))


def approx_similar_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stay, find five stays of other patients with similar first-day intake."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return summaries.approx_similar_stays(*tables)


def chart_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of stays per care unit for manual review."""
    tables = read_tables(spark, data_dir, "inputevents", "icustays")
    return summaries.chart_review_sample(*tables)


def approx_exposed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per item, by month and overall, from stored monthly sketches."""
    events = read_table(spark, data_dir, "inputevents")
    table = f"{create_scratch_namespace(spark)}.monthly_exposure"
    write_table(summaries.monthly_exposure_sketches(events), table)
    return summaries.approx_exposed_patients(spark.read.table(table))

"""Supervised models, trained on historical data and applied to every row."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    element_at,
    exp,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    ln,
    log1p,
    row_number,
    struct,
    when,
)

from driptide.functions.clock import (
    DAY,
    HOUR,
    minutes_between,
    to_date,
    to_minute_index,
)
from driptide.functions.columns import sum_columns, apply_expr_template, sql_literal
from driptide.functions.numeric import is_finite
from driptide.models.features import TEST_FROM, age, body_weight, start_of_day
from driptide.models.regression import fit_logistic_regression, fit_ridge_regression
from driptide.operators.joins import lookup_join
from driptide.operators.prepare import keep_unit
from driptide.plans.derived import with_category
from driptide.plans.records import split_doses_by_day, delivered_volume
from driptide.plans.volumes import with_first_day_volumes
from driptide.spec import CATEGORIES, DEFAULT_SPEC
from driptide.workspace import checkpoint, stage_to_parquet

# Larger first-day volumes indicate a charting error or a holding stay and add no risk information.
_MAX_FIRST_DAY_ML = 20_000.0

# Forecasts use the scale ln(offset + ml), so errors are relative except near zero.
_FORECAST_OFFSET_ML = 250.0
_MAX_FORECAST_ML = 1e12

# Grouping keys for category counts, from coarsest to finest. Each level is smoothed using the
# previous level's estimate as a prior with a weight of _PRIOR_ROWS rows.
_CONTEXTS = (
    ("description", "rate_band"),
    ("itemid",),
    ("itemid", "description"),
    ("itemid", "description", "rate_band", "rateuom"),
    ("itemid", "description", "rate_band", "rateuom", "duration_band", "amount_band"),
)
_PRIOR_ROWS = 2


def mortality_risk(
    events: DataFrame,
    stays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict each stay's in-hospital mortality risk from first-day intake, weight and age."""
    cohort = stays.select("stay_id", "subject_id", "hadm_id", "intime", "weight_kg")
    cohort = lookup_join(
        cohort, admissions.select("hadm_id", "hospital_expire_flag"), "hadm_id", "left"
    )
    cohort = lookup_join(
        cohort, patients.select("subject_id", "age_years"), "subject_id", "left"
    )
    volume_columns = [*CATEGORIES, "total_ml"]
    clipped_sqrt_template = f"sqrt(least(greatest({{0}}, 0), {_MAX_FIRST_DAY_ML}))"
    features_df = checkpoint(
        with_first_day_volumes(events, stays)
        .select("stay_id", *apply_expr_template(clipped_sqrt_template, volume_columns))
        .join(cohort, "stay_id")
        .select(
            "stay_id",
            (col("intime") >= start_of_day(test_from)).alias("is_test"),
            col("hospital_expire_flag").alias("died"),
            body_weight().alias("weight"),
            age().alias("age"),
            *volume_columns,
        )
    )
    train_df = features_df.filter("NOT is_test AND died IN (0, 1)")
    risk = fit_logistic_regression(
        train_df, ["weight", "age", *volume_columns], "died", penalty=0.02
    )
    return features_df.select("stay_id", "is_test", "died", risk.alias("risk"))


def next_day_intake_forecast(
    events: DataFrame, stays: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Forecast each day's intake as of the preceding midnight, alongside the actual intake.

    Falls back to the previous day's volume if there is not enough training data.
    """
    day_end = f"(day + 1) * {DAY}"
    evening_minutes = (
        f"greatest(end_min - greatest(start_min, {day_end} - {6 * HOUR}), 0)"
    )
    daily_intake = (
        split_doses_by_day(events)
        .groupBy("stay_id", "day")
        .agg(
            F.sum(delivered_volume()).alias("ml"),
            expr(f"sum(rate * {evening_minutes}) / {6 * HOUR} AS evening_rate"),
            expr(f"sum(if(end_min = {day_end}, rate, 0)) AS closing_rate"),
            expr(f"max({day_end} - start_min) AS minutes_on_fluids"),
        )
    )
    # Features are computed as of the end of each day; only the target comes from the next day.
    stay_window = Window.partitionBy("stay_id").orderBy("day")
    days_in_unit = (expr(day_end) - to_minute_index("intime")) / DAY
    features = {
        "last_day": _to_log_scale(col("ml")),
        "usual_day": _to_log_scale(avg("ml").over(stay_window)),
        "evening": _to_log_scale(col("evening_rate") * 24),
        "closing": _to_log_scale(col("closing_rate") * 24),
        "coverage": ln("minutes_on_fluids"),
        "is_first_day": (row_number().over(stay_window) == 1).cast("double"),
        "stay_length": log1p(greatest(days_in_unit, lit(0.0))),
        "weight": ln(body_weight()),
    }
    features_df = checkpoint(
        daily_intake.join(stays, "stay_id", "left")
        .select(
            "stay_id",
            to_date(col("day") + 1).alias("chart_date"),
            col("ml").alias("previous_ml"),
            lead("ml").over(stay_window).alias("actual_ml"),
            (lead("day").over(stay_window) - col("day")).alias("days_ahead"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("days_ahead = 1")
        .withColumn("is_test", col("chart_date") >= test_from)
    )
    train_df = features_df.filter("NOT is_test").withColumn(
        "target", _to_log_scale(col("actual_ml"))
    )
    log_forecast = fit_ridge_regression(
        train_df, list(features), "target", penalty=0.001
    )
    forecast = (
        col("previous_ml")
        if log_forecast is None
        else exp(log_forecast) - _FORECAST_OFFSET_ML
    )
    return features_df.select(
        "stay_id",
        "chart_date",
        "is_test",
        "previous_ml",
        "actual_ml",
        _clip_to_forecast_range(forecast).alias("predicted_ml"),
    )


def _clip_to_forecast_range(ml: Column) -> Column:
    return least(greatest(ml, lit(0.0)), lit(_MAX_FORECAST_ML))


def _to_log_scale(ml: Column) -> Column:
    return ln(_clip_to_forecast_range(ml) + _FORECAST_OFFSET_ML)


def missing_category_model(events: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Predict the category of unlabelled fluid rows and held-out test rows.

    The same carrier fluid appears in several categories, but with different rates and durations.
    The model counts categories per cell (a combination of bucketed features) and backs off to
    coarser groupings for sparse cells. Training is a single aggregation.
    """
    is_labelled = isnotnull("ordercategoryname")
    is_before_split = coalesce(col("starttime") < start_of_day(test_from), lit(False))
    cell_key = struct(
        "itemid",
        col("ordercategorydescription").alias("description"),
        "rateuom",
        _log_bucketize(col("rate")).alias("rate_band"),
        _log_bucketize(col("amount")).alias("amount_band"),
        _log_bucketize(minutes_between("starttime", "endtime")).alias("duration_band"),
    )
    features_df = (
        keep_unit(events, "amountuom", DEFAULT_SPEC.amount_unit)
        .filter(~col("ordercategoryname").eqNullSafe(DEFAULT_SPEC.excluded_label))
        .transform(with_category)
        .select(
            "stay_id",
            "orderid",
            "itemid",
            "starttime",
            when(is_labelled, col("category")).alias("actual_category"),
            (is_labelled & is_before_split).alias("is_training"),
            cell_key.alias("cell"),
        )
    )
    predictions = stage_to_parquet(_predict_categories(features_df))
    return lookup_join(features_df.filter("NOT is_training"), predictions, "cell").drop(
        "cell", "is_training"
    )


def _log_bucketize(value: Column) -> Column:
    """Assign log-scale buckets (ratio about 1.6); null for null, negative or non-finite values."""
    return when(is_finite(value) & (value >= 0), floor(2 * log1p(value)))


def _predict_categories(features_df: DataFrame) -> DataFrame:
    """Return ``predicted_category`` for every ``cell``, including those unseen in training."""
    cells = checkpoint(
        features_df.groupBy("cell").agg(
            *(
                expr(
                    f"count_if(is_training AND actual_category = {sql_literal(c)}) AS {c}"
                )
                for c in CATEGORIES
            )
        )
    )
    prior_counts = cells.agg(
        *apply_expr_template("coalesce(sum({0}), 0) + 1", CATEGORIES)
    ).first()
    cells = cells.withColumn(
        "shares", lit([count / sum(prior_counts) for count in prior_counts])
    )
    smoothing_lambda = (
        f"(n, share) -> (n + {_PRIOR_ROWS} * share) / (n_rows + {_PRIOR_ROWS})"
    )
    # These windows run over cells, whose cardinality depends on the buckets, not the row count.
    for group_keys in _CONTEXTS:
        window = Window.partitionBy(*(f"cell.{name}" for name in group_keys))
        cells = cells.withColumns(
            {
                "counts": array(*(F.sum(c).over(window) for c in CATEGORIES)),
                "n_rows": F.sum(sum_columns(CATEGORIES)).over(window),
            }
        ).withColumn("shares", expr(f"zip_with(counts, shares, {smoothing_lambda})"))
    argmax_position = expr("int(array_position(shares, array_max(shares)))")
    return cells.select(
        "cell",
        element_at(lit(list(CATEGORIES)), argmax_position).alias("predicted_category"),
    )

"""Iterative outlier removal on a logarithmic scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln

from driptide.functions.numeric import TOLERANCE
from driptide.operators.joins import lookup_join, union_by_name
from driptide.workspace import checkpoint, stage_to_parquet


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, n_sigma: float
) -> DataFrame:
    """Remove outliers per group by sigma clipping in log space, repeating until convergence.

    Values must be positive, keys non-null and ``n_sigma`` at least 1. Returns the keys,
    ``n_rows``, ``n_kept``, ``n_passes`` (the passes that removed a value), and the minimum
    (``low``), maximum (``high``) and geometric mean (``typical``) of the retained values.

    The input is scanned once and aggregated to counts per distinct value. The retained values
    always form a range, so the state between passes is one row per group. Converged groups are
    excluded from later passes.
    """
    if n_sigma < 1:
        raise ValueError("fewer than one deviation could discard a whole group")

    def is_inlier(column: str) -> Column:
        return F.abs(ln(column) - col("mean")) <= col("deviation") * n_sigma + TOLERANCE

    counts = checkpoint(
        df.groupBy(*keys, col(value_col).alias("value")).agg(count("*").alias("n"))
    )
    state = _weighted_moments(counts.withColumn("mean", lit(0.0)), keys)
    state = stage_to_parquet(state.withColumn("n_rows", col("n_kept")))
    is_converged = is_inlier("low") & is_inlier("high")
    results = []
    while True:
        results.append(
            state.filter(is_converged).withColumn("n_passes", lit(len(results)))
        )
        unconverged = state.filter(~is_converged)
        if unconverged.isEmpty():
            break
        retained_counts = lookup_join(counts, unconverged, keys).filter(
            "value BETWEEN low AND high"
        )
        state = stage_to_parquet(
            _weighted_moments(
                retained_counts.filter(is_inlier("value")), [*keys, "n_rows"]
            )
        )
    return union_by_name(*results).select(
        *keys,
        "n_rows",
        "n_kept",
        "n_passes",
        "low",
        "high",
        exp("mean").alias("typical"),
    )


def _weighted_moments(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute weighted moments about the previous pass's ``mean``, for numerical stability."""
    first_moment, second_moment = (
        f"sum(n * pow(ln(value) - mean, {power})) / sum(n)" for power in (1, 2)
    )
    return counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr(
            f"sqrt(greatest({second_moment} - pow({first_moment}, 2), 0)) AS deviation"
        ),
        expr(f"max(mean) + {first_moment} AS mean"),
    )

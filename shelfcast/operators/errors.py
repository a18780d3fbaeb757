"""Error analysis for any DataFrame with `actual`, `predicted` and `residual` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import bin_index, mae, rmse
from shelfcast.operators.distributions import (
    HISTOGRAM_BINS,
    estimate_density,
    column_stats_to_df,
    compute_column_stats,
    compute_histogram,
)
from shelfcast.operators.reshape import SHOP_AND_BRAND, stack_groups
from shelfcast.runtime import run_concurrently

# Prevents floating-point noise in predictions from affecting bin assignment.
_BIN_TOLERANCE = 1e-9


def with_residual(predictions: DataFrame, label_col: str) -> DataFrame:
    """Add `actual` and `residual`, which is positive where the forecast was too low."""
    actual = F.col(label_col)
    return predictions.withColumns(
        {"actual": actual, "residual": actual - F.col("predicted")}
    )


def compute_error_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    rivals: Mapping[str, Column | float] | None = None,
) -> DataFrame:
    """Compute the row count, means, bias, RMSE and MAE per group, ignoring unlabelled rows.

    `rivals` holds baseline predictions for the same rows. Each adds its RMSE as `<name>_rmse`.
    """
    residual = F.col("residual")
    return (
        scored.filter(F.isnotnull("actual"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.avg("actual").alias("mean_actual"),
            F.avg("predicted").alias("mean_predicted"),
            F.avg(residual).alias("mean_error"),
            rmse(residual).alias("rmse"),
            mae(residual).alias("mae"),
            *(
                rmse(F.col("actual") - prediction).alias(f"{name}_rmse")
                for name, prediction in (rivals or {}).items()
            ),
        )
    )


def compute_errors_by_group(
    scored: DataFrame,
    groups: Mapping[str, str] = SHOP_AND_BRAND,
    rivals: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute error metrics for several groupings in one pass, by `group_kind` and `group_id`."""
    stacked = stack_groups(scored, groups, keep=["actual", "predicted", "residual"])
    return compute_error_metrics(stacked, ["group_kind", "group_id"], rivals)


def error_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count residuals in equal-width bins."""
    return compute_histogram(scored, ["residual"], bins, _BIN_TOLERANCE).drop(
        "column_name"
    )


def compute_error_distribution(
    scored: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return each residual bin's count and the estimated density at its midpoint.

    The result is empty with fewer than two distinct residuals. `scored` is scanned several times.
    """
    histogram, density = run_concurrently(
        scored.sparkSession,
        lambda: error_histogram(scored, bins),
        lambda: estimate_density(scored, ["residual"], bins, centred=True),
    )
    midpoints = density.withColumnsRenamed({"point_no": "bin_no", "x": "bin_mid"})
    return midpoints.join(histogram, "bin_no").select(
        "bin_no", "bin_mid", "n", "density"
    )


def compute_error_profile(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute the residual mean and stddev per non-empty bin of `predicted` and of `actual`."""
    axes = ["predicted", "actual"]
    labelled = scored.filter(F.isnotnull("actual"))
    ranges = column_stats_to_df(
        scored.sparkSession, compute_column_stats(labelled, axes)
    )
    bin_no = bin_index(
        F.col("value"), F.col("low"), F.col("high"), bins, _BIN_TOLERANCE
    )
    return (
        labelled.unpivot("residual", axes, "column_name", "value")
        .join(F.broadcast(ranges), "column_name")
        .groupBy(F.col("column_name").alias("axis"), bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean_value"),
            F.avg("residual").alias("mean_error"),
            F.stddev_samp("residual").alias("std_error"),
        )
    )

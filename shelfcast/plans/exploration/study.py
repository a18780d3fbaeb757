"""Exploratory analysis before modelling: trends, distributions, collinearity and a trial model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.importance import predictor_importance
from shelfcast.models.settings import QUICK, TreeSettings
from shelfcast.models.validation import ablate, stability_by_fold
from shelfcast.operators.correlation import (
    STRONG_CORRELATION,
    correlation_matrix,
    find_correlated_pairs,
)
from shelfcast.operators.distributions import estimate_density, compute_histogram
from shelfcast.operators.errors import (
    error_histogram,
    compute_error_metrics,
    compute_error_profile,
    compute_errors_by_group,
)
from shelfcast.operators.features import derive_features
from shelfcast.operators.outliers import build_fence_report
from shelfcast.operators.profiling import numeric_columns
from shelfcast.operators.quantiles import compute_box_stats
from shelfcast.operators.reshape import stack_tables
from shelfcast.operators.splits import (
    ExpandingFolds,
    filter_split,
    last_period,
    split_ranges,
)
from shelfcast.operators.totals import STATISTICS, sum_units_by
from shelfcast.plans.cleaning.clean_table import clean_stage
from shelfcast.plans.training.inputs import (
    DAILY_MODEL,
    DAILY_MODEL_WITH_STATISTICS,
    ROW_ORDER,
    with_statistics_of,
)
from shelfcast.runtime import (
    batching_by_rows,
    checkpoint_df,
    freeing_shuffles,
    resolve_output_path,
    run_concurrently,
    sized_for_sorting,
    create_local_df,
)
from shelfcast.schemas import MEASURES, PERIOD, UNITS
from shelfcast.sources import folders
from shelfcast.sources.stages import write_reports, write_stage

_N_FOLDS = 5
# Tables included in the summary, each mapped to its (identifier columns, metric columns).
_FINDINGS = {
    "monthly_units": ([PERIOD], ["units"]),
    "units_by_calendar_month": (["sale_month"], ["q1", "q2", "q3", "n_outliers"]),
    "measure_boxes": (["column_name"], ["n", "q1", "q2", "q3", "n_outliers"]),
    "outlier_fences": (["column_name"], ["fence_low", "fence_high", "n_in", "n_kept"]),
    "strong_correlations": (["col_a", "col_b"], ["r"]),
    "split_ranges": (["split"], ["n_rows", "first_period", "last_period", "n_overlap"]),
    "holdout_errors": (["split"], ["n", "rmse", "mae", "mean_error", "baseline_rmse"]),
    "statistics_trial": (["variant"], ["val_rmse"]),
    "predictor_importance": (["feature"], ["gain_share"]),
    "stability": (["fold"], ["train_rmse", "val_rmse", "gap", "is_stable"]),
}


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all candidate features and the label."""
    derived = derive_features(clean_stage(spark, data_dir))
    with sized_for_sorting(spark, derived.n_sales), batching_by_rows(spark):
        return checkpoint_df(_compute_correlations(derived.rows))


def high_correlation_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = STRONG_CORRELATION,
    absolute: bool = False,
) -> DataFrame:
    """Find highly correlated pairs of candidate features, so that one of each can be dropped."""
    return find_correlated_pairs(
        feature_correlation_matrix(spark, data_dir), threshold, absolute
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Profile the clean sales, holding out the latest month to evaluate a trial model.

    Writes all tables to `exploration`. Returns the key findings in long format, with columns
    `section` (the source table), `subject`, `metric` and `value`.
    """
    report_dir = resolve_output_path(spark, output_dir, "exploration")
    clean = clean_stage(spark, data_dir)
    latest = last_period(clean) or 0
    sales_reports, feature_reports = run_concurrently(
        spark,
        lambda: _write_sales_reports(clean.filter(F.col(PERIOD) < latest), report_dir),
        lambda: _write_feature_reports(clean, latest, report_dir, settings),
    )
    tables = sales_reports | feature_reports
    findings = {
        name: _unpivot_findings(tables[name], *cols) for name, cols in _FINDINGS.items()
    }
    return stack_tables("section", findings)


def _write_sales_reports(sales: DataFrame, report_dir: str) -> dict[str, DataFrame]:
    return write_reports(
        sales.sparkSession,
        report_dir,
        monthly_units=lambda: sum_units_by(sales, [PERIOD]),
        brand_monthly_units=lambda: sum_units_by(sales, ["brand_id", PERIOD]),
        shop_monthly_units=lambda: sum_units_by(sales, ["shop_id", PERIOD]),
        units_by_calendar_month=lambda: compute_box_stats(
            sales, [UNITS], by=["sale_month"]
        ),
        measure_histograms=lambda: compute_histogram(sales, MEASURES),
        measure_densities=lambda: estimate_density(sales, MEASURES),
        measure_boxes=lambda: compute_box_stats(sales, MEASURES),
    )


def _write_feature_reports(
    clean: DataFrame, latest: int, report_dir: str, settings: TreeSettings
) -> dict[str, DataFrame]:
    spark = clean.sparkSession
    with freeing_shuffles(spark):
        derived = derive_features(
            clean, "table", latest - 1, latest, fences_before=latest
        )
        features = write_stage(
            derived.rows, folders.join(report_dir, "candidate_features")
        )
    labelled_df = features.filter(F.isnotnull(UNITS))
    is_before_test = F.col(PERIOD) < latest

    def compute_stability() -> DataFrame:
        folds = ExpandingFolds.of(
            filter_split(labelled_df, "train"), ROW_ORDER, _N_FOLDS
        ).folds
        return stability_by_fold(spark, folds, DAILY_MODEL, settings)

    def write_diagnostics() -> dict[str, DataFrame]:
        return write_reports(
            spark,
            report_dir,
            stability=compute_stability,
            outlier_fences=lambda: build_fence_report(
                derived.combinations, derived.fences, "n"
            ),
            strong_correlations=lambda: find_correlated_pairs(
                _compute_correlations(features.filter(is_before_test))
            ),
            split_ranges=lambda: split_ranges(features),
        )

    diagnostics, model_reports = run_concurrently(
        spark, write_diagnostics, lambda: _try_model(labelled_df, report_dir, settings)
    )
    return diagnostics | model_reports


def _try_model(
    labelled_df: DataFrame, report_dir: str, settings: TreeSettings
) -> dict[str, DataFrame]:
    """Report a base model's errors and test whether shop and brand statistics reduce them."""
    spark = labelled_df.sparkSession
    [enriched_df] = with_statistics_of(filter_split(labelled_df, "train"), labelled_df)
    train_df = filter_split(enriched_df, "train")
    val_df = filter_split(enriched_df, "val")
    excluded_features = {"plain": STATISTICS, "with_statistics": ()}
    variants = ablate(
        train_df, val_df, DAILY_MODEL_WITH_STATISTICS, excluded_features, settings
    )
    val_errors = [(name, val_metrics.rmse) for name, _, val_metrics in variants]

    base_model = variants[0].model
    scored_df = base_model.score(labelled_df.filter(F.col("split") != "train")).select(
        "row_pos", "split", "shop_id", "brand_id", "actual", "predicted", "residual"
    )
    holdout_df = write_stage(scored_df, folders.join(report_dir, "scored_holdout"))
    test_df = filter_split(holdout_df, "test")
    return write_reports(
        spark,
        report_dir,
        holdout_errors=lambda: compute_error_metrics(
            holdout_df, ["split"], {"baseline": base_model.mean_label}
        ),
        statistics_trial=lambda: create_local_df(
            spark, val_errors, "variant string, val_rmse double"
        ),
        predictor_importance=lambda: predictor_importance(spark, base_model),
        test_error_histogram=lambda: error_histogram(test_df),
        test_error_profile=lambda: compute_error_profile(test_df),
        test_errors_by_group=lambda: compute_errors_by_group(test_df),
    )


def _compute_correlations(features: DataFrame) -> DataFrame:
    return correlation_matrix(
        features, numeric_columns(features.drop("row_pos", "row_id"))
    )


def _unpivot_findings(
    table: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    values = [F.col(name).cast("double").alias(name) for name in metrics]
    return table.unpivot(
        F.concat_ws(" ~ ", *id_cols).alias("subject"), values, "metric", "value"
    )

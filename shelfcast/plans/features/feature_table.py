"""Build and load the feature table used to train the daily models."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.operators.features import (
    HistorySpec,
    MeanScope,
    derive_features,
    history_columns,
)
from shelfcast.operators.outliers import build_fence_report
from shelfcast.operators.splits import TEST_PERIOD, VAL_PERIOD
from shelfcast.plans.cleaning.clean_table import clean_stage, passing_clean_stage
from shelfcast.runtime import (
    batching_by_rows,
    freeing_shuffles,
    in_scratch,
    on_local_disks,
    resolve_output_path,
    run_concurrently,
    sized_for_sorting,
)
from shelfcast.schemas import (
    DOUBLE,
    FEATURE_TABLE,
    PERIOD,
    build_schema,
    get_column_types,
)
from shelfcast.sources import folders
from shelfcast.sources.stages import (
    MismatchedStageError,
    IncompleteStageError,
    read_stage,
    without_sorting,
    write_stage,
)

FEATURE_STAGE = "features"

_STAGE_NAMES = {"table": FEATURE_STAGE, "item": "features_by_item"}
_PARAMETERS_FILE = "_parameters.json"
# The feature table derives its calendar columns from the sale date instead.
_BOOKED_CALENDAR_COLUMNS = ("sale_year", "sale_month", "sale_week")


def feature_schema(history_spec: HistorySpec) -> StructType:
    """Return the feature table schema with the given lags and means replacing the defaults."""
    columns = list(get_column_types(FEATURE_TABLE).items())
    default_cols = history_columns(FEATURE_TABLE.names)
    start = FEATURE_TABLE.names.index(default_cols[0])
    columns[start : start + len(default_cols)] = [
        (name, DOUBLE) for name in history_spec.names
    ]
    return build_schema(**dict(columns))


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    val_period: int = VAL_PERIOD,
    test_period: int = TEST_PERIOD,
    mean_scope: MeanScope = "table",
    fences_before: int | None = None,
    lags: Sequence[int] = HistorySpec.lags,
    windows: Sequence[int] = HistorySpec.windows,
) -> DataFrame:
    """Derive features from the clean stage, trim outliers and write all splits to `features`.

    The table is partitioned by period and saved with its build parameters; the daily models train
    on all of its `lags` and `windows`. With `mean_scope='item'` it is named `features_by_item`.
    `<name>_report` lists the outlier fences and the number of rows that reach and pass each one.
    """
    clean = clean_stage(spark, data_dir)
    history_spec = HistorySpec(lags, windows)
    derived = derive_features(
        clean, mean_scope, val_period, test_period, fences_before, history_spec
    )
    path = resolve_output_path(spark, output_dir, _STAGE_NAMES[mean_scope])
    report_input, weight_col = (
        (derived.combinations, "n") if fences_before is None else (clean, None)
    )
    features = derived.rows.select(*feature_schema(history_spec).names)

    def write_features() -> DataFrame:
        with sized_for_sorting(spark, derived.n_sales), batching_by_rows(spark):
            return write_stage(features, path, [PERIOD])

    with without_sorting(spark), freeing_shuffles(spark):
        stored_df, _ = run_concurrently(
            spark,
            write_features,
            lambda: write_stage(
                build_fence_report(report_input, derived.fences, weight_col),
                f"{path}_report",
            ),
        )
    parameters = {
        "val_period": val_period,
        "test_period": test_period,
        "mean_scope": mean_scope,
        "fences_before": fences_before,
        "lags": list(lags),
        "windows": list(windows),
    }
    folders.publish_json(spark, folders.join(path, _PARAMETERS_FILE), parameters)
    return stored_df


def build_feature_table_by_item(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    val_period: int = VAL_PERIOD,
    test_period: int = TEST_PERIOD,
) -> DataFrame:
    """Write a feature table with both the lags and the rolling mean computed per item.

    To train on it, pass the `features_by_item` directory itself as a job's `data_dir`.
    """
    return build_feature_table(
        spark, data_dir, output_dir, val_period, test_period, "item"
    )


def feature_stage(
    spark: SparkSession,
    data_dir: str,
    test_period: int | None = None,
    until: ExitStack | None = None,
) -> DataFrame:
    """Read the feature stage at or under `data_dir`, or build it in scratch storage if missing.

    A stage found under `data_dir` must use the table-wide rolling mean. If `test_period` is given,
    a stored stage must match it and use the preceding period for validation.

    Jobs that scan the table only a few times can pass an ExitStack as `until`. A large table is
    then cached on executor disks until the stack closes, instead of written to scratch storage.
    """
    periods = {}
    if test_period is not None:
        periods = {"val_period": test_period - 1, "test_period": test_period}
    if folders.exists(spark, folders.join(data_dir, _PARAMETERS_FILE)):
        return _read_feature_stage(spark, data_dir, periods)
    if folders.exists(spark, stage_path := folders.join(data_dir, FEATURE_STAGE)):
        return _read_feature_stage(spark, stage_path, periods | {"mean_scope": "table"})

    def cache_on_disk(rows: DataFrame) -> DataFrame:
        return until.enter_context(on_local_disks(rows))

    with passing_clean_stage(spark, data_dir, _BOOKED_CALENDAR_COLUMNS) as clean:
        materialize = (
            cache_on_disk
            if until is not None and clean.is_cached
            else _materialize_by_period
        )
        derived = derive_features(clean, store=materialize, **periods)
    return derived.rows.select(*FEATURE_TABLE.names)


def _materialize_by_period(rows: DataFrame) -> DataFrame:
    with without_sorting(rows.sparkSession), freeing_shuffles(rows.sparkSession):
        return in_scratch(rows, partition_by=[PERIOD])


def _read_feature_stage(
    spark: SparkSession, path: str, expected: dict[str, int | str]
) -> DataFrame:
    if not folders.exists(spark, folders.join(path, _PARAMETERS_FILE)):
        raise IncompleteStageError(f"No finished feature table at {path}")
    actual = folders.read_json(spark, folders.join(path, _PARAMETERS_FILE))
    if mismatches := {
        name: actual[name] for name in expected if actual[name] != expected[name]
    }:
        raise MismatchedStageError(
            f"{path} was built with {mismatches}, but the job needs {expected}"
        )
    return read_stage(
        spark, path, feature_schema(HistorySpec(actual["lags"], actual["windows"]))
    )

"""Training pipeline that stages intermediate data as CSV so other tools can read it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.settings import QUICK, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.errors import compute_error_metrics, with_residual
from shelfcast.operators.features import HistorySpec, derive_features
from shelfcast.operators.splits import filter_split
from shelfcast.plans.cleaning.clean_table import load_or_build_clean_csv
from shelfcast.plans.features.feature_table import feature_schema
from shelfcast.plans.training.inputs import (
    DAILY_MODEL_WITH_STATISTICS,
    for_history_of,
    with_statistics_of,
)
from shelfcast.runtime import in_scratch, resolve_output_dir
from shelfcast.schemas import DELIVERY_ORDER, SHOP_ITEM_KEY, PERIOD, STOCK_DAYS, UNITS
from shelfcast.sources import folders
from shelfcast.sources.csv_tables import read_csv_stage, write_csv
from shelfcast.sources.stages import write_stage

_SHOWN = (
    *("row_pos", *DELIVERY_ORDER, "split", PERIOD, *SHOP_ITEM_KEY, UNITS, STOCK_DAYS),
    *("item_category", "day_of_week", "log_item_price"),
)


def train_from_csv_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = (1, 2, 7),
    windows: Sequence[int] = (3, 7),
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Build features from `clean_csv` with the given lags and windows, then train and score.

    Features are written to `features_csv` and read back for training. Writes per-row predictions
    (null if there are no training rows) to `csv_model/scored_rows` and per-split error metrics to
    `csv_model/split_errors`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    history = HistorySpec(lags, windows)
    # Materialize each CSV so it is parsed once; later steps repeatedly scan a few columns.
    clean = in_scratch(load_or_build_clean_csv(spark, data_dir))
    derived = derive_features(clean, history=history, ids=DELIVERY_ORDER).rows
    other_cols = (
        name
        for name in feature_schema(history).names
        if name not in ("row_pos", "row_id")
    )
    export_df = derived.select("row_pos", *DELIVERY_ORDER, *other_cols)
    features_path = folders.join(output_path, "features_csv")
    write_csv(export_df, features_path)
    features = in_scratch(read_csv_stage(spark, features_path, export_df.schema))

    labels = filter_split(features, "train").filter(F.isnotnull(UNITS))
    train, enriched = with_statistics_of(labels, labels, features)
    model = TreeModel.fit(
        train, for_history_of(enriched, DAILY_MODEL_WITH_STATISTICS), settings, labels
    )
    predicted = F.when(F.lit(model.n_rows > 0), F.col("predicted")).alias("predicted")
    scored = model.predict(enriched).select(*_SHOWN, *history.names, predicted)
    staged_scores = write_stage(
        scored, folders.join(output_path, "csv_model", "scored_rows")
    )
    errors = compute_error_metrics(
        with_residual(staged_scores, UNITS), ["split"], {"baseline": model.mean_label}
    )
    write_stage(errors, folders.join(output_path, "csv_model", "split_errors"))
    return staged_scores

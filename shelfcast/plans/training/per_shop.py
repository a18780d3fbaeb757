"""Compare per-shop models with a single chain-wide model."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import rmse
from shelfcast.models.ridge import fit_ridge_by_group, ridge_prediction
from shelfcast.models.settings import QUICK, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.features import history_columns
from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.splits import SPLITS, filter_split
from shelfcast.plans.training.inputs import ROW_ORDER, for_history_of, labelled_features
from shelfcast.runtime import resolve_output_path, run_concurrently
from shelfcast.schemas import STOCK_DAYS, UNITS
from shelfcast.sources import folders
from shelfcast.sources.stages import write_stage

_AMOUNTS = ("promo", "spec_promo", "size_disc", "discamount", "item_price", STOCK_DAYS)
_FRIDAY = 4


def shop_model_terms(df: DataFrame) -> dict[str, Column]:
    """Build the linear model's terms: log-scaled numeric features and calendar features."""
    month_angle = F.col("sale_month") * (2 * math.pi / 12)
    numeric_cols = (*_AMOUNTS, *history_columns(df.columns))
    terms = {
        name: F.signum(name) * F.log1p(F.abs(F.col(name).cast("double")))
        for name in numeric_cols
    }
    terms |= {
        "friday": F.col("day_of_week") == _FRIDAY,
        "weekend": F.col("day_of_week") > _FRIDAY,
        "december": F.col("sale_month") == 12,
        "season_sine": F.sin(month_angle),
        "season_cosine": F.cos(month_angle),
    }
    return {
        name: F.coalesce(term.cast("double"), F.lit(0.0))
        for name, term in terms.items()
    }


def train_shop_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
    penalty: float = 10.0,
) -> DataFrame:
    """Fit a ridge regression per shop and select it if it beats the chain model on validation.

    `baseline_rmse` uses the shop's training mean as the prediction, and `test_rmse` uses the
    selected model. Writes `chain_model`, `own_models` (one row of weights per shop) and `choice`
    (the returned table) to `shop_models`.
    """
    output_path = resolve_output_path(spark, output_dir, "shop_models")
    df = labelled_features(spark, data_dir).filter(F.isnotnull("shop_id"))
    train = filter_split(df, "train")
    terms = shop_model_terms(df)

    def fit_chain_model() -> TreeModel:
        model = TreeModel.fit(train, for_history_of(df), settings)
        model.save(spark, folders.join(output_path, "chain_model"))
        return model

    def fit_shop_models() -> Lookup:
        weights = fit_ridge_by_group(train, "shop_id", terms, UNITS, penalty)
        return Lookup.stored(
            write_stage(weights, folders.join(output_path, "own_models")), ["shop_id"]
        )

    def compute_shop_stats() -> Lookup:
        split_counts = (
            F.count_if(F.col("split") == name).alias(f"n_{name}") for name in SPLITS
        )
        train_mean = F.avg(F.when(F.col("split") == "train", F.col(UNITS))).alias(
            "shop_mean"
        )
        return Lookup.computed(
            df.groupBy("shop_id").agg(*split_counts, train_mean), ["shop_id"]
        )

    def compute_rmse(split: str, prediction_col: str) -> Column:
        return rmse(
            F.when(F.col("split") == split, F.col(UNITS) - F.col(prediction_col))
        )

    chain_model, shop_weights, shop_stats = run_concurrently(
        spark, fit_chain_model, fit_shop_models, compute_shop_stats
    )
    holdout = chain_model.predict(df.filter(F.col("split") != "train"))
    predictions = {
        "by_chain": F.when(F.lit(chain_model.n_rows > 0), F.col("predicted")),
        "by_own": ridge_prediction(terms),
    }
    errors = (
        attach(holdout, shop_weights, shop_stats, spread_by=ROW_ORDER)
        .withColumns(predictions)
        .groupBy("shop_id")
        .agg(
            compute_rmse("val", "by_chain").alias("chain_rmse"),
            compute_rmse("val", "by_own").alias("own_rmse"),
            compute_rmse("val", "shop_mean").alias("baseline_rmse"),
            compute_rmse("test", "by_chain").alias("chain_test"),
            compute_rmse("test", "by_own").alias("own_test"),
        )
    )
    use_shop_model = (F.col("own_rmse") < F.col("chain_rmse")).eqNullSafe(True)
    model_selection = shop_stats.rows.join(errors, "shop_id", "left").select(
        *(
            "shop_id",
            "n_train",
            "n_val",
            "n_test",
            "chain_rmse",
            "own_rmse",
            "baseline_rmse",
        ),
        use_shop_model.alias("uses_own"),
        F.when(use_shop_model, F.col("own_test"))
        .otherwise(F.col("chain_test"))
        .alias("test_rmse"),
    )
    return write_stage(model_selection, folders.join(output_path, "choice"))

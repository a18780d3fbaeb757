"""Train and save a model for repeated batch scoring, using only raw sales columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.settings import QUICK, ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.splits import VAL_PERIOD
from shelfcast.runtime import resolve_output_dir, resolve_output_path
from shelfcast.schemas import PERIOD, UNITS
from shelfcast.sources import folders
from shelfcast.sources.stages import write_stage
from shelfcast.sources.tables import read_sales

SALE_MODEL_NAME = "sale_model"
SALE_MODEL = ModelSpec(
    label=UNITS,
    predictors=(
        "sale_month",
        "shop_id",
        "item_id",
        "brand_id",
        "item_price",
        "discamount",
        "promo",
        "size_disc",
        "spec_promo",
    ),
    ids=("row_id",),
)


def store_sale_model(
    sales: DataFrame, path: str, before_period: int, settings: TreeSettings
) -> None:
    """Fit a model on sales booked before `before_period` and save it to `path`."""
    model = TreeModel.fit(
        sales.filter(F.col(PERIOD) < before_period), SALE_MODEL, settings
    )
    model.save(sales.sparkSession, path)


def score_sales(
    spark: SparkSession, data_dir: str, model_path: str, output_dir: str | None = None
) -> DataFrame:
    """Score all sales with a saved model and write the result to `scored_sales`."""
    scored = TreeModel.load(spark, model_path).score(read_sales(spark, data_dir))
    output_df = scored.select("row_id", PERIOD, "actual", "predicted", "residual")
    return write_stage(
        output_df, resolve_output_path(spark, output_dir, "scored_sales")
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before_period: int = VAL_PERIOD,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Train on months before `before_period`, save as `sale_model`, and score all sales with it."""
    output_path = resolve_output_dir(spark, output_dir)
    model_path = folders.join(output_path, SALE_MODEL_NAME)
    store_sale_model(read_sales(spark, data_dir), model_path, before_period, settings)
    return score_sales(spark, data_dir, model_path, output_path)

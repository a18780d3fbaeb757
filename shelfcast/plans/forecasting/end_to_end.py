"""Resumable end-to-end pipeline from the input tables to the submission file."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.models.settings import QUICK, STANDARD, TreeSettings
from shelfcast.operators.splits import TEST_PERIOD
from shelfcast.plans.cleaning.clean_table import CLEAN_STAGE, build_clean_sales
from shelfcast.plans.features.feature_table import FEATURE_STAGE, build_feature_table
from shelfcast.plans.forecasting.daily_model import (
    BACKTEST_STAGE,
    backtest_last_month,
    forecast_with_defaults,
)
from shelfcast.plans.forecasting.delivery import FORECAST_STAGE, SUBMISSION
from shelfcast.runtime import map_concurrently, resolve_output_dir
from shelfcast.schemas import UNITS
from shelfcast.sources import folders
from shelfcast.sources.tables import listing_checksum, read_tables

logger = logging.getLogger(__name__)

STAGES = (CLEAN_STAGE, FEATURE_STAGE, BACKTEST_STAGE, FORECAST_STAGE)

_HISTORY = ("shop_sales", "stock_gaps", "item_catalog")
_REQUESTS = ("forecast_requests",)
_UNITS_COLUMN = {CLEAN_STAGE: UNITS, FEATURE_STAGE: UNITS, BACKTEST_STAGE: "actual"}
_MANIFEST_FILE = "_receipt.json"


@dataclass(frozen=True)
class _Stage:
    name: str
    build: Callable[[], DataFrame]
    parameters: dict[str, Any]
    # Outputs written outside the stage's directory, which other jobs may overwrite.
    also_stores: tuple[str, ...] = ()


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    last_stage: str = FORECAST_STAGE,
    test_period: int = TEST_PERIOD,
    settings: TreeSettings = STANDARD,
) -> DataFrame:
    """Run clean, features, backtest and forecast through `last_stage`, skipping up-to-date stages.

    A stage is up to date only if its manifest, written after all of its outputs, matches the
    current input files, parameters and upstream build id. New sales therefore rebuild every
    stage, while new requests or a changed submission file rebuild only the forecast. Returns one
    summary row per stage.
    """
    if last_stage not in STAGES:
        raise ValueError(
            f"The last stage is one of {', '.join(STAGES)}, not {last_stage!r}"
        )
    read_tables(spark, data_dir, (*_HISTORY, *_REQUESTS))
    checksum = partial(listing_checksum, spark, data_dir)
    history_checksum, requests_checksum = map_concurrently(
        spark, checksum, [_HISTORY, _REQUESTS]
    )

    def bind_downstream_job(
        job: Callable[..., DataFrame], **options: Any
    ) -> Callable[[], DataFrame]:
        return partial(job, spark, output_dir, output_dir, **options)

    periods = {"val_period": test_period - 1, "test_period": test_period}
    clean = partial(build_clean_sales, spark, data_dir, output_dir)
    backtest = bind_downstream_job(
        backtest_last_month, test_period=test_period, settings=settings
    )
    forecast = bind_downstream_job(
        forecast_with_defaults, requests_dir=data_dir, settings=settings
    )
    # Stages within a step depend only on the outputs of earlier steps, so they run concurrently.
    steps = [
        [_Stage(CLEAN_STAGE, clean, {"inputs": history_checksum})],
        [
            _Stage(
                FEATURE_STAGE,
                bind_downstream_job(build_feature_table, **periods),
                periods,
            )
        ],
        [
            _Stage(BACKTEST_STAGE, backtest, asdict(settings)),
            _Stage(
                FORECAST_STAGE,
                forecast,
                {"inputs": requests_checksum} | asdict(settings),
                (SUBMISSION,),
            ),
        ],
    ]

    selected_names = STAGES[: STAGES.index(last_stage) + 1]
    summaries, build_ids = [], []
    for step in steps:
        stages = [stage for stage in step if stage.name in selected_names]
        results = map_concurrently(
            spark, partial(_build_or_reuse_stage, spark, output_dir, build_ids), stages
        )
        build_ids = [build_id for build_id, _ in results]
        summaries += [
            _summarize_stage(spark, output_dir, stage.name, reused)
            for stage, (_, reused) in zip(stages, results, strict=True)
        ]
    return reduce(DataFrame.unionByName, summaries)


def run_raw_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Run the pipeline through the feature stage, then resume it to run the model stages."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    run_stages(spark, data_dir, resolved_dir, last_stage=FEATURE_STAGE)
    return run_stages(spark, data_dir, resolved_dir, settings=settings)


def _build_or_reuse_stage(
    spark: SparkSession, output_dir: str, sources: list[str], stage: _Stage
) -> tuple[str, bool]:
    """Build a stage unless it is up to date; return its build id and whether it was reused."""
    manifest_path = folders.join(output_dir, stage.name, _MANIFEST_FILE)
    build_config = {"sources": sources, "parameters": stage.parameters}

    def list_extra_outputs() -> list[dict[str, int]]:
        return [
            folders.list_file_sizes(spark, folders.join(output_dir, name))
            for name in stage.also_stores
        ]

    if folders.exists(spark, manifest_path):
        manifest = folders.read_json(spark, manifest_path)
        if (
            manifest["recipe"] == build_config
            and manifest.get("other_files") == list_extra_outputs()
        ):
            logger.info("Stage %s is finished and is reused", stage.name)
            return manifest["build"], True
    logger.info("Building stage %s", stage.name)
    stage.build()
    build_id = uuid.uuid4().hex
    manifest = {
        "recipe": build_config,
        "build": build_id,
        "other_files": list_extra_outputs(),
    }
    folders.publish_json(spark, manifest_path, manifest)
    return build_id, False


def _summarize_stage(
    spark: SparkSession, output_dir: str, stage: str, reused: bool
) -> DataFrame:
    total_units = total(_UNITS_COLUMN[stage]) if stage in _UNITS_COLUMN else F.lit(None)
    read_schema = (
        f"shop_id bigint, item_id bigint, {_UNITS_COLUMN.get(stage, UNITS)} double"
    )
    return (
        spark.read.schema(read_schema)
        .parquet(folders.join(output_dir, stage))
        .agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_distinct("shop_id").alias("n_shops"),
            F.count_distinct("item_id").alias("n_items"),
            total_units.cast("double").alias("units"),
            F.lit(reused).alias("reused"),
        )
    )

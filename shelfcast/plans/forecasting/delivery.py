"""Validate and write the output of model-based forecast jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.quality import compare_counts_by_key
from shelfcast.sources import folders
from shelfcast.sources.csv_tables import write_submission
from shelfcast.sources.stages import write_stage

FORECAST_STAGE = "forecast"
SUBMISSION = "submission"


def deliver_forecast(
    forecasts: DataFrame,
    requests: DataFrame,
    output_dir: str,
    single_file: bool = False,
) -> DataFrame:
    """Write the forecast stage, then the submission if every request has exactly one forecast."""
    stored_df = write_stage(forecasts, folders.join(output_dir, FORECAST_STAGE))
    non_null_df = stored_df.filter(F.isnotnull("item_cnt_month"))
    counts = compare_counts_by_key(
        {"asked": requests, "answered": non_null_df}, "request_id"
    )
    n_invalid = counts.filter((F.col("asked") != 1) | (F.col("answered") != 1)).count()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} request ids do not have exactly one request and one forecast"
        )
    write_submission(stored_df, folders.join(output_dir, SUBMISSION), single_file)
    return stored_df

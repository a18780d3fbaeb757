"""Test per-shop models and models trained from staged CSV files."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.models.ridge import fit_ridge_by_group
from shelfcast.models.trees import TreeModel
from shelfcast.plans.cleaning.clean_table import build_clean_sales_from_files
from shelfcast.plans.training.from_files import train_from_csv_stage
from shelfcast.plans.training.per_shop import train_shop_models
from shelfcast.sources.csv_tables import write_csv
from shelfcast.sources.tables import SchemaError
from tests.comparing import approx_rmse, collect_sorted_rows
from tests.made_up import make_sale, write_tables


def test_ridge_matches_closed_form_per_group(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS g", "sin(id) AS x", "id % 2 * 3 * sin(id) + id / 9 AS y"
    )
    pdf = df.toPandas()
    models_df = fit_ridge_by_group(df, "g", {"x": F.col("x")}, "y", 2.0)
    for group, intercept, weight in models_df.collect():
        x, y = (pdf[pdf.g == group][name] for name in "xy")
        expected = ((x - x.mean()) * y).sum() / (((x - x.mean()) ** 2).sum() + 2)
        assert (intercept, weight) == pytest.approx(
            (y.mean() - expected * x.mean(), expected)
        )


def test_per_shop_models_outperform_shop_mean_baseline(
    spark, stages_dir, features, tmp_path
):
    shops_pdf = (
        train_shop_models(spark, stages_dir, str(tmp_path))
        .toPandas()
        .set_index("shop_id")
    )
    split_sizes = pd.crosstab(features.shop_id, features.split).loc[shops_pdf.index]
    assert (
        shops_pdf[["n_test", "n_train", "n_val"]].to_numpy() == split_sizes.to_numpy()
    ).all()
    assert list(shops_pdf.uses_own) == list(shops_pdf.own_rmse < shops_pdf.chain_rmse)
    scored_pdf = shops_pdf.dropna(subset="own_rmse")
    assert (
        scored_pdf.n_val * (scored_pdf.baseline_rmse**2 - scored_pdf.own_rmse**2)
    ).sum() > 0

    shop_id = scored_pdf[~scored_pdf.uses_own].n_test.idxmax()
    units = features[features.shop_id == shop_id].groupby("split").item_cnt_day
    assert shops_pdf.baseline_rmse[shop_id] == approx_rmse(
        units.get_group("val") - units.mean()["train"]
    )
    chain_model = TreeModel.load(spark, str(tmp_path / "shop_models" / "chain_model"))
    test_df = spark.read.parquet(f"{stages_dir}/features").where(
        f"split = 'test' AND shop_id = {shop_id}"
    )
    assert shops_pdf.test_rmse[shop_id] == pytest.approx(
        chain_model.evaluate(test_df).rmse
    )


def test_shop_without_training_rows_has_null_metrics(spark, tmp_path):
    data_dir = write_tables(tmp_path, shop_sales=[make_sale(1, date_block_num=24)])
    assert collect_sorted_rows(train_shop_models(spark, data_dir)) == [
        (1, 0, 1, 0, None, None, None, False, None)
    ]


def test_csv_stage_features_match_pandas_reference(spark, medium_dir, tmp_path):
    clean_pdf = build_clean_sales_from_files(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    sort_columns = ["sale_date", "file_id", "row_no", *clean_pdf.columns[-3:]]
    clean_pdf = clean_pdf.sort_values(sort_columns, ignore_index=True)
    expected = {
        f"lag_{k}": clean_pdf.groupby("item_id").item_cnt_day.shift(k)
        for k in (1, 2, 7)
    }
    expected |= {
        f"rolling_mean_{w}": expected["lag_1"].rolling(w).mean().ffill() for w in (3, 7)
    }
    for column in ("item_price", "discamount", "promo_time"):
        q1, q3 = clean_pdf[column].quantile([0.25, 0.75])
        clean_pdf = clean_pdf[
            clean_pdf[column].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        ]

    actual = (
        train_from_csv_stage(spark, str(tmp_path), str(tmp_path))
        .orderBy("row_pos")
        .toPandas()
    )
    assert list(actual.row_pos) == list(clean_pdf[clean_pdf.date_block_num <= 25].index)
    assert list(actual.row_no) == list(clean_pdf.row_no[actual.row_pos])
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values.fillna(0)[actual.row_pos], atol=1e-9
        )
    train_pdf = actual[actual.split == "train"].dropna(subset="item_cnt_day")
    metrics = (
        pd.read_parquet(tmp_path / "csv_model" / "split_errors")
        .set_index("split")
        .loc["train"]
    )
    assert (
        metrics.baseline_rmse
        > metrics.rmse
        == approx_rmse(train_pdf.item_cnt_day - train_pdf.predicted)
    )
    assert (
        actual.predicted.notna().all()
        and (tmp_path / "features_csv" / "_SUCCESS").exists()
    )


def test_csv_stage_allows_empty_input_but_rejects_missing_columns(
    spark, empty_dir, tmp_path
):
    write_csv(spark.range(1).toDF("file_id"), str(tmp_path / "clean_csv"))
    with pytest.raises(SchemaError, match="row_no"):
        train_from_csv_stage(spark, str(tmp_path))
    assert train_from_csv_stage(spark, empty_dir).isEmpty()

"""Tests that models fitted on overlapping subsets share data passes and match separate fits."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models import binning
from shelfcast.models.settings import ModelSpec, TreeSettings
from shelfcast.models.trees import TreeModel
from shelfcast.operators.lookups import Lookup
from shelfcast.plans.forecasting.monthly_model import build_training_panel
from shelfcast.plans.forecasting.ranges import forecast_with_ranges
from shelfcast.runtime import BROADCAST_BYTES, MLLIB_ROWS, create_local_df
from shelfcast.sources.tables import read_sales
from tests.made_up import make_sale, write_tables

SMALL_TREE_SETTINGS = TreeSettings(
    max_trees=2, max_depth=2, learning_rate=0.5, max_bins=32
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return enough rows to trigger sampling, with some negative or null IDs and `crowd` skewed."""
    return spark.range(0, 40_000, 1, 3).selectExpr(
        "id",
        "int(id DIV 4000) AS month",
        "nullif(id % 4000 - 70, 5) AS item",
        "if(id % 10 < 7, 0, id) AS crowd",
        "sin(id) AS x",
        "if(id % 11 = 0, null, 2 * sin(id) + id / 9000 + cos(3 * id)) AS y",
    )


def test_subset_models_match_separate_mllib_fits(rows, configure):
    spec = ModelSpec("y", ("x", "month"), ("month", "item"))
    conditions = F.lit(True), F.expr("nullif(month, 2) < 6")
    mllib_models = [
        TreeModel.fit(rows.filter(condition), spec, SMALL_TREE_SETTINGS)
        for condition in conditions
    ]
    configure(MLLIB_ROWS.key, "0")
    for actual, expected in zip(
        TreeModel.fit_subsets(rows, spec, SMALL_TREE_SETTINGS, *conditions),
        mllib_models,
    ):
        assert actual.n_rows == expected.n_rows and actual.mean_label == pytest.approx(
            expected.mean_label
        )
        predictions = (
            model.predict(rows).toArrow().sort_by("id")["predicted"]
            for model in (actual, expected)
        )
        np.testing.assert_allclose(*predictions, atol=1e-9)


def test_skewed_id_does_not_change_sample(rows):
    partitioned_ids = (
        rows.repartition(8, "crowd").sortWithinPartitions("crowd").select("crowd")
    )
    [expected] = binning.compute_split_thresholds(
        rows, [F.col("x")], partitioned_ids, 40_000, SMALL_TREE_SETTINGS
    )
    sort_key = binning.composite_sort_key(["crowd"], [(0, 39_999)])
    all_rows = binning.Subset(F.lit(True), 40_000, 8)
    [[actual]] = binning.compute_subset_thresholds(
        rows, [F.col("x")], ["crowd"], sort_key, [all_rows], SMALL_TREE_SETTINGS
    )
    assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize(
    "ends", [("a", "b"), (None, None), (0.0, 1.0), (-(2**62), 2**62)]
)
def test_composite_sort_key_requires_bounded_integer_ids(ends):
    assert binning.composite_sort_key(["id"], [ends]) is None


def test_prediction_interval_models_share_one_pass(
    spark, awkward_dir, configure, monkeypatch
):
    dataframe_cls, calls = type(spark.range(1)), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, *args):
        calls.append(df.columns)
        return original_map_in_arrow(df, *args)

    configure(MLLIB_ROWS.key, "0")
    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    forecast_with_ranges(spark, awkward_dir, settings=SMALL_TREE_SETTINGS)
    assert sum("units" in columns for columns in calls) == 1


def test_large_catalogue_is_joined_to_panel_once(spark, tmp_path, configure):
    sales = [make_sale(n, date(2020, 1 + n % 2, 1), item_id=n) for n in (1, 2)]
    catalogue = create_local_df(
        spark, [(1, 5, 6)], "item_id long, brand_id long, item_category_id long"
    )
    configure(BROADCAST_BYTES.key, "0")
    sales = read_sales(spark, write_tables(tmp_path, shop_sales=sales))
    panel = build_training_panel(sales, Lookup.stored(catalogue, ["item_id"]))
    assert "Join" not in panel._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(panel.select(*catalogue.columns).collect()) == [
        (1, 5, 6),
        (2, 0, -1),
        (2, 0, -1),
    ]

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.splits import (
    ExpandingFolds,
    filter_split,
    training_size,
    with_random_split,
    with_tail_split,
)
from shelfcast.plans.splits.holdouts import expanding_folds, split_random
from shelfcast.sources.tables import read_sales
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import make_sale, write_tables


def ids(df):
    return sorted(row.id for row in df.collect())


def test_holdout_size_rounds_up():
    assert [training_size(n) for n in (0, 1, 5, 11, 15, 35)] == [0, 0, 4, 8, 12, 28]
    assert training_size(100, 0.07) == 93
    with pytest.raises(ValueError, match="between 0 and 1"):
        training_size(10, 20)


@pytest.mark.parametrize(
    ("n_rows", "share", "held_out"),
    [
        (11, 0.2, [8, 9, 10]),
        (1, 0.2, [0]),
        (0, 0.2, []),
        (3, 0.0, []),
        (2, 1.0, [0, 1]),
    ],
)
def test_tail_split(spark, n_rows, share, held_out):
    assert (
        ids(filter_split(with_tail_split(spark.range(n_rows), ["id"], share), "test"))
        == held_out
    )


def test_folds_train_only_on_earlier_rows(spark):
    folds = ExpandingFolds.of(spark.range(10), ["id"], 3).folds
    assert [ids(fold.val) for fold in folds] == [[4, 5], [6, 7], [8, 9]]
    assert [ids(fold.train) for fold in folds] == [list(range(n)) for n in (4, 6, 8)]
    assert [(fold.n_train, fold.n_val) for fold in folds] == [(4, 2), (6, 2), (8, 2)]


@pytest.mark.parametrize("day", [date(2019, 5, 6), None])
def test_fold_boundaries_when_one_date_spans_multiple_folds(spark, tmp_path, day):
    data_dir = write_tables(
        tmp_path, shop_sales=[make_sale(n, sale_date=day) for n in range(60)]
    )
    boundaries_df = expanding_folds(spark, data_dir).select(
        "fold", "split", "first_row_id", "last_row_id"
    )
    assert collect_sorted_rows(filter_split(boundaries_df, "train")) == [
        (n, "train", 0, 10 * n + 9) for n in range(5)
    ]


def test_too_few_rows_produce_no_folds(spark):
    assert ExpandingFolds.of(spark.range(3), ["id"], 3).folds == ()


def test_random_split_has_exact_size_and_is_uniform_across_months(spark, medium_dir):
    split_pdf = split_random(spark, medium_dir).toPandas()
    is_test = split_pdf.split == "test"
    assert (
        len(split_pdf)
        == split_pdf.row_id.nunique()
        == read_sales(spark, medium_dir).count()
    )
    assert is_test.sum() == math.ceil(len(split_pdf) / 5)
    for _, month_mask in is_test.groupby(split_pdf.date_block_num):
        assert abs(month_mask.mean() - 0.2) <= 2 / math.sqrt(len(month_mask))


def test_random_split_depends_on_seed_but_not_partitioning(spark, awkward_dir, request):
    sales_df = read_sales(spark, awkward_dir).select("row_id", "date_block_num")
    reference_df = split_random(spark, awkward_dir)
    request.getfixturevalue("as_if_large")
    repartitioned_df = sales_df.repartition(7).sortWithinPartitions(F.desc("row_id"))
    assert_same_rows(with_random_split(repartitioned_df, ["row_id"]), reference_df)
    assert (
        not split_random(spark, awkward_dir, seed=1).exceptAll(reference_df).isEmpty()
    )

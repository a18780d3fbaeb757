"""Partial dependence: the direction and size of each predictor's effect on predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.trees import TreeModel
from shelfcast.operators.quantiles import ValueCounts

# The tail quantiles capture infrequent values, such as the 1 of a rare flag.
_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def typical_values(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return each column's distinct quantile values, or an empty list for an all-null column."""
    n_below, n_all = F.col("n_below"), F.col("n_all")
    quantiles = [F.max(F.when(n_below < n_all * q, F.col("value"))) for q in _QUANTILES]
    ranked_df = ValueCounts.of(df, list(dict.fromkeys(columns))).ranked()
    values_by_column = dict(
        ranked_df.groupBy("column_name").agg(F.array(*quantiles)).collect()
    )
    return {name: sorted(set(values_by_column.get(name, ()))) for name in columns}


def partial_dependence(
    model: TreeModel, df: DataFrame, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the mean prediction over all `n` rows with one `feature` fixed at each grid `value`.

    Each row is scored once per grid value during the scan, and only partial sums are shuffled.
    """
    points = [
        F.struct(F.lit(name), F.lit(float(value)))
        for name in grid
        for value in grid[name]
    ]
    exploded_grid = F.inline(
        F.array(*points).cast("array<struct<feature: string, value: double>>")
    )
    expanded_df = df.select(*model.spec.predictors, exploded_grid).withColumns(
        {
            name: F.when(F.col("feature") == name, F.col("value")).otherwise(
                F.col(name)
            )
            for name in grid
        }
    )
    return (
        model.predict(expanded_df)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"), F.avg("predicted").alias("mean_predicted"))
    )

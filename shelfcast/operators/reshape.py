"""Wide-to-long reshaping, so that one aggregation can cover many columns or groupings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHOP_AND_BRAND = {"shop": "shop_id", "brand": "brand_id"}


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Count rows (`n`) per group, `column_name` and `value` of the numeric columns, including nulls.

    If `weight_col` is given, it is used as each row's frequency weight. Columns are grouped by
    index, which hashes faster than the column name.
    """
    values = F.array(*(F.col(name).cast("double") for name in columns))
    row_weight = F.lit(1) if weight_col is None else F.col(weight_col)
    return (
        df.select(
            *by, row_weight.alias("n"), F.posexplode(values).alias("place", "value")
        )
        .groupBy(*by, "place", "value")
        .agg(F.sum("n").alias("n"))
        .select(
            *by, F.lit(list(columns))[F.col("place")].alias("column_name"), "value", "n"
        )
    )


def stack_groups(
    df: DataFrame, groups: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot group columns into `group_kind` and non-null `group_id`, retaining the `keep` columns."""
    id_cols = [F.col(column).alias(kind) for kind, column in groups.items()]
    stacked_df = df.unpivot(list(keep), id_cols, "group_kind", "group_id")
    return stacked_df.filter(F.col("group_id").isNotNull())


def stack_tables(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending the source table's name as `label_col`."""
    labeled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a `select` expression that explodes each input row into one row per record.

    Record values may be columns or literals.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))

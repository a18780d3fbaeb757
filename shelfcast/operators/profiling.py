"""Column-level profiling statistics, each computed in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from shelfcast.functions.numeric import percent, total
from shelfcast.operators.quantiles import QUARTILES, ValueCounts
from shelfcast.runtime import create_local_df


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def non_numeric_columns(df: DataFrame) -> list[str]:
    """Return the columns that need parsing or encoding before they can be used in a model."""
    return [name for name in df.columns if name not in numeric_columns(df)]


def null_count_exprs(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for `n_rows` and each column's null count, aliased to the column name."""
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in columns)
    return [F.count("*").alias("n_rows"), *null_counts]


def compute_null_rates(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's `n_rows` and the column's `n_null` and `null_pct`."""
    return counts_to_null_rates(df.agg(*null_count_exprs(df.columns)))


def counts_to_null_rates(counts: DataFrame) -> DataFrame:
    """Unpivot one row of `null_count_exprs` results into the `compute_null_rates` format."""
    return counts.unpivot("n_rows", None, "column_name", "n_null").select(
        "column_name",
        "n_rows",
        "n_null",
        percent(F.col("n_null"), F.col("n_rows")).alias("null_pct"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, null rate, mean, sample stddev, min, max and exact quartiles."""
    counts = ValueCounts.of(df, columns).with_quartiles()
    column_names_df = create_local_df(
        df.sparkSession, zip(columns), "column_name string"
    )

    # Centre values on the median before summing, so a large common offset loses no precision.
    offset = F.col("value") - F.col("q2")
    weight = F.col("n")
    n = total(F.when(F.isnotnull("value"), weight))
    mean_offset = F.try_divide(F.sum(weight * offset), n)
    sum_squares = F.sum(weight * offset * offset) - n * mean_offset * mean_offset
    return (
        counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            n.alias("n"),
            percent(F.sum(weight) - n, F.sum(weight)).alias("null_pct"),
            (F.max("q2") + mean_offset).alias("mean_value"),
            F.sqrt(F.try_divide(sum_squares, n - 1)).alias("std_value"),
            F.min("value").alias("min_value"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max("value").alias("max_value"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, null rate and exact distinct count, with the table's shape."""
    # Unpivot each value into one of three typed columns; `count_distinct` on every column at once
    # would instead shuffle one row as wide as the table for each value.
    stack_args = ", ".join(
        _typed_value_sql(index, field) for index, field in enumerate(df.schema)
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.schema)}, {stack_args}) AS (place, whole, real, text)"
    )
    is_non_null = F.isnotnull("whole") | F.isnotnull("real") | F.isnotnull("text")
    counts = (
        stacked_df.groupBy(*stacked_df.columns)
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_non_null, F.col("count"))).alias("non_null"),
            F.count_if(is_non_null).alias("n_distinct"),
        )
    )
    schema_df = create_local_df(
        df.sparkSession,
        [
            (index, name, data_type, name in numeric_columns(df))
            for index, (name, data_type) in enumerate(df.dtypes)
        ],
        "place int, column_name string, data_type string, is_numeric boolean",
    )
    # Safe to broadcast: the counts have one row per column.
    return (
        schema_df.join(F.broadcast(counts), "place", "left")
        .fillna(0)
        .select(
            "column_name",
            "data_type",
            "is_numeric",
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
            "non_null",
            percent(F.col("n_rows") - F.col("non_null"), F.col("n_rows")).alias(
                "null_pct"
            ),
            "n_distinct",
        )
    )


def _typed_value_sql(index: int, field: StructField) -> str:
    quoted_name = f"`{field.name}`"
    bigint_sql = double_sql = string_sql = "NULL"
    match field.dataType:
        case IntegralType():
            bigint_sql = quoted_name
        case DateType():
            bigint_sql = f"unix_date({quoted_name})"
        case TimestampType():
            bigint_sql = f"unix_micros({quoted_name})"
        case DoubleType() | FloatType():
            double_sql = quoted_name
        case _:
            string_sql = quoted_name
    return f"{index}, bigint({bigint_sql}), double({double_sql}), string({string_sql})"

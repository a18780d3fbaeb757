"""Row-level data quality checks, key audits and deduplication."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import period_of
from shelfcast.functions.numeric import total
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.reshape import explode_records, stack_tables
from shelfcast.operators.slices import has_skewed_key
from shelfcast.schemas import PERIOD, UNITS

_GROUPED_ROWS_PER_TASK = 300_000


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def with_failed_checks(sales: DataFrame) -> DataFrame:
    """Add `problems`: a comma-separated list of failed checks, or an empty string if all pass.

    A null value counts as missing, and fails none of the other checks.
    """
    checks = {
        "missing_value": any_null(sales.columns),
        "negative_units": F.col(UNITS) < 0,
        "nonpositive_price": F.col("item_price") <= 0,
        "wrong_period": F.col(PERIOD) != period_of(F.col("sale_date")),
    }
    failed_checks = [F.when(condition, name) for name, condition in checks.items()]
    return sales.withColumn("problems", F.concat_ws(",", *failed_checks))


def audit_key_uniqueness(
    df: DataFrame, keys: Sequence[str], ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a one-row summary of null, duplicate and conflicting keys.

    A key is conflicting if its rows differ in any column not listed in `ignore_cols`.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *ignore_cols)]
    conflict_checks = [
        (F.min(name) < F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in value_cols
    ]
    key_stats = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        reduce(or_, conflict_checks, F.lit(False)).alias("conflicts"),
    )
    has_key, n = ~any_null(keys), F.col("n")
    return key_stats.agg(
        total(n).alias("n_rows"),
        total(F.when(~has_key, n)).alias("n_null_key"),
        F.count_if(has_key).alias("n_keys"),
        F.count_if(has_key & (n > 1)).alias("n_repeated"),
        F.count_if(has_key & F.col("conflicts")).alias("n_conflicting"),
        F.coalesce(F.max(F.when(has_key, n)), F.lit(0)).alias("max_rows"),
    )


def deduplicate_with_counts(
    df: DataFrame, dedup_cols: Sequence[str], id_col: str = "row_id"
) -> DataFrame:
    """Deduplicate on `dedup_cols`, returning each group's minimum id and row count `n_copies`.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory for no
    benefit. A large table, which should be materialised, is first repartitioned to bound task size.
    """
    n_rows = df.count()
    if n_rows > _GROUPED_ROWS_PER_TASK:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, math.ceil(n_rows / _GROUPED_ROWS_PER_TASK))
        # Spark normalises floating-point grouping keys, so partitioning by them would add a shuffle.
        keys = [
            name
            for name, dtype in df.select(*dedup_cols).dtypes
            if dtype not in ("float", "double")
        ]
        is_balanced = keys and not has_skewed_key(df, keys, n_rows)
        df = df.repartition(n_partitions, *(keys if is_balanced else [id_col]))
    min_id = F.min(id_col).alias(id_col)
    n_copies = F.count("*").alias("n_copies")
    return (
        df.groupBy(*dedup_cols)
        .agg(min_id, n_copies)
        .select(id_col, *dedup_cols, "n_copies")
    )


def prefilter_by_hash(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return a superset of the rows of `df` that match a `lookup_df` row on all its columns.

    If `lookup_df` is small enough, its row hashes are broadcast to filter `df` during the scan.
    """
    row_hash = F.xxhash64(*lookup_df.columns).alias("_hash")
    hashes = Lookup.stored(lookup_df.select(row_hash), ["_hash"])
    if not hashes.is_small:
        return df
    hashed_df = df.select("*", row_hash)
    return hashed_df.join(F.broadcast(hashes.rows), "_hash", "left_semi").drop("_hash")


def find_new_rows(arrived: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the distinct rows of `arrived` that are not in `seen`, using null-safe equality.

    Avoids shuffling a large history for a small batch; see `prefilter_by_hash`.
    """
    candidates_df = prefilter_by_hash(seen, arrived).select(*arrived.columns)
    combined_df = stack_tables("_side", {"arrived": arrived, "seen": candidates_df})
    is_new = F.every(F.col("_side") == "arrived").alias("_is_new")
    return (
        combined_df.groupBy(*arrived.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def take_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows for each key.

    Spark also applies the limit in every input task, so a hot key shuffles only a few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def compare_counts_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each table's row count for every value of `key` in any table, including null."""
    tagged_dfs = [
        df.select(key, F.lit(index).alias("_side"))
        for index, df in enumerate(tables.values())
    ]
    counts = [
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(key).agg(*counts)


def compute_key_overlap(
    base: DataFrame, other_tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """For each other table, count the distinct non-null keys in `base`, in that table and in both."""
    counts = compare_counts_by_key({"_base": base, **other_tables}, key).filter(
        F.isnotnull(key)
    )
    in_base = F.col("_base") > 0
    records = [
        {
            "other_table": name,
            "n_base": F.count_if(in_base),
            "n_other": F.count_if(F.col(name) > 0),
            "n_common": F.count_if(in_base & (F.col(name) > 0)),
        }
        for name in other_tables
    ]
    return counts.agg(explode_records(records))

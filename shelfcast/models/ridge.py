"""Fit one ridge regression per group, for all groups at once.

A linear model needs only the sums of pairwise products of its terms. These are additive across
tasks, so the fit handles any amount of skew and any number of groups. The products are summed in
NumPy because Spark does not compile an aggregate of a hundred sums into a single loop.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import cluster_by_keys

INTERCEPT = "intercept"


def fit_ridge_by_group(
    df: DataFrame, key: str, terms: Mapping[str, Column], label: str, penalty: float
) -> DataFrame:
    """Return one row per `key` with its `intercept` and a `weight_<name>` for each term.

    Terms must be non-null. `penalty` shrinks the weights, but not the intercept, towards 0, so
    predictions for a small group stay close to its mean.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, not {penalty}")
    names = [INTERCEPT, *map(_weight_column_name, terms)]
    exprs = dict(
        zip([*names, label], [F.lit(1), *terms.values(), F.col(label)], strict=True)
    )
    train_df = df.select(
        key, *(expr.cast("double").alias(name) for name, expr in exprs.items())
    )
    n_coefs = len(names)
    row_idx, col_idx = np.triu_indices(n_coefs + 1)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            starts = np.append(0, runs.run_ends.to_numpy()[:-1])
            columns = [column.fill_null(0).to_numpy() for column in batch.columns[1:]]
            sums = [
                np.add.reduceat(columns[i] * columns[j], starts)
                for i, j in zip(row_idx, col_idx)
            ]
            offsets = len(sums) * np.arange(len(starts) + 1)
            sums_by_run = pa.ListArray.from_arrays(
                offsets, np.column_stack(sums).ravel()
            )
            yield pa.record_batch([runs.values, sums_by_run], [key, "sums"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch["sums"].flatten().to_numpy().reshape(len(batch), len(row_idx))
            moments = np.empty((len(batch), n_coefs + 1, n_coefs + 1))
            moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = sums
            regularized_gram = moments[:, :n_coefs, :n_coefs] + np.diag(
                [0.0] + [penalty] * (n_coefs - 1)
            )
            weights = np.linalg.solve(regularized_gram, moments[:, :n_coefs, n_coefs:])[
                :, :, 0
            ]
            yield pa.record_batch([batch[key], *weights.T], [key, *names])

    key_field = train_df.select(key).schema.toDDL()
    totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(len(row_idx))))
    return (
        cluster_by_keys(train_df, [key])
        .mapInArrow(sum_products, f"{key_field}, sums array<double>")
        .groupBy(key)
        .agg(totals.alias("sums"))
        .mapInArrow(
            solve, ", ".join([key_field, *(f"{name} double" for name in names)])
        )
    )


def ridge_prediction(terms: Mapping[str, Column]) -> Column:
    """Return the prediction for rows joined to their group's model, or null if it has none."""
    return sum(
        (F.col(_weight_column_name(name)) * term for name, term in terms.items()),
        F.col(INTERCEPT),
    )


def _weight_column_name(term: str) -> str:
    return f"weight_{term}"

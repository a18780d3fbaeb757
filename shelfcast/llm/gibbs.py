"""Distributed Gibbs sampler for the Pitman-Yor model, alternating between grid cells and stripes.

Uses Chinese restaurant process terminology: each context is a restaurant, each word that follows
it is a dish, and each occurrence of that word is a customer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, run_offsets
from shelfcast.llm.packing import pack, pack_varints, unpack, unpack_varints
from shelfcast.llm.scratch import stored, workspace
from shelfcast.llm.seating import sample_table_weight, sample_table_counts
from shelfcast.llm.skew import group_round_robin

# Per-word table counts that each cell sends to its context stripe and its dish stripe.
_SUMS = (
    "sums array<struct<stripe: long, as_context: boolean, n_words: long, words: binary, "
    "tables: binary>>"
)
_STRIPES_SCHEMA = "stripe long, words binary, customers binary, lone_as_context binary, lone_as_dish binary"
_PARENT_SEATING_SCHEMA = (
    "stripe long, n_customers long, n_tables long, context_tables binary, parent_customers binary, "
    "parent_tables binary, draws array<struct<cell: long, as_context: boolean, drawn: binary>>"
)
_PARENT, _STRIPE, _CELL = range(3)


@dataclass(frozen=True)
class Prior:
    """Discount and strength hyperparameters for the context restaurants and their parent.

    Higher values give more weight to a restaurant's base distribution.
    """

    discount: float = 0.9
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0

    def __post_init__(self) -> None:
        if not (0 <= self.discount < 1 and 0 <= self.parent_discount < 1):
            raise ValueError("A discount must lie in [0, 1)")
        if min(self.strength, self.parent_strength) <= 0:
            raise ValueError("A strength must be positive")


class Chain(NamedTuple):
    """Samples retained after burn-in.

    `seatings` holds the `tables` counts of non-singleton dishes per `cell` and `sweep`. `stripes`
    holds one row per stripe with its `words` and their `customers`, plus one row per stripe and
    sweep with `context_tables`, `parent_customers` and `parent_tables`. `parent_totals` holds the
    parent restaurant's total customer and table counts per sweep.
    """

    seatings: DataFrame
    stripes: DataFrame
    parent_totals: np.ndarray


def pack_dishes(
    cell: int, contexts: np.ndarray, words: np.ndarray, customers: np.ndarray
) -> pa.Table:
    """Pack a cell's sorted dishes into two rows: multi-customer dishes and singletons (`lone`)."""

    def pack_row(is_singleton: bool) -> pa.Table:
        indices = np.flatnonzero((customers == 1) == is_singleton)
        context_offsets = run_offsets(contexts[indices])
        columns = {
            "n_dishes": np.diff(context_offsets),
            "contexts": contexts[indices[context_offsets[:-1]]],
            "words": words[indices],
            "customers": customers[indices],
        }
        return pa.table(
            {"cell": [cell], "lone": [is_singleton]} | _pack_columns(**columns)
        )

    return pa.concat_tables([pack_row(False), pack_row(True)])


def unpack_dishes(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack `pack_dishes` rows into the context, word and customer count of each dish."""
    contexts = np.repeat(
        unpack_varints(rows["contexts"]), unpack_varints(rows["n_dishes"])
    )
    return contexts, unpack_varints(rows["words"]), unpack_varints(rows["customers"])


def unpack_stripe_words(rows: pa.Table) -> np.ndarray:
    """Decode a stripe's sorted, delta-encoded word IDs."""
    return np.cumsum(unpack_varints(rows["words"]))


def run_chain(
    dishes: DataFrame,
    grid_size: int,
    n_types: int,
    prior: Prior,
    burn_in: int,
    n_samples: int,
    seed: int,
) -> Chain:
    """Run `burn_in + n_samples` Gibbs sweeps, starting from one table per customer.

    Each draw is seeded by its sweep and grid position, so task retries are deterministic.
    """
    with workspace(dishes.sparkSession) as materialize:
        initial_seating = materialize(_initialize_seating(dishes, grid_size))
        stripes = materialize(_build_stripes(initial_seating, grid_size))
        repeated_dishes = materialize(dishes.where(~F.col("lone")))
        seating, n_tables, samples = initial_seating.where(~F.col("lone")), n_types, []
        for sweep in range(burn_in + n_samples + 1):
            rng = np.random.default_rng([seed, sweep, _PARENT])
            weight = sample_table_weight(
                n_tables, prior.parent_discount, prior.parent_strength, rng
            )
            new_table_weight = float(weight) / (n_types + 1)
            parent_seating = materialize(
                _sample_parent_seating(
                    stripes, seating, grid_size, prior, new_table_weight, [seed, sweep]
                )
            )
            [totals] = parent_seating.agg(
                F.sum("n_customers"), F.sum("n_tables")
            ).collect()
            n_customers, n_tables = (total or 0 for total in totals)
            if sweep > burn_in:
                samples.append(
                    (sweep, seating, parent_seating, (n_customers, n_tables))
                )
            if len(samples) < n_samples:
                parent_mass = prior.parent_strength + n_customers
                seating = materialize(
                    _sample_cell_seating(
                        repeated_dishes,
                        parent_seating,
                        grid_size,
                        prior,
                        parent_mass,
                        [seed, sweep],
                    )
                )

        sweeps, seatings, parent_seatings, parent_totals = zip(*samples)

        def union_sweeps(dfs: tuple[DataFrame, ...]) -> DataFrame:
            sweep_dfs = (
                df.withColumn("sweep", F.lit(sweep)) for sweep, df in zip(sweeps, dfs)
            )
            return reduce(DataFrame.union, sweep_dfs)

        parent_samples = union_sweeps(parent_seatings).drop(
            "draws", "n_customers", "n_tables"
        )
        word_counts = stripes.select("stripe", "words", "customers")
        return Chain(
            stored(union_sweeps(seatings).select("cell", "sweep", "tables")),
            stored(word_counts.unionByName(parent_samples, allowMissingColumns=True)),
            np.array(parent_totals),
        )


def _pack_columns(**columns: np.ndarray) -> dict[str, pa.Array]:
    return {name: pack_varints(values) for name, values in columns.items()}


def _to_struct_list(**fields: pa.Array | np.ndarray | list) -> pa.Array:
    """Combine the fields into a length-1 Arrow array holding a list of structs."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)


def _pack_table_sums(
    cell: int,
    grid_size: int,
    contexts: np.ndarray,
    words: np.ndarray,
    tables: np.ndarray,
) -> pa.Array:
    (context_idx, contexts), (word_idx, words) = pd.factorize(contexts), pd.factorize(
        words
    )
    offsets = lengths_to_offsets([len(contexts), len(words)])
    totals = np.concatenate(
        [np.bincount(context_idx, tables), np.bincount(word_idx, tables)]
    )
    return _to_struct_list(
        stripe=list(divmod(cell, grid_size)),
        as_context=[True, False],
        n_words=np.diff(offsets),
        words=pack_varints(np.concatenate([contexts, words]), offsets),
        tables=pack_varints(totals, offsets),
    )


def _initialize_seating(dishes: DataFrame, grid_size: int) -> DataFrame:
    def initialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, cell in enumerate(batch["cell"].to_pylist()):
                row = batch.slice(index, 1)
                sums = _pack_table_sums(cell, grid_size, *unpack_dishes(row))
                yield row.select(["cell", "lone"]).append_column("sums", sums)

    return dishes.mapInArrow(initialize_partition, f"cell long, lone boolean, {_SUMS}")


def _repeat_flag_per_word(sums: pa.Table, flag_col: str) -> np.ndarray:
    return np.repeat(sums[flag_col].to_numpy(), sums["n_words"].to_numpy())


def _build_stripes(initial_seating: DataFrame, grid_size: int) -> DataFrame:
    """Aggregate each stripe's words, frequencies, and singleton counts as context and as dish."""

    def aggregate_stripe(sums: pa.Table) -> pa.Table:
        word_idx, words = pd.factorize(unpack_varints(sums["words"]), sort=True)
        counts = unpack_varints(sums["tables"])
        is_singleton = _repeat_flag_per_word(sums, "lone")
        as_context = _repeat_flag_per_word(sums, "as_context")
        columns = _pack_columns(
            words=np.diff(words, prepend=0),
            customers=np.bincount(word_idx, counts * as_context),
            lone_as_context=np.bincount(word_idx, counts * (is_singleton & as_context)),
            lone_as_dish=np.bincount(word_idx, counts * (is_singleton & ~as_context)),
        )
        return pa.table({"stripe": sums["stripe"][:1]} | columns)

    sums = initial_seating.select("lone", F.inline("sums"))
    return group_round_robin(sums, "stripe", grid_size).applyInArrow(
        aggregate_stripe, _STRIPES_SCHEMA
    )


def _sample_parent_seating(
    stripes: DataFrame,
    seating: DataFrame,
    grid_size: int,
    prior: Prior,
    new_table_weight: float,
    seeds: list[int],
) -> DataFrame:
    def sample_stripe(stripe: pa.Table, sums: pa.Table) -> pa.Table:
        rng = np.random.default_rng([*seeds, _STRIPE, stripe["stripe"][0].as_py()])
        words = unpack_stripe_words(stripe)
        word_idx = pd.Index(words).get_indexer(unpack_varints(sums["words"]))
        tables = unpack_varints(sums["tables"])
        as_context = _repeat_flag_per_word(sums, "as_context")

        def sum_table_counts(singleton_col: str, mask: np.ndarray) -> np.ndarray:
            repeated_counts = np.bincount(word_idx, tables * mask, len(words)).astype(
                np.int64
            )
            return unpack_varints(stripe[singleton_col]) + repeated_counts

        context_tables = sum_table_counts("lone_as_context", as_context)
        customers = sum_table_counts("lone_as_dish", ~as_context)
        parent_tables = sample_table_counts(
            customers, np.full(len(words), new_table_weight), prior.parent_discount, rng
        )
        # Sample the parent distribution from a Dirichlet that matches its predictive mean.
        word_weights = rng.standard_gamma(
            customers - prior.parent_discount * parent_tables + new_table_weight
        )
        context_weights = sample_table_weight(
            context_tables, prior.discount, prior.strength, rng
        )
        weights = np.where(
            as_context, context_weights[word_idx], word_weights[word_idx]
        ).astype(np.float32)
        draws = _to_struct_list(
            cell=sums["cell"].combine_chunks(),
            as_context=sums["as_context"].combine_chunks(),
            drawn=pack(weights, lengths_to_offsets(sums["n_words"].to_numpy())),
        )
        state = _pack_columns(
            context_tables=context_tables,
            parent_customers=customers,
            parent_tables=parent_tables,
        )
        totals = {"n_customers": [customers.sum()], "n_tables": [parent_tables.sum()]}
        return pa.table({"stripe": stripe["stripe"], **totals, **state, "draws": draws})

    sums = seating.select("cell", F.inline("sums"))
    grouped_stripes, grouped_sums = (
        group_round_robin(df, "stripe", grid_size) for df in (stripes, sums)
    )
    return grouped_stripes.cogroup(grouped_sums).applyInArrow(
        sample_stripe, _PARENT_SEATING_SCHEMA
    )


def _sample_cell_seating(
    repeated_dishes: DataFrame,
    parent_seating: DataFrame,
    grid_size: int,
    prior: Prior,
    parent_mass: float,
    seeds: list[int],
) -> DataFrame:
    def sample_cell(dishes: pa.Table, draws: pa.Table) -> pa.Table:
        cell = dishes["cell"][0].as_py()
        contexts, words, customers = unpack_dishes(dishes)

        def lookup_draws(word_ids: np.ndarray, as_context: bool) -> np.ndarray:
            stripe_draws = draws.filter(pc.equal(draws["as_context"], as_context))
            return unpack(stripe_draws["drawn"], np.float32).astype(float)[
                pd.factorize(word_ids)[0]
            ]

        new_table_weights = (
            lookup_draws(contexts, True) * lookup_draws(words, False) / parent_mass
            + np.finfo(float).tiny
        )
        rng = np.random.default_rng([*seeds, _CELL, cell])
        tables = sample_table_counts(customers, new_table_weights, prior.discount, rng)
        sums = _pack_table_sums(cell, grid_size, contexts, words, tables)
        return pa.table({"cell": [cell], "tables": pack_varints(tables), "sums": sums})

    draws = parent_seating.select(F.inline("draws"))
    grouped_dishes, grouped_draws = (
        group_round_robin(df, "cell", grid_size**2) for df in (repeated_dishes, draws)
    )
    return grouped_dishes.cogroup(grouped_draws).applyInArrow(
        sample_cell, f"cell long, tables binary, {_SUMS}"
    )

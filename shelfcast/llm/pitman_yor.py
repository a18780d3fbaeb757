"""A hierarchical Pitman-Yor language model (Teh, 2006), trained by distributed Gibbs sampling.

In Chinese restaurant process terms, each context (the preceding word) is a restaurant whose dishes
are the words that follow it. Each of its tables contributes a customer to a parent restaurant
shared by all contexts. The parent's base distribution is uniform over the vocabulary plus one
unknown word.

Words are hash-partitioned into stripes, and (context, dish) pairs into a square grid of cells, so a
frequent word is spread across a whole row and a whole column. Each Gibbs sweep has two phases:

- Each stripe aggregates its words' table counts from the cells and samples their seating in the
  parent. It then samples each context's new-table weight and each dish's parent probability.
- Conditioned on those samples, all dishes are independent, so each cell resamples its own seating.

A bigram that occurs once always has exactly one table, so it is excluded from the sweeps. Texts are
scored using the predictive probabilities averaged over the final sweeps.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import run_offsets
from shelfcast.llm.blocks import BLOCK_BYTES
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.gibbs import (
    Chain,
    Prior,
    unpack_dishes,
    pack_dishes,
    run_chain,
    unpack_stripe_words,
)
from shelfcast.llm.packing import pack_varints, group_by_destination, unpack_varints
from shelfcast.llm.scratch import stored
from shelfcast.llm.skew import group_round_robin
from shelfcast.llm.token_join import ShardedModel, Tokens, sum_over_tokens
from shelfcast.llm.vocabulary import Vocabulary, build_vocabulary, build_ngram_contexts
from shelfcast.llm.words import HashedWords, hash_words, rebatch_by_bytes
from shelfcast.runtime import ConfigLimit, ensure_parallelism

# Approximate number of training tokens per grid cell.
CELL_TOKENS = ConfigLimit("spark.shelfcast.llm.cellTokens", 2_000_000)
# Number of words shuffled as short codes. The rest are shuffled as hashes and are still counted.
SHORT_CODES = ConfigLimit("spark.shelfcast.llm.shortCodes", 2**20)

# Marks the start of a text when used as a context, and the end when used as a dish.
_BOUNDARY = 0
_TOKENS_PER_STRIPE_WORD = 4
_MIN_CELL_TOKENS = 100_000


def lower_case_words(texts: pa.Array) -> HashedWords:
    return hash_words(pc.ascii_lower(texts))


class _Grid(NamedTuple):
    vocabulary: Vocabulary
    side: int

    def tokens(self, texts: pa.Array) -> Tokens:
        """Return each token's grid cell and its stripe-local context and word codes."""
        hashes, bounds = lower_case_words(texts)
        ranks = self.vocabulary.ranks(hashes)
        codes = np.where(ranks >= 0, ranks + 1, (hashes >> 2).view(np.int64) | 2**62)
        (words, contexts), bounds = build_ngram_contexts(
            codes, bounds, 2, _BOUNDARY, _BOUNDARY
        )
        local_contexts = contexts // self.side
        local_words = words // self.side
        cells = (contexts - local_contexts * self.side) * self.side + (
            words - local_words * self.side
        )
        return Tokens(cells, [local_contexts, local_words], bounds)


@dataclass(frozen=True)
class PitmanYor:
    """A model trained on `n_tokens` tokens (`n_types` distinct), stored in scratch tables."""

    grid: _Grid
    prior: Prior
    dishes: DataFrame
    chain: Chain
    n_tokens: int
    n_types: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        prior: Prior = Prior(),
        burn_in: int = 4,
        samples: int = 3,
        seed: int = 0,
    ) -> "PitmanYor":
        """Train on all of `docs`, retaining the seatings of the `samples` sweeps after `burn_in`.

        Each text is tokenized into ASCII-lowercased words plus an end-of-text token. Duplicate rows
        are counted each time. For a given seed and grid, the model is deterministic and independent
        of row order.
        """
        if burn_in < 0 or samples < 1:
            raise ValueError("At least one sweep must be kept")
        spark = docs.sparkSession
        texts = ensure_parallelism(select_texts(docs), "doc_id")
        vocabulary = build_vocabulary(texts, lower_case_words, SHORT_CODES.of(spark))
        n_texts = select_texts(docs).count()
        n_tokens = vocabulary.n_words + n_texts
        n_types = vocabulary.n_distinct + (n_texts > 0)
        grid = _Grid(vocabulary, _grid_side(n_tokens, n_types, CELL_TOKENS.of(spark)))
        dishes = stored(_count_dishes(texts, grid))
        chain = run_chain(dishes, grid.side, n_types, prior, burn_in, samples, seed)
        return cls(grid, prior, dishes, chain, n_tokens, n_types)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with its log10 probability (`score`) and `perplexity`.

        `base_score` is a baseline from an add-one smoothed unigram model of the same training data.
        `n_known` is how many of the `n_tokens` were seen in training. A null text has only the
        end-of-text token. Rows that share a `doc_id` are scored together. Rows with a null `doc_id`
        are dropped, long texts are not truncated, extra columns may have any name, and empty input
        returns an empty result.
        """
        side = self.grid.side
        prior = self.prior
        parent_totals = self.chain.parent_totals
        n_tokens, n_types = self.n_tokens, self.n_types

        def load_shard(shard: pa.Table) -> Callable[..., list[np.ndarray]]:
            return _build_predictor(shard, prior, parent_totals, n_tokens, n_types)

        other_stripe = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
        replicated_stripes = self.chain.stripes.withColumn("other", other_stripe)
        stripe = F.col("stripe")
        parts = {
            "dishes": self.dishes.withColumnRenamed("cell", "shard"),
            "seating": self.chain.seatings.withColumnRenamed("cell", "shard"),
            "contexts": replicated_stripes.withColumn(
                "shard", stripe * side + F.col("other")
            ).select(
                "shard",
                "sweep",
                "words",
                "customers",
                F.col("context_tables").alias("tables"),
            ),
            "parent": replicated_stripes.withColumn(
                "shard", F.col("other") * side + stripe
            ).select(
                "shard",
                "sweep",
                "words",
                "customers",
                "parent_customers",
                "parent_tables",
            ),
        }
        model_rows = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (df.withColumn("part", F.lit(name)) for name, df in parts.items()),
        )
        metric_types = {"n_known": int, "base_score": float, "score": float}
        model = ShardedModel(
            model_rows, side**2, 2, self.grid.tokens, load_shard, metric_types
        )
        scored_docs = sum_over_tokens(
            ensure_parallelism(select_texts(docs), "doc_id"), model
        )
        mean_log_prob = F.col("score") / F.col("n_tokens")
        return scored_docs.withColumn("perplexity", F.pow(F.lit(10.0), -mean_log_prob))


def _grid_side(n_tokens: int, n_types: int, tokens_per_cell: int) -> int:
    """Return a stripe count that bounds cell and stripe sizes. Small inputs get up to three."""
    side_for_tokens = math.sqrt(n_tokens / tokens_per_cell)
    side_for_vocabulary = n_types * _TOKENS_PER_STRIPE_WORD / tokens_per_cell
    side_for_parallelism = min(3, math.sqrt(n_tokens / _MIN_CELL_TOKENS))
    return math.ceil(max(1, side_for_tokens, side_for_vocabulary, side_for_parallelism))


def _count_dishes(texts: DataFrame, grid: _Grid) -> DataFrame:
    batch_bytes = BLOCK_BYTES.of(texts.sparkSession)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            cells, (contexts, words), _ = grid.tokens(batch["text"])
            row, column = np.divmod(cells, grid.side)
            contexts, words, counts = _aggregate_pair_counts(
                contexts * grid.side + row, words * grid.side + column
            )
            contexts, row = np.divmod(contexts, grid.side)
            words, column = np.divmod(words, grid.side)
            order, cells, bounds = group_by_destination(row * grid.side + column)
            packed = [
                pack_varints(values[order], bounds)
                for values in (contexts, words, counts)
            ]
            yield pa.record_batch(
                [cells, *packed], ["cell", "contexts", "words", "customers"]
            )

    def merge_counts(cell_counts: pa.Table) -> pa.Table:
        columns = (
            unpack_varints(cell_counts[name])
            for name in ("contexts", "words", "customers")
        )
        return pack_dishes(
            cell_counts["cell"][0].as_py(), *_aggregate_pair_counts(*columns)
        )

    binary_fields = "contexts binary, words binary, customers binary"
    partial_counts = texts.select("text").mapInArrow(
        count_bigrams, f"cell long, {binary_fields}"
    )
    schema = f"cell long, lone boolean, n_dishes binary, {binary_fields}"
    return group_round_robin(partial_counts, "cell", grid.side**2).applyInArrow(
        merge_counts, schema
    )


def _aggregate_pair_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (context, word) pairs and the total count of each."""
    pair_keys, contexts = pd.factorize(contexts, sort=True)
    word_idx, words = pd.factorize(words, sort=True)
    pair_keys <<= 32
    pair_keys |= word_idx
    if counts is None:
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
    else:
        order = np.argsort(pair_keys, kind="stable")
        pair_keys = pair_keys[order]
        run_starts = run_offsets(pair_keys)[:-1]
        pair_keys = pair_keys[run_starts]
        counts = np.add.reduceat(counts[order], run_starts)
    return contexts[pair_keys >> 32], words[pair_keys & (2**32 - 1)], counts


def _build_predictor(
    shard: pa.Table,
    prior: Prior,
    parent_totals: np.ndarray,
    n_tokens: int,
    n_types: int,
) -> Callable[..., list[np.ndarray]]:
    """Build the prediction function for one grid cell.

    The function maps context and word codes to an in-vocabulary flag, the baseline log10
    probability and the model's log10 probability.
    """
    n_samples = len(parent_totals)

    def select_part(name: str) -> pa.Table:
        return shard.filter(pc.equal(shard["part"], name)).sort_by("sweep")

    def unpack_counts(
        table: pa.Table, name: str, n_rows: int = n_samples
    ) -> np.ndarray:
        """Unpack counts into one row per sweep, with a trailing zero column for unknown words."""
        values = unpack_varints(table[name])
        return np.pad(values.reshape(n_rows, len(values) // n_rows), ((0, 0), (0, 1)))

    context_stats = select_part("contexts")
    parent_stats = select_part("parent")
    contexts = pd.Index(unpack_stripe_words(context_stats))
    words = pd.Index(unpack_stripe_words(parent_stats))
    normalizers = prior.strength + unpack_counts(context_stats, "customers", 1)[0]
    backoff_weights = prior.strength + prior.discount * unpack_counts(
        context_stats, "tables"
    )
    unigram_counts = unpack_counts(parent_stats, "customers", 1)[0]

    total_customers, total_tables = parent_totals.T[:, :, None]
    uniform_mass = (prior.parent_strength + prior.parent_discount * total_tables) / (
        max(n_types, 1) + 1
    )
    parent_probs = uniform_mass - prior.parent_discount * unpack_counts(
        parent_stats, "parent_tables"
    )
    parent_probs += unpack_counts(parent_stats, "parent_customers")
    parent_probs /= prior.parent_strength + total_customers

    def encode_pairs(context_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        return (context_idx + 1) * (len(words) + 1) + (word_idx + 1)

    dish_contexts, dish_words, customer_counts = unpack_dishes(
        select_part("dishes").sort_by("lone")
    )
    dishes = pd.Index(
        encode_pairs(contexts.get_indexer(dish_contexts), words.get_indexer(dish_words))
    )
    table_counts = np.ones(len(customer_counts))
    sample_means = unpack_counts(select_part("seating"), "tables")[:, :-1].mean(axis=0)
    table_counts[: len(sample_means)] = sample_means
    discounted_counts = np.append(customer_counts - prior.discount * table_counts, 0.0)

    def predict(context_codes: np.ndarray, word_codes: np.ndarray) -> list[np.ndarray]:
        context_idx = contexts.get_indexer(context_codes)
        word_idx = words.get_indexer(word_codes)
        bigram_mass = discounted_counts[
            dishes.get_indexer(encode_pairs(context_idx, word_idx))
        ]
        backoff_mass = (
            backoff_weights[:, context_idx] * parent_probs[:, word_idx]
        ).mean(axis=0)
        count = unigram_counts[word_idx]
        baseline_probs = (count + 1) / (n_tokens + n_types + 1)
        return [
            count > 0,
            np.log10(baseline_probs),
            np.log10((bigram_mass + backoff_mass) / normalizers[context_idx]),
        ]

    return predict

"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained with joins.

Each n-gram is packed into a long with one bit field per word. The last word takes the highest bits
and 0 means no word. Each observed n-gram gets a weight: its contribution to the log probability of
its last word, plus its log backoff weight as a context for the next word. The log probability of a
text is then the sum of the weights of all its n-grams (Heafield, Koehn and Lavie, 2012).
N-grams are sharded by their last two words, so each token is looked up in a single shard.
A size-bounded Bloom filter avoids shuffling most context words that no shard has an n-gram for.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from shelfcast.llm.blocks import BLOCK_BYTES
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.packing import pack, group_by_destination, unpack
from shelfcast.llm.scratch import Materializer, stored, workspace
from shelfcast.llm.skew import salted_join, group_round_robin
from shelfcast.llm.token_join import ShardedModel, Tokens, sum_over_tokens
from shelfcast.llm.vocabulary import Vocabulary, build_vocabulary, build_ngram_contexts
from shelfcast.llm.words import HashedWords, hash_words, rebatch_by_bytes
from shelfcast.runtime import ConfigLimit, ensure_parallelism

# Target number of n-grams per model shard.
NGRAMS_PER_SHARD = ConfigLimit("spark.shelfcast.llm.shardGrams", 200_000)

_START, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4
_MAX_WORD_BITS = 21
_FILTER_BYTES_PER_GRAM = 2
_MOST_FILTER_BYTES = 2**25
# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def numbered_words(texts: pa.Array) -> HashedWords:
    """Hash words as written, giving each consecutive repeat of a word a distinct hash.

    Otherwise a common word repeated fifty times would score as the most probable text.
    """
    hashes, offsets = hash_words(texts)
    repeat_idx = concat_ranges(0, np.diff(run_offsets(hashes, segment_ids(offsets))))
    return HashedWords(hashes + repeat_idx.view(np.uint64) * GOLDEN_RATIO_64, offsets)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for n-gram counts of 1, 2 and 3+."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


class _NgramEncoder(NamedTuple):
    vocabulary: Vocabulary
    order: int
    bits: int

    def tokens(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        hashes, offsets = numbered_words(texts)
        word_ids = self.vocabulary.ranks(hashes) + _FIRST_WORD
        return build_ngram_contexts(word_ids, offsets, self.order, _START, _END)

    def grams(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return sum(
            word_ids << self.shift(1 + lag) for lag, word_ids in enumerate(columns)
        )

    def shift(self, n_words: int) -> int:
        """Return the bit offset of the last `n_words` words."""
        return self.bits * (self.order - n_words)

    def shards(self, ngrams: np.ndarray, n_shards: int) -> np.ndarray:
        return ((mix64(ngrams >> self.shift(2)) >> 32) * n_shards >> 32).view(np.int64)


def _filter_bit_indices(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ((mix64(ngrams) >> 32) * (8 * n_bytes) >> 32).view(np.int64)


@dataclass(frozen=True)
class KneserNey:
    """A trained Kneser-Ney model. Its shards persist until the Spark application ends."""

    coder: _NgramEncoder
    word_weights: Broadcast
    start_weight: float
    shards: DataFrame
    filters: Broadcast
    n_shards: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> "KneserNey":
        """Train on all of `docs`, treating each text as one word sequence with an end token.

        The vocabulary holds the 2 million most frequent words, or 32,000 for order 4. All others
        map to an unknown token, whose probability is split evenly among them and one extra slot
        for unseen words. On empty input, the end and unknown tokens are equally likely.
        """
        if order not in (2, 3, 4):
            raise ValueError("The order must be 2, 3 or 4")
        spark = docs.sparkSession
        texts = select_texts(docs)
        bits = min(_MAX_WORD_BITS, 63 // order)
        vocabulary = build_vocabulary(texts, numbered_words, 2**bits - _FIRST_WORD)
        encoder = _NgramEncoder(vocabulary, order, bits)
        n_word_ids = vocabulary.n_listed + _FIRST_WORD
        uniform_prob = 1 / (n_word_ids - _END)
        start_ngrams = [
            encoder.grams([_START] * n_words) for n_words in range(1, order)
        ]
        is_unigram_or_empty = F.col("gram").bitwiseAND(2 ** encoder.shift(1) - 1) == 0
        with workspace(spark) as materialize:
            weights, ngram_count = _estimate_weights(
                _count_ngrams(texts, encoder), encoder, uniform_prob, materialize
            )
            local_weights = weights.where(
                is_unigram_or_empty | F.col("gram").isin(start_ngrams)
            ).toArrow()
            n_shards = max(1, math.ceil(ngram_count / NGRAMS_PER_SHARD.of(spark)))
            filter_bytes = (
                1
                + min(_FILTER_BYTES_PER_GRAM * ngram_count, _MOST_FILTER_BYTES)
                // n_shards
            )
            shards = stored(
                _pack_shards(
                    weights.where(~is_unigram_or_empty), encoder, n_shards, filter_bytes
                )
            )

        filters = np.zeros((n_shards, filter_bytes), np.uint8)
        for shard, shard_filter in shards.select("shard", "filter").collect():
            filters[shard] = np.frombuffer(shard_filter, np.uint8)

        ngrams = local_weights["gram"].to_numpy()
        values = local_weights["weight"].to_numpy()
        is_start = np.isin(ngrams, start_ngrams)
        word_weights = np.zeros(n_word_ids)
        np.add.at(
            word_weights, ngrams[~is_start] >> encoder.shift(1), values[~is_start]
        )
        # Every token includes the backoff from the empty context to the uniform distribution.
        word_weights += word_weights[0] + math.log10(uniform_prob)
        word_weights[_UNKNOWN] -= math.log10(
            1 + vocabulary.n_distinct - vocabulary.n_listed
        )
        start_weight = math.fsum(values[is_start])
        word_weights, filters = map(
            spark.sparkContext.broadcast, (word_weights, filters)
        )
        return cls(
            encoder,
            word_weights,
            start_weight,
            shards.drop("filter"),
            filters,
            n_shards,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with `n_tokens`, `log10_probability` and `perplexity`.

        An empty text is scored as a single end token. Rows sharing a `doc_id` are scored together.
        """
        encoder = self.coder
        n_shards = self.n_shards
        word_weights = self.word_weights
        start_weight = self.start_weight
        filters = self.filters

        def tokenize(texts: pa.Array) -> Tokens:
            columns, offsets = encoder.tokens(texts)
            shard_ids = encoder.shards(encoder.grams(columns[:2]), n_shards)
            maybe_present = 1
            for lag in range(1, encoder.order):
                bit_idx = _filter_bit_indices(
                    encoder.grams(columns[: lag + 1]), filters.value.shape[1]
                )
                maybe_present &= filters.value[shard_ids, bit_idx >> 3] >> (bit_idx & 7)
                columns[lag] *= maybe_present | (columns[lag] == _START)
            return Tokens(shard_ids, columns, offsets)

        def load_shard(shard: pa.Table) -> Callable[..., list[np.ndarray]]:
            ngram_index = pd.Index(unpack(shard["grams"], np.int64))
            weights = np.append(unpack(shard["weights"], np.float64), 0.0)

            def compute_log_probs(*columns: np.ndarray) -> list[np.ndarray]:
                log_probs = word_weights.value[columns[0]] + start_weight * (
                    columns[1] == _START
                )
                for lag in range(1, encoder.order):
                    lookup_idx = np.flatnonzero(columns[lag])
                    ngrams = encoder.grams(
                        [column[lookup_idx] for column in columns[: lag + 1]]
                    )
                    log_probs[lookup_idx] += weights[ngram_index.get_indexer(ngrams)]
                return [log_probs]

            return compute_log_probs

        metrics = {"log10_probability": float}
        model = ShardedModel(
            self.shards, n_shards, encoder.order, tokenize, load_shard, metrics
        )
        scored = sum_over_tokens(
            ensure_parallelism(select_texts(docs), "doc_id"), model
        )
        mean_log_prob = F.col("log10_probability") / F.col("n_tokens")
        return scored.withColumn("perplexity", F.pow(F.lit(10.0), -mean_log_prob))


def _count_ngrams(texts: DataFrame, encoder: _NgramEncoder) -> DataFrame:
    batch_bytes = BLOCK_BYTES.of(texts.sparkSession)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            columns, _ = encoder.tokens(batch["text"])
            ngrams, counts = np.unique(encoder.grams(columns), return_counts=True)
            yield pa.record_batch({"gram": ngrams, "n": counts})

    partial_counts = texts.select("text").mapInArrow(count_batches, "gram long, n long")
    return partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _ngram_suffix(n_words: int, encoder: _NgramEncoder) -> Column:
    return F.col("gram").bitwiseAND(-(2 ** encoder.shift(n_words)))


def _estimate_weights(
    highest_order_counts: DataFrame,
    encoder: _NgramEncoder,
    uniform_prob: float,
    materialize: Materializer,
) -> tuple[DataFrame, int]:
    """Return the model's (`gram`, `weight`) rows and the total number of n-grams."""
    counts = {encoder.order: materialize(highest_order_counts)}
    for n_words in range(encoder.order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding words.
        by_suffix = counts[n_words + 1].groupBy(
            _ngram_suffix(n_words, encoder).alias("gram")
        )
        counts[n_words] = materialize(by_suffix.agg(F.count("*").alias("n")))
    capped_counts = (
        df.select(F.lit(n_words).alias("n_words"), F.least("n", F.lit(5)).alias("n"))
        for n_words, df in counts.items()
    )
    counts_of_counts = (
        reduce(DataFrame.union, capped_counts).groupBy("n_words", "n").count().collect()
    )

    context = F.shiftleft(
        F.col("gram").bitwiseAND(2 ** encoder.shift(1) - 1), encoder.bits
    )
    weights, lower_order = [], None
    for n_words in range(1, encoder.order + 1):
        discounts = estimate_discounts(
            {n: count for length, n, count in counts_of_counts if length == n_words}
        )
        discount = F.element_at(
            F.lit(list(discounts)), F.least("n", F.lit(3)).cast("int")
        )
        ngrams = counts[n_words].withColumns({"context": context, "discount": discount})
        contexts = materialize(
            ngrams.groupBy("context").agg(
                F.sum("n").alias("total"),
                (F.sum("discount") / F.sum("n")).alias("left_over"),
            )
        )
        if lower_order is None:
            ngrams = ngrams.withColumn("lower", F.lit(uniform_prob))
        else:
            ngrams = ngrams.withColumn("suffix", _ngram_suffix(n_words - 1, encoder))
            ngrams = materialize(
                salted_join(ngrams, lower_order, "suffix", ["gram"]).drop("suffix")
            )
        backoff_prob = F.col("left_over") * F.col("lower")
        probability = (F.col("n") - F.col("discount")) / F.col("total") + backoff_prob
        current_order = materialize(
            salted_join(ngrams, contexts, "context", ["gram"]).select(
                "gram",
                probability.alias("probability"),
                F.log10(probability / backoff_prob).alias("weight"),
            )
        )
        lower_order = current_order.select(
            F.col("gram").alias("suffix"), F.col("probability").alias("lower")
        )
        weights += [
            current_order.select("gram", "weight"),
            contexts.select("context", F.log10("left_over")),
        ]
    return reduce(DataFrame.union, weights), sum(
        count for _, _, count in counts_of_counts
    )


def _pack_shards(
    weights: DataFrame, encoder: _NgramEncoder, n_shards: int, filter_bytes: int
) -> DataFrame:
    """Return one row per shard with its `grams`, their summed `weights` and its Bloom `filter`."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = batch["gram"].to_numpy()
            values = batch["weight"].to_numpy()
            sort_idx, shard_ids, offsets = group_by_destination(
                encoder.shards(ngrams, n_shards)
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "grams": pack(ngrams[sort_idx], offsets),
                    "weights": pack(values[sort_idx], offsets),
                }
            )

    def merge_shard(fragments: pa.Table) -> pa.Table:
        ngram_idx, ngrams = pd.factorize(
            unpack(fragments["grams"], np.int64), sort=True
        )
        filter_bits = np.zeros(8 * filter_bytes, bool)
        filter_bits[_filter_bit_indices(ngrams, filter_bytes)] = True
        return pa.table(
            {
                "shard": fragments["shard"][:1],
                "grams": pack(ngrams),
                "weights": pack(
                    np.bincount(ngram_idx, unpack(fragments["weights"], np.float64))
                ),
                "filter": pack(np.packbits(filter_bits, bitorder="little")),
            }
        )

    schema = "shard long, grams binary, weights binary"
    by_shard = group_round_robin(
        weights.mapInArrow(split_by_shard, schema), "shard", n_shards
    )
    return by_shard.applyInArrow(merge_shard, f"{schema}, filter binary")

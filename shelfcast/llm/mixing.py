"""Temperature mixing: sample a token budget from the sources using temperature-scaled weights.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the
natural distribution and 0 makes it uniform. Implemented entirely with DataFrame operations.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.corpus import (
    null_safe_key,
    row_hash,
    select_texts,
    token_count,
    join_decisions,
)
from shelfcast.llm.scratch import stored, workspace
from shelfcast.llm.skew import salted_join, with_total_before

# Fraction of the gap between natural and maximum entropy to close when no target is set.
_DEFAULT_FLATTENING = 0.75
_BISECTION_STEPS = 50
_EPSILON = 1e-12


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for temperature sampling.

    `budget` is the number of tokens to sample and defaults to the corpus total. `target_entropy` is
    the entropy of the source weights in bits and defaults to 75% of the way from the natural to the
    uniform distribution. No source is read more than `max_epochs` times, even if that misses the
    target. Documents are sampled in blocks of roughly `block_tokens` tokens.
    """

    budget: int | None = None
    target_entropy: float | None = None
    max_epochs: float = 4.0
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs <= 0 or self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "The budget, the repetition limit and the block size must be positive"
            )


def choose_exponent(
    size_counts: Mapping[int, int], budget: int, settings: MixtureSettings
) -> float:
    """Return the exponent nearest 1 that meets the target entropy, raised to satisfy `max_epochs`.

    `size_counts` maps each positive token total to the number of sources with that total. Both the
    entropy and the smallest source's epoch count decrease as the exponent grows, so each constraint
    is solved by bisection.
    """

    def entropy(exponent: float) -> float:
        normalizer = _normalizing_constant(size_counts, exponent)
        weights = ((size**exponent / normalizer, n) for size, n in size_counts.items())
        return -math.fsum(n * weight * math.log2(weight) for weight, n in weights)

    def is_within_epoch_limit(exponent: float) -> bool:
        epochs = (
            budget
            * min(size_counts) ** (exponent - 1)
            / _normalizing_constant(size_counts, exponent)
        )
        return epochs <= settings.max_epochs + _EPSILON

    if not size_counts:
        return 1.0
    if not is_within_epoch_limit(1.0):
        raise ValueError(
            f"{budget} tokens are more than {settings.max_epochs} epochs of the corpus"
        )
    target = settings.target_entropy
    if target is None:
        target = entropy(1.0) + _DEFAULT_FLATTENING * (entropy(0.0) - entropy(1.0))
    target_exponent = _bisect_boundary(
        lambda exponent: entropy(exponent) >= target - _EPSILON, 0.0, 1.0
    )
    return _bisect_boundary(is_within_epoch_limit, 1.0, target_exponent)


def mix_sources(
    docs: DataFrame,
    settings: MixtureSettings = MixtureSettings(),
    tokens: str | None = None,
) -> DataFrame:
    """Sample documents from each source, returning one row per sampled copy.

    Each source is hash-partitioned into blocks. Each epoch reads the blocks in a new seeded order
    until the next document would exceed the source's quota, so copy counts within a source differ
    by at most one. `tokens` names a column of token counts; if omitted, word counts are used.

    Returns `doc_id`, `row_hash`, `source`, `n_tokens`, `epoch`, `block`, `offset` (tokens already
    sampled from the source), `progress` (sort by it to interleave the sources by weight), the
    source's `weight` and `quota`, and the `exponent`.

    A null source is treated as its own source. Documents with no tokens are never sampled.
    Duplicate rows count as separate documents, and ordering ties are broken by `doc_id`. Rows with
    a null `doc_id` are dropped, long texts are not truncated, extra columns may have any name, and
    empty input gives an empty result.
    """
    with workspace(docs.sparkSession) as materialize:
        metadata_cols = (
            null_safe_key("source"),
            token_count(tokens).alias("n_tokens"),
            row_hash(),
        )
        doc_sizes = materialize(select_texts(docs, *metadata_cols).drop("text")).filter(
            F.col("n_tokens") > 0
        )
        source_totals = materialize(
            doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("available"))
        )
        n_blocks = F.ceil(F.col("available") / settings.block_tokens)
        doc_blocks = stored(
            salted_join(
                doc_sizes, _with_quotas(source_totals, settings), "source", ["doc_id"]
            ).withColumn(
                "block", F.pmod(F.xxhash64("doc_id", F.lit(settings.seed)), n_blocks)
            )
        )
    block_window = Window.partitionBy("source", "block").orderBy("row_hash", "doc_id")
    running_total = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        doc_blocks.withColumn("in_block", running_total - F.col("n_tokens"))
        .join(_build_block_schedule(doc_blocks, settings.seed), ["source", "block"])
        .withColumn("offset", F.col("block_offset") + F.col("in_block"))
        .filter(F.col("offset") + F.col("n_tokens") <= F.col("quota"))
        .withColumns(
            {
                "source": F.col("source.name"),
                "progress": F.col("offset") / F.col("quota"),
            }
        )
        .select(
            *(
                "doc_id",
                "row_hash",
                "source",
                "n_tokens",
                "epoch",
                "block",
                "offset",
                "progress",
            ),
            *("weight", "quota", "exponent"),
        )
    )


def sample_documents(
    docs: DataFrame,
    settings: MixtureSettings = MixtureSettings(),
    tokens: str | None = None,
) -> DataFrame:
    """Return the rows of `docs`, each repeated as many times as `mix_sources` samples it."""
    return join_decisions(docs, mix_sources(docs, settings, tokens))


def _normalizing_constant(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(n * size**exponent for size, n in size_counts.items())


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Return the point nearest `end` where a monotonic predicate holds, or `start` if none does."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        mid = (start + end) / 2
        start, end = (mid, end) if predicate(mid) else (start, mid)
    return start


def _with_quotas(source_totals: DataFrame, settings: MixtureSettings) -> DataFrame:
    # Safe to collect: T tokens give fewer than sqrt(2T) distinct totals for any number of sources.
    size_counts = dict(source_totals.groupBy("available").count().collect())
    total_tokens = sum(size * n for size, n in size_counts.items())
    budget = total_tokens if settings.budget is None else settings.budget
    exponent = choose_exponent(size_counts, budget, settings)
    weight = F.pow("available", F.lit(exponent)) / (
        _normalizing_constant(size_counts, exponent) or 1.0
    )
    quota = F.round(weight * budget).cast("long")
    return source_totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _build_block_schedule(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return the blocks read in each epoch, with their offsets in the source's sampled tokens."""
    last_epoch = F.expr("(quota - 1) div available").cast("int")
    epoch_blocks = (
        doc_blocks.filter(F.col("quota") > 0)
        .groupBy("source", "block", "available", "quota")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    )
    sort_key = F.xxhash64("source", "block", "epoch", F.lit(seed))
    return (
        with_total_before(
            epoch_blocks,
            "in_epoch",
            F.col("size"),
            ["source", "epoch"],
            sort_key,
            ["block"],
        )
        .withColumn(
            "block_offset", F.col("epoch") * F.col("available") + F.col("in_epoch")
        )
        .filter(F.col("block_offset") < F.col("quota"))
        .select("source", "block", "epoch", "block_offset")
    )

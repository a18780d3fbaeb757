"""Corpus-wide exact and fuzzy line deduplication.

1. Normalise each line, compute its SimHash fingerprint and collapse exact duplicates.
2. Bucket lines by pigeonhole blocks of their fingerprints. Bucket sizes are counted first, so
   the many lines that share no bucket are excluded from the join.
3. Link lines in a bucket whose edit similarity meets the threshold. This clusters near-duplicates
   in linear time, but misses similar lines that do not share a bucket.
4. Find all remaining cross-cluster edges with an exact join on chunks sized for the threshold.
5. Keep the first occurrence in the corpus from each connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, sums
from shelfcast.llm.blocks import Blocks, build_key_space, lookup_key_counts
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.edit_distance import batch_within_edits
from shelfcast.llm.edit_join import find_cross_cluster_edges
from shelfcast.llm.linking import cluster_items, merge_clusters
from shelfcast.llm.packing import pack, unpack
from shelfcast.llm.scratch import Materializer, stored, workspace
from shelfcast.llm.simhash import (
    MAX_KEYS,
    N_BLOCKS,
    fingerprint_lines,
    normalise_lines,
    pigeonhole_keys,
)
from shelfcast.llm.skew import salted_join
from shelfcast.llm.words import rebatch_by_bytes
from shelfcast.runtime import ensure_parallelism

# A hash of the text distinguishes rows with the same `doc_id`.
_ROW_KEY = ["doc_id", "version"]
_LINES_SCHEMA = (
    "doc_id long, version int, number int, item long, length int, fingerprint binary"
)
_DESCRIBED_BYTES, _REWRITTEN_BYTES = 2**19, 2**22
# Key collisions are harmless: they only add a few singleton lines to the join.
_SPARE_BITS = 10
_EPSILON = 1e-9


@dataclass(frozen=True)
class LineSimilarity:
    """Settings for treating two normalised lines as duplicates.

    Their edit similarity (1 - byte edit distance / longer length) must be at least `threshold`.
    Lines whose fingerprints match on a run of `key_blocks` non-empty blocks are compared first,
    which only affects performance, never the result.
    """

    threshold: float = 0.9
    key_blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.key_blocks < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a key needs a block"
            )


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines` and `n_removed` for each row of `docs`.

    Text is split on line feeds. Comparison ignores case and ASCII punctuation and treats all digits
    as equal. The earliest occurrence in the document with the smallest `doc_id` is kept. Lines
    without letters or digits are always kept, and null text becomes an empty string. Fully
    duplicate rows count as one occurrence and produce the same output. Rows with a null `doc_id`
    are dropped, long texts are not truncated, extra columns may have any name, and empty input
    returns an empty result.
    """
    texts = select_texts(docs).withColumns(
        {"version": F.hash("text"), "text": F.make_valid_utf8("text")}
    )
    position = F.struct(*_ROW_KEY, "number")
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(
            ensure_parallelism(texts, "doc_id").mapInArrow(
                _fingerprint_batches, _LINES_SCHEMA
            )
        )
        distinct_lines = materialize(
            lines.groupBy("item", "length", "fingerprint").agg(
                F.min(position).alias("first"), F.count("*").alias("copies")
            )
        )
        canonical = _select_canonical_occurrences(
            distinct_lines,
            _cluster_lines(texts, distinct_lines, similarity, materialize),
            materialize,
        )
        occurrences = lines.select(*_ROW_KEY, "number", "item")
        removals = stored(
            salted_join(occurrences, canonical, "item", ["doc_id", "number"])
            .filter(position != F.col("keeper"))
            .groupBy(*_ROW_KEY)
            .agg(F.collect_list("number").alias("removed"))
        )
    texts_with_removals = texts.join(removals, _ROW_KEY, "left").select(
        "doc_id", "text", "removed"
    )
    return texts_with_removals.mapInArrow(
        _rewrite_texts, "doc_id long, text string, n_lines long, n_removed long"
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _DESCRIBED_BYTES):
        lines = fingerprint_lines(batch["text"])
        yield pa.record_batch(
            {
                **{name: batch[name].take(lines.text) for name in _ROW_KEY},
                "number": lines.number.astype(np.int32),
                "item": lines.key,
                "length": lines.length.astype(np.int32),
                "fingerprint": pack(
                    lines.fingerprint, N_BLOCKS * np.arange(len(lines.key) + 1)
                ),
            }
        )


def _find_candidate_lines(
    distinct_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct lines that share a bucket with another, with their shared `buckets`."""
    n_lines = distinct_lines.count()
    passthrough_schema = distinct_lines.drop("fingerprint").schema.toNullable()
    n_keys = n_lines * MAX_KEYS
    blocks = Blocks.sized(
        distinct_lines, "item", n_lines, n_keys * np.uint64().itemsize
    )
    key_space = build_key_space(n_keys, _SPARE_BITS, blocks.count)

    def compute_buckets(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = unpack(block["fingerprint"], np.uint8).reshape(-1, N_BLOCKS)
        return pigeonhole_keys(fingerprints, similarity.key_blocks)

    def compute_keys(block: pa.Table) -> np.ndarray:
        return key_space.keys(compute_buckets(block)[0])

    def filter_shared_buckets(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        buckets, offsets = compute_buckets(block)
        is_shared = lookup_key_counts(key_space.keys(buckets), key_counts) > 1
        n_shared = sums(is_shared, offsets)
        shared_buckets = buckets[is_shared].view(np.int64)
        with_buckets = block.append_column(
            "buckets",
            pa.ListArray.from_arrays(lengths_to_offsets(n_shared), shared_buckets),
        )
        return with_buckets.select([*passthrough_schema.names, "buckets"]).filter(
            n_shared > 0
        )

    schema = f"{passthrough_schema.toDDL()}, buckets array<long>"
    return blocks.apply(
        filter_shared_buckets, blocks.count_keys(compute_keys, key_space), schema
    )


def _cluster_lines(
    texts: DataFrame,
    distinct_lines: DataFrame,
    similarity: LineSimilarity,
    materialize: Materializer,
) -> DataFrame:
    max_edit_ratio = 1 - similarity.threshold * (1 - _EPSILON)
    length = F.col("length")

    def are_similar(left: pa.Array, right: pa.Array) -> list[bool]:
        lines = normalise_lines(left), normalise_lines(right)
        max_lengths = np.maximum(*(list(map(len, side)) for side in lines))
        return batch_within_edits(
            *lines, (max_edit_ratio * max_lengths).astype(int)
        ).tolist()

    candidates = materialize(_find_candidate_lines(distinct_lines, similarity))
    bucket_members = candidates.withColumn("bucket", F.explode("buckets")).select(
        "bucket",
        "item",
        # Rank the most frequent line first, as it is most likely the original of the others.
        (-F.col("copies")).alias("rank"),
        F.struct(
            length.alias("size"), (length / (1 - max_edit_ratio)).alias("reach")
        ).alias("outline"),
    )
    contents = _join_first_occurrences(texts, candidates).mapInArrow(
        _extract_lines, "item long, content string"
    )
    clusters = cluster_items(
        bucket_members, materialize(contents), are_similar, materialize
    )

    labelled = distinct_lines.join(clusters, "item", "left")
    labelled = labelled.select("first", F.coalesce("label", "item").alias("item"))
    lines = _join_first_occurrences(texts.dropDuplicates(_ROW_KEY), labelled)
    lines = lines.mapInArrow(_extract_normalised_lines, "label long, content binary")
    edges = find_cross_cluster_edges(
        lines, distinct_lines.select("length"), max_edit_ratio, materialize
    )
    return merge_clusters(clusters, edges, materialize)


def _join_first_occurrences(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each `text` holding `first` occurrences of `lines`, with their numbers and items."""
    line_refs = lines.select("first.*", "item").groupBy(*_ROW_KEY)
    line_refs = line_refs.agg(
        F.collect_list(F.struct("number", "item")).alias("wanted")
    )
    return texts.join(line_refs, _ROW_KEY).select("text", "wanted")


def _extract_normalised_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract and normalise lines in a single `mapInArrow` step.

    A task uses a separate Python worker for each step, and idle workers retain their memory.
    """
    for batch in _extract_lines(batches):
        content = pa.array(normalise_lines(batch["content"]), pa.binary())
        yield pa.record_batch({"label": batch["item"], "content": content})


def _select_canonical_occurrences(
    distinct_lines: DataFrame, labels: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each duplicated or clustered line to the position of the occurrence to keep."""
    duplicates = distinct_lines.join(labels, "item", "left")
    duplicates = duplicates.filter((F.col("copies") > 1) | F.isnotnull("label"))
    duplicates = materialize(
        duplicates.select("item", "first", F.coalesce("label", "item").alias("label"))
    )
    canonical = duplicates.groupBy("label").agg(F.min("first").alias("keeper"))
    return salted_join(duplicates.drop("first"), canonical, "label", ["item"]).drop(
        "label"
    )


def _flat_line_indices(
    lines: pa.ListArray, selections: pa.ListArray, line_numbers: pa.Array
) -> np.ndarray:
    """Convert `line_numbers`, grouped per text by `selections`, to flat indices into `lines`."""
    n_selected = selections.value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(lines.offsets.to_numpy()[:-1], n_selected) + line_numbers.to_numpy()
    )


def _extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _REWRITTEN_BYTES):
        lines = pc.split_pattern(batch["text"], "\n")
        line_refs = batch["wanted"].flatten()
        content = lines.values.take(
            _flat_line_indices(lines, batch["wanted"], line_refs.field("number"))
        )
        yield pa.record_batch({"item": line_refs.field("item"), "content": content})


def _rewrite_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _REWRITTEN_BYTES):
        lines = pc.split_pattern(batch["text"], "\n")
        keep_mask = np.ones(len(lines.values), bool)
        keep_mask[
            _flat_line_indices(lines, batch["removed"], batch["removed"].flatten())
        ] = False
        offsets = lines.offsets.to_numpy().astype(np.int64)
        remaining_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], lines.values.filter(keep_mask)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(remaining_lines, "\n"),
                "n_lines": np.diff(offsets),
                "n_removed": np.diff(offsets)
                - remaining_lines.value_lengths().to_numpy(),
            }
        )

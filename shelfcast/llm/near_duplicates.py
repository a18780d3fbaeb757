"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

1. Compute the document frequency of every shingle across the corpus.
2. Represent each text as a weighted set of shingles, down-weighting boilerplate. Prune texts whose
   unshared shingles alone keep them below the similarity threshold, since they cannot match.
3. Compute signatures for the remaining texts with improved consistent weighted sampling (ICWS),
   and bucket them by LSH band.
4. Link texts in the same bucket if their weighted Jaccard similarity meets the threshold. Clusters
   are the connected components. Exact duplicates are represented once, by their first document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    first_occurrence_indices,
    mix64,
    segment_ids,
    concat_ranges,
    sums,
)
from shelfcast.llm.blocks import Blocks, KeySpace, build_key_space, lookup_key_counts
from shelfcast.llm.corpus import row_hash, text_digest, select_texts, join_decisions
from shelfcast.llm.linking import cluster_items
from shelfcast.llm.packing import pack, pack_narrow, unpack, unpack_narrow
from shelfcast.llm.scratch import Materializer, stored, workspace
from shelfcast.llm.skew import salted_join
from shelfcast.llm.weighted_minhash import band_hashes, compute_minhash_signatures
from shelfcast.llm.words import hash_words

_SKETCH_SCHEMA = (
    "doc_id long, row_hash long, digest binary, bands array<long>, shared double, "
    "profile array<float>, content struct<total: double, keys: binary, weights: binary>"
)
# At four or more bytes per word, fewer than one shingle in a million has a key collision.
_SPARE_BITS = 18
_ROUNDING, _FLOAT_ROUNDING = 1e-9, 1e-5
_PROFILE_BINS = 32
_ROW_ORDER = [("doc_id", "ascending"), ("row_hash", "ascending")]
_PAIRS_PER_BATCH = 128


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    A shingle's weight is its term frequency times its inverse document frequency, `ln(N / df)`,
    rescaled to range from `idf_floor` (in every document) to 1 (in a single document). Without the
    floor, the more near-duplicates a text has, the lower their similarity would be.

    A pair with similarity `s` shares a bucket with probability `1 - (1 - s ** band_rows) ** bands`,
    which is 0.9996 at the threshold with the default settings.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_rows: int = 5
    idf_floor: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.idf_floor <= 1):
            raise ValueError("The threshold and the IDF floor must lie in (0, 1]")
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("Shingles, bands and their rows cannot be empty")

    def idf(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        return 1 - (1 - self.idf_floor) * np.log(doc_freqs) / np.log(max(n_docs, 2))


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `row_hash`, `class_id` and a `kept` flag for each row of `docs`.

    `class_id` is the smallest `doc_id` in the cluster, and that document is kept; ties on `doc_id`
    are broken by `row_hash`. Words are lowercased before comparison. A text shorter than the
    shingle width forms a single shingle. Texts without words match only their exact duplicates,
    with null treated as empty. Identical rows get the same result. Rows with a null `doc_id` are
    dropped, long texts are not truncated, extra columns may have any name, and empty input returns
    an empty result.
    """
    with workspace(docs.sparkSession) as materialize:
        blocks = Blocks.of_texts(
            select_texts(docs, row_hash(), text_digest().alias("digest"))
        )
        key_space = build_key_space(blocks.n_bytes, _SPARE_BITS, blocks.count)
        sketches = materialize(_compute_sketches(blocks, key_space, settings))
        row_key = F.struct("doc_id", "row_hash")
        distinct_texts = sketches.groupBy("digest").agg(F.min(row_key).alias("first"))
        distinct_texts = materialize(
            distinct_texts.withColumn("item", F.xxhash64("first"))
        )
        labels = _cluster_documents(
            sketches.withColumn("item", F.xxhash64(row_key)),
            distinct_texts,
            key_space,
            settings,
            materialize,
        )
        labelled_texts = materialize(distinct_texts.join(labels, "item"))
        canonical_docs = labelled_texts.groupBy("label").agg(
            F.min("first").alias("keeper")
        )
        clustered_texts = salted_join(
            labelled_texts, canonical_docs, "label", ["item"]
        ).select("digest", "keeper")
        assignments = distinct_texts.join(clustered_texts, "digest", "left")
        doc_digests = sketches.select("doc_id", "row_hash", "digest")
        canonical_key = F.coalesce("keeper", "first")
        return stored(
            salted_join(doc_digests, assignments, "digest", ["doc_id"]).select(
                "doc_id",
                "row_hash",
                canonical_key["doc_id"].alias("class_id"),
                (canonical_key == row_key).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one unchanged row of `docs` for each cluster found by `cluster_near_duplicates`."""
    return join_decisions(
        docs, cluster_near_duplicates(docs, settings).where("kept").distinct()
    )


class _ShingleCounts(NamedTuple):
    """The distinct shingles of each text and their term frequencies."""

    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def _count_shingles(
    texts: pa.ChunkedArray, width: int, key_space: KeySpace
) -> _ShingleCounts:
    word_hashes, bounds = hash_words(pc.utf8_lower(texts))
    n_words = np.diff(bounds)
    # Zero-pad between texts so that a text shorter than `width` still forms one full shingle.
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    keys = key_space.keys(
        rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    )
    codes = pd.factorize(keys + np.repeat(mix64(padded_offsets[1:]), n_shingles))[0]
    first_idx = first_occurrence_indices(codes)
    return _ShingleCounts(
        keys[first_idx],
        np.bincount(codes),
        np.searchsorted(first_idx, lengths_to_offsets(n_shingles)),
    )


def _compute_sketches(
    blocks: Blocks, key_space: KeySpace, settings: SimilaritySettings
) -> DataFrame:
    n_docs = blocks.n_rows
    width = settings.shingle_words

    def extract_shingle_keys(block: pa.Table) -> np.ndarray:
        return _count_shingles(block.sort_by(_ROW_ORDER)["text"], width, key_space).keys

    def sketch_block(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        block = block.sort_by(_ROW_ORDER)
        keys, term_freqs, bounds = _count_shingles(block["text"], width, key_space)
        doc_freqs = lookup_key_counts(keys, key_counts)
        text_idx = segment_ids(bounds)
        weights = (term_freqs * settings.idf(doc_freqs, n_docs)).astype(np.float32)
        total_weight = sums(weights.astype(float), bounds)
        shared_weight = sums(np.where(doc_freqs > 1, weights, 0).astype(float), bounds)

        is_candidate = np.zeros(len(block), bool)
        digest_codes = pc.dictionary_encode(
            block["digest"].combine_chunks()
        ).indices.to_numpy()
        is_candidate[first_occurrence_indices(digest_codes)] = True
        is_candidate &= (total_weight > 0) & (
            shared_weight >= (settings.threshold - _ROUNDING) * total_weight
        )
        candidate_idx = np.flatnonzero(is_candidate[text_idx])
        signatures = compute_minhash_signatures(
            keys[candidate_idx],
            weights[candidate_idx],
            lengths_to_offsets(np.diff(bounds)[is_candidate]),
            settings.bands * settings.band_rows,
        )
        bands = pa.ListArray.from_arrays(
            lengths_to_offsets(is_candidate * settings.bands),
            band_hashes(signatures, settings.bands).ravel(),
        )

        shared_idx = candidate_idx[doc_freqs[candidate_idx] > 1]
        shared_bounds = np.searchsorted(shared_idx, bounds)
        fields = {
            "total": total_weight,
            "keys": pack_narrow(keys[shared_idx], shared_bounds, key_space.width),
            "weights": pack(weights[shared_idx], shared_bounds),
        }
        content = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        profile = _build_weight_profiles(
            doc_freqs[shared_idx], weights[shared_idx], shared_bounds
        )
        id_columns = {name: block[name] for name in ("doc_id", "row_hash", "digest")}
        return pa.table(
            id_columns
            | {
                "bands": bands,
                "shared": shared_weight,
                "profile": profile,
                "content": content,
            }
        )

    sanitized_rows = blocks.rows.withColumn("text", F.make_valid_utf8("text"))
    blocks = Blocks(sanitized_rows, blocks.count, blocks.n_rows, blocks.n_bytes)
    return blocks.apply(
        sketch_block, blocks.count_keys(extract_shingle_keys, key_space), _SKETCH_SCHEMA
    )


def _build_weight_profiles(
    doc_freqs: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Sum the weights of each text's shared shingles, binned by a hash of their document frequency.

    The sum of the per-bin minimums is an upper bound on the overlap of two texts. The bound is
    tight because shingles from the same passage share a document frequency, which usually differs
    between passages.
    """
    sizes = np.diff(bounds)
    text_idx = segment_ids(lengths_to_offsets(sizes[sizes > 0]))
    bin_idx = text_idx * _PROFILE_BINS + (mix64(doc_freqs) % _PROFILE_BINS).view(
        np.int64
    )
    profile_bounds = lengths_to_offsets((sizes > 0) * _PROFILE_BINS)
    bin_weights = np.bincount(bin_idx, weights, profile_bounds[-1]).astype(np.float32)
    return pa.ListArray.from_arrays(profile_bounds, bin_weights)


def _cluster_documents(
    sketches: DataFrame,
    texts: DataFrame,
    key_space: KeySpace,
    settings: SimilaritySettings,
    materialize: Materializer,
) -> DataFrame:
    min_similarity = settings.threshold - _ROUNDING
    # Similar texts overlap by at least this fraction of their combined total weight.
    min_overlap_ratio = min_similarity / (1 + min_similarity) * (1 - _FLOAT_ROUNDING)

    def passes_prefilter(left: Column, right: Column) -> Column:
        bin_minimums = F.zip_with(
            left["profile"], right["profile"], lambda a, b: F.least(a, b)
        )
        max_overlap = F.aggregate(bin_minimums, F.lit(0.0), lambda acc, x: acc + x)
        return max_overlap >= min_overlap_ratio * (left["size"] + right["size"])

    def verify_pairs(left: pa.StructArray, right: pa.StructArray) -> list[bool]:
        batches = (
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, len(left), _PAIRS_PER_BATCH)
        )
        return [
            similarity >= min_similarity
            for batch in batches
            for similarity in _weighted_jaccard(
                left[batch], right[batch], key_space.width
            ).tolist()
        ]

    total_weight = F.col("content.total")
    max_match_weight = F.col("shared") / min_overlap_ratio - total_weight
    candidates = sketches.where(F.size("bands") > 0)
    bucketed = candidates.join(texts, "item", "left_semi").withColumn(
        "bucket", F.explode("bands")
    )
    bucket_members = bucketed.select(
        "bucket",
        "item",
        # The text with the smallest fraction of unique content is most likely the original.
        (-F.col("shared") / total_weight).alias("rank"),
        F.struct(
            total_weight.alias("size"), max_match_weight.alias("reach"), "profile"
        ).alias("outline"),
    )
    contents = candidates.select("item", "content")
    return cluster_items(
        materialize(bucket_members),
        contents,
        verify_pairs,
        materialize,
        passes_prefilter,
    )


def _weighted_jaccard(
    left: pa.StructArray, right: pa.StructArray, width: int
) -> np.ndarray:
    left_keys, left_bounds = unpack_narrow(left.field("keys"), width)
    right_keys, right_bounds = unpack_narrow(right.field("keys"), width)
    codes = pd.factorize(np.concatenate([left_keys, right_keys]))[0] * len(left)
    right_lookup = pd.Index(codes[len(left_keys) :] + segment_ids(right_bounds))
    match_idx = right_lookup.get_indexer(
        codes[: len(left_keys)] + segment_ids(left_bounds)
    )
    left_weights = unpack(left.field("weights"), np.float32)
    right_weights = np.append(unpack(right.field("weights"), np.float32), 0.0)[
        match_idx
    ]
    overlap = sums(np.minimum(left_weights, right_weights), left_bounds)
    return overlap / (
        left.field("total").to_numpy() + right.field("total").to_numpy() - overlap
    )

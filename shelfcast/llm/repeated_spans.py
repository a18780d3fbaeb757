"""Exact substring deduplication: remove spans that also occur in an earlier document.

A corpus-wide suffix array does not fit on one machine, but it is enough to partition the data so
that identical windows end up in the same smaller suffix array:

1. Split each block of documents into anchored snippets and count the anchors across the corpus.
   Prune snippets whose anchor occurs only once, since they cannot contain a duplicate.
2. Deduplicate the remaining snippets within each block and shard them by anchor. Windows with a hot
   anchor are sharded individually by their own hash, to avoid skew from boilerplate.
3. In each shard, sort the snippets' suffixes by bucket-pointer refinement and return a flag per
   window indicating whether it also occurs in a document with a smaller id.
4. In each block, merge the flagged windows into spans and remove them.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.anchors import MAX_WINDOWS, Snippets, build_anchored_snippets
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_indices,
    hash_spans,
    mix64,
    chunk_ranges,
    concat_ranges,
    run_offsets,
    sums,
)
from shelfcast.llm.blocks import Blocks, KeySpace, build_key_space, lookup_key_counts
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.packing import (
    Routing,
    flatten_bytes,
    pack,
    pack_varints,
    group_by_destination,
    unpack,
    unpack_varints,
)
from shelfcast.llm.scratch import stored
from shelfcast.llm.skew import group_round_robin
from shelfcast.llm.suffix_array import min_owner_per_window

_REQUEST_SCHEMA = "block long, shard long, strings binary, n_windows binary, tags binary, doc_ids binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
# Anchor key collisions only cause a few extra snippets to be shuffled.
_ANCHOR_SPARE_BITS = 4
_BYTES_PER_SUFFIX_ARRAY = 2**16


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, crowded: int = 2000
) -> DataFrame:
    """Remove every window of `length` bytes that also occurs in a document with a smaller id.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, the maximal removed `spans` as UTF-8
    byte offsets, and the `kept` bytes. `kept` is binary because a span may end mid-character.
    Windows are matched on the original input, never on the text left after removal, and never cross
    document boundaries. `crowded` is the occurrence count at which an anchor is treated as a hot
    key and split; it does not affect the result.

    Texts shorter than `length`, including null and empty ones, are kept in full. Duplicates within
    a document or between rows that share a `doc_id` are retained. Rows with a null `doc_id` are
    dropped, long texts are not truncated, extra columns may have any name, and empty input returns
    an empty result.
    """
    if length < 8:
        raise ValueError("A repeated span must have at least 8 bytes")
    blocks = Blocks.of_texts(select_texts(docs))
    key_space = build_key_space(blocks.n_bytes, _ANCHOR_SPARE_BITS, blocks.count)

    def extract_anchor_keys(block: pa.Table) -> np.ndarray:
        _, data, bounds = _unpack_block(block)
        return key_space.keys(build_anchored_snippets(data, bounds, length).anchors)

    def build_requests(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        return _build_shard_requests(
            block["block"][0],
            _prepare_block(block, key_counts, key_space, length, crowded),
        )

    def flag_duplicates(shard_requests: pa.Table) -> pa.Table:
        return _flag_windows(shard_requests, length)

    def remove_spans(block: pa.Table, responses: pa.Table) -> pa.Table:
        flags = unpack(responses.sort_by("shard")["flags"], np.uint32)
        return _remove_flagged_spans(
            _prepare_block(block, responses, key_space, length, crowded), flags, length
        )

    key_counts = stored(blocks.count_keys(extract_anchor_keys, key_space))
    requests = group_round_robin(
        blocks.apply(build_requests, key_counts, _REQUEST_SCHEMA),
        "shard",
        key_space.n_shards,
    )
    flags = requests.applyInArrow(
        flag_duplicates, "block long, shard long, flags binary"
    )
    return blocks.apply(
        remove_spans,
        key_counts.unionByName(flags, allowMissingColumns=True),
        _RESULT_SCHEMA,
    )


class _DeduplicatedSnippets(NamedTuple):
    """Snippets in document order. Only the `first` occurrence of each distinct one is checked."""

    codes: np.ndarray
    first: np.ndarray
    distinct: pa.Array
    known_flags: np.ndarray

    def flags(self, distinct_flags: np.ndarray) -> np.ndarray:
        return distinct_flags[self.codes] | self.known_flags


def _deduplicate_snippets(
    strings: pa.Array, n_windows: np.ndarray, doc_ids: np.ndarray
) -> _DeduplicatedSnippets:
    encoded = pc.dictionary_encode(strings)
    codes = encoded.indices.to_numpy()
    first_idx = first_occurrence_indices(codes)
    is_duplicate = doc_ids > doc_ids[first_idx][codes]
    return _DeduplicatedSnippets(
        codes,
        first_idx,
        encoded.dictionary,
        np.where(is_duplicate, (1 << n_windows) - 1, 0),
    )


class _PreparedBlock(NamedTuple):
    """A block's candidate `snippets`, with the distinct ones split into `parts` for the shuffle."""

    doc_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    snippets: Snippets
    snippet_copies: _DeduplicatedSnippets
    parts: Snippets
    parents: np.ndarray
    part_copies: _DeduplicatedSnippets
    keys: np.ndarray
    routing: Routing


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), *flatten_bytes(block["text"])


def _text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, side="right") - 1


def _prepare_block(
    block: pa.Table,
    key_counts: pa.Table,
    key_space: KeySpace,
    length: int,
    crowded: int,
) -> _PreparedBlock:
    """Extract and deduplicate a block's candidate snippets and assign them to shards.

    Runs once to build the requests and again to apply the responses, because recomputing the result
    is cheaper than storing it.
    """
    doc_ids, data, bounds = _unpack_block(block)

    def deduplicate(candidates: Snippets) -> _DeduplicatedSnippets:
        snippet_doc_ids = doc_ids[_text_indices(bounds, candidates.starts)]
        return _deduplicate_snippets(
            candidates.strings(data, length), candidates.n_windows, snippet_doc_ids
        )

    snippets = build_anchored_snippets(data, bounds, length)
    anchor_counts = lookup_key_counts(key_space.keys(snippets.anchors), key_counts)
    candidate_idx = np.flatnonzero(anchor_counts > 1)
    snippets = snippets.take(candidate_idx)
    deduped_snippets = deduplicate(snippets)
    is_hot_anchor = anchor_counts[candidate_idx[deduped_snippets.first]] >= crowded
    parts, parent_idx = snippets.take(deduped_snippets.first).cut(
        np.where(is_hot_anchor, 1, MAX_WINDOWS)
    )
    deduped_parts = deduplicate(parts)
    starts, _, keys = parts.take(deduped_parts.first)
    hot_idx = np.flatnonzero(is_hot_anchor[parent_idx[deduped_parts.first]])
    keys[hot_idx] = hash_spans(data, starts[hot_idx], np.full(len(hot_idx), length))
    routing = group_by_destination(key_space.shards(key_space.keys(keys)))
    return _PreparedBlock(
        doc_ids,
        data,
        bounds,
        snippets,
        deduped_snippets,
        parts,
        parent_idx,
        deduped_parts,
        keys,
        routing,
    )


def _build_shard_requests(block_id: pa.Scalar, prepared: _PreparedBlock) -> pa.Table:
    order, shards, bounds = prepared.routing
    parts = prepared.parts.take(prepared.part_copies.first[order])
    strings, string_bounds = flatten_bytes(prepared.part_copies.distinct.take(order))
    doc_ids = prepared.doc_ids[_text_indices(prepared.bounds, parts.starts)]
    return pa.table(
        {
            "block": pa.repeat(block_id, len(shards)),
            "shard": shards,
            "strings": pack(strings, string_bounds[bounds]),
            "n_windows": pack(parts.n_windows.astype(np.uint8), bounds),
            "tags": pack(mix64(prepared.keys[order]).astype(np.uint32), bounds),
            "doc_ids": pack_varints(doc_ids, bounds),
        }
    )


def _flag_windows(requests: pa.Table, length: int) -> pa.Table:
    n_windows, bounds = flatten_bytes(requests["n_windows"])
    n_windows = n_windows.astype(np.int64)
    doc_ids = unpack_varints(requests["doc_ids"])
    strings = pack(
        unpack(requests["strings"], np.uint8),
        lengths_to_offsets(n_windows + length - 1),
    )
    doc_order = np.argsort(doc_ids, kind="stable")
    deduped = _deduplicate_snippets(
        strings.take(doc_order), n_windows[doc_order], doc_ids[doc_order]
    )
    first_idx = doc_order[deduped.first]
    tags = unpack(requests["tags"], np.uint32)[first_idx]
    flags = np.empty(len(doc_ids), np.uint32)
    flags[doc_order] = deduped.flags(
        _flag_repeated_windows(deduped.distinct, doc_ids[first_idx], tags, length)
    )
    return requests.select(["block", "shard"]).append_column(
        "flags", pack(flags, bounds)
    )


def _flag_repeated_windows(
    strings: pa.Array, doc_ids: np.ndarray, tags: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask of duplicate windows for each distinct snippet.

    Snippets are grouped by tag, and one suffix array is built for each small batch of groups.
    """
    tag_order = np.argsort(tags)
    data, bounds = flatten_bytes(strings.take(tag_order))
    group_bounds = run_offsets(tags[tag_order])
    flags = np.empty(len(tags), np.int64)
    for start_group, end_group in chunk_ranges(
        bounds[group_bounds], _BYTES_PER_SUFFIX_ARRAY
    ):
        start = group_bounds[start_group]
        end = group_bounds[end_group]
        n_windows = np.diff(bounds[start : end + 1]) - (length - 1)
        window_starts = concat_ranges(bounds[start:end] - bounds[start], n_windows)
        owner_ids = np.repeat(doc_ids[tag_order[start:end]], n_windows)
        is_duplicate = owner_ids > min_owner_per_window(
            data[bounds[start] : bounds[end]], window_starts, owner_ids, length
        )
        flags[tag_order[start:end]] = sums(
            is_duplicate << concat_ranges(0, n_windows), lengths_to_offsets(n_windows)
        )
    return flags


def _remove_flagged_spans(
    prepared: _PreparedBlock, response_flags: np.ndarray, length: int
) -> pa.Table:
    distinct_flags = np.empty(len(response_flags), np.int64)
    distinct_flags[prepared.routing.order] = response_flags
    parent_starts = prepared.snippets.starts[
        prepared.snippet_copies.first[prepared.parents]
    ]
    part_flags = prepared.part_copies.flags(distinct_flags) << (
        prepared.parts.starts - parent_starts
    )
    flags = prepared.snippet_copies.flags(
        sums(part_flags, run_offsets(prepared.parents))
    )

    data, bounds = prepared.data, prepared.bounds
    starts, ends = _merge_flagged_windows(
        prepared.snippets.starts, flags, bounds, length
    )
    span_bounds = np.searchsorted(starts, bounds)
    text_starts = bounds[_text_indices(bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return pa.table(
        {
            "doc_id": prepared.doc_ids,
            "n_bytes": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": pack(
                data[keep_mask], bounds - lengths_to_offsets(ends - starts)[span_bounds]
            ),
        }
    )


def _merge_flagged_windows(
    snippet_starts: np.ndarray, flags: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent flagged windows in each text. Return span starts and ends."""

    def decode_positions(bitmasks: np.ndarray) -> np.ndarray:
        is_set = np.unpackbits(
            bitmasks.astype("<u4").view(np.uint8), bitorder="little"
        ).view(bool)
        snippet_idx, window_idx = np.divmod(np.flatnonzero(is_set), MAX_WINDOWS)
        return snippet_starts[snippet_idx] + window_idx

    starts = decode_positions(flags & ~(flags << 1))
    ends = decode_positions(flags & ~(flags >> 1)) + length
    is_after_gap = np.concatenate([[True], starts[1:] > ends[:-1]])[: len(starts)]
    run_bounds = run_offsets(np.cumsum(is_after_gap), _text_indices(bounds, starts))
    return starts[run_bounds[:-1]], ends[run_bounds[1:] - 1]

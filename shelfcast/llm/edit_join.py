"""Edit-distance similarity join that finds all pairs of clusters connected by matching lines.

An edit changes at most one of a line's disjoint chunks. Of any `k + n` chunks, `n` therefore appear
unchanged in a line that is `k` edits away, at nearly the same offset from its midpoint. Matching
chunks against all substrings of the other lines thus has no false negatives, wherever the edits
occur. Hash collisions only add candidates, which are verified against the actual bytes.

Lines are grouped into length bands. Large bands are partitioned, and each pair of partitions (a
tile) is processed by one task. Tiles run in waves that each shuffle about one copy of the text.
Memory is bounded and disk usage is linear in the input, but compute is quadratic in the band size.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    chunk_ranges,
    concat_ranges,
    run_offsets,
)
from shelfcast.llm.edit_distance import batch_within_edits
from shelfcast.llm.scratch import Materializer
from shelfcast.runtime import (
    ConfigLimit,
    freeing_shuffles,
    get_shared_dir,
    create_local_df,
)
from shelfcast.sources import folders

# Target text size per partition of a band. Each task holds two partitions.
PART_BYTES = ConfigLimit("spark.shelfcast.llm.partBytes", 32 * 2**20)
# Each line also has a fixed overhead of about 200 bytes for counts and indices.
_PART_LINES = 2**17

_BANDS_PER_DOUBLING = 6
_CHUNK_BYTES = 7
_BIGRAM_BITS = 7
# Limit the text per index, since an index uses many times the memory of its input.
_INDEXED_BYTES = 2**23
_BYTES_AT_A_TIME = 2**17
_HITS_AT_A_TIME = 2**18
_PAIRS_AT_A_TIME = 2**12


def find_cross_cluster_edges(
    lines: DataFrame,
    lengths: DataFrame,
    max_edit_ratio: float,
    materialize: Materializer,
) -> DataFrame:
    """Return the `left` and `right` labels of line pairs within the edit distance limit.

    The limit is `max_edit_ratio` times the longer line's length. `lines` has a `label` and a
    non-empty binary `content`. `lengths` has the `length` of each line and is only used to size
    the partitions. Lines with the same label are never compared.
    """
    spark = lines.sparkSession
    length = F.octet_length("content")
    by_band = _assign_length_bands(lengths, F.col("length"), max_edit_ratio).groupBy(
        "band"
    )
    required_parts = F.greatest(
        F.sum("length") / PART_BYTES.of(spark), F.count("*") / _PART_LINES
    )
    band_stats = by_band.agg(F.sum("length"), F.ceil(required_parts)).collect()
    band_sizes, n_parts = ({row[0]: row[i] for row in band_stats} for i in (1, 2))
    bands = create_local_df(spark, n_parts.items(), "band long, n_parts long")
    full_parallelism_bytes = (
        2 * PART_BYTES.of(spark) * spark.sparkContext.defaultParallelism
    )
    waves = _schedule_tile_waves(
        band_sizes, n_parts, max(sum(band_sizes.values()) / 2, full_parallelism_bytes)
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, tile = _concat_batches(batches)
        buffer = _LineBuffer(
            text, tile["length"].to_numpy(), tile["label"].to_numpy(), max_edit_ratio
        )
        part = tile["part"].to_numpy()
        in_primary_band = tile["at_home"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        edges = [np.empty((0, 2), np.int64)]
        for build_part, probe_part in {(low, high), (high, low)}:
            longer = np.flatnonzero(in_primary_band & (part == build_part))
            shorter = np.flatnonzero(part == probe_part)
            edges.extend(buffer.links(longer, shorter))
        left, right = np.concatenate(edges).T
        yield pa.record_batch({"left": left, "right": right})

    def find_wave_edges(
        wave: list[tuple[int, int, int]], source: DataFrame
    ) -> DataFrame:
        assignments = [
            (tile_id, *tile, part)
            for tile_id, tile in enumerate(wave)
            for part in set(tile[1:])
        ]
        tiles = create_local_df(
            spark, assignments, "tile int, band long, low long, high long, part long"
        )
        return (
            _assign_length_bands(source, length, max_edit_ratio)
            .join(F.broadcast(bands), "band")
            .withColumn("part", F.pmod(F.xxhash64("content"), "n_parts"))
            .join(F.broadcast(tiles), ["band", "part"])
            .withColumn("at_home", F.col("band") == _length_band(length))
            .drop("band", "n_parts")
            .repartitionById(max(len(wave), 1), "tile")
            .groupBy("tile")
            .applyInArrow(find_tile_edges, "left long, right long")
        )

    if len(waves) == 1:
        return find_wave_edges(waves[0], lines)
    with folders.temporary(spark, get_shared_dir(spark)) as temp_dir:
        path = folders.join(temp_dir, "lines")
        with freeing_shuffles(spark):
            lines.write.parquet(path, compression="zstd")
        staged_lines = spark.read.schema(lines.schema).parquet(path)
        return reduce(
            DataFrame.union,
            [materialize(find_wave_edges(wave, staged_lines)) for wave in waves],
        )


def _schedule_tile_waves(
    band_sizes: Mapping[int, int], n_parts: Mapping[int, int], max_wave_bytes: float
) -> list[list[tuple[int, int, int]]]:
    """Assign each tile (a band and two partitions) to one wave, grouping tiles of similar size."""
    tiles = [
        (len(set(parts)) * size / n_parts[band], (band, *parts))
        for band, size in band_sizes.items()
        for parts in combinations_with_replacement(range(n_parts[band]), 2)
    ]
    waves, wave_bytes = [[]], 0
    for size, tile in sorted(tiles, reverse=True):
        if wave_bytes + size > max_wave_bytes:
            waves.append([])
            wave_bytes = 0
        waves[-1].append(tile)
        wave_bytes += size
    return waves


def _length_band(length: Column) -> Column:
    return F.floor(F.log2(length) * _BANDS_PER_DOUBLING)


def _assign_length_bands(
    lines: DataFrame, length: Column, max_edit_ratio: float
) -> DataFrame:
    """Explode each line into its primary `band` and the bands of longer lines it could match."""
    max_match_length = F.ceil(length / (1 - max_edit_ratio))
    return lines.withColumn(
        "band",
        F.explode(F.sequence(_length_band(length), _length_band(max_match_length))),
    )


def _concat_batches(batches: Iterable[pa.RecordBatch]) -> tuple[bytearray, pa.Table]:
    """Return concatenated `content` padded with 8 zero bytes, and other columns plus `length`."""
    text, metadata_batches = bytearray(), []
    for batch in batches:
        lengths = pc.binary_length(batch["content"]).cast(pa.int64())
        for start, end in chunk_ranges(
            lengths_to_offsets(lengths.to_numpy()), _BYTES_AT_A_TIME
        ):
            text += b"".join(batch["content"][start:end].to_pylist())
        # A batch's columns share one buffer, so copy the remaining ones to let it be freed.
        metadata = batch.drop_columns("content").take(np.arange(len(batch)))
        metadata_batches.append(metadata.append_column("length", lengths))
    text += bytes(8)
    return text, pa.Table.from_batches(metadata_batches)


class _LineBuffer:
    """In-memory buffer of one task's lines. Methods refer to lines by index."""

    def __init__(
        self,
        text: bytearray,
        lengths: np.ndarray,
        labels: np.ndarray,
        max_edit_ratio: float,
    ) -> None:
        self.text = memoryview(text)
        self.lengths = lengths
        self.labels = labels
        self.most = (max_edit_ratio * self.lengths).astype(int)
        self.bounds = lengths_to_offsets(self.lengths)
        self.loads = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        self.classes = pd.factorize(labels)[0]
        self.by_class = np.argsort(self.classes)
        self.class_bounds = lengths_to_offsets(np.bincount(self.classes))
        self.rank_bits = len(lengths).bit_length()
        self.bigrams = np.empty((len(lengths), 2**_BIGRAM_BITS), np.uint8)
        for start, end in chunk_ranges(self.bounds, _BYTES_AT_A_TIME):
            line_ids, positions = self._substrings(np.arange(start, end), 2)
            bins = (self._hashes(line_ids, positions, 2) >> 64 - _BIGRAM_BITS).view(
                np.int64
            )
            flat_bins = line_ids - start << _BIGRAM_BITS | bins
            counts = np.bincount(flat_bins, minlength=end - start << _BIGRAM_BITS)
            self.bigrams[start:end] = counts.clip(max=255).reshape(end - start, -1)

    def links(self, longer: np.ndarray, shorter: np.ndarray) -> Iterator[np.ndarray]:
        """Yield label pairs where a `longer` line matches a `shorter` one of at most its length."""
        for indexed_lines, width in self._index_groups(longer):
            for left, right in self._candidates(indexed_lines, shorter, width):
                contents = self._contents(left), self._contents(right)
                pairs = np.column_stack([left, right])[
                    batch_within_edits(*contents, self.most[left])
                ]
                yield np.unique(self.labels[pairs], axis=0)

    def _contents(self, lines: np.ndarray) -> list[bytes]:
        """Return the bytes of the given lines, copying each distinct line only once."""
        content_by_line = {
            i: bytes(self.text[self.bounds[i] : self.bounds[i + 1]]) for i in set(lines)
        }
        return [content_by_line[i] for i in lines]

    def _index_groups(self, lines: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield index-sized groups, with a chunk width giving each line more chunks than edits."""
        lines = lines[np.argsort(self.lengths[lines])]
        for start, end in chunk_ranges(
            lengths_to_offsets(self.lengths[lines]), _INDEXED_BYTES
        ):
            group = lines[start:end]
            widths = np.minimum(
                self.lengths[group] // (self.most[group] + 1), _CHUNK_BYTES
            )
            for width in np.unique(widths).tolist():
                yield group[widths == width], width

    def _substrings(
        self, lines: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(self.lengths[lines] - width + 1, 0)
        return np.repeat(lines, counts), concat_ranges(0, counts)

    def _hashes(
        self, line_ids: np.ndarray, positions: np.ndarray, width: int
    ) -> np.ndarray:
        return mix64(
            self.loads[self.bounds[line_ids] + positions] & np.uint64(256**width - 1)
        )

    def _keys(self, hashes: np.ndarray, position_bins: np.ndarray) -> np.ndarray:
        """Build index keys, reserving the low bits for a line's rank in cluster order."""
        return (hashes + position_bins.view(np.uint64) * GOLDEN_RATIO_64).view(
            np.int64
        ) & -(1 << self.rank_bits)

    def _rare_chunks(
        self, lines: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the line indices and positions of each line's rarest chunks.

        Selects slightly more chunks than the edit limit. Which ones does not affect correctness.
        """

        def iter_chunks() -> Iterator[tuple[np.ndarray, ...]]:
            for start, end in chunk_ranges(
                lengths_to_offsets(self.lengths[lines]), _BYTES_AT_A_TIME
            ):
                counts = self.lengths[lines[start:end]] // width
                line_ids = np.repeat(lines[start:end], counts)
                chunk_indices = concat_ranges(0, counts)
                buckets = (
                    self._hashes(line_ids, chunk_indices * width, width)
                    >> 64 - hash_bits
                ).view(np.int64)
                yield line_ids, chunk_indices, buckets

        hash_bits = int(self.lengths[lines].sum() // width).bit_length() + 1
        frequency = np.zeros(2**hash_bits, np.int32)
        for _, _, buckets in iter_chunks():
            np.add.at(frequency, buckets, np.int32(1))
        for line_ids, chunk_indices, buckets in iter_chunks():
            max_edits = self.most[line_ids]
            selected = np.argsort(line_ids << 32 | frequency[buckets])[
                chunk_indices < max_edits + max_edits // 8 + 2
            ]
            yield line_ids[selected], chunk_indices[selected] * width

    def _index(
        self, lines: np.ndarray, width: int, bin_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted inverted index entries and the minimum hit count for each line.

        Each entry packs a line's rank with the key of a chunk and a position bin it could shift
        into. Position bins are measured in half bytes from the line's midpoint.
        """
        packed = bytearray()
        min_hits = -self.most
        ranks = np.argsort(self.by_class)
        for line_ids, positions in self._rare_chunks(lines, width):
            np.add.at(min_hits, line_ids, 1)
            offset = 2 * positions - self.lengths[line_ids]
            max_edits = self.most[line_ids]
            first_bin = (offset - max_edits) // bin_size
            n_bins = (offset + max_edits) // bin_size - first_bin + 1
            hashes = np.repeat(self._hashes(line_ids, positions, width), n_bins)
            keys = self._keys(hashes, concat_ranges(first_bin, n_bins))
            packed += (keys | np.repeat(ranks[line_ids], n_bins)).tobytes()
        entries = np.frombuffer(packed, np.int64)
        entries.sort()
        # Duplicate chunks in one position bin produce a single hit, so scale the minimum down.
        is_first = np.append(True, entries[1:] != entries[:-1])
        duplicates, n_duplicates = _value_counts(entries[~is_first])
        max_repeats = np.ones(len(min_hits), int)
        np.maximum.at(max_repeats, self._holders(duplicates), n_duplicates + 1)
        return entries[is_first], -(-min_hits // max_repeats)

    def _holders(self, entries: np.ndarray) -> np.ndarray:
        return self.by_class[entries & (1 << self.rank_bits) - 1]

    def _candidates(
        self, longer: np.ndarray, shorter: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        bin_size = int(self.most[longer].max()) + 1
        lengths = self.lengths[longer]
        entries, min_hits = self._index(longer, width, bin_size)
        key_index = _KeyIndex(entries, self.rank_bits)
        min_hits = min_hits[self.by_class]
        shorter = shorter[self.lengths[shorter] <= lengths.max()]
        shorter = shorter[self.lengths[shorter] >= (lengths - self.most[longer]).min()]
        shares_cluster = np.diff(self.class_bounds)[self.classes] > 1
        for batch_start, batch_end in chunk_ranges(
            lengths_to_offsets(self.lengths[shorter]), _BYTES_AT_A_TIME
        ):
            line_ids, positions = self._substrings(
                shorter[batch_start:batch_end], width
            )
            position_bins = (2 * positions - self.lengths[line_ids]) // bin_size
            hit_indices, slots = key_index.find(
                self._keys(self._hashes(line_ids, positions, width), position_bins)
            )
            distinct_hits = _value_counts(line_ids[hit_indices] << 32 | slots)[0]
            line_ids = distinct_hits >> 32
            slots = distinct_hits & 0xFFFFFFFF

            # Skip entries from the line's own cluster, so groups of duplicates stay cheap.
            start = key_index.bounds[slots]
            stop = key_index.bounds[slots + 1]
            skip_start = stop.copy()
            skip_stop = stop.copy()
            needs_skip = shares_cluster[line_ids]
            cluster_ids = self.classes[line_ids[needs_skip]]
            boundary_keys = (
                key_index.keys[slots[needs_skip]]
                | self.class_bounds[np.stack([cluster_ids, cluster_ids + 1])]
            )
            skip_start[needs_skip], skip_stop[needs_skip] = np.searchsorted(
                entries, boundary_keys
            )
            starts = np.column_stack([start, skip_stop]).ravel()
            counts = np.column_stack([skip_start - start, stop - skip_stop]).ravel()
            line_ids = np.repeat(line_ids, 2)

            pairs = [np.empty((2, 0), int)]
            line_offsets = run_offsets(line_ids)
            for low, high in chunk_ranges(
                lengths_to_offsets(counts)[line_offsets], _HITS_AT_A_TIME
            ):
                span = slice(line_offsets[low], line_offsets[high])
                hits = np.repeat(line_ids[span] << 32, counts[span])
                ranks = (
                    entries[concat_ranges(starts[span], counts[span])]
                    & (1 << self.rank_bits) - 1
                )
                packed_pairs, n_hits = _value_counts(hits | ranks)
                packed_pairs = packed_pairs[
                    n_hits >= min_hits[packed_pairs & 0xFFFFFFFF]
                ]
                pairs.extend(
                    self._plausible(
                        self.by_class[packed_pairs & 0xFFFFFFFF], packed_pairs >> 32
                    )
                )
            yield np.concatenate(pairs, axis=1)

    def _plausible(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        """Filter candidate pairs by length and bigram counts; an edit removes at most 2 bigrams."""
        length_diff = self.lengths[left] - self.lengths[right]
        is_eligible = (
            (length_diff >= 0) & (length_diff <= self.most[left]) & (left != right)
        )
        pairs = np.stack([left[is_eligible], right[is_eligible]])
        for start in range(0, pairs.shape[1], _PAIRS_AT_A_TIME):
            batch = pairs[:, start : start + _PAIRS_AT_A_TIME]
            left_bigrams, right_bigrams = self.bigrams.take(batch, axis=0)
            n_missing = (left_bigrams - np.minimum(left_bigrams, right_bigrams)).sum(
                axis=1, dtype=np.uint16
            )
            yield batch[:, n_missing <= 2 * self.most[batch[0]]]


class _KeyIndex:
    """Index from each key to its run of sorted entries, bucketed by the key's leading bits."""

    def __init__(self, entries: np.ndarray, rank_bits: int) -> None:
        self.bounds = run_offsets(entries >> rank_bits).astype(np.int32)
        self.keys = entries[self.bounds[:-1]]
        self.keys &= -(1 << rank_bits)
        self.bits = len(self.keys).bit_length()
        self.firsts = np.full(2**self.bits, len(self.keys) - 1, np.int32)
        for start in range(0, len(self.keys), _HITS_AT_A_TIME):
            buckets = self._cells(self.keys[start : start + _HITS_AT_A_TIME])
            np.minimum.at(
                self.firsts,
                buckets,
                np.arange(start, start + len(buckets), dtype=np.int32),
            )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the `keys` found in the index, and their slots."""
        slots = self.firsts.take(self._cells(keys)).astype(int)
        probed_keys = self.keys.take(slots)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending := pending[slots[pending] < len(self.keys) - 1]):
            slots[pending] += 1
            probed_keys[pending] = self.keys.take(slots[pending])
            pending = pending[probed_keys[pending] < keys[pending]]
        hit_indices = np.flatnonzero(probed_keys == keys)
        return hit_indices, slots[hit_indices]

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) >> 64 - self.bits).view(np.int64)


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)

"""Bounded edit (Levenshtein) distance checks for byte strings."""

from collections.abc import Sequence

import numpy as np

# After a mismatch, the greedy alignment resumes where this many consecutive bytes match.
_ANCHOR_BYTES = 8
_COLUMNS_BETWEEN_CHECKS = 32
# Strings up to this length are compared in vectorised batches, longer ones one pair at a time.
_BANDED_BYTES, _BANDED_PAIRS = 2048, 256


def batch_within_edits(
    left: Sequence[bytes], right: Sequence[bytes], max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edits` for a batch of pairs, each with its own edit limit."""
    lengths = np.array(
        [max(len(one), len(other)) for one, other in zip(left, right)], int
    )
    short_indices, long_indices = np.split(
        np.argsort(lengths), [np.count_nonzero(lengths <= _BANDED_BYTES)]
    )
    is_match = np.empty(len(lengths), bool)
    for start in range(0, len(short_indices), _BANDED_PAIRS):
        indices = short_indices[start : start + _BANDED_PAIRS]
        is_match[indices] = _within_edits_banded(
            [left[i] for i in indices], [right[i] for i in indices], max_edits[indices]
        )
    is_match[long_indices] = [
        within_edits(left[i], right[i], int(max_edits[i])) for i in long_indices
    ]
    return is_match


def within_edits(one: bytes, other: bytes, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`.

    The result is exact. Most near-duplicates are accepted in linear time, since any alignment
    within the limit is sufficient. Only the remaining pairs need dynamic programming (DP).
    """
    if abs(len(one) - len(other)) > max_edits:
        return False
    return _within_edits_greedy(one, other, max_edits) or _within_edits_myers(
        *sorted((one, other), key=len), max_edits
    )


def _within_edits_banded(
    left: list[bytes], right: list[bytes], max_edits: np.ndarray
) -> np.ndarray:
    """Run banded DP on all pairs at once, alternating between even and odd diagonals.

    The two outermost diagonals are fixed at a distance above every limit. Strings are zero-padded,
    which is safe because a common prefix or suffix does not change the edit distance.
    """
    half_width = int(max_edits.max()) // 2 + 1
    max_length = max(map(len, left + right))
    width = 2 * half_width

    def to_padded_matrix(strings: list[bytes]) -> np.ndarray:
        padded = np.array(
            [bytes(half_width) + string for string in strings], f"S{max_length + width}"
        )
        return padded.view(np.uint8).reshape(len(strings), -1).T

    def update_diagonals(
        diagonals: np.ndarray, neighbours: np.ndarray, mismatches: np.ndarray
    ) -> None:
        diagonals += mismatches.view(np.uint8)
        np.minimum(
            diagonals, np.minimum(neighbours[:-1], neighbours[1:]) + 1, out=diagonals
        )

    left_reversed = to_padded_matrix(left)[::-1].copy()
    right_matrix = to_padded_matrix(right).copy()
    offsets = np.abs(np.arange(-width, width + 1)).astype(
        np.min_scalar_type(2 * width + 1)
    )
    band = np.repeat(offsets[:, None], len(left), axis=1)
    even, odd = band[0::2].copy(), band[1::2].copy()
    for step in range(1, max_length + 1):
        left_window = left_reversed[max_length - step :][:width]
        right_window = right_matrix[step : step + width]
        update_diagonals(even[1:-1], odd, left_window[1:] != right_window[:-1])
        update_diagonals(odd, even, left_window != right_window)
    band[0::2], band[1::2] = even, odd
    length_diff = np.array([len(other) - len(one) for one, other in zip(left, right)])
    return (
        band[length_diff.clip(-width, width) + width, np.arange(len(left))] <= max_edits
    )


def _within_edits_greedy(one: bytes, other: bytes, edit_budget: int) -> bool:
    pos = other_pos = 0
    while edit_budget >= 0:
        prefix_length = _common_prefix_length(one, pos, other, other_pos)
        pos = pos + prefix_length
        other_pos = other_pos + prefix_length
        if max(len(one) - pos, len(other) - other_pos) <= edit_budget:
            return True
        for skipped in range(min(edit_budget, len(one) - pos - _ANCHOR_BYTES) + 1):
            anchor = one[pos + skipped : pos + skipped + _ANCHOR_BYTES]
            anchor_pos = other.find(
                anchor, other_pos, other_pos + 2 * skipped + 4 * _ANCHOR_BYTES
            )
            if anchor_pos >= 0:
                edit_budget -= max(skipped, anchor_pos - other_pos)
                pos, other_pos = pos + skipped, anchor_pos
                break
        else:
            return False
    return False


def _common_prefix_length(one: bytes, pos: int, other: bytes, other_pos: int) -> int:
    max_length = min(len(one) - pos, len(other) - other_pos)
    prefix_length = 0
    step = 128
    while (
        prefix_length < max_length
        and one[pos + prefix_length] == other[other_pos + prefix_length]
    ):
        end = min(prefix_length + step, max_length)
        chunk = one[pos + prefix_length : pos + end]
        other_chunk = other[other_pos + prefix_length : other_pos + end]
        differing_bits = (
            int.from_bytes(chunk) ^ int.from_bytes(other_chunk)
        ).bit_length()
        prefix_length = end - (differing_bits + 7) // 8
        step = 2 * step
    return prefix_length


def _within_edits_myers(shorter: bytes, longer: bytes, max_edits: int) -> bool:
    """Check the edit limit, storing each DP column as +1 and -1 delta bit vectors (Myers, 1999).

    Distances never decrease along the diagonal ending in the last cell, allowing early rejection.
    """
    full_mask = (1 << len(longer)) - 1
    length_diff = len(longer) - len(shorter)
    longer_reversed, match_masks = longer[::-1], {}
    vertical_pos, vertical_neg = full_mask, 0
    for column, byte in enumerate(shorter, start=1):
        if byte not in match_masks:
            match_masks[byte] = int(
                longer_reversed.translate(b"0" * byte + b"1" + b"0" * (255 - byte)), 2
            )
        match_or_neg = match_masks[byte] | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_pos = (horizontal_neg | ~(diagonal_zero | horizontal_pos)) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
        if column % _COLUMNS_BETWEEN_CHECKS == 0 or column == len(shorter):
            prefix_mask = (1 << column + length_diff) - 1
            if (
                column
                + (vertical_pos & prefix_mask).bit_count()
                - (vertical_neg & prefix_mask).bit_count()
                > max_edits
            ):
                return False
    return True

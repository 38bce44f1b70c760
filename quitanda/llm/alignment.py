"""Bit-parallel banded edit distance between two sequences (Myers, 1999; Ukkonen, 1985)."""

from __future__ import annotations

import numpy as np

_COLUMNS_PER_STEP = 128
_INITIAL_BAND_WIDTH = 64


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``.

    A narrow band resolves most near-duplicates. It widens to cover all alignments within the limit.
    """
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return False
    # Leaving the diagonal and returning to it both cost edits, which bounds the band width.
    max_band_width = (max_distance + length_diff) // 2
    band_width = min(length_diff + _INITIAL_BAND_WIDTH, max_band_width)
    while banded_edit_distance(left, right, band_width) > max_distance:
        if band_width == max_band_width:
            return False
        band_width = min(4 * band_width, max_band_width)
    return True


def banded_edit_distance(
    row_seq: np.ndarray, col_seq: np.ndarray, band_width: int
) -> int:
    """Return an upper bound on edit distance, no worse than the best alignment within the band.

    The band must cover the length difference. One DP column is kept, for rows ``top`` to
    ``bottom``, encoded as its top score plus bit vectors of +1 and -1 vertical deltas.
    """
    top = bottom = top_score = vert_pos = vert_neg = 0
    for start in range(0, max(len(col_seq), 1), _COLUMNS_PER_STEP):
        block = col_seq[start : start + _COLUMNS_PER_STEP]
        shift = max(start - band_width, 0) - top
        dropped_mask = (1 << shift) - 1
        top_score += (vert_pos & dropped_mask).bit_count() - (
            vert_neg & dropped_mask
        ).bit_count()
        top = top + shift
        prev_bottom = bottom
        bottom = min(start + len(block) + band_width, len(row_seq))
        band_mask = (1 << (bottom - top)) - 1
        vert_pos = (vert_pos >> shift) | (
            band_mask >> (prev_bottom - top) << (prev_bottom - top)
        )
        vert_neg >>= shift

        for bits in np.packbits(
            block[:, None] == row_seq[top:bottom], axis=1, bitorder="little"
        ):
            match_mask = int.from_bytes(bits.tobytes(), "little")
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
            vert_neg = horiz_pos & diag_zero & band_mask
        top_score += len(block)
    return top_score + vert_pos.bit_count() - vert_neg.bit_count()

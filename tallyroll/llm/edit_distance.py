"""Banded bit-parallel edit distance.

See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
"""

import numpy as np

# The band for a larger threshold would not fit in a 64-bit mask.
MAX_EDITS = 31


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    Only the ``2 * max_edits + 1`` central diagonals of the distance matrix are needed. Two bit
    vectors encode the positive and negative vertical deltas in that band of the current column.
    The band shifts down one row per step.
    """
    longer, shorter = _strip_common_affixes(a, b)
    distance = len(longer) - len(shorter)
    if distance > max_edits or len(longer) <= max_edits:
        return distance <= max_edits

    band = np.arange(2 * max_edits + 1)
    padded = np.full(len(longer) + 2 * max_edits, -1, np.int32)
    padded[max_edits : max_edits + len(longer)] = longer
    match_masks = (
        padded[np.arange(len(shorter))[:, None] + band] == shorter[:, None]
    ) @ (1 << band)

    band_mask = (1 << len(band)) - 1
    last_diagonal = 1 << (max_edits + distance)
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    for match_mask in match_masks.tolist():
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & last_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        diagonal_zero >>= 1
        vertical_pos = (horizontal_neg | ~(diagonal_zero | horizontal_pos)) & band_mask
        vertical_neg = diagonal_zero & horizontal_pos
    return True


def _strip_common_affixes(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix, and return the arrays as (longer, shorter)."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    for _ in range(2):
        (mismatches,) = (longer[: len(shorter)] != shorter).nonzero()
        prefix_length = mismatches[0] if len(mismatches) else len(shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    return longer, shorter

"""Bit-parallel banded edit distance, with one bit per diagonal (Myers, 1999; Hyyrö, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_WIDTH = 14
_MAX_CELLS_PER_BATCH = 1 << 22


def banded_edit_distance(
    shorter: np.ndarray, longer: np.ndarray, band_margin: int, max_distance: int
) -> int:
    """Compute the edit distance within a band extending ``band_margin`` beyond the start and end diagonals.

    May exit early with any value above ``max_distance`` once the distance is known to exceed it.
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * band_margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (distance + band_margin)
    vertical_neg = (1 << band_margin) - 1
    vertical_pos = band_mask ^ vertical_neg
    padding = np.zeros(band_margin + 1, longer.dtype)
    windows = sliding_window_view(
        np.concatenate([padding[1:], longer, padding]), width
    )[: len(shorter)]
    batch_size = max(_MAX_CELLS_PER_BATCH // width, 1)
    for start in range(0, len(shorter), batch_size):
        match_masks = np.packbits(
            windows[start : start + batch_size]
            == shorter[start : start + batch_size, None],
            1,
            bitorder="little",
        )
        for packed_mask in (
            match_masks.view(f"V{match_masks.shape[1]}").ravel().tolist()
        ):
            matches = int.from_bytes(packed_mask, "little")
            diagonal_zero = (
                ((matches & vertical_pos) + vertical_pos) ^ vertical_pos
                | matches
                | vertical_neg
            ) & band_mask
            if not diagonal_zero & last_diagonal:
                distance += 1
                if distance > max_distance:
                    return distance
            horizontal_pos = vertical_neg | band_mask ^ (diagonal_zero | vertical_pos)
            shifted_diagonal = diagonal_zero >> 1
            vertical_pos = diagonal_zero & vertical_pos | band_mask ^ (
                shifted_diagonal | horizontal_pos
            )
            vertical_neg = shifted_diagonal & horizontal_pos
    return distance


def _trim_common_affixes(
    shorter: np.ndarray, longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in ("start", "end"):
        prefix_length = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    return shorter, longer


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences of non-zero values is at most ``max_distance``.

    Most near-duplicates align in a narrow band, so it is widened only as needed, up to what ``max_distance`` allows.
    """
    shorter, longer = _trim_common_affixes(*sorted((left, right), key=len))
    max_margin = (max_distance - len(longer) + len(shorter)) // 2
    band_margin = _INITIAL_BAND_WIDTH
    if max_margin < 0:
        return False
    while (
        banded_edit_distance(
            shorter, longer, min(band_margin, max_margin), max_distance
        )
        > max_distance
    ):
        if band_margin >= max_margin:
            return False
        band_margin *= 16
    return True

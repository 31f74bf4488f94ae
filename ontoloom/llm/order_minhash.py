"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019): a sketch that is sensitive to edit similarity."""

import numpy as np

from ontoloom.llm.batches import mix64

NUM_HASH_TABLES = 64
KMERS_PER_KEY = 2
NUM_LANDMARKS = 256

_MULTIPLIERS = (mix64(np.arange(1, NUM_HASH_TABLES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)[:, None]
_POSITION_WEIGHTS = (
    mix64(
        np.arange(1, NUM_HASH_TABLES * KMERS_PER_KEY + 1, dtype=np.uint64) << 32
    ).reshape(NUM_HASH_TABLES, -1)
    | 1
)
_MAX_CELLS_PER_BATCH = 1 << 20
_NO_LANDMARK = 0xFFFFFFFF
_POSITION_MASK = 0xFFFF


def label_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make a text's k-mers unique by rehashing each repeat with its occurrence number."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrences = np.empty(len(kmers), np.uint64)
    occurrences[np.argsort(kmers, kind="stable")] = np.arange(
        len(kmers)
    ) - np.searchsorted(sorted_kmers, sorted_kmers)
    return np.where(occurrences, mix64(kmers + occurrences), kmers)


def sketch(labelled: np.ndarray) -> np.ndarray:
    """Compute one key per hash table by hashing, in text order, the smallest k-mers under that table's permutation.

    Two texts with Jaccard similarity J, whose shared k-mers are in the same order, get the same key with a
    probability of about ``J ** KMERS_PER_KEY``. Replacing 20% of the words at random gives five-word shingles
    a J of about 0.2, and 92% of such pairs share a key. With 10% replaced, all but one in 100,000 do.
    """
    sample_size = min(KMERS_PER_KEY, len(labelled))
    positions = np.empty((NUM_HASH_TABLES, sample_size), np.intp)
    hashes32 = labelled.astype(np.uint32)
    step = max(_MAX_CELLS_PER_BATCH // len(labelled), 1)
    for start in range(0, NUM_HASH_TABLES, step):
        ranks = _MULTIPLIERS[start : start + step] * hashes32
        for sample_index in range(sample_size):
            positions[start : start + step, sample_index] = min_positions = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_positions] = 0xFFFFFFFF
    positions.sort(axis=1)
    return (labelled[positions] * _POSITION_WEIGHTS[:, :sample_size]).sum(axis=1)


def sample_landmarks(kmers: np.ndarray) -> np.ndarray:
    """Sample the smallest k-mer in each hash bucket and pack it with its position into a 32-bit landmark.

    The high 16 bits identify the k-mer. The low 16 bits hold its relative position, or 0 if it repeats in the text.
    """
    labelled = label_kmer_occurrences(kmers)
    positions = 1 + np.arange(len(kmers), dtype=np.uint64) * (
        _POSITION_MASK - 1
    ) // len(kmers)
    positions[np.isin(kmers, kmers[labelled != kmers])] = 0
    landmarks = np.full(NUM_LANDMARKS, _NO_LANDMARK, np.uint32)
    np.minimum.at(
        landmarks,
        (labelled % NUM_LANDMARKS).astype(np.intp),
        (labelled >> 48 << 16 | positions).astype(np.uint32),
    )
    return landmarks


def compute_landmark_shifts(landmarks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each landmark's position in the first text of a pair minus its position in the second, in k-mers.

    The shift is 0 for a repeated k-mer and NaN for a landmark that isn't shared. The axes of ``landmarks`` and of the
    text ``sizes`` are (side, pair, hash bucket).
    """
    is_shared = (landmarks[0] >> 16 == landmarks[1] >> 16) & (
        landmarks != _NO_LANDMARK
    ).all(axis=0)
    positions = landmarks & _POSITION_MASK
    shifts = np.subtract(
        *(positions.astype(np.float32) * (sizes / _POSITION_MASK).astype(np.float32))
    )
    return np.where(is_shared, shifts * positions.all(axis=0), np.float32("nan"))

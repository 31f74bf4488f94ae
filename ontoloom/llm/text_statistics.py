"""Exact text quality statistics, computed for a batch of texts at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ontoloom.llm.batches import flatten_to_bytes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_NGRAM_SIZE = 3


def _count_bytes(
    data: np.ndarray, offsets: np.ndarray, target_bytes: bytes
) -> np.ndarray:
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), offsets))


def _dictionary_encode_parts(
    split_texts: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent text index and the dictionary code of each non-blank part."""
    parts = split_texts.flatten()
    non_blank = pc.and_not(
        pc.greater(pc.binary_length(parts), 0), pc.ascii_is_space(parts)
    )
    codes = parts.dictionary_encode().indices.filter(non_blank)
    return (
        pc.list_parent_indices(split_texts).filter(non_blank).to_numpy(),
        codes.to_numpy(),
    )


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_ngram_mask(
    text_indices: np.ndarray, word_codes: np.ndarray
) -> np.ndarray:
    """Flag the words in n-grams that repeat within a text. Compares exact dictionary codes rather than hashes."""
    n_ngrams = max(len(word_codes) - REPEAT_NGRAM_SIZE + 1, 0)
    valid_starts = np.flatnonzero(
        text_indices[:n_ngrams] == text_indices[REPEAT_NGRAM_SIZE - 1 :]
    )
    # An n-gram can repeat only if its prefix does, so each iteration prunes the candidate start positions.
    starts = valid_starts
    codes = text_indices[valid_starts]
    for offset in range(REPEAT_NGRAM_SIZE):
        codes = _dictionary_encode_pairs(codes, word_codes[starts + offset])
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return mask


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Words are split on ASCII whitespace, and lines on line feeds.

    The statistics count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line,
    and words in any trigram that occurs more than once.
    """
    data, offsets = flatten_to_bytes(texts)
    word_parents, word_codes = _dictionary_encode_parts(
        pc.ascii_split_whitespace(texts)
    )
    line_parents, line_codes = _dictionary_encode_parts(pc.split_pattern(texts, "\n"))

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    return {
        "n_words": count_per_text(word_parents),
        "word_chars": pc.utf8_length(texts).to_numpy()
        - _count_bytes(data, offsets, WHITE_SPACE),
        "n_symbols": _count_bytes(data, offsets, SYMBOLS),
        "n_dup_lines": count_per_text(line_parents)
        - count_per_text(np.unique(line_parents << 32 | line_codes) >> 32),
        "n_repeat_words": count_per_text(
            word_parents[_repeated_ngram_mask(word_parents, word_codes)]
        ),
    }

"""A static PPM model (Cleary and Witten, 1984) with escape method C (Moffat, 1990) and full exclusion.

Each byte n-gram is packed into an integer, with the oldest byte most significant and a sentinel 1 bit above it to
encode the length. An n-gram's context is therefore ``ngram >> 8``, and the empty context is 1.
"""

from typing import NamedTuple

import numpy as np

MAX_ORDER = 6


def ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` bytes of each n-gram as a packed n-gram."""
    return ngrams & (1 << 8 * length) - 1 | 1 << 8 * length


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``keys``, and the indices of those matches in ``keys``."""
    indices = np.searchsorted(keys, queries)
    found = keys.take(indices, mode="clip") == queries
    return found, indices[found]


class ContextTreeLevel(NamedTuple):
    """One level of the context tree: the code length of each observed n-gram and the escape cost of each context."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[ContextTreeLevel]:
    """Build the context tree levels, starting at order 0. ``ngrams`` must include every suffix of each n-gram.

    For a context seen n times and followed by t distinct bytes, each byte has probability count / (n + t) and the
    escape has t / (n + t). After an escape those t bytes are excluded, which reduces the total of the next shorter
    context. Because the counts are static, this saving is precomputed and subtracted from the escape cost.
    """
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    counts = counts[sort_indices]
    levels = []
    parent_counts = None
    parent_totals = None
    for order in range(MAX_ORDER + 1):
        level_mask = ngrams >> 8 * (order + 1) == 1
        if not level_mask.any():
            break
        level_ngrams = ngrams[level_mask]
        level_counts = counts[level_mask]
        contexts, starts, n_distinct = np.unique(
            level_ngrams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(level_counts, starts) + n_distinct
        if levels:
            excluded_counts = np.add.reduceat(
                parent_counts[
                    np.searchsorted(levels[-1].grams, ngram_suffix(level_ngrams, order))
                ],
                starts,
            )
            parent_indices = np.searchsorted(
                levels[-1].contexts, ngram_suffix(contexts, order - 1)
            )
            remaining_mass = 1 - excluded_counts / parent_totals[parent_indices]
        else:
            remaining_mass = np.maximum(256 - n_distinct, 1) / 256
        ngram_bits = np.log2(np.repeat(totals, n_distinct) / level_counts)
        levels.append(
            ContextTreeLevel(
                level_ngrams,
                ngram_bits,
                contexts,
                np.log2(totals / n_distinct * remaining_mass),
            )
        )
        parent_counts = level_counts
        parent_totals = totals
    return levels


def compute_code_lengths(
    tree: list[ContextTreeLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the exact code length in bits of each n-gram's last byte, backing off to shorter contexts as needed."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for order, (level_ngrams, ngram_bits, contexts, escape_bits) in reversed(
        list(enumerate(tree))
    ):
        suffixes = ngram_suffix(ngrams[pending], order + 1)
        ngram_found, indices = _search_sorted_keys(level_ngrams, suffixes)
        bits[pending[ngram_found]] += ngram_bits[indices]
        pending = pending[~ngram_found]
        context_found, indices = _search_sorted_keys(
            contexts, suffixes[~ngram_found] >> 8
        )
        bits[pending[context_found]] += escape_bits[indices]
    bits[pending] += 8
    return bits

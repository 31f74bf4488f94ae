"""Text processing within a task: size-bounded record batches and word hashes as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead bytes of non-ASCII whitespace and punctuation, and of scripts written without spaces.
_IS_RARE_LEAD_BYTE = np.array([byte == 0xC2 or byte >= 0xD6 for byte in range(256)])
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)


def with_evaluation_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, so that their columns are evaluated here and only once.

    Spark would otherwise inline a column's expression, such as a masked text, into the arguments of a Python UDF and
    into filters on its result. That repeats the work, and fails for expressions with lambdas.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def runs(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with at most ``size`` bytes of ``text``, not counting each slice's last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, so their memory pools would otherwise stay at peak size.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte of ``data``, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of each text within them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in ``texts`` and the offsets of each text within the hashes.

    Words are lowercased runs of letters and digits. In scripts written without spaces, each character is a word.
    """
    lowercased = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = flatten_to_bytes(lowercased)
    if _IS_RARE_LEAD_BYTE[data[data > 0xC1]].any():
        lowercased = pc.replace_substring_regex(
            lowercased, r"[^\x00-\x7f\pL\pM\pN]+", " "
        )
        data, offsets = flatten_to_bytes(
            pc.replace_substring_regex(lowercased, _UNSPACED_SCRIPTS, r" \0 ")
        )
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash each word in 8-byte blocks, mixing each block with the number of bytes remaining in the word.
    block_offsets = lengths_to_offsets((lengths + 7) >> 3)
    word_ids = offsets_to_segment_ids(block_offsets)
    bytes_consumed = (np.arange(len(word_ids)) - block_offsets[word_ids]) * 8
    bytes_remaining = (lengths[word_ids] - bytes_consumed).view(np.uint64)
    blocks = sliding_uint64(data)[starts[word_ids] + bytes_consumed] << (
        64 - 8 * np.minimum(bytes_remaining, 8)
    )
    hashes = np.add.reduceat(
        mix64(blocks + bytes_remaining * _GOLDEN_RATIO), block_offsets[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_ngrams(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` consecutive ``tokens``."""
    num_ngrams = max(len(tokens) - width + 1, 0)
    hashes = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO
        hashes += tokens[offset : offset + num_ngrams]
    return mix64(hashes)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingles of one text. A shorter text gives one shingle, or none if it has no words."""
    return hash_ngrams(words, min(width, max(len(words), 1)))


def iter_windows(
    texts: Iterable[np.ndarray], start_padding: np.ndarray, size: int = BATCH_BYTES
) -> Iterator[tuple]:
    """Yield ``texts`` as flat windows of about ``size`` tokens, for models with ``len(start_padding)`` context tokens.

    A window is ``(rows, tokens, valid_mask, offsets)``. It holds chunks of the texts indexed by ``rows``, each prefixed
    with its preceding context, or with ``start_padding`` at the start of a text. Of the n-grams starting at each token,
    ``valid_mask`` selects those that end within the same chunk, and ``offsets`` groups the selected n-grams by chunk.
    """

    def build_window(row_chunks: list[tuple[int, np.ndarray]]) -> tuple:
        rows, chunks = zip(*row_chunks)
        lengths = np.array([len(chunk) for chunk in chunks])
        valid_mask = np.ones(lengths.sum(), bool)
        valid_mask[np.cumsum(lengths)[:, None] - 1 - np.arange(len(start_padding))] = (
            False
        )
        return (
            np.array(rows),
            np.concatenate(chunks),
            valid_mask,
            lengths_to_offsets(lengths - len(start_padding)),
        )

    pending, pending_size = [], 0
    for row, text in enumerate(texts):
        padded = np.concatenate([start_padding, text])
        for start in range(0, len(text), size):
            pending.append((row, padded[start : start + len(start_padding) + size]))
            pending_size += len(pending[-1][1])
            if pending_size >= size:
                yield build_window(pending)
                pending, pending_size = [], 0
    if pending:
        yield build_window(pending)

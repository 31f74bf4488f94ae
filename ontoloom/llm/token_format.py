"""Binary format of a compressed token file. All numbers are little-endian. The sections are, in order:

- a header: the magic bytes ``RANSTOK1`` and the counts of distinct token ids, documents and blocks;
- the frequency table shared by all blocks: each token id that occurs, with its frequency;
- the document index: the id and token count of each document, in order;
- a checkpoint per block: its rANS lane states, its encoded word count and the CRC-32 of its token ids;
- the CRC-32 of all preceding sections;
- the rANS-encoded words of all blocks.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np

from ontoloom.llm.batches import lengths_to_offsets
from ontoloom.llm.rans import (
    IDS_PER_BLOCK,
    NUM_LANES,
    decode,
    encode,
    build_frequency_table,
)

MAGIC = b"RANSTOK1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_HEADER_FORMAT = "<8s3Q"
_SYMBOL_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("states", "<u8", NUM_LANES), ("n_words", "<u4"), ("crc32", "<u4")]
)


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False))


def write_file(stream: BinaryIO, documents: np.ndarray, ids: np.ndarray) -> None:
    """Write a token file from ``documents`` (a ``DOCUMENT_DTYPE`` array) and their concatenated token ``ids``."""
    frequencies = build_frequency_table(ids)
    states, words = encode(ids, frequencies)
    checksums = [
        ids_crc32(ids[start : start + IDS_PER_BLOCK])
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]
    used_ids = np.flatnonzero(frequencies)
    tables = (
        np.rec.fromarrays([used_ids, frequencies[used_ids]], _SYMBOL_DTYPE),
        documents,
        np.array(list(zip(states, map(len, words), checksums)), _CHECKPOINT_DTYPE),
    )
    index = struct.pack(_HEADER_FORMAT, MAGIC, *map(len, tables)) + b"".join(
        table.tobytes() for table in tables
    )
    stream.write(index + zlib.crc32(index).to_bytes(4, "little"))
    stream.write(np.concatenate(words).astype("<u4").tobytes())


class TokenFile:
    """Token file reader. Only the index is loaded eagerly. Raises ``ValueError`` on corrupt data."""

    def __init__(self, stream: BinaryIO):
        header = stream.read(struct.calcsize(_HEADER_FORMAT))
        if len(header) < struct.calcsize(_HEADER_FORMAT) or not header.startswith(
            MAGIC
        ):
            raise ValueError("not a token file")
        dtypes = (_SYMBOL_DTYPE, DOCUMENT_DTYPE, _CHECKPOINT_DTYPE)
        tables = [
            stream.read(count * dtype.itemsize)
            for count, dtype in zip(struct.unpack(_HEADER_FORMAT, header)[1:], dtypes)
        ]
        if zlib.crc32(b"".join([header, *tables])).to_bytes(4, "little") != stream.read(
            4
        ):
            raise ValueError("the index of the token file is damaged")
        symbols, self.documents, self._checkpoints = map(np.frombuffer, tables, dtypes)
        self.bounds = lengths_to_offsets(self.documents["n_tokens"])
        self._frequencies = np.bincount(symbols["id"], symbols["frequency"]).astype(
            np.uint32
        )
        self._word_bounds = lengths_to_offsets(self._checkpoints["n_words"])
        self._stream = stream
        self._words_at = stream.tell()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. Only the overlapping blocks are read, decoded and verified."""
        first_block = start // IDS_PER_BLOCK
        last_block = (end - 1) // IDS_PER_BLOCK
        checkpoints = self._checkpoints[first_block : last_block + 1]
        word_offsets = self._word_bounds[first_block : last_block + 2]
        self._stream.seek(self._words_at + 4 * word_offsets[0])
        words = np.frombuffer(
            self._stream.read(4 * (word_offsets[-1] - word_offsets[0])), "<u4"
        )
        ids = decode(
            checkpoints["states"],
            word_offsets[:-1] - word_offsets[0],
            words,
            self._frequencies,
        )
        base_offset = first_block * IDS_PER_BLOCK
        ids = ids[: self.bounds[-1] - base_offset]
        for block, expected_crc in enumerate(checkpoints["crc32"]):
            if (
                ids_crc32(ids[block * IDS_PER_BLOCK : (block + 1) * IDS_PER_BLOCK])
                != expected_crc
            ):
                raise ValueError(
                    f"block {first_block + block} of the token file is damaged"
                )
        return ids[start - base_offset : end - base_offset]

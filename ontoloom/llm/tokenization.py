"""Encode texts as token ids with a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ontoloom.llm.batches import lengths_to_offsets, flatten_to_bytes

# Larger batches have a higher share of duplicate words, so deduplication saves more work.
ENCODING_RUN_BYTES = 16 << 20

# Configuration of a lowercasing tokenizer that encodes each word independently of its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PUNCTUATION = "!#$%&()*,.:;?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
# Byte-level vocabularies map bytes that aren't printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        0x100 + _UNPRINTABLE_BYTES.index(n) if n in _UNPRINTABLE_BYTES else n
        for n in range(256)
    ],
    "<u2",
)
_END_OF_WORD_SUFFIX = "</w>"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode_deduplicated(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct text only once."""
    dict_array = texts.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


class _WordEncoder:
    """Encode individual words with a lowercasing word tokenizer.

    Normalization and pre-tokenization take twice as long as the BPE merges. For Latin letters with trailing punctuation
    they only lowercase and split off the punctuation, so a fast path passes those letters directly to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer, end_of_word_mask: np.ndarray):
        self._tokenizer = tokenizer
        self._ends_word = end_of_word_mask

    def _of_letters(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
        )
        byte_level_words = (
            _BYTE_TO_UNICODE[data]
            .tobytes()
            .decode("utf-16-le")
            .split(chr(_BYTE_TO_UNICODE[ord(" ")]))
        )
        tokens = chain.from_iterable(
            map(self._tokenizer.model.tokenize, byte_level_words)
        )
        ids = np.fromiter(map(attrgetter("id"), tokens), np.int32)
        word_ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return pa.ListArray.from_arrays(
            word_ends[lengths_to_offsets(np.diff(offsets) > 1)], ids
        )

    def _of_anything(self, words: pa.Array) -> pa.ListArray:
        ids = [
            array(
                "i", self._tokenizer.encode(word.as_py(), add_special_tokens=False).ids
            )
            for word in words
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))),
            np.frombuffer(b"".join(ids), np.intc),
        )

    def __call__(self, words: pa.Array) -> pa.ListArray:
        letters = pc.if_else(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            pc.ascii_rtrim(words, _PUNCTUATION),
            "",
        )
        data, offsets = flatten_to_bytes(words)
        split_offsets = np.append(
            np.column_stack([offsets[:-1], offsets[:-1] + pc.binary_length(letters)]),
            offsets[-1],
        )
        remainders = pa.LargeStringArray.from_buffers(
            2 * len(words), pa.py_buffer(split_offsets), pa.py_buffer(data)
        )[1::2]
        encoded_parts = [
            _encode_deduplicated(pc.utf8_lower(letters), self._of_letters),
            _encode_deduplicated(remainders, self._of_anything),
        ]
        interleaved = pa.concat_arrays(encoded_parts).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )


class Encoder:
    """A tokenizer whose definition is read on the driver, broadcast to executors and loaded by each task."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.id_type = np.dtype(
            "<u2" if len(model["vocab"]) + len(added_tokens) <= 1 << 16 else "<u4"
        )
        self.by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens)
            and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
            and all(
                chr(code_point) + _END_OF_WORD_SUFFIX in model["vocab"]
                for code_point in _BYTE_TO_UNICODE
            )
        )
        if self.by_word:
            self._ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in model["vocab"].items()
                    if token.endswith(_END_OF_WORD_SUFFIX)
                ]
            ] = True
        self._definition = spark.sparkContext.broadcast(definition)

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def for_documents(self, end_id: int) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Return a function that encodes each text and appends ``end_id``. Duplicate words are encoded once if safe."""
        tokenizer = self.load()
        end_token = np.array([end_id], self.id_type)

        def encode_by_word(texts: pa.Array) -> Iterator[np.ndarray]:
            split_texts = pc.ascii_split_whitespace(texts)
            encoded_words = _encode_deduplicated(
                split_texts.flatten(), _WordEncoder(tokenizer, self._ends_word)
            )
            ids = encoded_words.values.to_numpy()
            offsets = encoded_words.offsets.take(split_texts.offsets).to_pylist()
            return (ids[start:stop] for start, stop in pairwise(offsets))

        def encode_by_text(texts: pa.Array) -> Iterator[list[int]]:
            return (
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            )

        encode = encode_by_word if self.by_word else encode_by_text
        return lambda texts: (
            np.append(np.array(ids, end_token.dtype), end_token)
            for ids in encode(texts)
        )

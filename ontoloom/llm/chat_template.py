"""A chat template that operates on token ids, so message content can never be encoded as a special token.

A conversation renders as ``<chat>``, then ``<turn>ROLE<says>TEXT</turn>`` for each turn, then ``</chat>``. These
markers use reserved ids above the base vocabulary. Each role and text is escaped and encoded separately.
"""

import base64
import re
from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import tiktoken

from ontoloom.functions.text import WHITE_SPACE
from ontoloom.llm.batches import lengths_to_offsets

MARKERS = ("<chat>", "<turn>", "<says>", "</turn>", "</chat>")
# GPT-2 style pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ESCAPE_PATTERN = re.compile(rf"\\|<(?={'|'.join(marker[1:] for marker in MARKERS)})")
# SPLIT_PATTERN overflows the regex stack on a million consecutive spaces. This matches the same pieces it would produce
# for long whitespace runs: the whole run at the end of the text, otherwise all but the run's last character.
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<![{WHITE_SPACE}])([{WHITE_SPACE}]{{1000,}})(?![^{WHITE_SPACE}])"
)


class Turn(NamedTuple):
    role: str
    text: str


def escape(content: str) -> str:
    r"""Escape backslashes and markers in ``content``, e.g. ``</turn>`` becomes ``<\/turn>``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", content)


def unescape(escaped: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", escaped)


class ChatTemplate:
    """Encodes turns to token ids and decodes them, using a byte-level vocabulary in ``.tiktoken`` format."""

    def __init__(self, vocabulary: bytes):
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self._tokenizer = self._splitting_by(SPLIT_PATTERN)
        self.first_reserved_id = self._tokenizer.n_vocab

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _run_tokenizer(self) -> tiktoken.Encoding:
        return self._splitting_by(r"\s+")

    def _encode(self, content: str) -> list[int]:
        """Escape ``content`` and encode it using only base vocabulary ids."""
        ids = []
        for i, segment in enumerate(_LONG_WHITESPACE_RUN.split(escape(content))):
            ids += (self._run_tokenizer if i % 2 else self._tokenizer).encode_ordinary(
                segment
            )
        return ids

    def _decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(
            ids[ids < self.first_reserved_id].tolist(), errors="strict"
        )

    def assemble(
        self,
        turns: Sequence[Turn],
        add_start: bool,
        add_end: bool,
        loss_roles: Collection[str],
        loss_on_turn_end: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for consecutive turns, optionally adding the chat start and end markers."""
        chat, turn, says, turn_end, chat_end = (
            [self.first_reserved_id + i] for i in range(len(MARKERS))
        )
        segments, loss_indices = [chat * add_start], []
        for role, text in turns:
            segments += [turn, self._encode(role), says]
            if role in loss_roles:
                loss_indices.append(len(segments))
            segments += [self._encode(text), turn_end]
        segments.append(chat_end * add_end)

        offsets = lengths_to_offsets([len(segment) for segment in segments])
        loss_indices = np.array(loss_indices, np.intp)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[loss_indices]] += 1
        mask_deltas[offsets[loss_indices + 1 + loss_on_turn_end]] -= 1
        return (
            np.fromiter(chain(*segments), np.int32, offsets[-1]),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def parse(self, ids: np.ndarray) -> tuple[str, list[Turn]]:
        """Decode ``ids`` into the rendered conversation and its turns."""
        segments = [
            (MARKERS[ids[start] - self.first_reserved_id], self._decode(ids[start:end]))
            for start, end in pairwise(
                [*np.flatnonzero(ids >= self.first_reserved_id), len(ids)]
            )
        ]
        contents = [
            unescape(content)
            for marker, content in segments
            if marker in ("<turn>", "<says>")
        ]
        return "".join(chain(*segments)), list(map(Turn, contents[::2], contents[1::2]))

    def loss_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the content selected by the loss mask, concatenated and unescaped."""
        return unescape(self._decode(ids[mask]))

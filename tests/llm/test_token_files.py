"""Tests for tokenization against the ``tokenizers`` library, and lossless round trips through token files."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ontoloom.llm import queries, rans
from ontoloom.llm.token_files import read_manifest, read_token_files, write_token_files
from ontoloom.llm.token_format import DOCUMENT_DTYPE, TokenFile, write_file
from ontoloom.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.helpers import assert_same_rows, read_rows, collect_tuples
from tests.llm.corpus import documents, odd_rows, generate_text

_TOKENIZER_FILE = "word_bpe_49k.json"


def _stream(rows: list[tuple], end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(_TOKENIZER_FILE))
    start = 0
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append(
            (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        start += len(token_ids)
    return expected


def _serialize_token_ids(token_ids: np.ndarray) -> bytes:
    write_file(
        stream := io.BytesIO(),
        np.array([(1, True, len(token_ids))], DOCUMENT_DTYPE),
        token_ids,
    )
    return stream.getvalue()


@pytest.mark.parametrize("name", [_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    parts = [*map(chr, range(0x180)), *"ΣΟΔ́̈ 　K𠮷漢", *" " * 60, *"aeinrst.," * 20]
    parts += ["'s", "'ll", "<|endoftext|>", "<|EndOfText|>", "Word", "ÉTÉ"] * 5
    rng = random.Random(3)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    encode = encoder.for_documents(end_id=1)
    assert encoder.by_word == (name == _TOKENIZER_FILE)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(5000)]
    for text, token_ids in [
        *zip(texts[1:], encode(pa.array(texts)[1:]), strict=True),
        ("", *encode(pa.array([""]))),
    ]:
        assert token_ids.tolist() == [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ], repr(text)


@pytest.mark.parametrize(
    "count",
    [1, 31, 33, rans.IDS_PER_BLOCK - 1, rans.IDS_PER_BLOCK, 3 * rans.IDS_PER_BLOCK + 1],
)
@pytest.mark.parametrize("vocabulary", [1, 2, 256, 200_000])
def test_token_ranges_decode_independently(count, vocabulary):
    token_ids = (np.random.default_rng(count).zipf(1.2, count) % vocabulary).astype(
        np.uint32
    )
    token_file = TokenFile(io.BytesIO(_serialize_token_ids(token_ids)))
    for start, end in [
        (0, count),
        (count // 2, count),
        (count - 1, count),
        (count // 3, count // 3 + 1),
    ]:
        assert np.array_equal(token_file.read(start, end), token_ids[start:end])


def test_compressed_size_is_close_to_entropy():
    token_ids = np.random.default_rng(0).geometric(0.01, 1_000_000).astype(np.uint16)
    probabilities = np.unique(token_ids, return_counts=True)[1] / len(token_ids)
    assert (
        len(_serialize_token_ids(token_ids))
        < 1.03 * len(token_ids) * -(probabilities * np.log2(probabilities)).sum() / 8
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    token_ids = np.random.default_rng(0).integers(
        500, size=3 * rans.IDS_PER_BLOCK, dtype=np.uint32
    )
    valid_bytes = _serialize_token_ids(token_ids)

    def make_corrupt_file(offset: int) -> TokenFile:
        return TokenFile(
            io.BytesIO(
                valid_bytes[:offset]
                + bytes([valid_bytes[offset] ^ 1])
                + valid_bytes[offset + 1 :]
            )
        )

    with pytest.raises(ValueError, match="index"):
        make_corrupt_file(100)
    with pytest.raises(ValueError, match="block 2"):
        make_corrupt_file(len(valid_bytes) - 5000).read(0, len(token_ids))
    assert np.array_equal(
        make_corrupt_file(len(valid_bytes) - 5000).read(0, 2 * rans.IDS_PER_BLOCK),
        token_ids[: 2 * rans.IDS_PER_BLOCK],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            *((seed * 7 % 101 - 50, generate_text(seed)) for seed in range(101)),
            *odd_rows(),
            (500, generate_text(1, 100_000)),
        ],
        [],
    ],
)
def test_documents_round_trip_in_order_across_files(spark, tmp_path, rows):
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(_TOKENIZER_FILE),
        end_id=5,
        file_tokens=2000,
    )
    (tmp_path / "tokens-0000000-00000-left-by-a-lost-task.rans").write_bytes(b"half")
    assert_same_rows(read_token_files(spark, str(tmp_path)), _stream(rows, 5))
    manifest = sorted(
        collect_tuples(read_manifest(spark, str(tmp_path)), "file_name", "start")
    )
    assert len(manifest) >= len(rows) // 20 and manifest == sorted(
        manifest, key=lambda entry: entry[1]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows),
            str(tmp_path),
            resolve_tokenizer_path(_TOKENIZER_FILE),
            end_id=5,
        )


def test_sample_data_index_matches_reference(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_root / "sf0.01", "documents")
    ]
    expected = [
        (*index_fields, zlib.crc32(token_bytes))
        for *index_fields, token_bytes in _stream(rows, 1)
    ]
    assert_same_rows(
        queries.token_file_index(spark, str(data_root / "sf0.01")), expected
    )

"""Tests for sequence packing: plans assign each piece once, use few sequences and preserve every document."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from ontoloom.llm import queries
from ontoloom.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from ontoloom.llm.packing_plan import plan_patterns
from ontoloom.llm.tokenization import resolve_tokenizer_path
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    group_rows,
    read_rows,
    collect_tuples,
)
from tests.llm.corpus import documents, odd_rows, generate_text

_TOKENIZER_FILE = "word_bpe_49k.json"


def _count_packed_sequences(lengths: list[int], capacity: int) -> int:
    patterns = plan_patterns(Counter(lengths), capacity)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) <= capacity and pattern.copies > 0
        packed_counts.update(pattern.lengths * pattern.copies)
    assert packed_counts == Counter(lengths)
    return sum(pattern.copies for pattern in patterns)


def _best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


def _split_into_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(_TOKENIZER_FILE))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, piece in enumerate(
            np.split(token_ids, range(capacity, len(token_ids), capacity))
        ):
            pieces.append(
                (doc_id, index, index * capacity, len(piece), zlib.crc32(piece))
            )
    return pieces


def _group_by_sequence(assignments: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = group_rows(
        sorted(assignments, key=lambda row: row["offset"]), "sequence_id"
    )
    for pieces in sequences.values():
        *offsets, total = accumulate((row["length"] for row in pieces), initial=0)
        assert [row["offset"] for row in pieces] == offsets and total <= capacity
    return sequences


def test_packs_all_pieces_for_random_length_histograms():
    rng = random.Random(4)
    for _ in range(400):
        capacity = rng.randint(1, 60)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=6), k=rng.randrange(50)
        )
        assert _count_packed_sequences(lengths, capacity) <= _best_fit_decreasing(
            lengths, capacity
        )


def test_discards_exact_fit_patterns_that_increase_sequence_count():
    assert (
        _count_packed_sequences([1165] * 524 + [735] * 424 + [256] * 332, 2048) == 528
    )


def test_packing_is_near_optimal_for_small_inputs():
    @cache
    def count_min_sequences(lengths: tuple[int, ...], free_space: int) -> int:
        choices = (
            (length, lengths[:i] + lengths[i + 1 :]) for i, length in enumerate(lengths)
        )
        return min(
            (
                (
                    count_min_sequences(rest, free_space - n)
                    if n <= free_space
                    else 1 + count_min_sequences(rest, 30 - n)
                )
                for n, rest in choices
            ),
            default=0,
        )

    rng = random.Random(3)
    cases = [sorted(rng.choices(range(3, 22), k=9)) for _ in range(150)]
    excess_counts = Counter(
        _count_packed_sequences(lengths, 30) - count_min_sequences(tuple(lengths), 0)
        for lengths in cases
    )
    assert excess_counts.keys() <= {0, 1} and excess_counts[1] <= 3


def test_exact_fit_patterns_outperform_best_fit():
    lengths = [51, 27, 26, 23, 23] * 60
    assert (
        _count_packed_sequences(lengths, 100),
        _best_fit_decreasing(lengths, 100),
    ) == (90, 110)


@pytest.mark.parametrize("typical", [60, 600, 1200])
def test_realistic_lengths_need_no_more_sequences_than_best_fit(typical):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 0.8, 4000).astype(int)
        % 2048
        + 1
    ).tolist()
    assert _count_packed_sequences(lengths, 2048) <= _best_fit_decreasing(lengths, 2048)


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(2).integers(10**7, 10**8, 2048)
    assert len(plan_patterns(dict(enumerate(counts.tolist(), 1)), 2048)) < 3 * 2048


@pytest.mark.parametrize(
    "rows",
    [
        [
            *((size, generate_text(size, size)) for size in [*range(90), 100_000]),
            *odd_rows(),
        ],
        [],
    ],
)
def test_sequences_contain_every_piece(spark, rows):
    pieces_df = tokenize_into_pieces(
        documents(spark, rows),
        resolve_tokenizer_path(_TOKENIZER_FILE),
        end_id=0,
        capacity=64,
    )
    assignments_df = assign_pieces_to_sequences(
        pieces_df.withColumn("rank", pieces_df["start"]).withColumn(
            "offset", pieces_df["ids"]
        ),
        64,
    )
    assert_same_rows(
        assignments_df.select("doc_id", "piece", "rank", "length", "ids_crc32"),
        _split_into_chunks(rows, 64),
    )
    sequences = _group_by_sequence(collect_dicts(assignments_df), 64)
    for sequence_id, token_ids in collect_tuples(
        assemble_sequences(assignments_df), "sequence_id", "ids"
    ):
        token_ids = np.frombuffer(token_ids, "<u2").astype("<u4")
        for row in sequences[sequence_id]:
            assert (
                zlib.crc32(token_ids[row["offset"] :][: row["length"]])
                == row["ids_crc32"]
            )


def test_skewed_piece_length_is_ranked_in_slices(spark):
    length_expr = "if(id % 3 = 0, 4, 3) as length"
    pieces_df = spark.range(6000).selectExpr(
        "id as doc_id", "0 as piece", "0 as ids_crc32", length_expr
    )
    assert (
        len(
            _group_by_sequence(
                collect_dicts(assign_pieces_to_sequences(pieces_df, 10)), 10
            )
        )
        == 2000
    )
    with pytest.raises(ValueError, match="from 1 to 3"):
        assign_pieces_to_sequences(pieces_df, 3)


def test_sample_data_packing_is_complete_and_near_optimal(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_root / "sf0.01", "documents")
    ]
    assignments = collect_dicts(
        queries.packed_sequences(spark, str(data_root / "sf0.01"))
    )
    assert_same_rows(
        [tuple(row.values())[:5] for row in assignments], _split_into_chunks(rows, 2048)
    )
    assert (
        len(_group_by_sequence(assignments, 2048))
        <= ceil(sum(row["length"] for row in assignments) / 2048) + 1
    )

"""Tests for near-duplicate clustering, compared with brute-force pairwise edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ontoloom.llm import near_duplicates, queries
from ontoloom.llm.alignment import is_within_edit_distance
from ontoloom.llm.batches import mix64, shingles, word_hashes
from ontoloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from ontoloom.llm.order_minhash import (
    NUM_HASH_TABLES,
    sample_landmarks,
    label_kmer_occurrences,
    sketch,
)
from tests.helpers import assert_same_rows, read_rows, collect_tuples
from tests.llm.corpus import (
    documents,
    odd_rows,
    generate_text,
    word_shingles,
    generate_words,
)
from tests.volumes import peak_rows


def _edit_distance(left, right) -> int:
    token_ids = {token: i for i, token in enumerate({*left, *right})}
    right, positions = np.array([token_ids[token] for token in right]), np.arange(
        len(right) + 1
    )
    row = positions
    for token in left:
        row = np.concatenate(
            [
                row[:1] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (right != token_ids[token])),
            ]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row[-1])


def _is_near_duplicate(left: list[str], right: list[str]) -> bool:
    max_length = max(len(left), len(right))
    is_candidate = (
        5 * min(len(left), len(right))
        >= 4 * max_length
        <= 5 * (Counter(left) & Counter(right)).total()
    )
    return is_candidate and 5 * _edit_distance(left, right) <= max_length


def _brute_force_clusters(rows: list[tuple[int, str]], width: int = 1) -> list[tuple]:
    """Cluster texts by edit similarity of ``width``-word shingles. A width above 1 links fewer texts."""
    shingles_by_id = {
        doc_id: word_shingles(text, width) or [text] for doc_id, text in rows
    }
    shingle_sets, cluster_ids = {
        doc_id: set(doc_shingles) for doc_id, doc_shingles in shingles_by_id.items()
    }, {doc_id: doc_id for doc_id in shingles_by_id}
    for left, right in combinations(
        sorted(shingles_by_id, key=lambda doc_id: len(shingles_by_id[doc_id])), 2
    ):
        max_edits, (low_id, high_id) = len(shingles_by_id[right]) // 5, sorted(
            (cluster_ids[left], cluster_ids[right])
        )
        if low_id != high_id and len(shingles_by_id[right]) - len(
            shingles_by_id[left]
        ) <= max_edits >= len(shingle_sets[right] - shingle_sets[left]):
            if _is_near_duplicate(shingles_by_id[left], shingles_by_id[right]):
                cluster_ids = {
                    doc_id: low_id if cluster_id == high_id else cluster_id
                    for doc_id, cluster_id in cluster_ids.items()
                }
    cluster_sizes = Counter(cluster_ids.values())
    return [
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in cluster_ids.items()
    ]


def _apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(2)] = [
            f"w{rng.random()}".replace(".", "")
        ] * rng.randrange(2)
    return edited


@pytest.fixture
def alignments(monkeypatch) -> list[int]:
    """Record the number of candidate pairs aligned in each search stage."""
    original_aligned = near_duplicates._NearDuplicateSearch.aligned
    pair_counts = []

    def count_and_align(search, pairs, hashed_words):
        pair_counts.append(pairs.count())
        return original_aligned(search, pairs, hashed_words)

    monkeypatch.setattr(
        near_duplicates._NearDuplicateSearch, "aligned", count_and_align
    )
    return pair_counts


def test_banded_alignment_matches_full_edit_distance():
    rng = np.random.default_rng(6)
    for _ in range(300):
        left = rng.integers(1, rng.choice([3, 50]), rng.integers(0, 150))
        sampled_tokens = np.roll(
            left[rng.random(len(left)) < rng.uniform(0.6, 1)], rng.choice([0, 0, 20])
        )
        right = np.insert(
            sampled_tokens,
            rng.integers(0, len(sampled_tokens) + 1, rng.integers(0, 20)),
            2,
        )
        distance = _edit_distance(left.tolist(), right.tolist())
        assert is_within_edit_distance(
            left, right, distance
        ) and not is_within_edit_distance(right, left, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    kmers = mix64(np.arange(1, 301, dtype=np.uint64))

    def compute_similarity(other: np.ndarray) -> float:
        return (sketch(kmers) == sketch(label_kmer_occurrences(other))).mean()

    assert len(set(label_kmer_occurrences(np.tile(kmers, 3)))) == 900
    assert (
        compute_similarity(kmers[:-10]) > 0.7
        and compute_similarity(kmers[::-1]) == 0
        and compute_similarity(np.tile(kmers, 4)) < 0.2
    )


def test_landmark_filter_accepts_near_duplicates_and_rejects_swapped_halves():
    def build_landmarks(texts: list[list[str]]) -> pa.Array:
        kmers = [
            shingles(word_hashes(pa.array([" ".join(text)]))[0], 5) for text in texts
        ]
        return pa.array(
            [
                dict(
                    size=len(text_kmers),
                    landmarks=sample_landmarks(text_kmers).tobytes(),
                )
                for text_kmers in kmers
            ]
        )

    rng = random.Random(11)
    texts = [generate_words(size, size) for size in (100, 400, 5_000)] + [
        generate_words(1, 3),
        generate_words(2, 7) * 40,
    ]
    variants_by_text = [
        [_apply_random_edits(text, len(text) // 6, rng), text[len(text) // 5 :], text]
        for text in texts
    ]
    for variants in zip(*variants_by_text):
        assert (
            SimilarityConfig()
            .in_step(build_landmarks(texts), build_landmarks(variants))
            .all()
        )
    swapped = [text[len(text) // 2 :] + text[: len(text) // 2] for text in texts[:3]]
    assert (
        not SimilarityConfig()
        .in_step(build_landmarks(texts[:3]), build_landmarks(swapped))
        .any()
    )


def test_word_hashes_ignore_case_and_punctuation():
    texts = [
        "ÉTÉ—«Straße», a_b",
        "",
        "été straße a b",
        "abcdefghX abcdefghY",
        "漢字 ok",
    ]
    hashes, bounds = word_hashes(pa.array(["skipped", *texts])[1:])
    assert bounds.tolist() == [0, 4, 4, 8, 10, 13]
    assert hashes[:4].tolist() == hashes[4:8].tolist() and len(set(hashes)) == 9


def test_clusters_of_edited_copies_match_brute_force(spark):
    rng = random.Random(7)
    shared_passage = generate_words(999, 70)
    texts = []
    for group_id in range(25):
        members = [
            generate_words(group_id, rng.choice([30, 100, 250]))
            + shared_passage * (group_id % 2)
        ]
        for _ in range(rng.randrange(25)):
            parent = rng.choice(members)
            edit_rate = rng.choice([rng.uniform(0, 0.17), rng.uniform(0, 0.17), 0.8])
            members.append(
                _apply_random_edits(parent, round(len(parent) * edit_rate), rng)
            )
        middle = len(members[0]) // 2
        texts += [*members, members[0][middle:] + members[0][:middle]]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    expected = _brute_force_clusters(rows)
    assert 60 < len({row[1] for row in expected}) < len(rows) - 100
    assert_same_rows(find_near_duplicate_clusters(documents(spark, rows)), expected)


def test_high_recall_within_edit_threshold_and_no_matches_beyond_it(spark):
    rng, rows, edit_counts = random.Random(5), [], {}
    for doc_id in range(600):
        original, edit_counts[doc_id] = (
            generate_words(doc_id, 200),
            (10, 20, 30, 36, 40, 42)[doc_id % 6],
        )
        edit_positions = set(rng.sample(range(200), edit_counts[doc_id]))
        edited = [
            f"w{position}" if position in edit_positions else word
            for position, word in enumerate(original)
        ]
        assert _is_near_duplicate(original, edited) == (edit_counts[doc_id] <= 40)
        rows += [(doc_id, " ".join(original)), (1_000 + doc_id, " ".join(edited))]
    cluster_ids = dict(
        collect_tuples(
            find_near_duplicate_clusters(documents(spark, rows)), "doc_id", "class_id"
        )
    )
    match_counts = Counter(
        num_edits
        for doc_id, num_edits in edit_counts.items()
        if cluster_ids[1_000 + doc_id] == doc_id
    )
    assert (match_counts[10], match_counts[20], match_counts[42]) == (
        100,
        100,
        0,
    ) and match_counts.total() / 500 >= 0.95, match_counts


def test_rare_shingles_find_pairs_missed_by_anchors(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "sketch", lambda kmers: np.arange(NUM_HASH_TABLES)
    )
    rng = random.Random(8)
    rows = list(
        enumerate(
            " ".join(_apply_random_edits(generate_words(i % 12, 100), i % 7, rng))
            for i in range(120)
        )
    )
    actual = dict(
        collect_tuples(
            find_near_duplicate_clusters(documents(spark, rows)), "doc_id", "class_id"
        )
    )
    word_cluster_ids = {
        doc_id: cluster_id for doc_id, cluster_id, _ in _brute_force_clusters(rows)
    }
    assert all(
        actual[doc_id] == actual[cluster_id]
        for doc_id, cluster_id, _ in _brute_force_clusters(rows, width=5)
    )
    assert all(
        word_cluster_ids[doc_id] == word_cluster_ids[cluster_id]
        for doc_id, cluster_id in actual.items()
    )


def test_large_clusters_and_shared_passages_need_few_alignments(spark, alignments):
    rng = random.Random(9)
    duplicates = [generate_words(1, 150)] * 600 + [
        _apply_random_edits(generate_words(1, 150), 3, rng) for _ in range(600)
    ]
    overlapping_texts = [
        generate_words(2, 100) + generate_words(seed, 40) for seed in range(10, 610)
    ]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, enumerate(map(" ".join, duplicates + overlapping_texts)))
    )
    assert_same_rows(
        clusters_df,
        [
            (doc_id, 0, 1200) if doc_id < 1200 else (doc_id, doc_id, 1)
            for doc_id in range(1800)
        ],
    )
    assert sum(alignments) < 10 * 1800


def test_reordered_paragraphs_need_few_alignments(spark, alignments):
    rng = random.Random(10)
    paragraphs = [generate_words(seed, 40) for seed in range(12)]
    texts = [sum(rng.sample(paragraphs, 12), []) for _ in range(300)]
    texts += [_apply_random_edits(text, 5, rng) for text in texts[:20]]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_same_rows(
        clusters_df,
        [(doc_id, doc_id % 300, 1 + (doc_id % 300 < 20)) for doc_id in range(320)],
    )
    num_anchor_pairs, num_cross_cluster_pairs = alignments
    assert num_anchor_pairs < NUM_HASH_TABLES / 4 * len(
        texts
    ) and num_cross_cluster_pairs < len(texts)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *odd_rows(),
        (1, "ONE!"),
        (2, "!?"),
        (3, generate_text(-1004).upper()),
        (4, generate_text(4, 30_000)),
    ]
    rows.append((5, "new start " + generate_text(4, 29_000)))
    input_df = documents(spark, rows)
    cluster_ids = {
        9000: 9000,
        9001: 9000,
        9004: 1,
        1: 1,
        8999: 8999,
        None: 3,
        3: 3,
        4: 4,
        5: 4,
    }
    assert_same_rows(
        find_near_duplicate_clusters(input_df),
        [
            (doc_id, cluster_ids.get(doc_id, doc_id), 1 + (doc_id in cluster_ids))
            for doc_id, _ in rows
        ],
    )
    canonical_rows = {
        row
        for row in collect_tuples(input_df)
        if cluster_ids.get(row[0], row[0]) == row[0]
    }
    assert_same_rows(drop_near_duplicates(input_df), canonical_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_data_clusters_match_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_root / "sf0.01", "documents")
    ]
    assert_same_rows(
        queries.duplicate_classes(spark, str(data_root / "sf0.01")),
        _brute_force_clusters(rows),
    )


def test_shared_passage_does_not_explode_to_one_row_per_text_and_shingle(
    spark, monkeypatch
):
    texts = [generate_words(2, 300) + [f"own{i}"] * 40 for i in range(200)]
    search = near_duplicates._NearDuplicateSearch(
        documents(spark, enumerate(map(" ".join, texts))), SimilarityConfig()
    )
    nodes_df = search.sketches.selectExpr("node", "node as component")
    labelled_df = search.labelled(nodes_df, search.words_of(nodes_df))
    original_stored = search.stored
    peak_row_counts = []
    monkeypatch.setattr(
        search,
        "stored",
        lambda df, label: peak_row_counts.append(peak_rows(df))
        or original_stored(df, label),
    )
    candidate_groups_df = search.rare_circles(labelled_df)
    assert (
        collect_tuples(candidate_groups_df, "member.size", "member.room")
        == [(336, 296)] * 200
    )
    assert (
        candidate_groups_df.select("circle").distinct().count() == 1
        and max(peak_row_counts) < 200 * 296 / 4
    )

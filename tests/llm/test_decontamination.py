"""Decontamination tests, checked against brute-force containment of every benchmark item in every document."""

import random

import pytest

from ontoloom.llm import bloom, decontamination, queries
from ontoloom.llm.decontamination import (
    find_contained_items,
    detect_contamination,
    drop_contaminated,
    sketch_size,
)
from tests.helpers import assert_same_rows, read_rows, collect_tuples
from tests.llm.corpus import (
    documents,
    odd_rows,
    generate_text,
    word_shingles,
    generate_words,
)


def _make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def _brute_force_contamination(
    rows: list[tuple], items: list[tuple], min_containment: float = 0.5
) -> list[tuple]:
    item_shingles = [(item_id, set(word_shingles(text))) for item_id, text in items]
    widths = {len(shingle) for _, item in item_shingles for shingle in item}
    doc_shingles = [
        (
            doc_id,
            {shingle for width in widths for shingle in word_shingles(text, width)},
        )
        for doc_id, text in rows
    ]
    scores = [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if item
    ]
    return [row for row in scores if row[2] >= min_containment]


@pytest.mark.parametrize(("least", "filter_words"), [(0.5, bloom.MAX_WORDS), (0.8, 2)])
def test_finds_full_partial_and_split_matches_for_all_item_sizes(
    spark, monkeypatch, least, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng = random.Random(5)
    items = [
        (size, generate_text(10_000 + size, size))
        for size in (5, 6, 7, 9, 14, 20, 37, 70, 200, 900)
    ]
    rows = []
    for doc_id in range(300):
        filler = generate_words(doc_id, rng.choice([10, 300, 3000]))
        leaked = rng.choice(items)[1].split()
        leaked = leaked[: round(len(leaked) * rng.uniform(0.4, 1.2))]
        split_index = rng.choice([0, len(leaked) // 2])
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *leaked[split_index:],
                        *filler,
                        ", ".join(leaked[:split_index]).upper(),
                    ]
                ),
            )
        )
    expected = _brute_force_contamination(rows, items, least)
    assert 50 < len(expected) < 280
    assert_same_rows(
        find_contained_items(
            documents(spark, rows), _make_benchmark_df(spark, items), least
        ),
        expected,
    )


def test_finds_short_items_in_very_long_document(spark):
    items = enumerate(
        [
            "Zanzibar",
            "Mount Everest",
            "seven times eight",
            "capital of France? Paris",
            "eight times",
        ]
    )
    text = f"{generate_text(1, 150_000)} Capital of France: Paris, zanzibar {generate_text(2, 150_000)} seven times eight"
    rows = [
        (1, text),
        (2, f"mount everest {generate_text(3)}"),
        (3, "capital of France"),
        (4, "Everest mount"),
    ]
    matches_df = find_contained_items(
        documents(spark, rows), _make_benchmark_df(spark, items)
    )
    assert_same_rows(matches_df, [(1, 0, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 1, 1.0)])


def test_boilerplate_yields_few_candidates_and_no_false_negatives(spark, monkeypatch):
    common_phrase = generate_text(70_001, 9)
    rare_phrase = generate_text(70_002, 11)
    original_candidates = decontamination._candidates
    counts = []
    items = [
        (
            item_id,
            f"{common_phrase} {generate_text(5_000 + item_id, 12 + item_id % 40)}",
        )
        for item_id in range(1_000)
    ]
    items += [
        *(
            (item_id, f"{rare_phrase} {generate_text(item_id, 30)}")
            for item_id in range(1_000, 1_020)
        ),
        (2_000, f"{common_phrase} {rare_phrase}"),
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {common_phrase} {generate_text(-10 - doc_id, 20)}",
        )
        for doc_id in range(1_000)
    ]
    rows += [
        (doc_id, f"{rare_phrase} then {common_phrase * (doc_id % 2)}")
        for doc_id in range(1_000, 1_020)
    ]
    rows += [
        (2_000 + item_id, " ".join(text.split()[: 12 + item_id]))
        for item_id, text in items[:40]
    ]
    rows += [
        (3_000 + item_id, " ".join(text.split()[:20])) for item_id, text in items[:40]
    ]

    def spy_on_candidates(*args):
        counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", spy_on_candidates)
    expected = _brute_force_contamination(rows, items)
    assert sum(item_id == 2_000 for _, item_id, _ in expected) == 10
    assert_same_rows(
        find_contained_items(documents(spark, rows), _make_benchmark_df(spark, items)),
        expected,
    )
    assert counts[0] < len(rows), counts


def test_sketches_of_large_items_stay_small():
    assert [sketch_size(partition, 0.5) for partition in (0, 2, 4)] == [
        1,
        4,
        10,
    ] and sketch_size(9, 0.5) == 25


def test_handles_edge_case_documents_and_items(spark):
    rows = [
        *odd_rows(),
        (1, "Yes!"),
        (2, f"yes {generate_text(2)}"),
        (3, "他说：“今天天气很好。”"),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "yes"),
        (5, generate_text(-1001, 20)),
        (6, generate_text(-1001, 30)),
        (7, "今天 天气很好"),
    ]
    items += [(None, generate_text(-1004, 20)), (5, generate_text(-1001, 20))]
    input_df = documents(spark, rows)
    benchmark_df = _make_benchmark_df(spark, items)
    matches = {1: (1, 4), 2: (1, 4), 3: (1, 7), 8999: (2, 5), None: (1, None)}
    assert_same_rows(
        detect_contamination(input_df, benchmark_df),
        [
            (
                (doc_id, True, *matches[doc_id], 1.0)
                if doc_id in matches
                else (doc_id, False, 0, None, None)
            )
            for doc_id, _ in rows
        ],
    )
    assert_same_rows(
        drop_contaminated(input_df, benchmark_df),
        [row for row in collect_tuples(input_df) if row[0] not in matches],
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1))]
    assert (
        collect_tuples(
            drop_contaminated(documents(spark, rows), _make_benchmark_df(spark, [])),
            "doc_id",
            "text",
        )
        == rows
    )
    assert detect_contamination(
        documents(spark, []), _make_benchmark_df(spark, rows)
    ).isEmpty()


def test_contamination_matches_brute_force_on_sample_data(spark, data_root):
    tables = (
        read_rows(data_root / "sf0.01", name) for name in ("documents", "benchmark")
    )
    rows, items = ([tuple(row.values())[:2] for row in table] for table in tables)
    contaminated_ids = {
        doc_id for doc_id, _, _ in _brute_force_contamination(rows, items)
    }
    result_df = queries.benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert contaminated_ids
    assert_same_rows(
        result_df.select("doc_id", "contaminated"),
        [(doc_id, doc_id in contaminated_ids) for doc_id, _ in rows],
    )

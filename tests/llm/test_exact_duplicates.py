"""Exact deduplication tests, checked against grouping directly on the text."""

import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ontoloom.llm import queries
from ontoloom.llm.exact_duplicates import (
    EXACT_DUPLICATES_SQL,
    ExactMatchConfig,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    shifted_hash,
)
from ontoloom.operators import screens
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    odd_rows,
    generate_text,
)


def _group_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by text, ignoring ASCII case. The row to keep is last in each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[(row[1] or "").encode().lower()].append(row)
    return list(groups.values())


def _expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, group[-1][0], len(group), row_number == len(group))
        for group in _group_duplicates(rows)
        for row_number, (doc_id, _) in enumerate(group, 1)
    ]


def _make_rows_with_duplicates() -> list[tuple]:
    large_text = generate_text(1, 400_000)
    texts = [
        "Été",
        "été",
        "ÉTé",
        "a",
        "a\0",
        "a ",
        large_text,
        large_text.upper(),
        large_text[:-1] + "é",
        "é" + large_text[1:],
        *["Hot"] * 500,
    ]
    return [
        *enumerate(texts),
        *odd_rows(),
        (None, "hot"),
        (None, "nameless"),
        (None, "nameless"),
    ]


def test_groups_match_reference_sql_on_sample_data(spark, data_root):
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_root / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(EXACT_DUPLICATES_SQL).fetchall()
    assert any(not is_kept for *_, is_kept, _ in expected)
    assert_same_rows(queries.equal_texts(spark, str(data_root / "sf0.01")), expected)


def test_handles_edge_cases_large_texts_and_skewed_group(spark):
    rows = _make_rows_with_duplicates()
    groups_df = find_exact_duplicate_groups(
        documents(spark, rows), carried=["row", "a.b"]
    )
    assert_same_rows(
        groups_df, [(*row, "row", "a.b") for row in _expected_dedup_rows(rows)]
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    rows = _make_rows_with_duplicates()
    expected = [
        (*group[-1], *CONFLICTING_COLUMN_NAMES) for group in _group_duplicates(rows)
    ]
    assert_same_rows(drop_exact_duplicates(documents(spark, rows)), expected)


def test_hash_collisions_and_prefilter_false_positives_do_not_affect_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(screens, "SCREEN_WORDS", 4)
    rng = random.Random(4)
    rows = [
        (rng.randrange(150), "".join(rng.choices("abAé", k=rng.randrange(6))))
        for _ in range(300)
    ]
    groups_df = find_exact_duplicate_groups(
        documents(spark, rows), equality=ExactMatchConfig(chunk_bytes=3, prime=3)
    )
    assert_same_rows(groups_df, _expected_dedup_rows(rows))


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 15])
def test_chunked_fingerprint_matches_full_text_fingerprint(spark, chunk_bytes):
    texts = ["", "7 bytes", "𠮷" * 14, generate_text(2, 900)]
    config = ExactMatchConfig(chunk_bytes=chunk_bytes)
    chunks_df = config.fingerprinted(
        config.chunks(documents(spark, enumerate(texts)), F.lit(0)), with_data=False
    )
    expected = {
        (doc_id, shifted_hash(text.encode(), 0, config.prime))
        for doc_id, text in enumerate(texts)
    }
    assert set(collect_tuples(chunks_df, "doc_id", "fingerprint")) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).count() == 0

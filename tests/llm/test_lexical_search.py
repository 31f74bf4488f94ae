"""Tests for BM25 ranking, compared with brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from ontoloom.llm import ball_tree, lexical_search, queries
from ontoloom.llm.ball_tree import BallTree, SparseRows
from ontoloom.llm.batches import lengths_to_offsets
from ontoloom.llm.lexical_search import RANKED_DOCUMENTS_SQL, Bm25Params, rank_documents
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, odd_rows, generate_text


def _count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def _brute_force_bm25(
    rows: list[tuple], items: list[tuple], top_k: int, k1: int = 12, b: int = 25
):
    corpus = [
        (doc_id, counts) for doc_id, text in rows if (counts := _count_terms(text))
    ]
    total_terms = sum(counts.total() for _, counts in corpus)
    doc_freq = Counter(term for _, counts in corpus for term in counts)
    query_terms = defaultdict(Counter)
    for item_id, text in set(items):
        query_terms[item_id] += _count_terms(text)

    def score(query: Counter, term_freq: Counter) -> int:
        length_norm = 100 - b + b * term_freq.total() * len(corpus) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        }
        matched_terms = (term for term in query.elements() if term in term_freq)
        return sum(
            idf[term]
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + k1 * length_norm))
            for term in matched_terms
        )

    for item_id, query in query_terms.items():
        hits = sorted(
            (-score(query, counts), doc_id is None, doc_id) for doc_id, counts in corpus
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(hits[:top_k], 1)
            if neg_score
        )


def _make_items_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def _to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
    )


def _walk_ball_tree(node: BallTree):
    yield node
    for child in node.children:
        yield from _walk_ball_tree(child)


def test_sample_data_ranking_matches_sql(spark, data_root):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(
                str(data_root / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        expected = conn.sql(RANKED_DOCUMENTS_SQL).fetchall()
    assert len(expected) == 800
    assert_same_rows(
        queries.ranked_documents(spark, str(data_root / "sf0.01")), expected
    )


def test_ranks_edge_cases_ties_and_large_text_across_trees_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "TREE_VALUES", 500)
    monkeypatch.setattr(ball_tree, "LEAF_VECTORS", 3)
    tied_rows = [
        (doc_id, "Tied TEXT, tied") for doc_id in [None, *range(1300, 1000, -1), 1001]
    ]
    rows = [
        *((seed, generate_text(seed, seed)) for seed in range(200)),
        *tied_rows,
        *odd_rows(),
    ]
    rows.append((-5, generate_text(5, 400_000) + " last"))
    items = [(seed, generate_text(seed, 12)) for seed in range(8)] + [
        (20, "tied text"),
        (21, "LAST unknown"),
        (22, "unknown"),
    ]
    items += [*odd_rows(100), (23, "ka ka KA lo_mi")]
    ranked_df = rank_documents(
        documents(spark, rows), _make_items_df(spark, items), top=7, block_bytes=15_000
    )
    expected = list(_brute_force_bm25(rows, items, 7))
    assert [row[2] for row in expected if row[0] == 20] == [1001, *range(1001, 1007)]
    assert_same_rows(ranked_df, expected)


def test_ranks_with_small_blocks_and_custom_bm25_params(spark):
    rows = [(seed, generate_text(seed, seed)) for seed in range(60)]
    items = [(seed, generate_text(seed, 9)) for seed in range(6)]
    ranked_df = rank_documents(
        documents(spark, rows),
        _make_items_df(spark, items),
        100,
        Bm25Params(k1=20, b=100),
        block_bytes=250,
    )
    assert_same_rows(ranked_df, _brute_force_bm25(rows, items, 100, k1=20, b=100))


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "?"])],
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(spark, rows, items):
    assert (
        rank_documents(
            documents(spark, enumerate(rows)), _make_items_df(spark, enumerate(items))
        ).count()
        == 0
    )


@pytest.mark.parametrize("copies", [1, 300])
def test_inner_products_do_not_exceed_node_upper_bound(copies):
    rng = np.random.default_rng(copies)
    dense = rng.integers(2**31 - 9, 2**31, (600 // copies, 40)) * (
        rng.random((600 // copies, 40)) < 0.5
    )
    dense = np.repeat(dense, copies, axis=0)
    tree = BallTree(_to_sparse_rows(dense))
    for query in rng.integers(0, 2**25, (30, 40)):
        for node in _walk_ball_tree(tree):
            assert node.meet(np.arange(40), query)[0] >= int(
                (dense[node.rows] @ query).max()
            )


def test_search_prunes_nodes_far_from_query(monkeypatch):
    rng = np.random.default_rng(3)
    topics = np.repeat(np.eye(16, dtype=np.int64), 4, axis=1)
    dense = topics[rng.permutation(4096) % 16] * 1000 + rng.integers(1, 30, (4096, 64))
    tree = BallTree(_to_sparse_rows(dense))
    query = topics[5] * 9 + 1
    visited = []
    original_meet = BallTree.meet
    monkeypatch.setattr(
        BallTree,
        "meet",
        lambda node, *args: visited.append(node) or original_meet(node, *args),
    )
    top_10_threshold = np.sort(dense @ query)[-10]
    actual = dict(tree.search(np.arange(64), query, lambda: top_10_threshold))
    assert actual == {
        row: product
        for row, product in enumerate(dense @ query)
        if product >= top_10_threshold
    }
    assert len(visited) < len(list(_walk_ball_tree(tree))) / 2

"""Test the generic operators against brute-force implementations on random, skewed data."""

import hashlib
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ontoloom.operators import graphs, naming, screens
from ontoloom.operators.digests import compute_ordered_digest, compute_unordered_digest
from ontoloom.operators.graphs import connected_components, find_shortest_paths
from ontoloom.operators.ranking import with_row_number
from ontoloom.operators.screens import KeyBloomFilter
from ontoloom.operators.sequential import greedy_match_pairs
from ontoloom.operators.similarity import find_similar_sets
from tests.brute_force.text import allocate_unique_name
from tests.helpers import assert_same_rows, collect_tuples


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def test_row_numbers_continue_across_range_partitions_of_skewed_group(
    spark, chance, many_partitions
):
    group_counts, expected = Counter(), []
    for order in range(500):
        group = chance.choice(["hot", "hot", "hot", None, f"cold {order % 40}"])
        group_counts[group] += 1
        expected.append((group, order, group_counts[group]))
    df = spark.createDataFrame([row[:2] for row in expected], "grp string, ord int")
    assert_same_rows(with_row_number(df, ["grp"], ["ord"], "place"), expected)


@pytest.mark.parametrize(
    "method", [naming.names_by_trial, naming.names_by_counting, naming.unique_names]
)
def test_unique_names(spark, chance, many_partitions, method):
    used_names, expected = defaultdict(set), []
    for order in range(2000):
        scope = chance.choice([0, chance.randrange(60), chance.randrange(60)])
        suffixes = chance.choices(
            ["_2", "_2", "_3", "_5", "_1", "_02", "_40", "_" + "9" * 30],
            k=chance.choice([0, 0, 1, 1, 2, 3]),
        )
        requested_name = chance.choice(["Rel", "REL", "rel", "x"]) + "".join(suffixes)
        expected.append(
            (
                scope,
                order,
                requested_name,
                allocate_unique_name(requested_name, "_", used_names[scope]),
            )
        )
    df = spark.createDataFrame(
        [row[:3] for row in expected], "scope int, turn int, wanted_name string"
    )
    assert_same_rows(
        method(df, ["scope"], ["turn"], "_").select(*df.columns, "name"), expected
    )


def test_greedy_match_pairs_resolves_long_chain_in_few_iterations(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(
        graphs, "materialize", materialize_spy := Mock(wraps=graphs.materialize)
    )
    candidates = [
        (
            chance.randrange(5),
            chance.choice([0, chance.randrange(30)]),
            chance.randrange(30),
            order,
        )
        for order in range(300)
    ]
    candidates += [(9, (order + 1) // 2, order // 2, order) for order in range(2000)]
    matched, expected = set(), []
    for scope, left, right, order in candidates:
        if matched.isdisjoint(
            endpoints := {(scope, "left", left), (scope, "right", right)}
        ):
            matched |= endpoints
            expected.append((scope, left, right, order))
    df = spark.createDataFrame(candidates, "scope int, a int, b int, turn int")
    assert_same_rows(greedy_match_pairs(df, ["scope"], "a", "b", "turn"), expected)
    assert materialize_spy.call_count < 25


def _generate_graph_edges(rng) -> list[tuple]:
    """Return (scope, source, target) edges for a long chain, a star, a cycle, a sparse graph and a dense graph."""
    return [
        *((0, node, node + 1) for node in range(39)),
        *((1, node, 0) for node in range(40)),
        *((2, node, (node + 1) % 9) for node in range(9)),
        *((3, rng.randrange(40), rng.randrange(40)) for _ in range(30)),
        *((4, rng.randrange(25), rng.randrange(25)) for _ in range(70)),
    ]


def test_connected_components(spark, chance):
    edges = _generate_graph_edges(chance)
    components = {(scope, node): {node} for scope in range(5) for node in range(40)}
    for scope, source, target in edges:
        merged = components[scope, source] | components[scope, target]
        components.update({(scope, node): merged for node in merged})
    nodes = spark.createDataFrame(list(components), "scope int, node int")
    result = connected_components(
        nodes,
        spark.createDataFrame(edges, "scope int, node int, neighbour int"),
        ["scope"],
    )
    assert_same_rows(
        result,
        [
            (*key, min(component), len(component))
            for key, component in components.items()
        ],
    )


@pytest.mark.parametrize("scopes", [(0, 1, 2), (0, 3, 4)])
def test_shortest_paths(spark, chance, scopes):
    edges = [
        (*edge, f"edge {chance.random()}")
        for edge in _generate_graph_edges(chance)
        if edge[0] in scopes
    ]
    shortest = {}
    for _ in range(40):
        for scope, source, via, name in edges:
            reachable = [
                (end, hops)
                for (path_scope, start, end), (hops, _) in shortest.items()
                if (path_scope, start) == (scope, via)
            ]
            for target, hops in [(via, 0), *reachable]:
                shortest[scope, source, target] = min(
                    (hops + 1, name), shortest.get((scope, source, target), (99,))
                )
    result = find_shortest_paths(
        spark.createDataFrame(edges, "scope int, source int, target int, name string"),
        ["scope"],
    )
    assert_same_rows(
        result,
        [(*pair, *path) for pair, path in shortest.items() if pair[1] != pair[2]],
    )


def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(spark, chance):
    base_sets = [
        set(chance.sample(range(60), chance.choice([6, 7, 10, 15, 40])))
        for _ in range(25)
    ]
    variants = {
        frozenset(
            base ^ set(chance.sample([*base, *range(60, 70)], chance.randrange(5)))
        )
        for base in base_sets * 12
    }
    sets = list(enumerate(variant for variant in variants if len(variant) >= 5))
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    df = spark.createDataFrame(
        [(set_id, sorted(tokens)) for set_id, tokens in sets],
        "set_id int, tokens array<int>",
    )
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert_same_rows(find_similar_sets(df, Fraction(4, 5)), expected)


def test_ordered_digest_streams_group_spanning_multiple_batches(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 3, 'small', 'large') as key", "-id as place", "string(id) as text"
    )
    digests = compute_ordered_digest(
        df, ["key"], ["place"], F.col("text"), {"row_count": F.lit(2)}, copies=2
    )
    expected = [
        (
            key,
            hashlib.sha256(
                "".join(str(number) * 2 for number in reversed(numbers)).encode()
            ).hexdigest(),
            2 * len(numbers),
        )
        for key, numbers in (("small", range(3)), ("large", range(3, 30_000)))
    ]
    assert_same_rows(digests, expected)


def test_unordered_digest_ignores_order_but_not_duplicates(spark):
    df = spark.createDataFrame(
        [(key, text) for key in ("ab", "ba", "abb", "ac") for text in key],
        "key string, text string",
    )
    digests = dict(collect_tuples(compute_unordered_digest(df, ["key"], F.col("text"))))
    assert digests["ab"] == digests["ba"] and len(set(digests.values())) == 3


@pytest.mark.parametrize(
    ("words", "most_in_vain"), [(screens.SCREEN_WORDS, 0), (256, 200)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, words, most_in_vain
):
    monkeypatch.setattr(screens, "SCREEN_WORDS", words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) as key", "id as _screen_word")
    bloom = KeyBloomFilter(df.filter("_screen_word % 10 = 0"), "key")
    accepted, rejected = (
        {key for key, _ in collect_tuples(filter_fn(df, "key"))}
        for filter_fn in (bloom.passing, bloom.stopped)
    )
    assert (
        accepted >= {None, *range(10, 10_000, 10)}
        and len(accepted) <= 1_000 + most_in_vain
    )
    assert len(accepted | rejected) == len(accepted) + len(rejected) == 10_000

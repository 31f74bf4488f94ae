"""Classes with thousands of competing relationships are bound in a few passes, with the rows of brute force."""

import random
from unittest.mock import Mock

import pytest

from ontoloom.binding.model import BoundModel
from ontoloom.binding.relationships import FK_COLUMN_ASSIGNMENT_RULE
from ontoloom.ontology.model import SourceModel
from ontoloom.operators import graphs, sequential
from ontoloom.operators.sequential import decide_in_order, decide_in_passes
from ontoloom.queries import bindings
from tests.brute_force.binding import ReferenceBinding
from tests.helpers import assert_same_rows, table, collect_tuples
from tests.made_up_ontologies import request, make_triple

_PROPOSAL_SCHEMA = """class int, is_spare boolean, place int, one_relationship_per_pair boolean, range_iri string,
    key_type string, sharable array<string>,
    own struct<column_name: string, data_type: string, match_status: string, fault: string>"""
_DECISION_COLUMNS = "class place column_name data_type match_status reason".split()


def _make_hub_ontology(
    ontology_id: int, key_types: list[str]
) -> tuple[list[dict], list[dict]]:
    """The triples and catalog of a made-up hub, whose relationships to one target have foreign keys of these types."""
    triples, columns = [], [
        ("hub", f"fk{index}", data_type) for index, data_type in enumerate(key_types)
    ]
    for name in ("hub", "target"):
        triples += [
            (name, "rdf:type", "owl:Class"),
            (name, ":physicalClassName", name),
            (name, ":primaryKey", "Id"),
        ]
        triples += [
            (f"{name}/Id", "rdf:type", "owl:DatatypeProperty"),
            (f"{name}/Id", "rdfs:domain", f"urn:m#{name}"),
        ]
        columns.append((name, "Id", "long"))
    for index in range(len(key_types)):
        properties = {
            "rdf:type": "owl:ObjectProperty",
            "rdfs:domain": "urn:m#hub",
            "rdfs:range": "urn:m#target",
        }
        properties[":joinCondition"] = f"hub.fk{index} = target.Id"
        triples += [(f"link{index}", *pair) for pair in properties.items()]
    catalog_defaults = dict(lakehouse_id=ontology_id, table_schema=None, ordinal=1)
    return (
        [
            make_triple(ontology_id, f"urn:m#{subject}", *rest)
            for subject, *rest in triples
        ],
        [
            dict(
                catalog_defaults,
                table_name=name,
                column_name=column,
                data_type=data_type,
            )
            for name, column, data_type in columns
        ],
    )


def test_thousands_of_relationships_to_one_target_are_resolved_in_parallel(
    spark, monkeypatch
):
    cases = [
        (request(1, lakehouse_id=1), *_make_hub_ontology(1, ["date"] * 5_000)),
        (
            request(2, lakehouse_id=2, one_relationship_per_pair=True),
            *_make_hub_ontology(2, ["date", "binary", "long"] * 1_700),
        ),
    ]
    requests, triples, catalog = [case[0] for case in cases], *(
        sum((case[n] for case in cases), []) for n in (1, 2)
    )
    source = SourceModel(
        table(spark, "ontologies", requests), table(spark, "triples", triples)
    )
    model = BoundModel(source, table(spark, "catalog_columns", catalog))
    monkeypatch.setattr(bindings, "_model", lambda *_: model)
    monkeypatch.setattr(
        sequential, "materialize", materialize_spy := Mock(wraps=sequential.materialize)
    )
    monkeypatch.setattr(
        sequential,
        "connected_components",
        Mock(side_effect=AssertionError("nothing is left to walk")),
    )

    references = [ReferenceBinding(*case) for case in cases]
    for name in ("foreign_key_binding", "orphan_fk_columns"):
        expected = [
            (reference.id, *row)
            for reference in references
            for row in getattr(reference, f"{name}_rows")()
        ]
        assert len(expected) > 8_000
        assert_same_rows(getattr(bindings, name)(spark, ""), expected)
    assert [call.args[1] for call in materialize_spy.call_args_list].count(
        "decisions"
    ) <= 5


@pytest.mark.parametrize("passes", [0, 1, sequential.PARALLEL_PASSES])
def test_parallel_passes_with_fallback_match_sequential_fold(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(sequential, "PARALLEL_PASSES", passes)
    rng = random.Random(passes)
    rows = []
    types = ["int64", "int64", "string"]
    for position in range(2_400):
        column_names = [f"c{rng.randrange(3 + position % 12 * 12)}" for _ in range(4)]
        own_column = (
            column_names[0],
            rng.choice(types),
            "exact",
            rng.choice([None] * 3 + ["FK_COLUMN_UNRESOLVED"]),
        )
        target = f"t{rng.randrange(40)}"
        sharable = column_names[rng.randrange(2) : rng.randrange(5)]
        is_spare = rng.random() < 0.2
        one_per_pair = position % 2 == 0
        rows.append(
            (
                position % 12,
                is_spare,
                position,
                one_per_pair,
                target,
                rng.choice(types),
                sharable,
                own_column,
            )
        )
    decision_args = (
        spark.createDataFrame(rows, _PROPOSAL_SCHEMA),
        ["class"],
        ["is_spare", "place"],
        FK_COLUMN_ASSIGNMENT_RULE,
    )
    expected = collect_tuples(decide_in_order(*decision_args), *_DECISION_COLUMNS)
    assert len({row[-1] for row in expected}) == 5
    assert_same_rows(
        decide_in_passes(*decision_args).select(_DECISION_COLUMNS), expected
    )


def test_long_conflict_chain_is_resolved_with_bounded_materializations(
    spark, monkeypatch
):
    for module in (sequential, graphs):
        monkeypatch.setattr(module, "materialize", Mock(wraps=module.materialize))
    rows = [
        (
            0,
            False,
            n,
            False,
            "t",
            "int64",
            [f"c{n - 1}"],
            (f"c{n}", "int64", "exact", None),
        )
        for n in range(5_000)
    ]
    decisions_df = decide_in_passes(
        spark.createDataFrame(rows, _PROPOSAL_SCHEMA),
        ["class"],
        ["place"],
        FK_COLUMN_ASSIGNMENT_RULE,
    )
    assert_same_rows(
        decisions_df.select("place", "column_name"),
        [(n, f"c{n - n % 2}") for n in range(5_000)],
    )
    assert sequential.materialize.call_count + graphs.materialize.call_count < 25

"""Check that extraction and binding exactly match a brute-force reference on edge cases and the sample tables."""

from collections import Counter, defaultdict
from functools import cache

import pytest

from ontoloom.binding import reports, widths
from ontoloom.binding.model import BoundModel
from ontoloom.ontology.model import SourceModel
from ontoloom.ontology.options import POLICIES, get_policy_flags
from ontoloom.queries import bindings, ontologies
from ontoloom.sources.tables import Tables
from tests.brute_force.binding import ReferenceBinding
from tests.helpers import assert_same_rows, group_rows, read_rows, write_tables
from tests.made_up_ontologies import generate_tables

PER_ONTOLOGY_QUERIES = [
    name.removesuffix("_rows")
    for name in dir(ReferenceBinding)
    if name.endswith("_rows")
]


@pytest.fixture(scope="module", params=["made up", "sf0.01"])
def data_dir(request, spark, data_root, tmp_path_factory):
    is_synthetic = request.param == "made up"
    tables_dir = (
        write_tables(tmp_path_factory.mktemp("tables"), **generate_tables(400))
        if is_synthetic
        else str(data_root / request.param)
    )
    # All queries are views of the same model, so build it once to speed up the tests.
    model = bindings._model(spark, tables_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bindings, "_model", lambda *_: model)
        patch.setattr(ontologies, "source_model", lambda *_: model.source)
        yield tables_dir


@cache
def bound(data_dir: str, **changes) -> list[ReferenceBinding]:
    triples = group_rows(read_rows(data_dir, "triples"), "ontology_id")
    catalogs = group_rows(read_rows(data_dir, "catalog_columns"), "lakehouse_id")
    requests = [row | changes for row in read_rows(data_dir, "ontologies")]
    return [
        ReferenceBinding(
            row, triples[row["ontology_id"]], catalogs[row["lakehouse_id"]]
        )
        for row in requests
    ]


def test_finding_summary(spark, data_dir):
    findings_by_code = defaultdict(list)
    for reference in bound(data_dir):
        for code, *_ in reference.finding_log_rows():
            findings_by_code[code].append((reference.id, code))
            findings_by_code["ALL"].append((reference.id, code))
    expected = []
    for code, rows in findings_by_code.items():
        counts = Counter(ontology_id for ontology_id, _ in rows)
        blocked_ids = {
            ontology_id
            for ontology_id, finding_code in rows
            if finding_code.startswith("UNRESOLVED")
        }
        expected.append(
            (
                code,
                len(rows),
                len(counts),
                len(blocked_ids),
                max(sorted(counts), key=counts.get),
            )
        )
    assert_same_rows(bindings.finding_summary(spark, data_dir), expected)


def test_policy_comparison(spark, data_dir):
    expected = [
        (
            reference.id,
            policy,
            *map(
                reference.report().get,
                ["entities", "properties", "relationships", "skipped", "unresolved"],
            ),
        )
        for policy in POLICIES
        for reference in bound(data_dir, **get_policy_flags(policy))
        if reference.options.lakehouse_id is not None
        and reference.namespace is not None
    ]
    assert_same_rows(bindings.policy_comparison(spark, data_dir), expected)


def test_catalog_coverage(spark, data_dir):
    entities_by_table = defaultdict(list)
    for reference in bound(data_dir):
        for entity in reference.entities:
            if entity.accepted:
                entities_by_table[reference.options.lakehouse_id, *entity.hit].append(
                    (reference.id, entity)
                )
    expected = []
    for key, rows in group_rows(
        read_rows(data_dir, "catalog_columns"),
        "lakehouse_id",
        "table_schema",
        "table_name",
    ).items():
        columns = {row["column_name"] for row in rows} - {None}
        used_columns = {
            name for _, entity in entities_by_table[key] for name in entity.columns
        }
        expected.append(
            (
                *key,
                len(columns),
                len(dict(entities_by_table[key])),
                len(entities_by_table[key]),
                len(columns & used_columns),
            )
        )
    assert_same_rows(bindings.catalog_coverage(spark, data_dir), expected)


def test_binding_version_diff(spark, data_dir):
    properties = {
        reference.id: {
            (entity.entity, p.name): (p.column, p.type, p.source is entity.id)
            for entity, p in reference.exposed()
        }
        for reference in bound(data_dir)
    }
    expected, null_binding = [], (None, None)
    for reference in bound(data_dir):
        new = properties[reference.id]
        old = properties.get(reference.options.replaces_id, new)
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change_type = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                expected.append(
                    (
                        reference.id,
                        *key,
                        change_type,
                        *old.get(key, null_binding)[:2],
                        *new.get(key, null_binding)[:2],
                    )
                )
    assert_same_rows(bindings.binding_version_diff(spark, data_dir), expected)


def test_synthetic_ontologies_cover_all_skip_reasons_and_findings(spark, tmp_path):
    references = bound(write_tables(tmp_path, **generate_tables(400)))
    assert (
        len(
            {
                (row[0], row[-1])
                for reference in references
                for row in reference.skip_log_rows()
            }
        )
        == 31
    )
    assert (
        len(
            {
                row[:2]
                for reference in references
                for row in reference.finding_log_rows()
            }
        )
        == 15
    )


def test_wide_class_bindings_match_reference(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **generate_tables(400))
    monkeypatch.setattr(widths, "ORDINARY_WIDTH", 10)
    monkeypatch.setattr(reports, "FORMS_PER_SLICE", 1)
    tables = Tables(spark, data_dir)
    model = BoundModel(
        SourceModel(tables["ontologies"], tables["triples"]), tables["catalog_columns"]
    )
    monkeypatch.setattr(bindings, "_model", lambda *_: model)
    query_names = "column_match property_binding foreign_key_binding orphan_fk_columns bound_properties column_suggestions"
    for name in query_names.split():
        expected = [
            (reference.id, *row)
            for reference in bound(data_dir)
            for row in getattr(reference, f"{name}_rows")()
        ]
        assert_same_rows(getattr(bindings, name)(spark, data_dir), expected)

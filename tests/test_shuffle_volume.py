"""Test the shuffle volume of extraction, binding and export with auto broadcast disabled."""

import pytest

from ontoloom.binding import diagnostics, metadata, schema_graph
from ontoloom.ontology import model as source_models
from ontoloom.queries import bindings
from tests.helpers import assert_same_rows, collect_tuples, write_tables
from tests.made_up_ontologies import generate_tables
from tests.volumes import measure_shuffle_writes


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Build a fully computed model from synthetic ontologies."""
    return bindings._model(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **generate_tables(60))
    ).complete()


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _count_stage_shuffle_rows(pipeline, stage_name: str) -> int:
    """Recompute a stage from its cached upstream stages and return the number of shuffled rows."""
    del vars(pipeline)[f"_{stage_name}"]
    return measure_shuffle_writes(
        pipeline.spark, lambda: getattr(pipeline, stage_name)
    )["rows"]


def test_facts_are_materialized_without_shuffle(model):
    assert _count_stage_shuffle_rows(model.source, "facts") == 0


def test_property_matching_shuffles_each_input_at_most_once(spark, model):
    inputs = (
        model.classes,
        model.source.data_properties,
        model.column_index.join(model.classes, "table"),
    )
    assert measure_shuffle_writes(spark, model.property_hits().collect)["rows"] <= sum(
        df.count() for df in inputs
    )


def test_resources_are_unchanged_when_ontologies_exceed_broadcast_threshold(
    model, monkeypatch
):
    monkeypatch.setattr(source_models, "BROADCAST_ONTOLOGIES", 0)
    source = source_models.SourceModel(model.source.ontologies, model.source.triples)
    assert_same_rows(source.resources, collect_tuples(model.source.resources))


def test_grouping_triples_by_subject_reduces_shuffle_bytes(spark):
    triples = spark.range(0, 8_000, numPartitions=2).selectExpr(
        "id div 800 ontology_id",
        "sha2(string(id div 8), 512) s",
        "string(id % 8) p",
        "'x' o",
        "'literal' o_kind",
    )
    sizes = schema_graph.compute_graph_sizes(triples)
    assert (
        measure_shuffle_writes(spark, sizes.collect)["bytes"]
        < measure_shuffle_writes(spark, triples.distinct().collect)["bytes"] / 2
    )
    assert collect_tuples(sizes, "triples", "literal_chars") == [(800, 800)] * 10


def test_build_lineage_ids_does_not_shuffle_elements(spark, model):
    header_shuffle_rows = measure_shuffle_writes(
        spark, model.source.headers.select("ontology_id", "name").collect
    )["rows"]
    assert (
        measure_shuffle_writes(spark, metadata.build_lineage_ids(model).collect)["rows"]
        <= header_shuffle_rows
    )


def test_lookup_findings_does_not_shuffle_properties_without_notes(spark, model):
    max_shuffle_rows = (
        model.data_properties.filter("size(notes) > 0").count()
        + model.bound_entities.count()
    )
    assert (
        measure_shuffle_writes(spark, diagnostics.lookup_findings(model).collect)[
            "rows"
        ]
        <= max_shuffle_rows
    )


def test_value_lists_shuffle_only_permitted_resources(spark, model):
    member_count = model.source.facts.filter("role = 'permitted'").count()
    unrelated_triples = model.source.ontologies.crossJoin(spark.range(100)).selectExpr(
        "ontology_id",
        "'urn:made-up:' || id as s",
        "'iri' s_kind",
        "'rdfs:label' p",
        "'x' o",
        "'literal' o_kind",
    )
    triples = model.source.triples.unionByName(
        unrelated_triples, allowMissingColumns=True
    )
    value_lists = source_models.SourceModel(
        model.source.ontologies, triples
    ).value_lists
    assert (
        0
        < measure_shuffle_writes(spark, value_lists.collect)["rows"]
        <= 3 * member_count
    )

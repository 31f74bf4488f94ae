"""A batch of many ontologies is split into parts, which give the same rows with far fewer shuffles."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from ontoloom.binding import diagnostics, metadata, reports, schema_graph, widths
from ontoloom.binding.model import BoundModel
from ontoloom.ontology import model as source_models
from ontoloom.operators import joins
from ontoloom.plans.convert import BINDING_TABLES, convert, write_binding_table
from ontoloom.publishing.carryover import apply_tag_mapping
from ontoloom.publishing.store import StoreSnapshot
from ontoloom.queries import bindings
from ontoloom.storage.buckets import buckets_of
from tests.helpers import assert_same_rows, collect_tuples, write_tables
from tests.made_up_ontologies import generate_tables, make_triple
from tests.volumes import measure_shuffle_writes

_SPLIT_THRESHOLDS = dict(
    MANY_ONTOLOGIES=100, ORDINARY_FACTS=3_000, FACTS_PER_SLICE=5_000
)


@pytest.fixture(scope="module", autouse=True)
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Made-up ontologies, of which a repeated triple makes six large."""
    tables = generate_tables(120)
    filler = [
        make_triple(row["ontology_id"], "urn:made-up", "rdfs:label", "x")
        for row in tables["ontologies"][:6]
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        **tables | {"triples": tables["triples"] + filler * 3_000},
    )


def _build_split_model(spark, data_dir: str) -> BoundModel:
    model = bindings._model(spark, data_dir)
    with patch.multiple(source_models, **_SPLIT_THRESHOLDS):
        assert len(model.parts) == 2
    return model


@pytest.fixture(scope="module")
def split(spark, data_dir):
    return _build_split_model(spark, data_dir).complete()


@pytest.fixture(scope="module")
def whole(spark, data_dir):
    return bindings._model(spark, data_dir).complete()


def test_a_split_model_leaves_no_trace_in_the_session_or_in_its_tables(
    spark, split, whole
):
    assert_same_rows(split.relationships, collect_tuples(whole.relationships))
    assert (
        split.columns.schema == whole.columns.schema
        and split.columns.sparkSession is spark
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    assert not spark.catalog.listTables(pattern="ontoloom_*")


def test_large_ontologies_are_kept_out_of_the_buckets(split):
    ordinary, large = split.parts
    assert buckets_of(ordinary.columns) and not buckets_of(large.columns)
    assert (ordinary.runs.count(), large.runs.count()) == (split.runs.count() - 6, 6)


def test_no_task_reads_more_than_a_slice_of_the_facts(split):
    sizes = collect_tuples(
        split.source.facts.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert max(sizes) == (_SPLIT_THRESHOLDS["FACTS_PER_SLICE"],)


def test_wide_classes_in_buckets_are_bound_just_like_ordinary_ones(
    spark, data_dir, whole, monkeypatch
):
    monkeypatch.setattr(widths, "ORDINARY_WIDTH", 10)
    ordinary, _ = _build_split_model(spark, data_dir).parts
    columns = ["ontology_id", *BINDING_TABLES["properties"]]
    assert ordinary.widths.has_wide
    assert_same_rows(
        ordinary.columns.select(columns),
        collect_tuples(ordinary.source.own(whole.columns), *columns),
    )


def _shuffled_rows(
    step: Callable[[BoundModel], DataFrame], *models: BoundModel
) -> list[int]:
    """How many rows ``step`` shuffles for each of two models, for which it must give the same result."""
    results = []
    moved = [
        measure_shuffle_writes(
            model.spark, lambda: results.append(collect_tuples(step(model)))
        )["rows"]
        for model in models
    ]
    assert results[0]
    assert_same_rows(*results)
    return moved


def _assert_bucketing_reduces_shuffle(
    step: Callable[[BoundModel], DataFrame], split: BoundModel, whole: BoundModel
) -> None:
    moved_split, moved_whole = _shuffled_rows(step, split, whole)
    assert moved_split < moved_whole / 2


@pytest.fixture
def files(spark):
    """Made-up files of two definitions, each with a tag of its own."""
    return spark.range(2_000).selectExpr(
        "id % 2 definition_id", "'f' || id file_path", "'t' || id || ';' body"
    )


def test_pieces_without_a_carried_tag_are_not_shuffled(spark, files):
    builds = files.selectExpr(
        "definition_id as build_id", "9L as live_id", "file_path", "body"
    )
    carried = spark.sql(
        "select 1L as build_id, 9L as live_id, 't7;' as new_tag, 'kept' as old_tag"
    )
    found = []
    assert (
        measure_shuffle_writes(
            spark,
            lambda: found.extend(
                collect_tuples(apply_tag_mapping(builds, carried), "body")
            ),
        )["rows"]
        < 100
    )
    assert_same_rows(
        found, [("kept" if number == 7 else f"t{number};",) for number in range(2_000)]
    )


def test_the_files_of_live_items_are_picked_without_a_shuffle_unless_the_items_are_too_many(
    spark, files, monkeypatch
):
    live = spark.sql("select 1L as definition_id, string(null) as version")
    held = StoreSnapshot(live, live.limit(0), None, files)
    assert measure_shuffle_writes(spark, lambda: held.files.collect())["rows"] < 100
    expected = collect_tuples(files.filter("definition_id = 1"))
    assert_same_rows(held.files.drop("piece"), expected)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same_rows(held.files.drop("piece"), expected)


def test_foreign_keys_are_described_in_their_buckets(split, whole):
    moved_split, moved_whole = _shuffled_rows(
        metadata.foreign_key_metadata, split, whole
    )
    annotations = whole.source.facts.filter("role = 'annotation'").count()
    assert moved_split - annotations < (moved_whole - annotations) / 2


def test_iri_collisions_are_found_in_their_buckets(split, whole):
    _assert_bucketing_reduces_shuffle(schema_graph.iri_collisions, split, whole)


def test_only_the_properties_of_compared_versions_are_shuffled(split, whole):
    versions = dict(
        collect_tuples(whole.source.ontologies, "ontology_id", "replaces_id")
    )
    sizes = dict(
        collect_tuples(whole.columns.filter("exposed").groupBy("ontology_id").count())
    )
    compared = sum(
        sizes.get(new, 0) + sizes.get(old, 0)
        for new, old in versions.items()
        if old in versions
    )
    assert max(
        _shuffled_rows(reports.version_changes, split, whole)
    ) <= compared + 4 * len(versions)


def test_findings_are_made_in_their_buckets(split, whole):
    _assert_bucketing_reduces_shuffle(diagnostics.findings, split, whole)


def test_columns_meet_their_tables_in_their_buckets(split, whole):
    moved_split, moved_whole = _shuffled_rows(reports.table_coverage, split, whole)
    assert moved_split < moved_whole - whole.columns.count() / 2


def test_the_property_table_is_checked_and_written_in_its_buckets(
    spark, split, whole, tmp_path_factory
):
    def written(model: BoundModel) -> DataFrame:
        rows = write_binding_table(
            model, "properties", str(tmp_path_factory.mktemp("bindings"))
        )
        assert rows.sparkSession is spark and not buckets_of(rows)
        return rows

    _assert_bucketing_reduces_shuffle(written, split, whole)


def test_entities_are_measured_in_their_buckets(split, whole):
    _assert_bucketing_reduces_shuffle(reports.entity_sizes, split, whole)


def test_skips_are_logged_in_their_buckets(split, whole):
    _assert_bucketing_reduces_shuffle(diagnostics.skips, split, whole)


def test_unmapped_columns_are_found_in_their_buckets(split, whole):
    _assert_bucketing_reduces_shuffle(
        lambda model: model.unmapped_columns, split, whole
    )

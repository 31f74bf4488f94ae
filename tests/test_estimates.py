"""Check that sketches stay within their error bounds and predictions beat a majority baseline on held-out data."""

import json

import pytest

from ontoloom.instances.bindings import Entity
from ontoloom.instances.discovery import (
    find_foreign_key_candidates,
    find_key_candidates,
)
from ontoloom.plans.predict import predict_column_types, predict_subject_areas
from ontoloom.queries import catalogs, instances, ontologies
from ontoloom.sources.tables import Tables
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    table,
    collect_tuples,
    write_tables,
)
from tests.made_up_ontologies import request, make_triple


@pytest.fixture(scope="module")
def lopsided(spark) -> dict:
    """Build a table whose columns have 0 to 200,000 distinct values and known containment ratios in the key column."""
    columns = [
        "id",
        "id + 100000 as half",
        "if(id % 3 = 0, -1, id) as nearly_all",
        "id % 4 - 1 as few",
        "bigint(null) as none",
    ]
    return {
        "rows": spark.range(200_000).selectExpr(
            *columns, "if(id % 2 = 0, '', null) as blank", "0.5d as unfit"
        )
    }


def test_distinct_estimates(lopsided):
    exact_counts = dict(
        id=200_000, half=200_000, nearly_all=133_334, few=4, none=0, blank=1
    )
    candidates = {
        row["column_name"]: row
        for row in collect_dicts(find_key_candidates(lopsided, ["rows"]))
    }
    assert {
        name: row["distinct_estimate"] for name, row in candidates.items()
    } == pytest.approx(exact_counts, rel=0.05)
    assert (candidates["blank"]["row_count"], candidates["blank"]["null_count"]) == (
        200_000,
        100_000,
    )
    assert 0.95 <= candidates["id"]["uniqueness"] <= 1
    assert {
        row["uniqueness"]
        for row in collect_dicts(
            find_key_candidates({"rows": lopsided["rows"].limit(0)}, ["rows"])
        )
    } == {None}


def test_containment_estimates(lopsided):
    entity = Entity("Row", "rows", "id")
    candidates = collect_dicts(find_foreign_key_candidates(lopsided, entity, [entity]))
    containment_by_column = {
        row["source_column"]: row["containment"] for row in candidates
    }
    assert containment_by_column == pytest.approx(
        dict(half=0.5, nearly_all=133_333 / 133_334, few=0.75, none=None)
    )
    assert [
        row["source_column"] for row in candidates if row["proposed"] is not False
    ] == ["nearly_all"]


def test_estimates_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_table = {
        name: read_rows(data_dir, name) for name in ("subscribers", "premises")
    }

    def get_distinct_values(column: str) -> set:
        return {
            row.get(column)
            for table_rows in rows_by_table.values()
            for row in table_rows
        } - {None}

    estimates = collect_tuples(
        instances.approx_key_candidates(spark, data_dir),
        "column_name",
        "distinct_estimate",
    )
    assert len(estimates) == 14
    assert all(
        estimate == pytest.approx(len(get_distinct_values(column)), rel=0.05)
        for column, estimate in estimates
    )
    fk_candidates = collect_tuples(instances.approx_fk_discovery(spark, data_dir))
    assert len(fk_candidates) == 8
    for source, target, containment, _ in fk_candidates:
        assert containment == pytest.approx(
            len(get_distinct_values(source) & get_distinct_values(target))
            / len(get_distinct_values(source))
        )


def _assert_beats_baseline(
    rows: list[dict], label_col: str, prediction_col: str, output_dir
) -> None:
    training_labels = [
        row[label_col] for row in rows if row[label_col] and not row["held_out"]
    ]
    held_out_rows = [row for row in rows if row[label_col] and row["held_out"]]
    majority_label = max(sorted(set(training_labels)), key=training_labels.count)
    accuracy = sum(
        row[label_col] == row[prediction_col] for row in held_out_rows
    ) / len(held_out_rows)
    baseline = sum(row[label_col] == majority_label for row in held_out_rows) / len(
        held_out_rows
    )
    assert accuracy >= baseline + 0.2
    assert {row[prediction_col] for row in rows} <= set(training_labels)
    (report_path,) = output_dir.glob("*/accuracy/part-*")
    assert json.loads(report_path.read_bytes()) == pytest.approx(
        dict(held_out_rows=len(held_out_rows), accuracy=accuracy, baseline=baseline)
    )


def test_column_type_prediction(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    predictions = predict_column_types(
        Tables(spark, data_dir)["catalog_columns"].repartition(5), str(tmp_path)
    )
    _assert_beats_baseline(
        collect_dicts(predictions), "known_type", "predicted_type", tmp_path
    )
    assert_same_rows(
        catalogs.column_type_prediction(spark, data_dir), collect_tuples(predictions)
    )


def test_subject_area_prediction(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    predictions = predict_subject_areas(
        ontologies.source_model(Tables(spark, data_dir)), str(tmp_path)
    )
    _assert_beats_baseline(
        collect_dicts(predictions), "known_area", "predicted_area", tmp_path
    )
    assert_same_rows(
        ontologies.subject_area_prediction(spark, data_dir), collect_tuples(predictions)
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    catalog = table(
        spark,
        "catalog_columns",
        [
            dict(
                lakehouse_id=5,
                table_name="t",
                column_name="Open Date",
                data_type="date",
            )
        ],
    )
    assert collect_tuples(
        predict_column_types(catalog, f"{tmp_path}/types"),
        "known_type",
        "predicted_type",
    ) == [("dateTime", "string")]
    triples = [
        make_triple(5, "urn:a#Van", "rdf:type", "owl:Class"),
        make_triple(5, "urn:a#Van", ":subjectArea", "Fleet"),
    ]
    area_predictions = ontologies.subject_area_prediction(
        spark, write_tables(tmp_path, ontologies=[request(5)], triples=triples)
    )
    assert collect_tuples(area_predictions, "known_area", "predicted_area") == [
        ("fleet", None)
    ]


def test_sliced_duplicate_table_groups_emit_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(catalogs.lookalikes, "TABLES_PER_SLICE", 3)
    rows = [
        dict(lakehouse_id=lakehouse_id, table_name="t", column_name=name)
        for lakehouse_id in range(20)
        for name in "abcdef"[: 5 + lakehouse_id % 2]
    ]
    pairs = catalogs.lookalikes.find_similar_table_pairs(
        table(spark, "catalog_columns", rows)
    )
    expected = [
        (a, b, 5 / 6 if (a + b) % 2 else 1.0) for b in range(20) for a in range(b)
    ]
    assert_same_rows(pairs.select("lakehouse_a", "lakehouse_b", "similarity"), expected)

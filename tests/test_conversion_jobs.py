"""Test conversion job output, including jobs that read from files or publish to the item store."""

import csv
import json
from pathlib import Path

import pytest

from ontoloom.cli import main
from ontoloom.instances.relationships import build_edges
from ontoloom.ontology.options import BindOptions
from ontoloom.plans.convert import OutputOptions, convert, render_definitions
from ontoloom.plans.deploy import convert_and_publish, read_builds
from ontoloom.publishing.changes import audit_bindings
from ontoloom.publishing.consistency import find_dangling_references
from ontoloom.publishing.folders import compute_folder_paths
from ontoloom.queries import deployments
from ontoloom.sources.tables import SCHEMAS, Tables
from tests.brute_force import catalogs
from tests.brute_force.text import first_true_condition
from tests.helpers import assert_same_rows, group_rows, read_rows, table, write_tables
from tests.made_up_fleet import (
    FLEET_TURTLE,
    FLEET_COLUMNS,
    LAKEHOUSE,
    sample_models,
)


def _read_output_lines(base_dir: Path, pattern: str) -> list[str]:
    return [
        line
        for file in sorted(base_dir.glob(f"{pattern}/part-*"))
        for line in file.read_text("utf-8").splitlines()
    ]


def test_convert_and_deploy_outcomes_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    workspace_by_lakehouse = {
        row["lakehouse_id"]: row["workspace_id"]
        for row in read_rows(data_dir, "lakehouses")
    }
    live_items = group_rows(
        [row for row in read_rows(data_dir, "definitions") if row["stage"] == "live"],
        "workspace_id",
        "display_name",
    )
    files = group_rows(read_rows(data_dir, "definition_files"), "definition_id")
    expected, deployed_targets = [], set()
    for reference in sorted(sample_models(data_dir), key=lambda model: -model.id):
        target, exit_code = (
            workspace_by_lakehouse.get(reference.options.lakehouse_id),
            reference.name,
        ), reference.report()["exit_code"]
        outcome = first_true_condition(
            failed=exit_code == 1,
            nothing_to_deploy=not reference.entities or target[0] is None,
            unresolved=exit_code == 2,
            ambiguous=len(live_items[target]) > 1,
            superseded=target in deployed_targets,
            updated=live_items[target],
            created=True,
        )
        counts = [None] * 3
        if outcome in ("created", "updated"):
            deployed_targets.add(target)
            new_paths = {
                f"entities/{entity.entity}.tmdl" for entity in reference.entities
            }
            old_paths = {
                row["file_path"]
                for item in live_items[target]
                for row in files[item["definition_id"]]
                if row["file_path"].startswith("entities/")
            }
            counts = map(
                len,
                (new_paths - old_paths, new_paths & old_paths, old_paths - new_paths),
            )
        expected.append((reference.id, reference.name, outcome, *counts))
    assert_same_rows(deployments.convert_and_deploy(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        deployments.convert_and_deploy,
        deployments.deploy_definitions,
        deployments.deploy_rollback,
        deployments.promote_items,
        deployments.deploy_plain_folders,
        deployments.deploy_preview,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))).isEmpty()


def test_rejects_unknown_naming_options():
    with pytest.raises(ValueError, match="column_naming"):
        BindOptions(column_naming="local")


def test_cli_converts_files(spark, tmp_path, capsys):
    (tmp_path / "in/1").mkdir(parents=True)
    (tmp_path / "in/1/fleet.ttl").write_text(FLEET_TURTLE)
    flags = [
        "--only",
        "schema",
        "--full-iris",
        "--display-name",
        "Yard",
        "--exclude-entities",
        "vans",
    ]
    assert main(["convert-files", f"{tmp_path}/in", f"{tmp_path}/out", *flags]) == 0
    assert capsys.readouterr().out == "exit_code 0: 1\n"
    lines = _read_output_lines(tmp_path, "out/v000001/schema/*")
    assert any(
        line.endswith('<http://www.w3.org/2000/01/rdf-schema#label> "Yard" .')
        for line in lines
    )
    assert (
        not any("#Van>" in line for line in lines)
        and not (tmp_path / "out/v000001/bindings").exists()
    )


def test_cli_converts_files_with_harvested_catalog(spark, tmp_path, capsys):
    contents = {"in/1/fleet.ttl": FLEET_TURTLE}
    for name in ("depots", "vans"):
        fields = [
            dict(name=column, type=data_type)
            for table_name, column, data_type in FLEET_COLUMNS
            if table_name == name
        ]
        action = dict(metaData=dict(schemaString=json.dumps(dict(fields=fields))))
        contents[f"storage/1/Tables/{name}/_delta_log/{0:020d}.json"] = json.dumps(
            action
        )
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(content)
    write_tables(tmp_path, lakehouses=[LAKEHOUSE])

    assert (
        main(
            [
                "harvest",
                f"{tmp_path}/lakehouses.parquet",
                f"{tmp_path}/storage",
                f"{tmp_path}/catalogs",
            ]
        )
        == 0
    )
    catalog_flags = [
        "--snapshots",
        f"{tmp_path}/catalogs",
        "--storage-url",
        "https://a.example",
    ]
    assert (
        main(["convert-files", f"{tmp_path}/in", f"{tmp_path}/out", *catalog_flags])
        == 2
    )
    assert (
        '"https://a.example/9/1"'
        in next(tmp_path.glob("out/*/definitions/*/expressions.tmdl")).read_text()
    )
    assert capsys.readouterr().out == "columns read: 3\nexit_code 2: 1\n"
    (report,) = map(json.loads, _read_output_lines(tmp_path, "out/v000001/report"))
    assert (report["entities"], report["relationships"], report["unresolved"]) == (
        2,
        1,
        1,
    )

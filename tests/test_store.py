"""Test updates, promotions and rollbacks against existing deployments in the store. All definitions are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from ontoloom.cli import main
from ontoloom.plans.deploy import deploy, preview_deployment
from ontoloom.plans.republish import promote, roll_back
from ontoloom.publishing.store import ItemStore, WorkspaceSnapshot
from tests.brute_force.publishing import compute_fingerprint
from tests.helpers import assert_same_rows, table, collect_tuples

_DUPLICATE_FOLDERS = [
    dict(folder_id=folder_id, workspace_id=1, folder_name="twin")
    for folder_id in (1, 2)
]
_REQUEST_SCHEMA = "definition_id long, workspace_id long, lakehouse_id long, name string, description string, folder_id long"


@pytest.fixture
def store(spark, tmp_path) -> ItemStore:
    return ItemStore(spark, str(tmp_path))


def _make_definition_files_df(spark, bodies: dict[int, str], *extra_rows: dict):
    rows = [
        dict(definition_id=key, file_path="model.tmdl", body=body)
        for key, body in bodies.items()
    ]
    return table(spark, "definition_files", [*rows, *extra_rows])


def _make_live_workspaces(spark) -> WorkspaceSnapshot:
    return WorkspaceSnapshot(
        table(spark, "definitions", []),
        _make_definition_files_df(spark, {}),
        table(spark, "workspace_folders", _DUPLICATE_FOLDERS),
    )


def _make_builds(spark, bodies: dict[str, str], **wishes):
    flags = dict(create_folder=False, update_existing=False, forced=False)
    builds = [
        dict(definition_id=key, workspace_id=1, display_name=name, **flags)
        for key, name in enumerate(bodies)
    ]
    builds_df = table(spark, "definitions", builds).withColumns(
        {name: F.lit(value) for name, value in wishes.items()}
    )
    return builds_df, _make_definition_files_df(spark, dict(enumerate(bodies.values())))


def _deploy(
    store: ItemStore,
    bodies: dict[str, str],
    live_snapshot: WorkspaceSnapshot | None = None,
    **wishes,
) -> list[str]:
    outcomes = deploy(
        *_make_builds(store.spark, bodies, **wishes),
        live_snapshot or _make_live_workspaces(store.spark),
        store,
    )
    return [
        outcome
        for _, outcome in sorted(collect_tuples(outcomes, "build_id", "outcome"))
    ]


def _read_stored_items(store: ItemStore, *columns: str) -> list[tuple]:
    snapshot = store.read()
    return sorted(
        collect_tuples(
            snapshot.items.join(
                snapshot.files.filter("file_path = 'model.tmdl'"), "definition_id"
            ),
            *columns,
        )
    )


def test_redeploying_same_name_updates_existing_item_only_when_requested(store):
    first = {"X": "table A\n\tlineageTag: old"}
    second = {"X": "table A\n\tlineageTag: new\ntable B"}
    for _ in range(2):
        assert _deploy(store, first, wanted_folder_id=2, description="First") == [
            "created"
        ]
    assert store.deployments() == ["v000001"]
    ((item_id,),) = _read_stored_items(store, "definition_id")

    assert _deploy(store, second) == ["exists"]
    assert _read_stored_items(store, "body") == [(first["X"],)]
    assert _deploy(store, second, update_existing=True, wanted_folder_id=3) == [
        "folder_error"
    ]
    assert _deploy(store, second, update_existing=True) == ["updated"]
    expected = (item_id, 2, "First", "table A\n\tlineageTag: old\ntable B")
    assert _read_stored_items(
        store, "definition_id", "folder_id", "description", "body"
    ) == [expected]


def test_rollback_restores_only_unchanged_items_with_valid_backups(
    spark, store, tmp_path
):
    _deploy(store, dict(sound="a", damaged="b", later="c"), wanted_folder_id=1)
    _deploy(
        store,
        dict(sound="A", damaged="B", later="C", created="D"),
        wanted_folder_id=2,
        update_existing=True,
    )
    _deploy(store, dict(later="CC"), update_existing=True)
    backup_path = str(tmp_path / "v000002/backups")
    remaining_backups = spark.read.parquet(backup_path).filter("body != 'b'").toArrow()
    spark.createDataFrame(remaining_backups).write.parquet(backup_path, "overwrite")
    (tmp_path / "v000002/backups/part-torn.parquet").write_bytes(
        b"deliberately corrupted"
    )

    assert main(["rollback", str(tmp_path), "v000002"]) == 1
    retry_outcomes = roll_back(store, "v000002").join(
        store.read().items, "definition_id"
    )
    assert dict(collect_tuples(retry_outcomes, "display_name", "outcome")) == dict(
        sound="restored", damaged="no_backup", later="changed_since"
    )
    assert _read_stored_items(store, "body", "folder_id") == [
        ("B", 2),
        ("CC", 2),
        ("D", 2),
        ("a", 1),
    ]
    assert collect_tuples(
        store.backup(store.deployments()[0])[1], "version", "body"
    ) == [("v000004", "A")]
    with pytest.raises(FileNotFoundError, match="v000009"):
        roll_back(store, "v000009")


def test_promotions_are_validated_in_order_against_store(spark, store, tmp_path):
    _deploy(store, {"Taken": "t"})
    request_fields = [
        ("Taken", "", None),
        (None, "Own", 2),
        (None, None, None),
        *(("New", "", key) for key in (9, None, 1)),
    ]
    rows = [
        (key, 1, None, *fields)
        for key, fields in enumerate([*request_fields, ("No", "", 1)])
    ]
    requests = spark.createDataFrame(rows, _REQUEST_SCHEMA)
    platform_file = dict(
        definition_id=1,
        file_path=".platform",
        body='{"metadata": {"displayName": "Mine"}}',
    )
    files = _make_definition_files_df(
        spark, {key: str(key) for key in range(len(request_fields))}, platform_file
    )
    expected = (
        "exists created no_name folder_missing created exists no_definition".split()
    )
    for _ in range(2):
        outcomes = promote(requests, files, _make_live_workspaces(spark), store)
        assert_same_rows(outcomes.select("source_id", "outcome"), enumerate(expected))
    assert _read_stored_items(
        store, "display_name", "description", "folder_id", "body"
    ) == [("Mine", "Own", 2, "1"), ("New", None, None, "4"), ("Taken", None, None, "t")]
    payloads = [
        json.loads(file.read_bytes())
        for file in sorted(tmp_path.glob("*/requests/*/part-*"))
    ]
    assert [
        (payload["displayName"], payload.get("description")) for payload in payloads
    ] == [("Mine", "Own"), ("New", None)]


def test_deployments_roll_back_in_reverse_order(store):
    for body in "abc":
        _deploy(store, {"X": body}, update_existing=True)
    steps = [
        ("v000002", "changed_since", "c"),
        ("v000003", "restored", "b"),
        ("v000002", "restored", "a"),
    ]
    for version, outcome, body in steps:
        assert collect_tuples(roll_back(store, version), "outcome") == [(outcome,)]
        assert _read_stored_items(store, "body", "sha256") == [
            (body, compute_fingerprint({"model.tmdl": body}))
        ]


def test_jobs_read_only_files_of_affected_items(
    spark, store, tmp_path, many_partitions
):
    bodies = {n: f"table A\n\tlineageTag: old{n}" for n in range(40)}
    items = table(
        spark,
        "definitions",
        [dict(definition_id=n, workspace_id=1, display_name=f"I{n}") for n in bodies],
    )
    _deploy(
        store,
        {},
        WorkspaceSnapshot(
            items,
            _make_definition_files_df(spark, bodies),
            _make_live_workspaces(spark).folders,
        ),
    )
    _deploy(store, {"Other": "x"})
    ((item_part_files,),) = collect_tuples(
        store.read().items.filter("display_name = 'I7'"), "parts"
    )
    unrelated_files = [
        file
        for file in tmp_path.glob("*/files/part-*")
        if file.name not in item_part_files
    ]
    assert len(unrelated_files) > 4
    for file in unrelated_files:
        file.write_bytes(b"deliberately corrupted")
    unreadable_df = _make_definition_files_df(spark, bodies).withColumn(
        "body", F.raise_error("a live file was read").cast("string")
    )

    live_snapshot = WorkspaceSnapshot(
        items, unreadable_df, _make_live_workspaces(spark).folders
    )
    update = {"I7": "table A\n\tlineageTag: new\ntable B"}
    preview = preview_deployment(
        *_make_builds(spark, update, update_existing=True), store, live_snapshot
    )
    assert collect_tuples(preview, "action", "files_changed") == [("update", 1)]
    assert _deploy(store, update, live_snapshot, update_existing=True) == ["updated"]
    affected_items = items.filter("definition_id = 7")
    assert collect_tuples(store.read().files_of(affected_items), "body") == [
        (bodies[7] + "\ntable B",)
    ]
    assert collect_tuples(roll_back(store, "v000003"), "outcome") == [("restored",)]
    assert collect_tuples(store.read().files_of(affected_items), "body") == [
        (bodies[7],)
    ]


def test_preview_respects_options_and_ignores_file_chunking(spark, store):
    builds, files = _make_builds(
        spark, {"X": "table A\n\tlineageTag: new\ntable B\n", "Y": ""}
    )
    assert (
        collect_tuples(
            preview_deployment(builds, files, store), "action", "files_added"
        )
        == [("create", 1)] * 2
    )
    chunks = [
        (0, "model.tmdl", "2", "table B\r\n"),
        (0, "model.tmdl", "1", "table A\r\n\tlineageTag: old\r\n"),
    ]
    deploy(
        builds,
        spark.createDataFrame(chunks, ["definition_id", "file_path", "piece", "body"]),
        _make_live_workspaces(spark),
        store,
    )
    for update_existing, expected in ((False, ("exists", None)), (True, ("update", 0))):
        preview = preview_deployment(
            builds.withColumn("update_existing", F.lit(update_existing)), files, store
        )
        assert_same_rows(
            preview.select("build_id", "action", "files_changed"),
            [(0, *expected), (1, "create", 0)],
        )


def test_cli_previews_and_deploys_plain_folders(spark, tmp_path, capsys):
    platform_json = '{"metadata": {"displayName": "Fleet"}}'
    entity_paths = [f"entities/E{n:02d}.tmdl" for n in range(18)]
    contents = {
        **{
            f"first/1/backup/definition/{path}": ""
            for path in ["model.tmdl", *entity_paths]
        },
        **{f"second/1/by hand/{path}": "" for path in ["model.tmdl", entity_paths[0]]},
        "first/1/backup/definition/.platform": platform_json,
        "first/1/backup/notes.txt": "not part of the definition",
        "first/1/nameless/model.tmdl": "",
        "first/1/empty/.platform": platform_json,
        "second/1/by hand/.platform": platform_json,
    }
    for path, body in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(body)
    store_root = f"{tmp_path}/store"
    update_args = ["--plain", f"{tmp_path}/second", "--update-existing"]

    assert main(["deploy", store_root, "--plain", f"{tmp_path}/first"]) == 1
    captured = capsys.readouterr()
    assert captured.out == "outcome created: 1\noutcome refused: 2\n"
    assert (
        "refused as no_name" in captured.err
        and "refused as no_definition" in captured.err
    )
    assert collect_tuples(
        ItemStore(spark, store_root).read().items, "display_name", "file_count"
    ) == [("Fleet", 20)]

    paths_before = sorted(tmp_path.glob("store/**/*"))
    assert (
        main(["dry-run", f"{tmp_path}/out", "--store", store_root, *update_args]) == 0
    )
    first_removed = ", ".join(f"E{n:02d}" for n in range(1, 16))
    assert capsys.readouterr().out.endswith(
        f"would remove {first_removed} and 2 more\n"
    )
    assert sorted(tmp_path.glob("store/**/*")) == paths_before and list(
        tmp_path.glob("out/v000001/previews/part-*")
    )
    assert main(["deploy", store_root, *update_args]) == 0
    assert collect_tuples(
        ItemStore(spark, store_root).read().items, "display_name", "file_count"
    ) == [("Fleet", 3)]

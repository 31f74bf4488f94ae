"""Queries that validate, preview and publish item definitions."""

from pyspark.sql import DataFrame, SparkSession

from ontoloom.operators.joins import skew_join
from ontoloom.plans import deploy, republish
from ontoloom.publishing import carryover, changes, consistency, folders, gate
from ontoloom.publishing.store import ItemStore, WorkspaceSnapshot
from ontoloom.queries.conversions import SAMPLE_SOURCE, identities, model_tables
from ontoloom.session import run_concurrently
from ontoloom.sources.definition_text import extract_tagged_objects
from ontoloom.sources.tables import Tables, create_empty_table
from ontoloom.storage.scratch import new_scratch_path


def _get_builds(tables: Tables) -> DataFrame:
    return tables["definitions"].filter("stage = 'build'")


def _get_live_items(tables: Tables) -> DataFrame:
    return tables["definitions"].filter("stage = 'live'")


def _get_live_snapshot(tables: Tables) -> WorkspaceSnapshot:
    return WorkspaceSnapshot(
        _get_live_items(tables), tables["definition_files"], tables["workspace_folders"]
    )


def definition_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects in every definition file, with their lineage tags."""
    return extract_tagged_objects(Tables(spark, data_dir)["definition_files"]).drop(
        "piece"
    )


def definition_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 of each live item's files, used to verify backups and detect later edits."""
    tables = Tables(spark, data_dir)
    items = gate.with_fingerprint(_get_live_items(tables), tables["definition_files"])
    return items.select("definition_id", "sha256", "file_count", "byte_count")


def deploy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each build as publishable, incomplete, unresolved or modified since its report."""
    tables = Tables(spark, data_dir)
    checked_builds = gate.with_gate_verdict(
        _get_builds(tables), tables["definition_files"]
    )
    return checked_builds.selectExpr(
        "definition_id as build_id", "verdict", "matches_report"
    )


def id_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage tags each build would inherit from the live item with the same name."""
    tables = Tables(spark, data_dir)
    files = tables["definition_files"]
    tag_mapping = carryover.build_tag_mapping(
        carryover.pair_builds_by_name(tables["definitions"]), files, files
    )
    return tag_mapping.select(
        *carryover.PAIR_KEY, "new_tag", "old_tag", "file_path", "object_path"
    )


def definition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files each update would add, remove, modify or leave unchanged."""
    tables = Tables(spark, data_dir)
    files = tables["definition_files"]
    return changes.diff_files(
        carryover.pair_builds_by_name(tables["definitions"]), files, files
    )


def change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's size before and after its update, and the first entities the update would remove."""
    tables = Tables(spark, data_dir)
    files = tables["definition_files"]
    return changes.preview_updates(
        carryover.pair_builds_by_name(tables["definitions"]), files, files
    )


def folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full path of every workspace folder, tolerating deleted parents and cycles."""
    return folders.compute_folder_paths(Tables(spark, data_dir)["workspace_folders"])


def folder_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each build's target folder and report the path segments that don't exist."""
    tables = Tables(spark, data_dir)
    resolved = folders.resolve_folders(_get_builds(tables), tables["workspace_folders"])
    return resolved.selectExpr(
        "definition_id as build_id",
        "status",
        "folder_id",
        "array_join(remaining, '/') as remaining",
    )


def live_binding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every column binding of the published items against the current catalog."""
    tables = Tables(spark, data_dir)
    return changes.audit_bindings(
        _get_live_items(tables), tables["definition_files"], tables["catalog_columns"]
    )


def deploy_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the publish request for every eligible build without publishing it. Return one row per file."""
    tables = Tables(spark, data_dir)
    return deploy.dry_run(
        _get_builds(tables),
        tables["definition_files"],
        new_scratch_path(spark, "dry-run"),
    ).drop("description")


def deploy_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the builds to an item store and return the outcome of each."""
    tables = Tables(spark, data_dir)
    store = ItemStore(spark, new_scratch_path(spark, "store"))
    return deploy.deploy(
        _get_builds(tables),
        tables["definition_files"],
        _get_live_snapshot(tables),
        store,
    ).drop("refusal")


def deploy_plain_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the builds as plain folders, which have no report and are named by their ``.platform`` files."""
    tables = Tables(spark, data_dir)
    store = ItemStore(spark, new_scratch_path(spark, "store"))
    return deploy.deploy_folders(
        _get_builds(tables),
        tables["definition_files"],
        _get_live_snapshot(tables),
        store,
    )


def deploy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the builds, then preview what a forced redeploy to the same store would create, replace or remove."""
    tables = Tables(spark, data_dir)
    store = ItemStore(spark, new_scratch_path(spark, "store"))
    deploy.deploy(
        _get_builds(tables),
        tables["definition_files"],
        _get_live_snapshot(tables),
        store,
    )
    forced_builds = deploy.PublishOptions(update_existing=True, force=True).applied(
        _get_builds(tables)
    )
    return deploy.preview_deployment(forced_builds, tables["definition_files"], store)


def deploy_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the builds, roll back, and compare each updated item's restored files with the deployed ones."""
    tables = Tables(spark, data_dir)
    store = ItemStore(spark, new_scratch_path(spark, "store"))
    outcomes = deploy.deploy(
        _get_builds(tables),
        tables["definition_files"],
        _get_live_snapshot(tables),
        store,
    )
    deployed = store.read()
    republish.roll_back(store, *store.deployments())
    restored = store.read()

    updated = items = outcomes.filter("outcome = 'updated'").selectExpr(
        "target_id as definition_id", "build_id"
    )
    for name, snapshot in (("deployed", deployed), ("restored", restored)):
        items = items.join(
            snapshot.items.selectExpr("definition_id", f"sha256 as {name}_sha256"),
            "definition_id",
        )
    return (
        items.join(
            changes.count_exact_changes(
                deployed.files_of(updated), restored.files_of(updated)
            ),
            "definition_id",
        )
        .join(restored.items, "definition_id")
        .selectExpr(
            "definition_id as target_id",
            *items.columns[1:],
            "removed as files_deleted",
            "added as files_recreated",
            "changed as files_reverted",
            "folder_id",
        )
    )


def promote_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every live item as ``NAME_Prod`` in the same folder. Return the outcomes and stored item details."""
    tables = Tables(spark, data_dir)
    store = ItemStore(spark, new_scratch_path(spark, "store"))
    live = _get_live_snapshot(tables)
    requests = live.items.selectExpr(
        "*",
        "display_name || '_Prod' as name",
        "'Promoted from ' || display_name as description",
    )
    outcomes, paths = run_concurrently(
        spark,
        lambda: republish.promote(requests, live.files, live, store),
        lambda: folders.compute_folder_paths(live.folders),
    )
    snapshot = store.read()
    created = snapshot.items.join(
        outcomes.selectExpr("item_id as definition_id", "source_id"), "definition_id"
    )
    details = skew_join(
        created, paths.select("folder_id", "path"), "folder_id", "left"
    ).selectExpr(
        "source_id",
        "description",
        "folder_id",
        "coalesce(path, '/') as folder_path",
        "sha256",
    )
    return outcomes.drop("item_id").join(details, "source_id", "left")


def convert_and_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every ontology and publish those without unresolved bindings. Return one row per ontology."""
    tables = Tables(spark, data_dir)
    inputs = *model_tables(tables), identities(tables), SAMPLE_SOURCE
    live = WorkspaceSnapshot(
        _get_live_items(tables),
        tables["definition_files"],
        create_empty_table(spark, "workspace_folders"),
    )
    return deploy.convert_and_publish(
        *inputs, live, ItemStore(spark, new_scratch_path(spark, "store"))
    )


def definition_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that reference a table, column, entity or other object missing from their definition."""
    return consistency.find_dangling_references(
        Tables(spark, data_dir)["definition_files"]
    )
